"""License phrases and notices in documents, found by diagonal voting.

Every run of ``WIDTH`` words of every document is hashed and joined to the same runs
of a table of license texts.  A run at word ``i`` of a document and word ``j`` of a
license text votes for the diagonal ``i - j``: all runs of one copy vote for the same
one, and a word put in or left out moves the rest of the copy to a neighbouring one.
Diagonals close to each other are merged to a span, and a span counts if its runs prove
enough of the license's words, in a stretch of about the license's length, and no
other notice fits the same place better.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.steps import prepared, stored
from caudal.llm.textvec import Chunk, text_chunks, windows, words
from caudal.operators.ranking import checked_broadcast

WIDTH = 3
BREAKS = np.zeros(256, bool)
BREAKS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words that may be put in or left out between two parts of a notice.
DRIFT = 3


class LicenseText(NamedTuple):
    """A text that shows a license.  A ``phrase`` must stand in a document word for word, any other
    text with the share ``SHARE`` of its words."""

    label: str
    text: str
    phrase: bool = False


SHARE = 0.75
PHRASES = (
    LicenseText("mit", "under the mit license", True),
    LicenseText("apache-2", "apache license version 2", True),
    LicenseText("cc-by-nc", "cc by nc", True),
)
# Notices that the licenses themselves, or their publishers, tell authors to use.
NOTICES = (
    LicenseText("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                       "associated documentation files, to deal in the Software without restriction"),
    LicenseText("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                            "http://www.apache.org/licenses/LICENSE-2.0"),
    LicenseText("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                       "that the following conditions are met"),
    LicenseText("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                       "hereby granted"),
    LicenseText("gpl-2", "licensed under the GNU General Public License, version 2"),
    LicenseText("gpl-2", "the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    LicenseText("gpl-3", "licensed under the GNU General Public License, version 3"),
    LicenseText("gpl-3", "the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    LicenseText("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    LicenseText("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    LicenseText("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    LicenseText("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    LicenseText("cc0", "has waived all copyright and related or neighboring rights"),
    LicenseText("rights-reserved", "all rights reserved"),
)


def scan_licenses(docs: DataFrame, texts: Iterable[LicenseText] = PHRASES + NOTICES) -> DataFrame:
    """Licenses that the documents ``docs(doc_id, text)`` name, one row for each.

    Words are runs of digits, letters and characters outside ASCII, with A-Z as a-z.
    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (the
    first word of the first and the last of these places, from 0, else null), base_labels
    and labels (of phrases; of phrases and notices; sorted, joined by commas), and score
    (the largest share of a license text's words found, 0 if none counts).

    Null and empty texts have no words and no labels.  Repeated rows get equal results.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = stored(license_spans(docs, texts), "license_spans")
    base = F.col("phrase")
    found = spans.groupBy("doc_id", "text_hash").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), F.collect_set(F.when(base, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    counted = docs.select("doc_id", "text_hash", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    f = found.alias("f")
    labels = [F.coalesce(F.array_join(F.array_sort(f"f.{c}"), ","), F.lit("")).alias(c) for c in ("base_labels", "labels")]
    return counted.alias("d").join(
        f, F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash")), "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word", *labels,
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_spans(docs: DataFrame, texts: Iterable[LicenseText] = PHRASES + NOTICES) -> DataFrame:
    """Where license texts stand in ``docs(doc_id, text, text_hash)``: label, phrase, start and end
    (words from 0, end excluded) and share (of the license's words found there)."""
    spark = prepared(docs.sparkSession)
    # A phrase's copy lies on one diagonal; a notice's may spread over some close ones.
    key = ["doc_id", "text_hash", "license"]
    runs = docs.mapInArrow(_runs, "doc_id long, text_hash long, runs array<long>").select(
        "doc_id", "text_hash", F.posexplode("runs").alias("at", "run"))
    votes = (runs.join(checked_broadcast(license_runs(spark, texts), 1_000_000), "run")
             .groupBy(*key, "label", "phrase", "length", (F.col("at") - F.col("place")).cast("long").alias("diagonal"))
             .agg(F.array_sort(F.collect_set("place")).alias("places")))
    along = Window.partitionBy(*key).orderBy("diagonal")
    drift = F.when(F.col("phrase"), 0).otherwise(F.least(F.lit(DRIFT), F.floor(F.col("length") / 4)))
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    merged = (votes.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(along))
              .groupBy(*key, "label", "phrase", "length", "span").agg(
                  F.min(F.col("diagonal") + F.element_at("places", 1)).alias("start"),
                  (F.max(F.col("diagonal") + F.element_at("places", -1)) + WIDTH).alias("end"),
                  F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    proven = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + WIDTH - 1)))))
    share = proven / F.col("length")
    verified = merged.withColumn("share", share).where(
        (F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(SHARE))
        & (F.col("end") - F.col("start") <= F.col("length") * (2 - SHARE)))
    # Versions of a license differ in a word or two: of notices that overlap, the best fit stays.
    kind = ["doc_id", "text_hash", "phrase"]
    so_far = Window.partitionBy(*kind).orderBy("start", "end", "license")
    apart = F.coalesce(F.col("start") >= F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    place = Window.partitionBy(*kind, "place")
    return (verified.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(so_far))
            .withColumn("best", F.max("share").over(place)).where("phrase or share = best")
            .select("doc_id", "text_hash", "label", "phrase", "start", "end", "share"))


def license_runs(spark: SparkSession, texts: Iterable[LicenseText]) -> DataFrame:
    """Every run of ``WIDTH`` words of the license texts, with its place and the text's length in words."""
    rows = []
    for number, t in enumerate(texts):
        (chunk,) = text_chunks(pa.array([t.text]), len(t.text.encode()) + 1)
        length, hashes = _run_hashes(chunk)
        if length[0] < WIDTH:
            raise ValueError(f"a license text needs {WIDTH} words: {t.text!r}")
        rows += [(number, t.label, t.phrase, int(length[0]), place, run) for place, run in enumerate(hashes[0].tolist())]
    return spark.createDataFrame(rows, "license int, label string, phrase boolean, length int, place int, run long")


def _run_hashes(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words, and hashes of the runs in their order, for each row of the chunk."""
    w = words(chunk, between=BREAKS)
    at, run = windows(w, WIDTH)
    rows = len(chunk.offsets) - 1
    cuts = np.searchsorted(w.row[at], np.arange(1, rows))
    return np.bincount(w.row, minlength=rows), np.split(run.view(np.int64), cuts)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            _, runs = _run_hashes(chunk)
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
            rows = batch.slice(chunk.first, len(runs))
            yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "text_hash": rows.column("text_hash"),
                                   "runs": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(runs)))})
