"""License scans against a search word by word, on texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from caudal.llm.licenses import NOTICES, PHRASES, license_spans, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text):
    w = split(text)
    return sorted((i, p.label) for p in PHRASES for n in [len(split(p.text))] for i in range(len(w) - n + 1) if w[i : i + n] == split(p.text))


def test_phrases_equal_a_search_word_by_word(spark):
    rnd = random.Random(6)
    parts = ["under", "the", "MIT", "License", "Under the MIT license.", "Apache License, Version 2.0", "apache license version 20", "cc by-NC",
             "CC-BY", "nc", "cc", "by", "é", "\x7f", "\n", "licence", "cc by nc cc by nc", "2"]
    texts = [None, "", "cc", "cc by", "CC BY NC", "éunder the mit license", "under the mit license " * 400, "word " * 60_000 + "cc by nc"]
    texts += [rnd.choice([" ", "-", " \n"]).join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(120)]
    ids = [*range(len(texts)), 5, None]
    rows = [(i, texts[i or 0] if i is not None else "a cc by nc", "x", 3) for i in ids]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string, start int")).collect()
    assert sorted(r.doc_id or 0 for r in found) == sorted(i or 0 for i in ids)
    for r in found:
        text = texts[r.doc_id] if r.doc_id is not None else "a cc by nc"
        places = plain_places(text)
        labels = ",".join(sorted({x for _, x in places}))
        assert (r.n_words, r.n_base, r.base_labels) == (len(split(text)), len(places), labels)
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_survive_changed_words(spark):
    rnd = random.Random(9)
    rows, expected = [], {}
    for n, notice in enumerate(t for t in NOTICES if len(split(t.text)) > 12):
        w = split(notice.text)
        for kind, changed in enumerate((w, [*w[:6], "brand", "new", *w[6:]], [*w[:6], *w[7:]], [*w[:6], "other", *w[7:]])):
            fill = [f"w{rnd.randrange(900)}" for _ in range(rnd.randrange(5, 50))]
            rows.append((10 * n + kind, " ".join([*fill, *changed, *fill])))
            expected[10 * n + kind] = (notice.label, len(fill), len(changed))
    rows.append((900, " ".join(w for t in NOTICES for w in sorted(split(t.text)))))  # their words, but not the notices
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.label, r.start, r.end - r.start) for r in license_spans(docs.withColumn("text_hash", F.xxhash64("text"))).collect()}
    assert {(i, *e) for i, e in expected.items()} <= found
    assert {(i, label) for i, label, *_ in found} == {(i, label) for i, (label, *_) in expected.items()}


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
