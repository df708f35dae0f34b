"""How the word use of a corpus's sources differs, within each language.

Every source is compared with every other source of its language and with the
language as a whole, by a chi-square distance between smoothed term shares.  All
arithmetic is on integers, so results do not depend on how the work was dealt out.

Most terms occur in few sources.  A pair of sources is therefore first valued as
if no term occurred in either, from its two smoothing shares alone, and corrected
for the terms that do occur:

* in one of the two: from the number of terms with each share, source by source;
* in both: from a frequent-pattern tree.  Each term is a path of its sources, in
  the order of their names, with the term's share in each.  Terms with equal
  beginnings share these nodes, and a node counts its terms.  Each pair of a node
  and one of its ancestors is corrected once, for all terms that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.steps import prepared, stored
from caudal.llm.textvec import distinct, text_chunks, words

UNIT = 1_000_000_000
BREAKS = np.zeros(256, bool)
BREAKS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Corrections that a task of the tree sums up at once.
PAIRS = 1 << 18


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of ``docs(lang, source, text)`` by the terms they use.

    A term is a run of letters (any character outside ASCII counts as one), with A-Z
    as a-z.  A language keeps the V terms found in at least ``min_docs`` of its
    documents.  A term's share in a group with N kept terms in all is
    ``1 + floor(10**9 * (occurrences + 1) / (N + V))``; the distance of a share p from
    q is ``floor((p - q)**2 / q)``.

    Returns lang, source, part, item, value and rank (by value, then item):

    * part ``pair``: each other source, with the distances from it over all kept terms;
    * part ``term``: the ``top_terms`` terms whose share is furthest above their share in the language.

    Null texts, languages and sources count as empty text; a repeated row is another
    document; a source without kept terms is compared like any other, a language
    without kept terms gives distances of 0; no documents give no rows.  Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(kept_terms(docs, min_docs), "kept_terms")
    groups = stored(_groups(docs, kept), "source_totals")
    items = stored(
        kept.select("lang", "term", "term_total", F.inline("counts")).join(groups, ["lang", "source"])
        .select("lang", "source", "term", _share("n", "total").alias("p"), "rest", _share("term_total", "lang_total").alias("q")),
        "term_shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (items.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         _distance("p", "q").alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return _pairs(groups, items).withColumn("rank", F.row_number().over(order)).unionByName(terms)


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The terms in at least ``min_docs`` documents of a language, with their ``term_total`` and their ``counts`` by source."""
    # Dealt out by term once, for the sums of sources and of languages.
    per_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("term_total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of the terms of each language and source, in
    several rows a term, each from some of the documents."""
    prepared(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _count_terms(batch)

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    data, found, at = [], [], 0
    for chunk in text_chunks(batch.column("text")):
        w = words(chunk, between=BREAKS)
        terms, one, term = distinct(w.hash)
        in_row = np.sort(w.row * len(terms) + term)  # a term's occurrences in a document lie together
        first = np.flatnonzero(np.append(True, in_row[1:] != in_row[:-1])[: len(in_row)])
        row, term = np.divmod(in_row[first], max(1, len(terms)))
        counts = group[row + chunk.first], term + sum(len(x[0]) for x in found), np.diff(np.append(first, len(in_row)))
        found.append((terms, w.start[one] + at, w.end[one] + at, *(x.astype(np.int32) for x in counts)))
        data.append(chunk.data)
        at += len(chunk.data)
    terms, start, end, group, term, n = (np.concatenate(p) for p in zip(*found, strict=True))
    terms, one, place = distinct(terms)
    key = group.astype(np.int64) * len(terms) + place[term]
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    group, term = np.divmod(key[first], max(1, len(terms)))
    return pa.record_batch({
        "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
        "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
        "term": _strings(LOWER[np.concatenate(data)], start[one], end[one]).take(pa.array(term)),
        "n": np.add.reduceat(n, first, dtype=np.int64) if len(first) else n.astype(np.int64),
        "docs": np.diff(np.append(first, len(key)))})


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The texts at these byte ranges."""
    sizes = end - start
    offsets = np.append(0, np.cumsum(sizes))
    chosen = data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chosen))


def _groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Each source of a language with its kept occurrences (``total``), those of the language,
    the number of kept ``terms``, and the share of a term that it lacks (``rest``)."""
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("term_total").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    return (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
            .na.fill(0, ["total", "lang_total", "terms"])
            .withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total"))))


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * cast({n} + 1 as decimal(20,0))) div cast({total} + terms as decimal(20,0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pairs(groups: DataFrame, items: DataFrame) -> DataFrame:
    """The summed distances between all sources of each language."""
    wide = "decimal(38,0)"
    others = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    neither = groups.join(others, "lang").where("source <> item").select(
        "lang", "source", "item", F.coalesce(F.col("terms").cast(wide) * _distance("rest", "other_rest"), F.lit(0)).cast(wide).alias("value"))
    shares = items.groupBy("lang", "source", "p", "rest").agg(F.count(F.lit(1)).alias("n"))
    one = (shares.join(others, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n").cast(wide) * (_distance("p", "other_rest") - _distance("rest", "other_rest"))).alias("there"),
        F.sum(F.col("n").cast(wide) * (_distance("other_rest", "p") - _distance("other_rest", "rest"))).alias("back")))
    paths = (items.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "p", "rest"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n")))
    both = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_walk_tree, "lang string, source string, item string, there long, back long"))
    corrections = one.unionByName(both.withColumns({c: F.col(c).cast(wide) for c in ("there", "back")}))
    parts = neither.unionByName(
        corrections.select("lang", "source", "item", F.col("there").cast(wide).alias("value"))).unionByName(
        corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").cast(wide).alias("value")))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")


class PatternTree:
    """A tree of term paths that arrive in order, so that only the current branch is held.

    A node is complete when a path leaves it; it then hands over its corrections with all its
    ancestors, weighted with the number of terms that passed through it.
    """

    def __init__(self) -> None:
        self.nodes: list[tuple[int, int, int]] = []  # source, share, share of a missing term
        self.terms: list[int] = []
        self.branch = np.zeros((3, 16), np.int64)
        self.done: list[tuple[np.ndarray, tuple[int, int, int], int]] = []
        self.waiting = 0

    def insert(self, path: list[tuple[int, int, int]], n: int) -> None:
        shared = 0
        for old, new in zip(self.nodes, path, strict=False):
            if old != new:
                break
            shared += 1
        self.leave(shared)
        if len(path) > self.branch.shape[1]:
            self.branch = np.concatenate([self.branch, np.zeros((3, 2 * len(path)), np.int64)], axis=1)
        for node in path[shared:]:
            self.branch[:, len(self.nodes)] = node
            self.nodes.append(node)
            self.terms.append(0)
        self.terms[-1] += n

    def leave(self, depth: int) -> None:
        """Complete all nodes below ``depth``."""
        while len(self.nodes) > depth:
            node, n = self.nodes.pop(), self.terms.pop()
            if self.nodes:
                self.terms[-1] += n
                self.done.append((self.branch[:, : len(self.nodes)].copy(), node, n))
                self.waiting += len(self.nodes)

    def corrections(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Source pairs (ancestor, node) of the complete nodes, and their corrections in both directions."""
        sizes = [a.shape[1] for a, _, _ in self.done]
        a, pa_, ra = np.concatenate([x for x, _, _ in self.done], axis=1)
        b, pb, rb = np.repeat(np.array([x for _, x, _ in self.done], np.int64), sizes, axis=0).T
        n = np.repeat(np.array([x for _, _, x in self.done], np.int64), sizes)
        self.done, self.waiting = [], 0

        def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
            return (p - q) ** 2 // q

        there = n * (distance(pa_, pb) - distance(pa_, rb) - distance(ra, pb) + distance(ra, rb))
        back = n * (distance(pb, pa_) - distance(pb, ra) - distance(rb, pa_) + distance(rb, ra))
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        return a[first], b[first], np.add.reduceat(there[order], first), np.add.reduceat(back[order], first)


def _walk_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, lang, numbers = PatternTree(), None, {}

    def finished() -> pa.RecordBatch:
        names = pa.array(list(numbers), pa.string())
        a, b, there, back = tree.corrections()
        return pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)),
                                "item": names.take(pa.array(b)), "there": there, "back": back})

    for batch in batches:
        for part in _same_language(batch):
            if part.column("lang")[0].as_py() != lang:
                tree.leave(0)
                if tree.done:
                    yield finished()
                lang, numbers = part.column("lang")[0].as_py(), {}
            source, p, rest = part.column("path").flatten().flatten()
            source = source.dictionary_encode()
            number = np.array([numbers.setdefault(x, len(numbers)) for x in source.dictionary.to_pylist()])
            nodes = list(zip(number[source.indices].tolist(), p.to_pylist(), rest.to_pylist(), strict=True))
            cuts = np.append(0, np.cumsum(part.column("path").value_lengths())).tolist()
            for (a, b), n in zip(pairwise(cuts), part.column("n").to_pylist(), strict=True):
                tree.insert(nodes[a:b], n)
                if tree.waiting > PAIRS:
                    yield finished()
    tree.leave(0)
    if tree.done:
        yield finished()


def _same_language(batch: pa.RecordBatch, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batch in slices of up to ``size`` rows of one language."""
    lang = batch.column("lang").dictionary_encode().indices.to_numpy()
    cuts = sorted({*range(0, batch.num_rows, size), *(np.flatnonzero(np.diff(lang)) + 1).tolist(), batch.num_rows})
    for a, b in pairwise(cuts):
        yield batch.slice(a, b - a)
