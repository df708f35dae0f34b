"""Find benchmark passages in training documents, reworded ones included.

A spaced seed is a fixed mask over a window of words: words under a 1 are
hashed, words under a 0 are ignored.  A replaced word under a 0 leaves the hash as
it is, so windows of both sides still meet.  Where they do, the passage is laid
beside the document and the best stretch of agreeing words is measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import prepared
from caudal.llm.textvec import PUNCTUATION, Chunk, mix, text_chunks, words

MASKS = ("111111", "11010111", "1110010011", "110100010101")
BLOCK_WORDS = 1_000_000
_U = np.uint64


def _seeds(h: np.ndarray, row: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each masked window inside one row."""
    n = len(h) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    seed = np.full(n, int(mask, 2), _U)
    for i, use in enumerate(mask):
        if use == "1":
            seed = seed * _U(0x9E3779B97F4A7C15) + h[i : i + n]
    at = np.flatnonzero(row[:n] == row[len(mask) - 1 :])
    return at, mix(seed[at])


class Passages:
    """Hashed benchmark items with a sorted seed table."""

    def __init__(self, texts: list[str]) -> None:
        h, row = [], []
        for chunk in text_chunks(pa.array(texts, pa.string())):
            w = words(chunk, between=PUNCTUATION)
            h.append(w.hash)
            row.append(w.row + chunk.first)
        self.hash, self.row = np.concatenate(h), np.concatenate(row)
        self.cuts = np.searchsorted(self.row, np.arange(len(texts) + 1))
        found = [_seeds(self.hash, self.row, m) for m in MASKS]
        seeds, at = np.concatenate([s for _, s in found]), np.concatenate([a for a, _ in found])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.at = seeds[order], at[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[seeds >> _U(42)] = True

    def hits(self, h: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Distinct (item, first document word laid beside the item's first word, document row)."""
        found = []
        for mask in MASKS:
            at, seed = _seeds(h, row, mask)
            maybe = np.flatnonzero(self.seen[seed >> _U(42)])
            at, seed = at[maybe], seed[maybe]
            a, b = np.searchsorted(self.seeds, seed, "left"), np.searchsorted(self.seeds, seed, "right")
            n = b - a
            if n.sum():
                own = np.repeat(at, n)
                there = self.at[np.repeat(a, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
                item = self.row[there]
                found.append(np.stack([item, own - (there - self.cuts[item]), row[own]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def best_stretch(same: np.ndarray, penalty: int) -> tuple[int, int, int]:
    """Start, end and matches of the run where matches outweigh ``penalty`` times the mismatches most."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -penalty))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    start = int(np.flatnonzero(total[: end + 1] == low[end])[-1])
    return start, end, int(same[start:end].sum())


def _overlaps(chunk: Chunk, passages: Passages, min_words: int, penalty: int) -> dict[tuple[int, int], tuple]:
    """(row, item) -> (matched words, length, first word, item words) of the best stretch."""
    w = words(chunk, between=PUNCTUATION)
    cuts = np.searchsorted(w.row, np.arange(len(chunk.offsets)))
    best: dict[tuple[int, int], tuple] = {}
    for item, first, row in passages.hits(w.hash, w.row).tolist():
        a, b = int(passages.cuts[item]), int(passages.cuts[item + 1])
        skip = max(0, int(cuts[row]) - first)
        n = min(b - a, int(cuts[row + 1]) - first)
        same = passages.hash[a + skip : a + n] == w.hash[first + skip : first + n]
        start, end, matches = best_stretch(same, penalty)
        if matches >= min(min_words, -(-(b - a) * 4 // 5)):
            found = (matches, end - start, first + skip + start - int(cuts[row]), b - a)
            best[row, item] = max(best.get((row, item), found), found)
    return best


def _search(shared, min_words: int, penalty: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, passages = shared.value
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            out = [(ids[chunk.first + row], items[item], *found) for chunk in text_chunks(batch.column("text"))
                   for (row, item), found in _overlaps(chunk, passages, min_words, penalty).items()]
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [
                "doc_id", "item_id", "matched_words", "overlap_words", "first_word", "item_words"])

    return run


def _clean(shared, min_words: int, penalty: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, passages = shared.value
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for chunk in text_chunks(batch.column("text")):
                for row, _ in _overlaps(chunk, passages, min_words, penalty):
                    keep[chunk.first + row] = False
            yield batch.filter(pa.array(keep))

    return run


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[Broadcast]:
    """The benchmark's items and seeds, broadcast in blocks of about ``block_words`` words."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null").distinct().orderBy("item_id", "text")
    block: list[tuple[int, str]] = []
    size = 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text.split())
        if size >= block_words:
            yield context.broadcast(([i for i, _ in block], Passages([t for _, t in block])))
            block, size = [], 0
    if block:
        yield context.broadcast(([i for i, _ in block], Passages([t for _, t in block])))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, penalty: int = 3,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """Stretches of benchmark items found in documents, replaced words tolerated.

    Words are runs of characters other than white space and ASCII punctuation,
    A-Z as a-z.  An item overlaps a document where, laid beside it, a stretch agrees
    in at least ``min_words`` words (of shorter items, four fifths) and holds fewer
    than one replaced word in ``penalty`` agreeing ones.  Returns for each such pair the longest:
    ``doc_id``, ``item_id``, ``matched_words``, ``overlap_words``, ``first_word``
    (its place in the document) and ``item_words``.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and
    ``text``.  The benchmark is searched in blocks of ``block_words``; each block is broadcast and
    costs one pass over the documents.  Null texts and items under six words
    overlap nothing; repeated rows give repeated results.
    """
    spark = prepared(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = ("doc_id bigint, item_id bigint, matched_words bigint, overlap_words bigint, "
              "first_word bigint, item_words bigint")
    found = [rows.mapInArrow(_search(block, min_words, penalty), fields) for block in _blocks(benchmark, block_words)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], fields)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, penalty: int = 3,
                               block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs``, all columns, without the rows whose text ``benchmark_overlaps`` would report."""
    prepared(docs.sparkSession)
    for block in _blocks(benchmark, block_words):
        docs = docs.mapInArrow(_clean(block, min_words, penalty), docs.schema)
    return docs
