"""Toxicity categories from a chain of linear classifiers.

Categories are predicted one after another.  Each model sees which words a text
holds and the probabilities of the categories before it; for training, those
come from models that have not seen the text (out-of-fold predictions), so later
models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import prepared
from caudal.llm.textvec import PUNCTUATION, ByteHash, Chunk, sums_by, text_chunks, words

SLOTS = 1 << 20
STEMS = (5, 6, 7, 8)  # leading bytes of longer words, so that other endings are known too
FOLDS = 3
MIN_GAP = 3.0
_U = np.uint64


def _signs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of each word and stem."""
    hashes = ByteHash(chunk.data, fold=True)
    w = words(chunk, hashes=hashes, between=PUNCTUATION)
    row, found = [w.row], [w.hash]
    for n in STEMS:
        long = np.flatnonzero(w.end - w.start > n)
        row.append(w.row[long])
        found.append(hashes.of(w.start[long], w.start[long] + n) + _U(n))
    return np.concatenate(row), (np.concatenate(found) % _U(SLOTS)).astype(np.int64)


def _distinct(row: np.ndarray, slot: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(row * SLOTS + slot)
    return both % SLOTS, np.searchsorted(both, np.arange(n_rows + 1) * SLOTS)


class Link(NamedTuple):
    """One category's model: slot weights, weights of earlier categories, bias."""

    slots: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


class Chain(NamedTuple):
    categories: tuple[str, ...]
    links: tuple[Link, ...]
    limits: tuple[float, ...]

    def probabilities(self, row: np.ndarray, slot: np.ndarray, n_rows: int) -> np.ndarray:
        """One column a category."""
        wanted = np.zeros(SLOTS, bool)
        for link in self.links:
            wanted[link.slots] = True
        hit = np.flatnonzero(wanted[slot])
        slot, cuts = _distinct(row[hit], slot[hit], n_rows)
        out = np.zeros((n_rows, len(self.links)))
        for i, link in enumerate(self.links):
            table = np.zeros(SLOTS)
            table[link.slots] = link.weights
            z = sums_by(table[slot], cuts) + out[:, :i] @ link.earlier + link.bias
            out[:, i] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return out


def _fit(slot: np.ndarray, cuts: np.ndarray, earlier: np.ndarray, y: np.ndarray, use: np.ndarray,
         max_slots: int = 4000, rounds: int = 150, decay: float = 2e-4) -> Link:
    """Logistic regression on the rows of ``use``, over the slots that tell the classes apart best."""
    row = np.repeat(np.arange(len(y)), np.diff(cuts))
    used = use[row]
    row, slot = row[used], slot[used]
    pos, neg = max(1, int(y[use].sum())), max(1, int((use & (y == 0)).sum()))
    n1 = np.bincount(slot[y[row] == 1], minlength=SLOTS)
    n0 = np.bincount(slot[y[row] == 0], minlength=SLOTS)
    # How many standard deviations lie between a slot's shares in the two classes.
    gap = np.abs(n1 / pos - n0 / neg) / np.sqrt((n1 + n0 + 1) / (pos + neg) * (1 / pos + 1 / neg))
    chosen = np.sort(np.argsort(-gap, kind="stable")[:max_slots])
    chosen = chosen[gap[chosen] >= MIN_GAP]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    known = place[slot] >= 0
    row, at = row[known], place[slot[known]]
    w = np.zeros(len(chosen) + earlier.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    k, n = len(chosen), int(use.sum())
    weight = np.where(y == 1, 0.5 * n / pos, 0.5 * n / neg) * use / max(n, 1)
    for r in range(1, rounds + 1):
        z = np.bincount(row, w[at], len(y)) + earlier @ w[k:-1] + w[-1]
        miss = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        slope = np.concatenate([np.bincount(at, miss[row], k), earlier.T @ miss, [miss.sum()]]) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.1 * (m / (1 - 0.9**r)) / (np.sqrt(v / (1 - 0.99**r)) + 1e-9)
    return Link(chosen, w[:k], w[k:-1], float(w[-1]))


def _limit(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that splits out-of-fold predictions with the best F1, midway to the next one below."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum()))
    i = int(np.argmax(f1))
    below = p[order[i + 1]] if i + 1 < len(p) else 0.0
    return float(max(0.05, (p[order[i]] + below) / 2))


def fit_chain(slot: np.ndarray, cuts: np.ndarray, labels: np.ndarray, categories: Sequence[str]) -> Chain:
    n = len(cuts) - 1
    fold, earlier = np.arange(n) % FOLDS, np.zeros((n, 0))
    links, limits = [], []
    for i in range(len(categories)):
        y, held_out = labels[:, i].astype(float), np.zeros(n)
        for f in range(FOLDS):
            link = _fit(slot, cuts, earlier, y, fold != f)
            table = np.zeros(SLOTS)
            table[link.slots] = link.weights
            z = sums_by(table[slot], cuts) + earlier @ link.earlier + link.bias
            held_out[fold == f] = 1 / (1 + np.exp(-np.clip(z[fold == f], -30, 30)))
        links.append(_fit(slot, cuts, earlier, y, np.ones(n, bool)))
        limits.append(_limit(held_out, y))
        earlier = np.column_stack([earlier, held_out])
    return Chain(tuple(categories), tuple(links), tuple(limits))


def _training_rows(categories: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                n = len(chunk.offsets) - 1
                slot, cuts = _distinct(*_signs(chunk), n)
                yield batch.slice(chunk.first, n).select(["doc_id", *categories]).append_column(
                    "slots", pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(slot.astype(np.int32))))

    return run


def train_toxicity_chain(labelled: DataFrame, categories: Sequence[str], max_docs: int = 8000) -> Chain | None:
    """Fit the chain on up to ``max_docs`` rows of ``labelled(doc_id, text, <category> 0/1, ...)``.

    The sample is the rows with the smallest hash of doc_id.  Rows with a null text or label are left out.
    None when no row is left.
    """
    prepared(labelled.sparkSession)
    rows = labelled.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                           *[F.col(c).cast("int").alias(c) for c in categories]).na.drop()
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    fields = "doc_id bigint, " + ", ".join(f"`{c}` int" for c in categories) + ", slots array<int>"
    found = sample.mapInArrow(_training_rows(categories), fields).toArrow()
    if not found.num_rows:
        return None
    found = found.take(pa.array(np.argsort(found["doc_id"].to_numpy(), kind="stable")))
    lists = found["slots"].combine_chunks()
    cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    labels = np.column_stack([found[c].to_numpy() for c in categories])
    return fit_chain(lists.flatten().to_numpy().astype(np.int64), cuts, labels, categories)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain: Chain = shared.value
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                n = len(chunk.offsets) - 1
                p = chain.probabilities(*_signs(chunk), n)
                columns = [batch.column("doc_id").slice(chunk.first, n)]
                for i, limit in enumerate(chain.limits):
                    columns += [pa.array(p[:, i]), pa.array(p[:, i] >= limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *[
                    x for c in chain.categories for x in (f"p_{c}", c)]])

    return run


def toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``p_<category>`` and the verdict ``<category>``.

    Whole texts are read.  A null or empty text has no words and gets the verdict of none.
    """
    spark = prepared(docs.sparkSession)
    fields = "doc_id bigint, " + ", ".join(f"`p_{c}` double, `{c}` boolean" for c in chain.categories)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _score(spark.sparkContext.broadcast(chain)), fields)
