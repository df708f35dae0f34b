"""Quality rules: exact text statistics, then a line labeller that finds boilerplate.

Each line of a document is content or boilerplate.  A linear-chain conditional
random field scores a line's features and the change from the line before;
Viterbi decoding finds the best labels for the whole text.  A document stays when
enough of its words lie in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import prepared
from caudal.llm.textvec import ByteHash, Chunk, mix, rows_of, text_chunks, windows, words

FEATURES = ("bias", "words", "word length", "symbols", "digits", "capitals", "exclamations", "ends a sentence",
            "repeats a line", "bars", "repeated words", "doubled words")
_U = np.uint64


def _marked(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS, DIGITS, CAPITALS = _marked("#*$%&|<>"), _marked("0123456789"), _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
BANGS, BARS, STOPS = _marked("!"), _marked("|"), _marked(".!?:\"")


class TextFacts(NamedTuple):
    """Statistics of each row, and the features of each line that has a word."""

    counts: dict[str, np.ndarray]
    line_row: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Where a key occurs twice or more."""
    s = np.sort(keys)
    twice = np.unique(s[1:][s[1:] == s[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    seen = np.zeros(1 << 20, bool)
    seen[twice >> _U(44)] = True
    maybe = np.flatnonzero(seen[keys >> _U(44)])
    at = np.minimum(np.searchsorted(twice, keys[maybe]), len(twice) - 1)
    return maybe[twice[at] == keys[maybe]]


def text_facts(chunk: Chunk) -> TextFacts:
    data, offsets = chunk.data, chunk.offsets
    n_rows = len(offsets) - 1
    hashes = ByteHash(data, fold=False)
    w = words(chunk, hashes=hashes)

    def upto(mark: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(mark)])

    first_bytes = upto((data & 0xC0) != 0x80)  # one for each character
    symbols = upto(SYMBOLS[data])
    at, h = windows(w, 5)
    again = at[_repeated(mix(h + w.row[at].astype(_U) * _U(0x9E3779B97F4A7C15)))]
    cover = np.zeros(len(w.row) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    covered = np.cumsum(cover[:-1]) > 0

    breaks = np.flatnonzero(data == 10)
    per_row = np.bincount(rows_of(offsets, breaks), minlength=n_rows) + 1
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, offsets[1:]]))
    row = np.repeat(np.arange(n_rows), per_row)
    a, b = np.searchsorted(w.start, start), np.searchsorted(w.start, end)
    solid = b > a
    start, end, row, a, b = start[solid], end[solid], row[solid], a[solid], b[solid]
    line = hashes.of(start, end)
    order = np.lexsort((np.arange(len(line)), line, row))
    same = np.zeros(len(line), bool)
    same[order[1:]] = (line[order[1:]] == line[order[:-1]]) & (row[order[1:]] == row[order[:-1]])

    letters = upto(first_bytes[w.end] - first_bytes[w.start])
    counts = {
        "n_words": np.bincount(w.row, minlength=n_rows),
        "word_chars": np.diff(letters[np.searchsorted(w.row, np.arange(n_rows + 1))]),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": np.bincount(row[same], minlength=n_rows),
        "n_repeat_words": np.bincount(w.row[covered], minlength=n_rows),
    }
    size, n = np.maximum(end - start, 1), b - a
    repeated = upto(covered)
    doubled = np.zeros(len(w.row), bool)
    doubled[1:] = (w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])
    doubled = upto(doubled)

    def share(table: np.ndarray) -> np.ndarray:
        total = upto(table[data])
        return (total[end] - total[start]) / size

    features = np.stack([
        np.ones(len(n)), np.log1p(n) / 4, (letters[b] - letters[a]) / n / 10, np.minimum(5 * share(SYMBOLS), 1),
        np.minimum(5 * share(DIGITS), 1), share(CAPITALS), np.minimum(5 * share(BANGS), 1),
        STOPS[data[w.end[b - 1] - 1]], same, np.minimum(10 * share(BARS), 1), (repeated[b] - repeated[a]) / n,
        np.minimum(2 * (doubled[b] - doubled[a]) / n, 1),
    ], axis=1).astype(np.float32) if len(n) else np.zeros((0, len(FEATURES)), np.float32)
    return TextFacts(counts, row, n, features)


class LineLabeller(NamedTuple):
    """A two-label chain: ``emit`` scores content over boilerplate, ``change[i, j]`` label i before j.

    A document stays if its share of words in content lines is at least ``min_share``.
    """

    emit: np.ndarray
    change: np.ndarray
    min_share: float = 0.5

    def content(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Viterbi labels (True: content) of sequences that lie between neighbouring cuts."""
        e = features @ self.emit
        steps, order = _steps(cuts)
        best, back = None, []
        for at in steps:
            now = np.stack([np.zeros(len(at)), e[at]], axis=1)
            if best is not None:
                ways = best[: len(at), :, None] + self.change
                back.append(ways.argmax(axis=1))
                now += ways.max(axis=1)
                best = np.concatenate([now, best[len(at) :]])
            else:
                best = now
        out = np.zeros(len(e), bool)
        if steps:
            label = best.argmax(axis=1)
            for i in range(len(steps) - 1, -1, -1):
                at = steps[i]
                out[at] = label[: len(at)] == 1
                if i:
                    label[: len(at)] = back[i - 1][np.arange(len(at)), label[: len(at)]]
        return out


def _steps(cuts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Positions of the first, second, ... element of each sequence, longest sequences first."""
    size = np.diff(cuts)
    order = np.argsort(-size, kind="stable")
    begin, size = cuts[:-1][order], size[order]
    return [begin[: int(np.searchsorted(-size, -t, "left"))] + t for t in range(int(size[0]) if len(size) else 0)], order


def fit_line_labeller(features: np.ndarray, cuts: np.ndarray, labels: np.ndarray, rounds: int = 200,
                      decay: float = 1e-3) -> LineLabeller:
    """Maximum-likelihood weights of the chain (forward-backward gradients, Adam steps)."""
    steps, _ = _steps(cuts)
    emit, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    real = np.zeros((2, 2))
    for at, before in zip(steps[1:], steps[:-1], strict=False):
        np.add.at(real, (labels[before[: len(at)]].astype(int), labels[at].astype(int)), 1)
    m = v = np.zeros(features.shape[1] + 4)
    for r in range(1, rounds + 1):
        e = features @ emit
        ahead = []
        for at in steps:
            now = np.stack([np.zeros(len(at)), e[at]], axis=1)
            if ahead:
                now += np.logaddexp.reduce(ahead[-1][: len(at), :, None] + change, axis=1)
            ahead.append(now)
        p, pairs = np.zeros(len(e)), np.zeros((2, 2))
        rest = None
        for i in range(len(steps) - 1, -1, -1):
            at = steps[i]
            after = np.zeros((len(at), 2))
            if i + 1 < len(steps):
                nxt = steps[i + 1]
                out = rest + np.stack([np.zeros(len(nxt)), e[nxt]], axis=1)
                after[: len(nxt)] = np.logaddexp.reduce(change + out[:, None, :], axis=2)
                joint = ahead[i][: len(nxt), :, None] + change + out[:, None, :]
                joint = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
                pairs += joint.sum(axis=0)
            both = ahead[i] + after
            p[at] = np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))
            rest = after
        n = max(1, len(e))
        slope = np.concatenate([features.T @ (labels - p) / n - decay * emit, ((real - pairs) / n - decay * change).ravel()])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.2 * (m / (1 - 0.9**r)) / (np.sqrt(v / (1 - 0.99**r)) + 1e-8)
        emit, change = emit + move[: len(emit)], change + move[len(emit) :].reshape(2, 2)
    return LineLabeller(emit, change)


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            facts, n = text_facts(chunk), len(chunk.offsets) - 1
            cuts = np.searchsorted(facts.line_row, np.arange(n + 1)) * len(FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").slice(chunk.first, n),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(facts.features.ravel()))],
                ["quality", "features"])


# How often lines are labelled anew by the model that their last labels gave.
RELABELLINGS = 1
LOST = 10


def train_line_labeller(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> LineLabeller | None:
    """Fit the labeller on up to ``max_docs`` labelled documents, spread evenly by a hash of their ids.

    The labels tell of documents, not of lines: in one with ``quality`` 1 at least half of the lines
    are content, in one with 0 at least half are boilerplate (see ``label_lines``).
    None when the labels do not hold both.
    """
    prepared(docs.sparkSession)
    rows = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rows), "doc_id")
    found = texts.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(
        _line_features, "quality int, features array<float>").orderBy(F.xxhash64("features")).toArrow()
    quality = found["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        return None
    sizes = found["features"].combine_chunks()
    cuts = np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy())]) // len(FEATURES)
    features = sizes.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
    lines = np.repeat(quality, np.diff(cuts)).astype(float)
    model = fit_line_labeller(features, cuts, lines)
    for _ in range(RELABELLINGS):
        relabelled = label_lines(features @ model.emit, cuts, quality)
        if (relabelled == lines).all() or len(np.unique(relabelled)) < 2:
            break
        lines = relabelled
        model = fit_line_labeller(features, cuts, lines)
    row, words = np.repeat(np.arange(len(quality)), np.diff(cuts)), np.expm1(4 * features[:, 1])
    share = np.bincount(row, words * model.content(features, cuts), len(quality)) / np.maximum(np.bincount(row, words, len(quality)), 1e-9)
    return model._replace(min_share=least_share(share, quality))


def least_share(share: np.ndarray, quality: np.ndarray) -> float:
    """The content share that parts labelled documents best; a good document lost counts as ``LOST`` bad ones kept."""
    limits = np.arange(1, 20) / 20
    cost = [LOST * ((share < x) & (quality == 1)).sum() + ((share >= x) & (quality == 0)).sum() for x in limits]
    best = limits[np.array(cost) == min(cost)]
    return float(best[np.argmin(np.abs(best - 0.5))])


def label_lines(score: np.ndarray, cuts: np.ndarray, quality: np.ndarray) -> np.ndarray:
    """Line labels that agree with the documents' labels: each line by the sign of its ``score``, but
    the half of a document's lines (rounded up) that fits its label best has that label."""
    row = np.repeat(np.arange(len(quality)), np.diff(cuts))
    toward = np.where(quality[row] == 1, score, -score)
    order = np.lexsort((-toward, row))
    rank = np.empty(len(row), np.int64)
    rank[order] = np.arange(len(row)) - cuts[row]
    agrees = (toward > 0) | (2 * rank < np.diff(cuts)[row])
    return np.where(agrees, quality[row], 1 - quality[row]).astype(float)


def _judge(model: LineLabeller | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                facts, n = text_facts(chunk), len(chunk.offsets) - 1
                cuts = np.searchsorted(facts.line_row, np.arange(n + 1))
                good = model.content(facts.features, cuts) if model else np.ones(len(facts.line_row), bool)
                c = facts.counts
                share = np.bincount(facts.line_row, facts.line_words * good, n) / np.maximum(c["n_words"], 1)
                failed = (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, n), *[pa.array(x.astype(np.int64)) for x in c.values()],
                     pa.array(failed), pa.array(~failed & (share >= (model.min_share if model else 0))), pa.array(share)],
                    ["doc_id", *c, "base_failed", "kept", "content_share"])

    return run


def judge_quality(docs: DataFrame, model: LineLabeller | None) -> DataFrame:
    """Statistics and verdict of every document.

    Words are runs of characters other than ASCII white space.  Returns one row for
    each row of ``docs(doc_id, text)``: ``n_words``, ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in five-word runs that the text holds twice or more),
    ``base_failed`` (under 10 words, or over a fifth repeated), ``kept``, and
    ``content_share``, the share of words in content lines; a document that
    passes the base rules stays from the model's ``min_share`` on.  Null texts have no words.
    Without a model every line counts as content.
    """
    prepared(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _judge(model), "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")
