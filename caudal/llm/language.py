"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four-character sequences.
Its probabilities are kept for all languages side by side in arrays sorted by the
hash of the sequence, so one lookup scores a character in every language.  A text
gets the language that needs the fewest nats a character.  Texts that need far
more than known texts of that language do are rejected.

A model keeps every sequence that the corpus holds, so it grows with the corpus.  It is
divided by the last character but one: a sequence, the shorter ones that it ends in and
their contexts share that character, so each part is built and looked up alone.  Spark tasks
build the parts and write them to the shared folder, and tasks that judge texts read them from there.
"""

from __future__ import annotations

import pickle
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import file_system, prepared, stored
from caudal.llm.textvec import CHUNK_BYTES, mix
from caudal.session import new_run_dir

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 65536
# A model has at least LEAST parts of about PART_CELLS probabilities; a task keeps up to HELD in memory, some 8 MB each.
LEAST, PART_CELLS, HELD = 8, 1_000_000, 48
_U = np.uint64
_SPACE, _EDGE, _RARE = 32, 0, 0xFFFF


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Letters and marks as they are, every other character as a space."""
    table = np.full(ALPHABET, _SPACE, _U)
    for i in range(ALPHABET - 1):
        if unicodedata.category(chr(i))[0] in "LM":
            table[i] = i
    table[_EDGE], table[_RARE] = _EDGE, _RARE
    return table


@lru_cache(maxsize=1)
def _alphabetic() -> np.ndarray:
    """Which characters are letters; a text of marks alone, such as those of emoji, has none."""
    table = np.zeros(ALPHABET, bool)
    table[[i for i in range(ALPHABET - 1) if unicodedata.category(chr(i))[0] == "L"] + [_RARE]] = True
    return table


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts after three edge marks each, runs of other characters as one space; their rows."""
    edge = "\0" * (ORDER - 1)
    joined = edge + edge.join([t.replace("\0", " ") if "\0" in t else t for t in texts])
    code = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    far = np.flatnonzero(code >= _RARE)
    if len(far):
        code = code.copy()
        code[far] = [_RARE if chr(c).isalpha() else _SPACE for c in code[far]]
    char = _letters()[code]
    keep = np.ones(len(char), bool)
    keep[1:] = (char[1:] != _SPACE) | ((char[:-1] != _SPACE) & (char[:-1] != _EDGE))
    char = char[keep]
    return char, np.cumsum(char == _EDGE) // (ORDER - 1) - 1


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sequences that end at each character, their rows, and the letters of each row."""
    char, row = _characters(texts)
    gram = char[ORDER - 1 :].copy()
    for i in range(1, ORDER):
        gram |= char[ORDER - 1 - i : len(char) - i] << _U(16 * i)
    char, row = char[ORDER - 1 :], row[ORDER - 1 :]
    real = char != _EDGE
    return gram[real], row[real], np.bincount(row[_alphabetic()[char]], minlength=len(texts))


def _runs(batch: pa.RecordBatch, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` characters."""
    length = np.array(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64)
    part = np.concatenate([[0], np.cumsum(length)])[:-1] // size
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    gram = np.concatenate([g for g, _ in found])
    order = np.argsort(gram, kind="stable")
    gram, first = np.unique(gram[order], return_index=True)
    return [(gram, np.add.reduceat(np.concatenate([n for _, n in found])[order], first))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for part in _runs(batch):
            gram, row, _ = _grams(part.column("text").fill_null("").to_pylist())
            names, lang = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for i, name in enumerate(names):
                found = counts.setdefault(str(name), [])
                found.append(np.unique(gram[lang[row] == i], return_counts=True))
                if len(found) > 16:
                    counts[str(name)] = _merged(found)
    for name, found in counts.items():
        gram, n = _merged(found)[0]
        for at in range(0, len(gram), 50_000):
            part = gram[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(part)), pa.array(part.view(np.int64)),
                                              pa.array(n[at : at + 50_000])], ["lang", "gram", "n"])


class HashArray:
    """Rows of numbers for 64-bit keys, sorted by the keys' hashes; the hash's top bits find the place."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = mix(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], _U(2**64 - 1))
        self.values = np.append(values[order], np.zeros((1, values.shape[1])), axis=0).astype(np.float32)
        self.shift = _U(64 - max(4, int(len(keys)).bit_length() + 2))
        places = np.arange((1 << int(_U(64) - self.shift)) + 1)
        self.first = np.searchsorted(self.hashes[:-1] >> self.shift, places.astype(_U)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        hashes = mix(keys)
        at = self.first[hashes >> self.shift]
        out = np.where(self.hashes[at] == hashes, at, -1)
        left = np.flatnonzero(self.hashes[at] < hashes)
        while len(left):
            at[left] += 1
            now = self.hashes[at[left]]
            out[left[now == hashes[left]]] = at[left[now == hashes[left]]]
            left = left[now < hashes[left]]
        return out


class _Counts(NamedTuple):
    """Counts of one language and order, with those of the contexts."""

    gram: np.ndarray
    n: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


def _counts(gram: np.ndarray, n: np.ndarray) -> _Counts:
    context, first = np.unique(gram >> _U(16), return_index=True)
    if not len(gram):
        return _Counts(gram, n, context, n, n)
    return _Counts(gram, n, context, np.add.reduceat(n, first), np.diff(np.append(first, len(gram))))


def _look(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _orders(gram: np.ndarray, n: np.ndarray, letters: tuple[np.ndarray, np.ndarray]) -> list[_Counts]:
    """Highest order first: real counts, then in how many different sequences each shorter one ends.

    ``letters`` has the lowest order, the number of different characters before each one.
    """
    out = [_counts(gram, n.astype(float))]
    for k in range(ORDER - 1, 1, -1):
        gram, n = np.unique(gram & _U((1 << 16 * k) - 1), return_counts=True)
        out.append(_counts(gram, n.astype(float)))
    return [*out, _counts(letters[0], letters[1].astype(float))]


def _rest(counts: _Counts, context: np.ndarray) -> np.ndarray:
    """The share that a context leaves to shorter ones; 1 for contexts never seen."""
    total = _look(counts.context, counts.total, context)
    kinds = _look(counts.context, counts.kinds.astype(float), context)
    return np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)


def _probability(orders: list[_Counts], gram: np.ndarray) -> np.ndarray:
    """Interpolated probability of each sequence's last character after the others."""
    if not orders:
        return np.full(len(gram), 1 / ALPHABET)
    counts, k = orders[0], len(orders)
    context = gram >> _U(16)
    total = _look(counts.context, counts.total, context)
    seen = np.maximum(_look(counts.gram, counts.n, gram) - DISCOUNT, 0) / np.maximum(total, 1)
    shorter = gram & _U((1 << 16 * (k - 1)) - 1)
    return seen + _rest(counts, context) * _probability(orders[1:], shorter)


Counted = dict[str, tuple[np.ndarray, np.ndarray]]


class Sequences:
    """Probabilities of sequences in all languages; ``counts`` and ``letters`` are sorted, by language."""

    def __init__(self, counts: Counted, letters: Counted) -> None:
        none = np.zeros(0, _U), np.zeros(0, np.int64)
        orders = [_orders(*counts.get(name, none), letters[name]) for name in sorted(letters)]
        self.languages = len(orders)
        self.cost, self.rest = [], []
        for i in range(ORDER):  # highest order first
            gram = np.unique(np.concatenate([o[i].gram for o in orders]))
            self.cost.append(HashArray(gram, -np.log(np.stack([_probability(o[i:], gram) for o in orders], 1))))
            context = np.unique(gram >> _U(16))
            self.rest.append(HashArray(context, -np.log(np.stack([_rest(o[i], context) for o in orders], 1))))

    def costs(self, gram: np.ndarray, i: int = 0) -> np.ndarray:
        """Nats of each sequence's last character, a column a language."""
        if i == ORDER:
            return np.full((len(gram), self.languages), np.log(ALPHABET), np.float32)
        at = self.cost[i].find(gram)
        out = self.cost[i].values[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            context = self.rest[i].find(gram[new] >> _U(16))
            shorter = self.costs(gram[new] & _U((1 << 16 * (ORDER - 1 - i)) - 1), i + 1)
            out[new] = shorter + np.where(context[:, None] >= 0, self.rest[i].values[context], 0)
        return out


class LanguageModel(NamedTuple):
    """Languages in order, the files of the model's parts, and the highest accepted mean cross-entropy of each language."""

    languages: list[str]
    parts: list[str]
    limits: np.ndarray


class Judge:
    """Judges texts by a model inside a task; parts beyond the first ``held`` are read again for each run of texts."""

    def __init__(self, model: LanguageModel, held: int = HELD) -> None:
        self.model, self.limits, self.held = model, model.limits, held
        self.memory: dict[int, Sequences] = {}
        # Longer runs of texts make up for reading parts again.
        self.run_bytes = CHUNK_BYTES if len(model.parts) <= held else 16 * CHUNK_BYTES

    def _part(self, i: int) -> Sequences:
        part = self.memory.get(i)
        if part is None:
            system, path = file_system(self.model.parts[i])
            with system.open_input_file(path) as file:
                part = pickle.loads(file.read())
            if len(self.memory) < self.held:
                self.memory[i] = part
        return part

    def costs(self, gram: np.ndarray) -> np.ndarray:
        """Nats of each sequence's last character, a column a language."""
        out = np.zeros((len(gram), len(self.model.languages)), np.float32)
        part = (gram >> _U(16) & _U(0xFFFF)) % _U(len(self.model.parts))
        for i in range(len(self.model.parts)):
            mine = np.flatnonzero(part == i)
            if len(mine):
                out[mine] = self._part(i).costs(gram[mine])
        return out

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language (-1: no letter), probability, nats a character and rejection of each text."""
        gram, row, letters = _grams(texts)
        cost, n = self.costs(gram), np.bincount(row, minlength=len(texts))
        mean = np.stack([np.bincount(row, cost[:, j], len(texts)) for j in range(cost.shape[1])], 1)
        mean = mean / np.maximum(n, 1)[:, None]
        best = mean.argmin(axis=1)
        least = mean.min(axis=1)
        score = 1 / np.exp((least[:, None] - mean) * np.minimum(n, 50)[:, None]).sum(axis=1)
        none = letters == 0
        # Few characters say little: the limit is wider for short texts.
        high = least > self.limits[best] * (1 + 2 / np.sqrt(np.maximum(n, 1)))
        return np.where(none, -1, best), np.where(none, 0.0, score), least, none | high


def _judged(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    judge = Judge(model)
    for batch in batches:
        for part in _runs(batch, judge.run_bytes):
            yield part, judge.judge(part.column("text").fill_null("").to_pylist())


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for part, (best, score, nats, rejected) in _judged(model, batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(nats), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    return run


def _accept(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (*_, rejected) in _judged(model, batches):
            yield part.filter(pa.array(~rejected))

    return run


def _known(model: LanguageModel):
    """The label of each text that has letters, and the nats a character that its best language needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (best, _, nats, _) in _judged(model, batches):
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(nats)], ["lang", "cross_entropy"]).filter(
                pa.array(best >= 0))

    return run


def _by_language(rows: pa.Table, key: str) -> Counted:
    """``rows(lang, key, n)`` as sorted arrays of each language."""
    lang, keys, n = (np.asarray(rows[c].to_pylist() if c == "lang" else rows[c]) for c in ("lang", key, "n"))
    out = {}
    for name in set(lang.tolist()):
        mine = np.flatnonzero(lang == name)
        mine = mine[np.argsort(keys[mine].view(_U))]
        out[name] = keys[mine].view(_U), n[mine]
    return out


def _write_part(folder: str, letters: Counted):
    """Builds one part of the model from its counts and writes it; a repeated task writes another file."""

    def run(rows: pa.Table) -> pa.Table:
        part = Sequences(_by_language(rows.filter(pc.is_valid(rows["lang"])), "gram"), letters)
        name = f"{folder}/{uuid4().hex}"
        system, path = file_system(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            out.write(pickle.dumps(part))
        return pa.table({"part": rows["part"][:1], "path": [name]})

    return run


_FIELDS = "doc_id bigint, lang_pred string, score double, cross_entropy double, rejected boolean"


def train_language_model(labelled: DataFrame, slack: float = 1.8, part_cells: int = PART_CELLS) -> LanguageModel | None:
    """Fit a model from every row of ``labelled(doc_id, text, lang)`` with a text and a language.

    Spark counts four-character sequences over all rows, and all of them are kept, in parts of about
    ``part_cells`` probabilities.  Then all rows are scored: the limit of a language is ``slack`` times the
    99.9th percentile of the cross-entropy of the rows labelled with it.  None without any row.
    """
    spark = prepared(labelled.sparkSession)
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    counts = stored(rows.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")), "language_counts")
    # At most one row for each character of a language.
    letters = _by_language(counts.select("lang", F.col("gram").bitwiseAND(0xFFFFFFFF).alias("pair")).distinct().groupBy(
        "lang", F.col("pair").bitwiseAND(0xFFFF).alias("letter")).agg(F.count(F.lit(1)).alias("n")).toArrow(), "letter")
    if not letters:
        return None
    parts = max(LEAST, -(-counts.count() * len(letters) // part_cells))
    part = F.shiftrightunsigned("gram", 16).bitwiseAND(0xFFFF) % parts
    # A row without a sequence for each part, so that each has a file.
    every = spark.range(parts).select(F.col("id").alias("part"), F.lit(None).cast("string").alias("lang"),
                                      F.lit(0).cast("bigint").alias("gram"), F.lit(0).cast("bigint").alias("n"))
    paths = counts.select(part.alias("part"), "lang", "gram", "n").unionByName(every).groupBy("part").applyInArrow(
        _write_part(new_run_dir(spark, "language_model"), letters), "part bigint, path string").collect()
    languages = sorted(letters)
    model = LanguageModel(languages, [r.path for r in sorted(paths)], np.full(len(languages), np.inf))
    known = rows.mapInArrow(_known(model), "lang string, cross_entropy double").groupBy("lang").agg(
        F.percentile_approx("cross_entropy", 0.999).alias("high"))
    high = {r.lang: r.high for r in known.collect()}
    return model._replace(limits=np.array([slack * high.get(name, np.inf) for name in languages]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Judge the whole text of each row of ``docs(doc_id, text)``.

    Returns ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` (nats a character) and ``rejected``.  A text that
    is null or has no letter is ``und`` with score 0, and rejected.
    """
    prepared(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _predict(model), _FIELDS)


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, all columns, without the rows whose text ``identify_language`` rejects."""
    prepared(docs.sparkSession)
    return docs.mapInArrow(_accept(model), docs.schema)
