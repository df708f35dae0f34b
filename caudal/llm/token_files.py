"""Token ids of a corpus in compressed binary files.

A file holds the ids of a run of documents.  Ids go into chunks of
``CHUNK_IDS``; a chunk's 32-bit ids are transposed into four byte planes, so the
rarely changing high bytes lie together, and each plane is one zstandard frame.
After the chunks follow the document table, the chunk index and a fixed tail:

    chunk*                      four zstandard frames, one a byte plane
    documents                   zstandard frame: doc_id int64*, null flag uint8*, ids uint64*
    chunk index                 (offset, four plane lengths) uint64 each, a row a chunk
    tail                        ids, documents, chunks, offsets of the two tables (uint64), magic

Any range of ids can be read by decoding only the chunks that it touches.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from caudal.llm.steps import file_system, prepared, stored
from caudal.llm.textvec import CHUNK_BYTES, ByteHash, Chunk, distinct, text_chunks, words
from caudal.session import new_run_dir

CHUNK_IDS = 1 << 16
MAGIC = b"IDPLANE1"
TAIL = struct.Struct("<5Q8s")
# A worker remembers about this many words, in some 40 bytes each.
REMEMBERED = 500_000
_CASED = frozenset("Σİ")  # Python lowers these by context or to two characters
_PROBES = ("A plain test.", "don't | mix&&& 12 it's", "Él niño, über, ça!", "x-y <a>b</a> 3.5%% ..!", "a\tb\r\nc  d")
# A mark from MARKS after a character from BEFORE is encoded apart from the word that it ends.
MARKS, BEFORE = np.zeros(256, bool), np.zeros(256, bool)
MARKS[list(b".,;:!?&%$#*()|")] = True
BEFORE[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


class _ByteLetters(dict):
    """How the tokenizer spells each character before merging, asked once a character."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = found = "".join(piece for piece, _ in self.split(chr(code)))
        return found


class KnownWords:
    """Ids of words encoded before, found by the words' hashes.

    The ids of all words lie in one array, so a word takes some 40 bytes.  When full, only words
    that were asked for again since the last time stay.
    """

    def __init__(self, most: int = REMEMBERED) -> None:
        self.most = most
        self._keep(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, "<u4"))

    def _keep(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.keys, self.sizes, self.ids = keys, sizes, ids
        self.first = np.cumsum(sizes) - sizes
        self.again = np.zeros(len(keys), bool)

    def trim(self) -> None:
        """Make room if the memory is full; places found before are no longer valid."""
        if len(self.keys) > self.most or len(self.ids) > 6 * self.most:
            keep = np.flatnonzero(self.again)
            if 2 * len(keep) > self.most or 2 * self.sizes[keep].sum() > 6 * self.most:
                keep = keep[:0]
            self._keep(self.keys[keep], self.sizes[keep], self.of(keep))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words; ``keys`` ascend."""
        at = np.searchsorted(self.keys, keys)
        self.keys, self.sizes, self.again = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.sizes, sizes), (self.again, False)))
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.ids = np.concatenate([self.ids, ids])

    def of(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, in a row."""
        sizes = self.sizes[at]
        return self.ids[np.repeat(self.first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Encoder:
    """Ids of whole texts, equal to ``tokenizer.encode(text, add_special_tokens=False)``.

    Where a tokenizer drops white space and merges letters apart from other
    characters, a text's ids are those of its words in a row.  Each different
    word is then given to the tokenizer once and remembered.  Probe texts
    decide; other tokenizers encode each text whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.known = KnownWords()
        self.wordwise = False
        if self.tokenizer.pre_tokenizer and self.tokenizer.normalizer:
            self.letters = _ByteLetters(self.tokenizer)
            self.wordwise = self._by_words(pa.array(_PROBES)) == [ids.tobytes() for ids in self._whole(_PROBES)]

    def __call__(self, texts: pa.Array | Sequence[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if self.wordwise:
            return self._by_words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        return [ids.tobytes() for ids in self._whole(texts.to_pylist() if isinstance(texts, pa.Array) else texts)]

    def _whole(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        out = []
        for chunk in text_chunks(texts, 2 * CHUNK_BYTES):
            start, end, row, key = _words_and_marks(chunk)
            keys, one, place = distinct(key)
            at = self._places(keys, chunk, start[one], end[one])[place]
            ids = self.known.of(at).tobytes()
            cuts = 4 * np.append(0, np.cumsum(self.known.sizes[at]))[np.searchsorted(row, np.arange(len(chunk.offsets)))]
            out += [ids[a:b] for a, b in pairwise(cuts.tolist())]
        return out

    def _places(self, keys: np.ndarray, chunk: Chunk, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the ids of different words are; new words are encoded."""
        self.known.trim()
        at = self.known.find(keys)
        new = at < 0
        self.known.again[at[~new]] = True
        if new.any():
            data = chunk.data.tobytes()
            ids = self._words([data[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist(), strict=True)])
            self.known.add(keys[new], np.array([len(i) for i in ids]), np.array(list(chain.from_iterable(ids)), "<u4"))
            at = self.known.find(keys)
        return at

    def _words(self, words: list[str]) -> list[Sequence[int]]:
        """Ids of each word: letters go straight to the merges, other words through the whole tokenizer."""
        merge, letters = self.tokenizer.model.tokenize, self.letters
        out: list[Sequence[int]] = [
            [t.id for t in merge(w.lower().translate(letters))]
            if w.isalpha() and (w.isascii() or not _CASED.intersection(w) and unicodedata.is_normalized("NFC", w)) else ()
            for w in words]
        others = [i for i, ids in enumerate(out) if not ids]
        for i, ids in zip(others, self._whole([words[i] for i in others]), strict=True):
            out[i] = ids.tolist()
        return out


def _words_and_marks(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and hash of the words between white space, with a last mark as a word of its own."""
    hashes = ByteHash(chunk.data, fold=False)
    start, end, row, key = words(chunk, hashes=hashes)
    cut = np.flatnonzero((end - start > 1) & MARKS[chunk.data[end - 1]] & BEFORE[chunk.data[end - 2]])
    mark = end[cut] - 1
    key[cut] = hashes.of(start[cut], mark)
    key = np.insert(key, cut + 1, hashes.of(mark, mark + 1))
    start, row = np.insert(start, cut + 1, mark), np.insert(row, cut + 1, row[cut])
    return start, np.insert(end, cut, mark), row, key


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; its word memory outlives a task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class TokenFileWriter:
    """Writes one file; ``add`` takes a document's ids as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        system, self.path = file_system(path)
        system.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(self.path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.waiting, self.at = bytearray(), 0
        self.chunks: list[tuple[int, ...]] = []
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.waiting += ids
        while len(self.waiting) >= 4 * CHUNK_IDS:
            self._chunk(bytes(self.waiting[: 4 * CHUNK_IDS]))
            del self.waiting[: 4 * CHUNK_IDS]

    def _write(self, data: bytes) -> int:
        self.out.write(data)
        self.at += len(data)
        return len(data)

    def _chunk(self, ids: bytes) -> None:
        planes = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(-1, 4).T)
        self.chunks.append((self.at, *[self._write(self.compress(p.tobytes())) for p in planes]))

    def close(self) -> tuple[int, int]:
        """Documents and ids written."""
        if self.waiting:
            self._chunk(bytes(self.waiting))
        documents = self.at
        self._write(self.compress(
            np.array([i or 0 for i in self.doc_ids], "<i8").tobytes()
            + np.array([i is None for i in self.doc_ids], np.uint8).tobytes() + np.array(self.sizes, "<u8").tobytes()))
        index = self.at
        self._write(np.array(self.chunks, "<u8").tobytes())
        self._write(TAIL.pack(sum(self.sizes), len(self.sizes), len(self.chunks), documents, index, MAGIC))
        self.out.close()
        return len(self.sizes), sum(self.sizes)


class TokenFile:
    """Reads a file: ``documents`` lists (doc_id, number of ids); ``ids`` reads any range."""

    def __init__(self, path: str) -> None:
        system, path = file_system(path)
        self.file = system.open_input_file(path)
        size = self.file.size()
        self.n_ids, n_docs, n_chunks, documents, index, magic = TAIL.unpack(self._read(size - TAIL.size, TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.decompress = zstandard.ZstdDecompressor().decompress
        table = self.decompress(self._read(documents, index - documents))
        nulls = np.frombuffer(table, np.uint8, n_docs, 8 * n_docs)
        self.documents = [(None if null else i, n) for i, null, n in zip(
            np.frombuffer(table, "<i8", n_docs).tolist(), nulls.tolist(),
            np.frombuffer(table, "<u8", n_docs, 9 * n_docs).tolist(), strict=True)]
        self.chunks = np.frombuffer(self._read(index, 40 * n_chunks), "<u8").reshape(-1, 5).astype(np.int64)

    def _read(self, at: int, n: int) -> bytes:
        return self.file.read_at(n, at)

    def chunk(self, i: int) -> np.ndarray:
        offset, *lengths = self.chunks[i].tolist()
        data, planes, at = self._read(offset, sum(lengths)), [], 0
        for n in lengths:
            planes.append(np.frombuffer(self.decompress(data[at : at + n]), np.uint8))
            at += n
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file."""
        stop = min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, "<u4")
        first, last = start // CHUNK_IDS, (stop - 1) // CHUNK_IDS
        found = np.concatenate([self.chunk(i) for i in range(first, last + 1)])
        return found[start - first * CHUNK_IDS : stop - first * CHUNK_IDS]


def _write(folder: str, tokenizer: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        shard, out = TaskContext.get().partitionId(), None
        path = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"  # a repeated task writes another file
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                out = out or TokenFileWriter(path)
                texts = rows.column("text").fill_null("")
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encode(texts), strict=True):
                    out.add(doc_id, ids + end)
        if out:
            n_docs, n_ids = out.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int | None = 1,
                      order: Sequence[Column | str] = ("doc_id",)) -> DataFrame:
    """Encode every text and write the ids to token files in ``order``.

    ``docs`` needs ``doc_id`` and ``text``.  ``tokenizer`` is a tokenizers JSON file that every
    executor can read.  ``end_id`` closes each document; None adds nothing.  Returns the manifest,
    a row a file: ``shard``, ``path``, ``n_docs``, ``n_ids``, ``first_id`` (ids in all files before it).
    Only files in the manifest count: tasks that Spark ran again leave others behind.

    Null texts are empty.  Null keys come first; equal keys are ordered by text.
    """
    prepared(docs.sparkSession)
    folder = folder or new_run_dir(docs.sparkSession, "token_files")
    keys = [(F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(order)]
    rows = docs.select(*keys, F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    by = [*[f"_k{i}" for i in range(len(keys))], F.xxhash64("text")]
    files = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).select("doc_id", "text").mapInArrow(
        _write(folder, tokenizer, end_id), "shard bigint, path string, n_docs bigint, n_ids bigint"), "token_manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row a file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def file_order(docs: DataFrame) -> list[str]:
    """Keys that keep the order of the files behind ``docs``; doc_id where it does not come straight from files."""
    try:
        docs.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return ["doc_id"]
    return ["_metadata.file_name", "_metadata.row_index"]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch["path"].to_pylist(), batch["first_id"].to_pylist(), strict=True):
            file = TokenFile(path)
            data, at, chunk, crcs = b"", 0, 0, []
            for _, n in file.documents:
                crc, left = 0, 4 * n
                while left:
                    if at == len(data):
                        data, at, chunk = memoryview(file.chunk(chunk).tobytes()), 0, chunk + 1
                    part = data[at : at + left]
                    crc, at, left = zlib.crc32(part, crc), at + len(part), left - len(part)
                crcs.append(crc)
            sizes = np.array([n for _, n in file.documents], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in file.documents], pa.int64()), pa.array(start + np.cumsum(sizes) - sizes),
                 pa.array(sizes), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every file back: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document.

    ``start`` counts the ids of all documents before it; the checksum covers its
    ids as little-endian unsigned 32-bit integers.
    """
    prepared(manifest.sparkSession)
    rows = manifest.select("path", "first_id", "shard")
    return rows.repartitionByRange(max(1, rows.count()), "shard").select("path", "first_id").mapInArrow(
        _read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
