"""Main text of web pages.

Markup and repetition decide together.  A page is cut into blocks (paragraphs,
headings, list items, table rows).  Elements for navigation, forms, scripts,
notices, adverts or comments are never main text; text inside ``article`` or ``main``
always is.  For all other blocks the pages of a host are compared: the words of
its pages are laid end to end and a suffix array brings equal stretches together.  A
stretch of ``min_words`` or more words that distinct pages share is boilerplate;
blocks that such stretches cover go, unique runs stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.steps import prepared
from caudal.llm.textvec import Words, text_chunks, windows, words
from caudal.operators.ranking import checked_broadcast

# A tag ends at its ">"; one that lacks it ends before the next "<", so that a broken page is read in one pass.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/><]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z][^<>]*+|<[!?][^>]*+(?:>|\Z)",
                 re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
MAIN = frozenset(("article", "main"))
# Elements that a head may hold; any other begins the body, whether or not the head was closed.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Words in class, id or role that mark an element as not part of the article.
BOILERPLATE = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo promoted recommended related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split())
# What follows one of these words in a name is a feature of the layout: has-sidebar, no-comments.
FEATURES = re.compile(r"\b(?:has|with|without|no)\b.*")
PAGES_PER_GROUP = 2000


def _name_words(value: str) -> set[str]:
    """Lower-case words of the names in a class, id or role."""
    out: set[str] = set()
    for name in value.split():
        spaced = re.sub(r"[^a-z]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        out.update(FEATURES.sub("", spaced).split())
    return out


def _role(name: str, attributes: str, inside_main: bool) -> str:
    """``aside`` (by its tag), ``named`` (an aside by its names), ``main`` or nothing."""
    if name in ASIDE or name in RAW or name == "header" and not inside_main:
        return "aside"
    for m in NAMES.finditer(attributes):
        found = _name_words(m[1] or m[2] or m[3] or "")
        if found & BOILERPLATE and name not in ("body", "html"):
            return "named"
        if "main" in found:
            return "main"
    return "main" if name in MAIN else ""


def page_blocks(html: str, kept: int = -1) -> list[tuple[str, bool]]:
    """Text blocks outside boilerplate elements in page order, and whether markup says main text.

    The names of the elements around the page's longest ``article`` or ``main`` do not remove it: if they would,
    the page is read again with ``kept``, the place of its tag.
    """
    out: list[tuple[str, bool]] = []
    parts: list[str] = []
    # Name, role, and what the counters below were before the element.
    stack: list[tuple[str, str, int, int, int, tuple[int, int]]] = []
    open_names: Counter[str] = Counter()
    asides = mains = tags = at = 0
    length, longest = 0, (0, -1, False)  # characters so far; of the longest main element: characters, place, hidden

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((text, mains > 0))

    def leave() -> str:
        nonlocal asides, mains, tags, longest
        name, role, asides, mains, tags, (place, before) = stack.pop()
        open_names[name] -= 1
        if name in MAIN and role == "main" and not tags and length - before >= longest[0]:
            longest = length - before, place, asides > 0
        return name

    pos = 0
    while m := TAG.search(html, pos):
        if m.start() > at and not tags:
            length += len(html[at : m.start()].strip())
            if not asides:
                parts.append(html[at : m.start()])
        at = pos = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if not m[1] and name not in HEAD and stack and stack[-1][0] == "head":
            leave()
        if name in BLOCKS:
            end_block()
        elif name in ("br", "td", "th", "img"):
            parts.append(" ")
        if m[1]:
            if open_names[name] > 0:
                while leave() != name:
                    pass
        elif name not in VOID and not m[3].endswith("/"):
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, pos)
                at = pos = close.end() if close else len(html)
                continue
            if name == "p" and stack and stack[-1][0] == "p":
                leave()
            role = _role(name, m[3], mains > 0)
            stack.append((name, role, asides, mains, tags, (m.start(), length)))
            open_names[name] += 1
            asides = 0 if m.start() == kept else asides + (role in ("aside", "named"))
            mains += role == "main"
            tags += role == "aside"
    if not asides:
        parts.append(html[at:])
    if not tags:
        length += len(html[at:].strip())
    end_block()
    while stack:
        leave()
    return page_blocks(html, longest[1]) if longest[2] and kept < 0 else out


def _cover(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``width`` words from one of ``starts``."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0


def shared_runs(hashes: np.ndarray, page: np.ndarray, min_words: int, min_pages: int) -> np.ndarray:
    """Words covered by a run of ``min_words`` words found on ``min_pages`` distinct pages.

    ``rank`` orders the suffixes by their first 1, 2, 4, ... words until ``min_words`` are
    compared; equal ranks then lie together in the suffix array.
    """
    n = len(hashes)
    covered = np.zeros(n, bool)
    if n < min_words:
        return covered
    rank, width = np.unique(hashes, return_inverse=True)[1].astype(np.int64) + 1, 1
    while width < min_words:
        step = min(width, min_words - width)
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        width += step
    whole = np.flatnonzero(page[: n - min_words + 1] == page[min_words - 1 :])
    suffixes = whole[np.lexsort((page[whole], rank[whole]))]
    if not len(suffixes):
        return covered
    new = np.ones(len(suffixes), bool)
    new[1:] = (rank[suffixes[1:]] != rank[suffixes[:-1]]) | (page[suffixes[1:]] != page[suffixes[:-1]])
    group = np.cumsum(np.concatenate([[True], rank[suffixes[1:]] != rank[suffixes[:-1]]])) - 1
    often = suffixes[np.bincount(group, new)[group] >= min_pages]
    return _cover(n, often, min_words)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(h) for h in batch.column("html").fill_null("").to_pylist()]
        yield batch.drop_columns(["html"]).append_column(
            "blocks", pa.array([[t for t, _ in p] for p in pages], pa.list_(pa.string()))).append_column(
            "main", pa.array([[m for _, m in p] for p in pages], pa.list_(pa.bool_())))


def _unmarked(blocks: list[list[str]], main: list[list[bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The page of each block that markup does not protect; the words of these blocks as hashes, and their blocks."""
    texts, page = [], []
    for i, (all_, m) in enumerate(zip(blocks, main, strict=True)):
        found = [t for t, inside in zip(all_, m, strict=True) if not inside]
        texts += found
        page += [i] * len(found)
    hashes, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in text_chunks(pa.array(texts, pa.string())):
        w = words(chunk)
        hashes.append(w.hash)
        row.append(w.row + chunk.first)
    return np.array(page, np.int64), np.concatenate(hashes), np.concatenate(row)


def _stretches(hashes: np.ndarray, page: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``min_words`` words inside a page."""
    at, found = windows(Words(page, page, page, hashes), min_words)
    return at, found.view(np.int64)


def _page_stretches(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 100):
                batch = whole.slice(first, 100)
                page, hashes, row = _unmarked(batch.column("blocks").to_pylist(), batch.column("main").to_pylist())
                at, found = _stretches(hashes, page[row], min_words)
                keys = batch.select(["host", "part", "kind"]).take(pa.array(page[row][at]))
                yield keys.append_column("stretch", pa.array(found))

    return run


def _keep_unique(min_words: int, min_pages: int):
    def run(table: pa.Table, shared: pa.Table) -> pa.Table:
        blocks, main = table["blocks"].to_pylist(), table["main"].to_pylist()
        # Marked blocks stay, whatever they repeat; equal pages count once.
        kinds: dict[str, int] = {}
        kind = np.array([kinds.setdefault("\n".join(b), len(kinds)) for b in blocks], np.int64)
        page, hashes, row = _unmarked(blocks, main)
        covered = shared_runs(hashes, kind[page[row]], min_words, min_pages)
        if shared.num_rows:
            at, found = _stretches(hashes, page[row], min_words)
            covered |= _cover(len(hashes), at[np.isin(found, shared["stretch"].to_numpy())], min_words)
        share = np.bincount(row, covered, len(page)) / np.maximum(np.bincount(row, minlength=len(page)), 1)
        unique = iter(share < 0.5)
        out = ["\n\n".join(t for t, inside in zip(all_, m, strict=True) if inside or next(unique))
               for all_, m in zip(blocks, main, strict=True)]
        return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(out, pa.string()),
                         "n_chars": pa.array([len(t) for t in out], pa.int64())})

    return run


def main_text(pages: DataFrame, min_words: int = 6, min_pages: int = 3,
              pages_per_group: int = PAGES_PER_GROUP) -> DataFrame:
    """The main text of each row of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line.  Null pages have an empty text.  A host with more than ``pages_per_group`` pages is
    compared in groups of about that many, drawn by a hash of page_id; what pages of different groups share is
    counted over the whole host before.  Pages without a host are one host.
    """
    prepared(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).withColumn("host", host)
    large = checked_broadcast(rows.groupBy("host").agg(
        F.ceil(F.count(F.lit(1)) / pages_per_group).alias("groups")).where("groups > 1"), 1_000_000)

    def parsed(how: str) -> DataFrame:
        part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
        return rows.join(large, "host", how).select("host", part.alias("part"), "page_id", "url", "html").mapInArrow(
            _parse, "host string, part bigint, page_id bigint, url string, blocks array<string>, main array<boolean>")

    stretches = parsed("inner").withColumn("kind", F.xxhash64("blocks")).mapInArrow(
        _page_stretches(min_words), "host string, part bigint, kind bigint, stretch bigint")
    shared = stretches.groupBy("host", "stretch").agg(
        F.count_distinct("kind").alias("pages"), F.collect_set("part").alias("parts")).where(
        F.col("pages") >= min_pages).select("host", F.explode("parts").alias("part"), "stretch")
    return parsed("left").groupBy("host", "part").cogroup(shared.groupBy("host", "part")).applyInArrow(
        _keep_unique(min_words, min_pages), "page_id bigint, url string, text string, n_chars bigint")
