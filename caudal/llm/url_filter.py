"""Allow or block pages by lists of canonical URLs.

A list entry is a host and the start of a path, like ``example.com/en/``; it covers
the host, its subdomains and all paths that start so.  Each page URL is spelled
in every form that an entry could have.  A blocked Bloom filter of the listed
entries lets the few possible hits through to an exact hash join.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.ranking import checked_broadcast

BITS_PER_ENTRY = 16
BROADCAST_ROWS = 4_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(entry: Column) -> Column:
    """The entry's bits in its 64-bit block: five six-bit slices of a hash."""
    h = F.xxhash64(entry, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for i in range(5):
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")))
    return mask


def bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """``(block, word)``: one 64-bit word for each used block of the filter of ``entries(entry)``."""
    return entries.groupBy(F.pmod(F.xxhash64("entry"), F.lit(blocks)).alias("block")).agg(
        F.bit_or(_bits(F.col("entry"))).alias("word"))


def possible_hits(keys: DataFrame, words: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``keys(entry, ...)`` that the filter does not rule out."""
    mask = _bits(F.col("entry"))
    return keys.withColumn("block", F.pmod(F.xxhash64("entry"), F.lit(blocks))).join(words, "block").where(
        F.col("word").bitwiseAND(mask) == mask).drop("block", "word")


def rule_table(like: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``(entry, verdict)`` rows from (entry, verdict) pairs; ``like`` names the session."""
    pairs = F.array(*[F.struct(F.lit(e).alias("entry"), F.lit(v).alias("verdict")) for e, v in rules])
    return like.sparkSession.range(1).select(F.inline(pairs))


def filter_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """Judge the url of each row of ``pages(page_id, url)``.

    ``rules(entry, verdict)`` come first; the longest that fits wins, of equally long ones
    the last in alphabetical order.  Otherwise pages that an entry of ``blocked(entry)`` covers are blocked and
    the others allowed.  Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  A url that is null or
    has no ``://`` has an empty host and path and fits no entry.  Entries without a ``/`` and nulls are ignored.
    """
    listed = rules.select("entry", "verdict").union(blocked.select("entry", F.lit(None).cast("string"))).where(
        "entry like '%/%'").distinct()
    sizes = listed.agg(F.count(F.lit(1)).alias("n"), F.collect_set(
        F.length("entry") - F.instr("entry", "/") + 1).alias("lengths")).first()
    parsed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), url_host(F.col("url").cast("string")).alias("host"),
                          url_path(F.col("url").cast("string")).alias("path"))
    if not sizes.n:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))

    blocks = max(1, sizes.n * BITS_PER_ENTRY // 64)
    words = checked_broadcast(bloom_filter(listed.select("entry"), blocks), BROADCAST_ROWS)
    lengths = F.array(*[F.lit(x) for x in sorted(sizes.lengths)])
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    forms = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    urls = parsed.select("host", "path").where("host <> ''").distinct()
    maybe = possible_hits(urls.select("host", "path", F.explode(forms).alias("entry")), words, blocks)
    hits = maybe.join(listed.hint("shuffle_hash"), "entry").groupBy("host", "path").agg(
        F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("entry"), "entry", "verdict"))).alias("best"))
    return parsed.join(hits.withColumn("hit", F.lit(True)), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.entry").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("hit"), "block"), F.lit("allow")).alias("verdict"))
