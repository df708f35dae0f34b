"""Row numbers, pages and new ids without funnelling rows into one task.

A listing's position ``rn`` over the whole result, or a new key above the
current maximum, needs a global order.  ``Window.orderBy`` without a partition
would move every row into one task.  Instead rows are range-partitioned on the
sort key (Spark samples the key to balance partitions, so a hot timestamp or
meter is split too), sorted inside each partition, numbered locally, and
shifted by the row counts of the preceding partitions.  The offsets table has
one row per partition, so broadcasting it is bounded by the partition count.

The numbered partitions are written once as a reliable checkpoint (in the
cluster's shared checkpoint folder) before the per-partition counts are taken:
the counts and the rows must come from the same range partitioning, and a
second evaluation would sample new range bounds.

Every ordering passed here must be total (end with the table key); then ranks
are deterministic and survive task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import checkpoint_root, shuffle_partitions

ROWS_PER_TASK = 250_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rn",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order).

    Without ``partitions`` adaptive execution may merge neighbouring range
    partitions of a small result; order across partitions is kept either way.
    """
    spark = df.sparkSession
    keys = _cols(order)
    checkpoint_root(spark)
    ranged_input = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        ranged_input
        .sortWithinPartitions(*keys)
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .withColumn("_rank_part", F.shiftright("_rank_id", _LOCAL_BITS))
        .withColumn("_rank_local", F.col("_rank_id").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_off")
    )
    return (
        ranged.join(F.broadcast(offsets), "_rank_part")
        .withColumn(name, (F.col("_rank_off") + F.col("_rank_local") + 1).cast("bigint"))
        .drop("_rank_id", "_rank_part", "_rank_local", "_rank_off")
    )


def group_row_number(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                     name: str = "rn") -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group.

    A group may hold a large share of all rows; the work is still spread over
    range partitions, and only one row per group is aggregated and joined back.
    """
    keys = [F.col(g).asc_nulls_first() for g in groups] + _cols(order)
    ranked = global_row_number(df, keys, "_grank")
    first = ranked.groupBy(*groups).agg(F.min("_grank").alias("_grank0"))
    first = first.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_grank0")
    cond = None
    for g in groups:
        c = ranked[g].eqNullSafe(first[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return (
        ranked.join(first, cond)
        .withColumn(name, (F.col("_grank") - F.col("_grank0") + 1).cast("bigint"))
        .drop("_grank", "_grank0", *[f"_g_{g}" for g in groups])
    )


def page_of(rn: Column | str, limit: int) -> Column:
    """1-based page holding position ``rn`` with ``limit`` rows per page."""
    r = F.col(rn) if isinstance(rn, str) else rn
    return (F.call_function("div", r - 1, F.lit(int(limit))) + 1).cast("bigint")


def ranked_pages(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """``rn`` and ``page`` columns in front of ``df``'s own columns."""
    ranked = global_row_number(df, order, "rn")
    return ranked.select("rn", page_of("rn", limit).alias("page"), *df.columns)


def listed_pages(df: DataFrame, order: Sequence[Column | str], limit: int, keys: Sequence[str]) -> DataFrame:
    """``ranked_pages`` for wide rows: only ``keys``, the columns of ``order``, are sorted and checkpointed.

    The last of ``keys`` names each row; the numbers return to the rows by it.
    """
    numbers = global_row_number(df.select(*keys), order, "rn").select(keys[-1], "rn")
    return df.join(numbers, keys[-1]).select("rn", page_of("rn", limit).alias("page"), *df.columns)


def max_key(df: DataFrame, key: str) -> Column:
    """Scalar subquery: the greatest ``key`` of ``df``, 0 when empty."""
    return df.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()


def assign_ids(df: DataFrame, order: Sequence[Column | str], name: str, base: Column | int) -> DataFrame:
    """New ids ``base + 1, base + 2, ...`` following ``order`` (a total order)."""
    ranked = global_row_number(df, order, "_new_rank")
    base_col = F.lit(base) if isinstance(base, int) else base
    return ranked.withColumn(name, (base_col + F.col("_new_rank")).cast("bigint")).drop("_new_rank")


def paginate(df: DataFrame, order: Sequence[Column | str], key: str, limit: int = 20) -> DataFrame:
    """Page metadata of a listing: one row per page with its size and first and last key.

    ``page``, ``limit``, ``total``, ``pages`` (= ceil(total/limit)), ``rows``,
    ``first_<key>``, ``last_<key>``.  Pages are disjoint and cover the listing.
    """
    ranked = global_row_number(df.withColumn("_pkey", F.col(key)), order, "rn")
    per_page = ranked.groupBy(page_of("rn", limit).alias("page")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("_pkey", "rn").alias(f"first_{key}"),
        F.max_by("_pkey", "rn").alias(f"last_{key}"),
    )
    total = df.select(F.count(F.lit(1)).cast("bigint")).scalar()
    return per_page.select(
        "page",
        F.lit(int(limit)).cast("int").alias("limit"),
        total.alias("total"),
        F.ceil(total / F.lit(int(limit))).cast("bigint").alias("pages"),
        "rows",
        f"first_{key}",
        f"last_{key}",
    )


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count runs first (one small job); beyond the limit the caller's join
    stays a shuffle join, which adaptive execution can still split when skewed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    small = df.checkpoint(eager=True)
    return F.broadcast(small) if small.count() <= max_rows else small


def task_count(df: DataFrame) -> int:
    """Into how many partitions to deal ``df`` so that a task holds about ``ROWS_PER_TASK`` rows, however many there are.

    The rows are counted first, so ``df`` should be a stored table, of which only the file footers are read.
    """
    return max(shuffle_partitions(df.sparkSession), -(-df.count() // ROWS_PER_TASK))


def previous_in_time(df: DataFrame, key: str, time: str, ties: Sequence[str], carried: Sequence[str],
                     name: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the ``carried`` columns of the row before, per ``key`` by ``time`` and ``ties``; null for the first.

    Each key is cut into months, so one with a large share of all rows is not sorted in one
    task.  A month's first row takes over the last row of the key's month before.  ``partitions`` (see
    ``task_count``) bounds the rows of a task; without it adaptive execution may merge small ones.
    """
    row = F.struct(*carried)
    cut = df.withColumn("_month", F.trunc(time, "month"))
    dealt = cut.repartition(partitions, key, "_month") if partitions else cut
    inside = dealt.withColumn(name, F.lag(row).over(Window.partitionBy(key, "_month").orderBy(time, *ties)))
    last = cut.groupBy(key, "_month").agg(F.max_by(row, F.struct(time, *ties)).alias("_last"))
    before = last.select(key, "_month", F.lag("_last").over(Window.partitionBy(key).orderBy("_month")).alias("_before"))
    return inside.join(before, [key, "_month"]).withColumn(name, F.coalesce(name, "_before")).drop("_month", "_before")
