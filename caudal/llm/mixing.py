"""Interleave sources in proportion to target weights.

Documents of a source form blocks, and the mixture has a slot for each block.  A source
with the share ``w`` should have had ``w * t`` of the first ``t`` slots.  So its block ``i``
is released at slot ``floor(i / w)`` and due by slot ``ceil((i + 1) / w)``, and each slot
goes to the released block that is due first.  This keeps every source less than one
block from its target at every slot.

The schedule is made for at most ``MAX_BLOCKS`` blocks and a last one for each source: larger
tables have larger blocks.  Everything that depends on the number of documents is done by Spark.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.session import checkpoint_root

WEIGHT_UNITS = 10**12
BLOCK_DOCS = 64
MAX_BLOCKS = 100_000
SHARD_DOCS = 4096
MAX_SHARD_BITS = 16
MAX_RANGES = 100_000


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks, all slots from 0 on.

    When a source has no more blocks, the others share the slots anew by their weights.
    Weights count in whole units; a source without weight gets one, as its rows stay too.
    """
    total = sum(weights.values()) or 1
    units = {s: max(1, round(weights[s] / total * WEIGHT_UNITS)) for s in blocks}
    left = {s: n for s, n in blocks.items() if n}
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    start = 0
    while left:
        start = _phase(start, {s: units[s] for s in left}, left, slots)
        left = {s: blocks[s] - len(slots[s]) for s in left if blocks[s] > len(slots[s])}
    return slots


def _phase(start: int, units: dict[str, int], left: dict[str, int], slots: dict[str, list[int]]) -> int:
    """Give slots from ``start`` on until a source has no more blocks; returns the next slot."""
    whole = sum(units.values())
    given = dict.fromkeys(units, 0)
    waiting = [(0, s) for s in units]  # (release, source), a heap
    due: list[tuple[int, str]] = []  # (deadline, source) of released blocks, a heap
    slot = 0
    while True:
        while waiting and waiting[0][0] <= slot:
            _, s = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(given[s] + 1) * whole // units[s]), s))
        _, s = heapq.heappop(due)
        slots[s].append(start + slot)
        given[s] += 1
        slot += 1
        if given[s] == left[s]:
            return start + slot
        heapq.heappush(waiting, (given[s] * whole // units[s], s))


class _Mixture:
    """The schedule of one table: where each row of a source goes.

    The order within a source is that of a hash.  A source may hold a large share of all rows, so
    each is numbered in shards, which are ranges of that hash.
    """

    def __init__(self, docs: DataFrame, columns: list[str], weights: dict[str, float] | None, flatten: float,
                 block_docs: int) -> None:
        name = F.coalesce(F.col("source").cast("string"), F.lit(""))
        if weights is not None:
            name = F.when(name.isin(*weights), name).otherwise("")
        self.n = docs.select(F.count(F.lit(1))).first()[0]
        self.block_docs = max(block_docs, -(-self.n // MAX_BLOCKS))
        bits = min(MAX_SHARD_BITS, max(4, math.ceil(math.log2(max(1, self.n / SHARD_DOCS)))))
        self.rows = docs.select(F.struct(*columns).alias("row"), name.alias("_source"), F.xxhash64("doc_id").alias("_hash")).withColumn(
            "_shard", F.shiftright("_hash", 64 - bits))
        shards = self.rows.groupBy("_source", "_shard").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
        sizes = {r["_source"]: r["n"] for r in shards.groupBy("_source").agg(F.sum("_n").alias("n")).collect()}
        if weights is None:
            share = {s: float(k) ** flatten for s, k in sizes.items()}
        else:
            share = {s: weights.get(s, min(weights.values())) for s in sizes}
        slots = schedule(share, {s: -(-k // self.block_docs) for s, k in sizes.items()})
        table = json.dumps([{"_source": s, "_slots": found} for s, found in slots.items()])
        self.slots = docs.sparkSession.range(1).select(
            F.inline(F.from_json(F.lit(table), "array<struct<_source string, _slots array<int>>>")))
        before = Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
        self.first = shards.select("_source", "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))

    def placed(self, rows: DataFrame, number: Column) -> DataFrame:
        """``rows`` with ``mix_slot`` and ``mix_order`` of the row that has this number (from 0) in its source."""
        slot = F.element_at("_slots", (F.expr(f"_i div {self.block_docs}") + 1).cast("int")).cast("long")
        numbered = rows.withColumn("_i", number).join(F.broadcast(self.slots), "_source").withColumn("mix_slot", slot)
        order = F.col("mix_slot") * self.block_docs + F.col("_i") % self.block_docs
        return numbered.select(*rows.columns, "_i", "mix_slot", order.alias("mix_order"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` with the columns ``mix_slot`` and ``mix_order``; sorting by ``mix_order`` gives the mixture.

    ``docs`` needs ``doc_id`` and ``source``.  ``weights`` names every source's share; without it, a source weighs
    its number of documents to the power ``flatten``.  Every row is kept once: when a source has run out,
    the others go on in their proportions.  Blocks hold ``block_docs`` documents, or more where the table has over
    ``MAX_BLOCKS`` of them.  Within a source the order is a fixed shuffle by a hash of doc_id.  Null sources
    count as one source, as do sources that ``weights`` leaves out (their weight is the smallest given).  Columns of
    ``docs`` with these two names are replaced.  Repeated rows and null ids are placed like others; an empty table
    gives none.
    """
    checkpoint_root(docs.sparkSession)
    mixture = _Mixture(docs, [c for c in docs.columns if c not in ("mix_slot", "mix_order")], weights, flatten, block_docs)
    within = Window.partitionBy("_source", "_shard").orderBy("_hash", "row.doc_id")
    rows = mixture.rows.withColumn("_at", F.row_number().over(within) - 1).join(F.broadcast(mixture.first), ["_source", "_shard"])
    return mixture.placed(rows, F.col("_first") + F.col("_at")).select("row.*", "mix_slot", "mix_order")


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                    block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``docs`` in the order that ``mix_sources`` gives; written files keep it.

    Whole documents are shuffled once.  A first pass over hashes alone finds which hashes of each source fall
    into each range of the mixture, so that every document can be sent straight to its range and numbered there.
    Rows that repeat a doc_id stay in one range.
    """
    checkpoint_root(docs.sparkSession)
    mixture = _Mixture(docs, docs.columns, weights, flatten, block_docs)
    by_hash = Window.partitionBy("_source", "_shard").orderBy("_hash")
    hashes = mixture.rows.select("_source", "_shard", "_hash").withColumn("_at", F.rank().over(by_hash) - 1)
    places = mixture.placed(hashes.join(F.broadcast(mixture.first), ["_source", "_shard"]), F.col("_first") + F.col("_at"))
    width = max(mixture.block_docs, mixture.n // MAX_RANGES)
    ranges = places.groupBy("_source", "_shard", F.expr(f"mix_order div {width}").alias("_range")).agg(
        F.min("_hash").alias("_from"), F.min("_i").alias("_first"))
    ranges = ranges.groupBy("_source", "_shard").agg(
        F.array_sort(F.collect_list(F.struct("_from", "_range", "_first"))).alias("_ranges")).checkpoint()

    sent = mixture.rows.join(F.broadcast(ranges), ["_source", "_shard"]).withColumn(
        "_to", F.expr("element_at(filter(_ranges, r -> r._from <= _hash), -1)")).select(
        "row", "_source", "_shard", "_hash", "_to._range", "_to._first").repartitionByRange("_range")
    within = Window.partitionBy("_range", "_source", "_shard").orderBy("_hash", "row.doc_id")
    numbered = sent.withColumn("_at", F.row_number().over(within) - 1)
    return mixture.placed(numbered, F.col("_first") + F.col("_at")).sortWithinPartitions("mix_order").select(
        *[F.col("row")[c].alias(c) for c in docs.columns])
