"""Streaming dashboard counters kept current as readings and alerts land.

Per-day figures are keyed by the reading's own calendar date, so a late or
back-dated reading updates its own day whenever it arrives; no watermark is
set and nothing is dropped.  State holds one row per day (a few hundred per
year).  Each micro-batch rewrites the complete result table, so a restart from
the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.exact import mean2


def daily_totals(readings: DataFrame) -> DataFrame:
    """Running per-day count and exact sum of a readings stream."""
    return readings.groupBy(F.to_date("fecha").alias("fecha")).agg(
        F.count(F.lit(1)).alias("total_lecturas"), F.sum("valor").alias("consumo_total"))


def daily_result(totals: DataFrame) -> DataFrame:
    """Per-day totals with the exact mean rounded half up."""
    return totals.select("fecha", "total_lecturas", F.col("consumo_total").cast("decimal(20,2)").alias("consumo_total"),
                         mean2("consumo_total", "total_lecturas").alias("consumo_promedio"))


def day_kpis(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Running per-day readings, consumption and unresolved alerts of two streams."""
    r = readings.select(F.to_date("fecha").alias("dia"), F.lit(1).cast("bigint").alias("l"),
                        F.col("valor").cast("decimal(20,2)").alias("v"), F.lit(0).cast("bigint").alias("a"))
    a = alerts.select(F.to_date("fecha").alias("dia"), F.lit(0).cast("bigint").alias("l"),
                      F.lit(0).cast("decimal(20,2)").alias("v"),
                      F.when(F.col("resuelta") == F.lit(False), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("a"))
    return r.unionByName(a).groupBy("dia").agg(
        F.sum("l").alias("lecturas_dia"), F.sum("v").cast("decimal(20,2)").alias("consumo_dia"),
        F.sum("a").alias("alertas_dia"))


def overwrite_table(path: str):
    """``foreachBatch`` function replacing ``path`` with the complete result of each micro-batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
