"""Alert runs over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import alerts as al
from caudal.session import new_run_dir
from caudal.sources.sinks import conform, stage, write_parquet
from caudal.sources.tables import Tables


def run_trailing_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact sum and mean of each judged reading's trailing five-reading baseline."""
    return al.baseline_table(Tables(spark, root))


def run_high_consumption_alerts(spark: SparkSession, root: str) -> DataFrame:
    """High-consumption alerts: readings of known meters above 1000."""
    return al.high_consumption_alerts(Tables(spark, root))


def run_zero_consumption_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Zero-consumption alerts: zero readings whose baseline mean exceeds 10."""
    return al.zero_consumption_alerts(Tables(spark, root))


def run_sudden_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sudden-change alerts with their percentage, against the event-time baseline."""
    return al.sudden_change_alerts(Tables(spark, root))


def run_detect_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All three alert rules backfilled over the stored readings in event-time order."""
    return al.detect_alerts(Tables(spark, root))


def run_detect_alerts_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """All three alert rules as applied on arrival (baseline = top five stored so far)."""
    return al.detect_alerts_by_arrival(Tables(spark, root))


def run_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading of every meter."""
    return al.latest_reading(Tables(spark, root))


def run_alert_backfill_merge(spark: SparkSession, root: str, as_of="2025-01-01 00:00:00",
                             out_dir: str | None = None) -> DataFrame:
    """Backfilled alerts not stored yet, appended to ``alertas`` (``<run>/alertas`` holds the new rows).

    A second run over the stored files plus the appended ones adds nothing.
    """
    t = Tables(spark, root)
    run = new_run_dir(spark, "alert_backfill_merge", out_dir)
    fresh = stage(spark, al.new_backfill_alerts(t), f"{run}/new")
    write_parquet(conform("alertas", fresh, as_of), f"{run}/alertas")
    return fresh


def run_alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of each meter grouped to incidents."""
    return al.alert_incidents(Tables(spark, root))
