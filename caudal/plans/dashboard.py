"""Dashboard runs for one viewer and one clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import dashboard as db
from caudal.schema import CENTRAL_ADMIN, ROLE_READER, Viewer
from caudal.sources.tables import Tables

DASHBOARD_CLOCK = "2024-12-31 12:00:00"
# A field reader's account, used by the reader-facing runs.
FIELD_READER = Viewer(200, ROLE_READER)


def run_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unscoped counts of all, active and inactive meters and the latest reading time."""
    return db.fleet_summary(Tables(spark, root))


def run_period_kpis(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, days: int = 30,
                    as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Dashboard headline figures of the last ``days`` days for a viewer."""
    return db.period_kpis(Tables(spark, root), viewer, days, as_of)


def run_today_kpis(spark: SparkSession, root: str, viewer: Viewer = FIELD_READER,
                   as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Today's dashboard figures for a viewer (since midnight of the clock's date)."""
    return db.today_kpis(Tables(spark, root), viewer, as_of)


def run_daily_consumption(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, days: int = 30,
                          as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Per-day count, mean and total of the latest 15 days with readings in the period."""
    return db.daily_consumption(Tables(spark, root), viewer, days, as_of)


def run_alert_stats(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, days: int = 30,
                    as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Per-type alert counts (total, resolved, pending) over the last ``days`` days."""
    return db.alert_stats(Tables(spark, root), viewer, days, as_of)


def run_alert_totals(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, days: int = 30,
                     as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Grand totals of the per-type alert counts, with the period echoed."""
    return db.alert_totals(db.alert_stats(Tables(spark, root), viewer, days, as_of), days)


def run_alert_type_counts(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN) -> DataFrame:
    """All-time alert counts per type for a viewer."""
    return db.alert_type_counts(Tables(spark, root), viewer)


def run_recent_readings(spark: SparkSession, root: str, viewer: Viewer = FIELD_READER, k: int = 5) -> DataFrame:
    """The viewer's ``k`` newest readings with serial and owner name."""
    return db.recent_readings(Tables(spark, root), viewer, k)


def run_recent_pending_alerts(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                              k: int = 5) -> DataFrame:
    """The viewer's ``k`` newest unresolved alerts with the meter serial."""
    return db.recent_pending_alerts(Tables(spark, root), viewer, k)


def run_dashboard_snapshot(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, days: int = 30,
                           as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Every dashboard panel for one viewer and clock as one nested row."""
    return db.dashboard_snapshot(Tables(spark, root), viewer, days, as_of)
