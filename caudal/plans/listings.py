"""Listing and lookup runs.

Lookup runs read their requests from the change-request tables: each request
row is also a lookup of the entity it names, answered for its submitter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.periods import in_last_days, in_range, since_midnight
from caudal.operators import access, listings as ls
from caudal.operators.ranking import paginate
from caudal.plans.dashboard import DASHBOARD_CLOCK, FIELD_READER
from caudal.schema import CENTRAL_ADMIN, Viewer
from caudal.sources.tables import Tables, scan_table

# Meter filters of the standard listing: active meters whose serial carries the fleet prefix.
ACTIVE_FLEET = {"activo": True}
FLEET_SERIAL = {"serial": "%MED-%"}


def run_list_readings(spark: SparkSession, root: str, viewer: Viewer = FIELD_READER,
                      medidor_id: int | None = None, start="2024-06-01", end="2024-06-30",
                      sincronizado: str | None = None, limit: int = 20) -> DataFrame:
    """Readings visible to a viewer with optional meter, date and sync filters, newest first, paged."""
    return ls.list_readings(Tables(spark, root), viewer, medidor_id, start, end, sincronizado, limit)


def run_meter_readings(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                       medidor_id: int = 100, limit: int = 20) -> DataFrame:
    """One meter's whole reading history, newest first, paged."""
    return ls.meter_readings(Tables(spark, root), viewer, medidor_id, limit)


def run_user_recent_readings(spark: SparkSession, root: str, user_id: int = 100, days: int = 30,
                             as_of=DASHBOARD_CLOCK) -> DataFrame:
    """An owner's readings of the last ``days`` days with serial and location."""
    return ls.user_recent_readings(Tables(spark, root), user_id, days, as_of)


def run_unsynced_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings not yet synced, oldest first, with serial and owner name."""
    return ls.unsynced_readings(Tables(spark, root))


def run_reading_detail(spark: SparkSession, root: str) -> DataFrame:
    """Reading lookups (from alert creation requests) with access decisions and details."""
    t = Tables(spark, root)
    req = t.alert_requests.where((F.col("accion") == "crear") & F.col("lectura_id").isNotNull())
    return ls.reading_detail(t, req)


def run_list_meters(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, user_id: int | None = None,
                    activo: bool | None = True, serial: str | None = "00", limit: int = 10) -> DataFrame:
    """Meter listing with nested owner and zone, latest reading and count, filtered and paged."""
    return ls.list_meters(Tables(spark, root), viewer, user_id, activo, serial, limit)


def run_meter_detail(spark: SparkSession, root: str) -> DataFrame:
    """Meter lookups (from update requests) with access decisions and the ten latest readings."""
    t = Tables(spark, root)
    return ls.meter_detail(t, t.meter_requests.where(F.col("accion") == "actualizar"))


def run_user_meters(spark: SparkSession, root: str) -> DataFrame:
    """Every owner's active meters numbered by serial."""
    return ls.user_meters(Tables(spark, root))


def run_zone_meters(spark: SparkSession, root: str) -> DataFrame:
    """Every zone's active meters (through their owners) numbered by serial."""
    return ls.zone_meters(Tables(spark, root))


def run_list_users(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, zona_id: int | None = None,
                   activo: bool | None = True, limit: int = 10) -> DataFrame:
    """Admin listing of users with the zone nested, paged; credentials are never read."""
    return ls.list_users(Tables(spark, root), viewer, zona_id, activo, limit)


def run_user_detail(spark: SparkSession, root: str) -> DataFrame:
    """User lookups (from update requests) with access decisions, permission tested first."""
    t = Tables(spark, root)
    req = t.user_requests.where((F.col("accion") == "actualizar") & F.col("user_id").isNotNull())
    return ls.user_detail(t, req)


def run_zone_users(spark: SparkSession, root: str) -> DataFrame:
    """Active users of every zone with the zone name."""
    return ls.zone_users(Tables(spark, root))


def run_list_alerts(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN, tipo: str | None = "consumo_alto",
                    resuelta: bool | None = None, pendientes: bool = False, limit: int = 20) -> DataFrame:
    """Alerts visible to a viewer with type and resolution filters, newest first, paged."""
    return ls.list_alerts(Tables(spark, root), viewer, tipo, resuelta, pendientes, limit)


def run_pending_alerts(spark: SparkSession, root: str, viewer: Viewer = FIELD_READER) -> DataFrame:
    """Unresolved alerts visible to a viewer, oldest first."""
    return ls.pending_alerts(Tables(spark, root), viewer)


def run_alert_detail(spark: SparkSession, root: str) -> DataFrame:
    """Alert lookups (from resolve requests) with access decisions and details."""
    t = Tables(spark, root)
    return ls.alert_detail(t, t.alert_requests.where(F.col("accion") == "resolver"))


def run_reading_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts of the readings named by alert creation requests, numbered per reading."""
    t = Tables(spark, root)
    return ls.reading_alerts(t, t.alert_requests.where(F.col("accion") == "crear"))


def run_alerts_of_type(spark: SparkSession, root: str, tipo: str = "consumo_alto", limit: int = 100) -> DataFrame:
    """The newest ``limit`` alerts of one exact type with value, serial and owner."""
    return ls.alerts_of_type(Tables(spark, root), tipo, limit)


def run_with_display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every alert with the type name, status word and serial shown to people."""
    return ls.with_display_labels(Tables(spark, root))


def run_list_reports(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                     tipo_reporte: str | None = "consumo", limit: int = 10) -> DataFrame:
    """Report-run history visible to a viewer, optionally of one type, newest first, paged."""
    return ls.list_reports(Tables(spark, root), viewer, tipo_reporte, limit)


def run_user_reports(spark: SparkSession, root: str, user_id: int = 100) -> DataFrame:
    """One author's report runs with the author's name, newest first."""
    return ls.user_reports(Tables(spark, root), user_id)


def run_reports_of_type(spark: SparkSession, root: str, tipo_reporte: str = "alertas", limit: int = 50) -> DataFrame:
    """The newest ``limit`` report runs of one type with the author's name."""
    return ls.reports_of_type(Tables(spark, root), tipo_reporte, limit)


def run_filter_rows(spark: SparkSession, root: str, limit: int = 0, offset: int | None = None) -> DataFrame:
    """Meters matching AND-ed equalities and LIKE patterns, with optional limit and offset."""
    t = Tables(spark, root)
    return ls.filter_rows(t.medidores, ACTIVE_FLEET, FLEET_SERIAL, limit, offset, "medidor_id")


def run_count_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many meters match the same conditions as ``run_filter_rows``."""
    return ls.count_rows(Tables(spark, root).medidores, ACTIVE_FLEET, FLEET_SERIAL)


def run_lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Readings named by device acknowledgements, fetched by key."""
    t = Tables(spark, root)
    return ls.lookup_by_key(t.lecturas, "lectura_id", t.sync_acks)


def run_meters_by_serial(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose serial exactly equals a serial named in meter requests."""
    t = Tables(spark, root)
    return ls.meters_by_serial(t, t.meter_requests)


def run_users_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Users matching request emails, letter case ignored on both sides."""
    t = Tables(spark, root)
    return ls.users_by_email(t, t.user_requests)


def run_typed_table_scan(spark: SparkSession, root: str, name: str = "lecturas") -> DataFrame:
    """The stored table with its declared types; every file's footer is checked."""
    return scan_table(spark, root, name, check_every_file=True)


def run_paginate(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Page metadata of the newest-first reading listing."""
    t = Tables(spark, root)
    return paginate(t.lecturas.select("fecha", "lectura_id"), [F.col("fecha").desc(), F.col("lectura_id").desc()], "lectura_id", limit)


def run_scope_to_viewer(spark: SparkSession, root: str, viewer: Viewer = FIELD_READER) -> DataFrame:
    """Ids of the readings a viewer may see."""
    return access.scope_to_viewer(Tables(spark, root), viewer)


def run_filter_period(spark: SparkSession, root: str, start="2024-03-01", end="2024-03-31", days: int = 7,
                      as_of=DASHBOARD_CLOCK) -> DataFrame:
    """Each reading flagged by the three period modes: date range, last days, today."""
    t = Tables(spark, root)
    return t.lecturas.select(
        "lectura_id",
        in_range("fecha", start, end).alias("in_range"),
        in_last_days("fecha", days, as_of).alias("in_days"),
        since_midnight("fecha", as_of).alias("in_today"),
    )


def run_access_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Access decision (ok, not_found, forbidden) of every change request."""
    return access.access_decisions(Tables(spark, root))
