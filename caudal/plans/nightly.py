"""The scheduled end-to-end run over one table folder.

Order: ingest the landed sync payloads (new ``lecturas`` and their alerts),
apply device acknowledgements and logins, apply meter, user and alert change
requests, backfill any missing rule alerts, then rebuild the report and
dashboard tables from the new versions.  Every step writes a new table version
under the run folder and the next step reads it back, so the lineage never
grows across steps and a lost executor only repeats the current step.

Nights build on each other through a log of table versions: each run starts from the files that
the last one committed, and lists its own at the end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.periods import to_datetime
from caudal.operators import alerts as al
from caudal.operators import dashboard as db
from caudal.operators import ingest as ig
from caudal.operators import maintenance as mt
from caudal.operators import reports as rp
from caudal.plans.ingest import store_readings
from caudal.schema import CENTRAL_ADMIN
from caudal.session import new_run_dir
from caudal.sources import sync_payloads as sp
from caudal.sources.sinks import conform, stage, write_parquet
from caudal.sources.table_log import commit, latest_version, rewrite_changed_files
from caudal.sources.tables import Tables

NIGHTLY_CLOCK = "2025-01-01 00:00:00"
STORED = ("zonasrurales", "usuarios", "medidores", "lecturas", "alertas", "reportes")
# Kept beside the stored tables, so that no night reads all earlier readings again: each meter's newest
# readings, from which the alerts start, and its daily totals, from which the dashboard is made.
NEWEST, BY_DAY = "newest_readings", "daily_totals"
KEPT = {NEWEST: al.newest_readings, BY_DAY: db.daily_totals}
# Inputs whose rows must take effect once, with the key that names a row.
APPLIED_ONCE = {"sync_payloads": "batch_id", "meter_requests": "seq", "user_requests": "seq", "alert_requests": "seq"}


def run_nightly_maintenance(spark: SparkSession, root: str, as_of=NIGHTLY_CLOCK,
                            out_dir: str | None = None, log: str | None = None) -> DataFrame:
    """Run every maintenance step and return ``(step, table, rows, path)`` for what was written.

    ``root`` holds the night's inputs.  The stored tables come from the latest version in ``log``, a folder
    that all nights share, and before the first commit, or without a log, from ``root`` too.  Payloads and
    change requests that an earlier night applied are left out, should ``root`` hold them again.
    """
    run = new_run_dir(spark, "nightly", out_dir)
    version, files = latest_version(spark, log) if log else (0, {})
    t = Tables(spark, root, files={name: paths for name, paths in files.items() if name in STORED})
    steps: list[tuple[str, str, int, str]] = []
    for name, key in APPLIED_ONCE.items():
        if applied := files.get(f"applied {name}"):
            inputs = t.table(name)
            t = t.override(name, inputs.join(spark.read.parquet(*applied), key, "left_anti").select(inputs.columns))

    def append(step: str, name: str, rows: DataFrame) -> None:
        """Write only the new rows of a stored table; its other files stay."""
        nonlocal t
        path = f"{run}/{step}/{name}"
        steps.append((step, f"{name} appended", stage(spark, rows, path).count(), path))
        t = t.plus(name, path)

    def keep(step: str, name: str, df: DataFrame) -> DataFrame:
        nonlocal t
        path = f"{run}/{step}/{name}"
        staged = stage(spark, df, path)
        steps.append((step, name, staged.count(), path))
        if name in STORED:
            t = t.stored_as(name, [path])
        return staged

    def change(step: str, name: str, keys: DataFrame, update: Callable[[Tables], DataFrame]) -> None:
        """Write the files of a stored table anew that hold one of ``keys``; its other files stay."""
        nonlocal t
        path = f"{run}/{step}/{name}"
        before = t.files(name)
        t = rewrite_changed_files(t, name, keys, update, path)
        steps.append((step, f"{name} rewritten", spark.read.parquet(path).count() if t.files(name) != before else 0, path))

    # 1. Sync ingest and arrival-time alerts (appended files only; stored files are not copied).
    parsed = stage(spark, sp.parse_payloads(t.sync_payloads), f"{run}/sync/parsed")
    outcomes = stage(spark, ig.sync_outcomes(sp.payload_elements(parsed), t.medidores), f"{run}/sync/outcomes")
    keep("sync", "rejects", ig.sync_rejects(outcomes, sp.payload_rejects(parsed)))
    keep("sync", "summaries", ig.sync_batch_summary(parsed, outcomes))
    accepted = ig.accepted_sync_rows(outcomes, t.lecturas, as_of).drop("batch_id", "pos")
    kept = {name: files.get(name) or [write_parquet(take(t.lecturas), f"{run}/kept/{name}/stored")] for name, take in KEPT.items()}
    t = store_readings(spark, t, accepted, f"{run}/sync", as_of, spark.read.parquet(*kept[NEWEST]))
    for name, take in KEPT.items():
        kept[name] = [*kept[name], write_parquet(take(spark.read.parquet(f"{run}/sync/lecturas")), f"{run}/kept/{name}/new")]
    for name in ("lecturas", "alertas"):
        steps.append(("sync", f"{name} appended", spark.read.parquet(f"{run}/sync/{name}").count(),
                    f"{run}/sync/{name}"))

    # 2. Acknowledgements and logins.
    acks = t.sync_acks
    change("acks", "lecturas", acks, lambda part: mt.mark_synced(part, acks, as_of))
    keep("logins", "usuarios", mt.record_logins(t, t.login_events))

    # 3. Change requests.
    created = mt.register_meter_outcomes(t, t.meter_requests, as_of)
    keep("meters", "register_outcomes", created)
    append("meters", "medidores", conform("medidores", created.where(F.col("estado") == "creado"), as_of))
    changed = keep("meters_update", "outcomes", mt.update_meter_outcomes(t, mt.deactivations_as_patches(t.meter_requests)))
    keep("meters_update", "medidores", mt.update_meters(t, changed, as_of))
    users = keep("users", "register_outcomes", mt.register_user_outcomes(t, t.user_requests))
    append("users", "usuarios", conform("usuarios", users.where(F.col("estado") == "creado"), as_of))
    upd = keep("users_update", "outcomes", mt.update_user_outcomes(t, t.user_requests))
    uoff = keep("users_off", "outcomes", mt.deactivate_user_outcomes(t, t.user_requests))
    off = mt.deactivations_as_patches(t.user_requests.where("accion = 'desactivar'")).join(uoff.select("seq", "estado"), "seq")
    keep("users_update", "usuarios", mt.update_users(t, upd.unionByName(off, allowMissingColumns=True), as_of))
    res = keep("alerts_resolve", "outcomes", mt.resolve_outcomes(t, t.alert_requests))
    change("alerts_resolve", "alertas", res.where(F.col("estado") == mt.OK), lambda part: mt.resolve_alerts(part, res))
    manual = keep("alerts_manual", "outcomes", mt.manual_alert_outcomes(t, t.alert_requests, as_of))
    append("alerts_manual", "alertas", conform(
        "alertas", manual.where(F.col("estado") == "creada").withColumn("created_at", F.col("fecha")), as_of))

    # 4. Backfill of rule alerts missing from the table.
    backfill = al.new_backfill_alerts(t)
    append("backfill", "alertas", conform("alertas", backfill.withColumn("created_at", F.lit(None)), as_of))

    # 5. Reports over the year before the clock, and dashboard tables.
    last = to_datetime(as_of).date() - dt.timedelta(days=1)
    period = (last.replace(day=1, month=1).isoformat(), last.isoformat())
    keep("reports", "consumption", rp.consumption_report(t, CENTRAL_ADMIN, *period))
    keep("reports", "monthly_by_zone", rp.monthly_consumption_by_zone(t))
    keep("reports", "zone_coverage", rp.zone_coverage(t))
    keep("reports", "active_meters", rp.active_meter_stats(t))
    keep("dashboard", "snapshot", db.dashboard_snapshot(t, CENTRAL_ADMIN, 30, as_of, spark.read.parquet(*kept[BY_DAY])))
    keep("dashboard", "fleet", db.fleet_summary(t))
    keep("checks", "constraints", mt.check_constraints(t))
    applied = {}
    for name, key in APPLIED_ONCE.items():
        keep("processed", name, t.table(name).select(key).distinct())
        applied[f"applied {name}"] = [*files.get(f"applied {name}", []), f"{run}/processed/{name}"]
    if log:
        commit(spark, log, version + 1, {**{name: t.files(name) for name in STORED}, **applied, **kept})
    return spark.createDataFrame(steps, "step string, table string, rows bigint, path string")
