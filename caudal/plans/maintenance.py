"""Maintenance runs: each writes its request outcomes and the table change, and returns the result.

Inserts write only the new rows (``<run>/<table>`` holds the appended files; the
table after the run is the stored files plus these).  Acknowledgements and resolved
alerts usually touch few files of a table, so only these are written anew; other updates
write the whole new version, since Parquet files cannot be changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import maintenance as mt
from caudal.operators.usage import consumption_by_past_owner
from caudal.schema import PRIMARY_KEYS
from caudal.session import new_run_dir
from caudal.sources.sinks import conform, stage, write_parquet
from caudal.sources.table_log import rewrite_changed_files
from caudal.sources.tables import Tables

MAINTENANCE_CLOCK = "2025-01-01 00:00:00"


def _run(spark: SparkSession, root: str, job: str, out_dir: str | None) -> tuple[Tables, str]:
    return Tables(spark, root), new_run_dir(spark, job, out_dir)


def run_mark_synced(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Readings after applying device acknowledgements; writes the files anew that hold acknowledged readings."""
    t, run = _run(spark, root, "mark_synced", out_dir)
    after = rewrite_changed_files(t, "lecturas", t.sync_acks, lambda part: mt.mark_synced(part, t.sync_acks, as_of), f"{run}/lecturas")
    return after.lecturas.select("lectura_id", "sincronizado", "updated_at")


def run_record_logins(spark, root, out_dir=None) -> DataFrame:
    """Users after stamping active users' latest login; writes the updated table."""
    t, run = _run(spark, root, "record_logins", out_dir)
    table = stage(spark, mt.record_logins(t, t.login_events), f"{run}/usuarios")
    return table.select("user_id", "ultimo_login", "updated_at")


def run_resolve_alerts(spark, root, out_dir=None) -> DataFrame:
    """Alerts after allowed resolve requests; writes outcomes, and the files anew that hold resolved alerts."""
    t, run = _run(spark, root, "resolve_alerts", out_dir)
    outcomes = stage(spark, mt.resolve_outcomes(t, t.alert_requests), f"{run}/outcomes")
    after = rewrite_changed_files(t, "alertas", outcomes.where(F.col("estado") == mt.OK),
                                  lambda part: mt.resolve_alerts(part, outcomes), f"{run}/alertas")
    return after.alertas.select("alerta_id", "resuelta")


def run_create_manual_alerts(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Outcomes of admin alert entries; created alerts are appended."""
    t, run = _run(spark, root, "create_manual_alerts", out_dir)
    outcomes = stage(spark, mt.manual_alert_outcomes(t, t.alert_requests, as_of), f"{run}/outcomes")
    created = outcomes.where(F.col("estado") == "creada").withColumn("created_at", F.col("fecha"))
    write_parquet(conform("alertas", created, as_of), f"{run}/alertas")
    return outcomes


def run_append_rows(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Alert creation requests inserted as-is with new ids and defaults; appended."""
    t, run = _run(spark, root, "append_rows", out_dir)
    rows = stage(spark, mt.appended_alert_rows(t, t.alert_requests, as_of), f"{run}/inserted")
    write_parquet(conform("alertas", rows, as_of), f"{run}/alertas")
    return rows


def run_deactivate_meters(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Meters after allowed soft deletes; writes outcomes and the updated table."""
    t, run = _run(spark, root, "deactivate_meters", out_dir)
    outcomes = stage(spark, mt.deactivate_meter_outcomes(t, t.meter_requests), f"{run}/outcomes")
    table = stage(spark, mt.deactivate_meters(t, outcomes, as_of), f"{run}/medidores")
    return table.select("medidor_id", "activo", "updated_at")


def run_deactivate_users(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Users after allowed soft deletes (admins, never oneself); writes outcomes and table."""
    t, run = _run(spark, root, "deactivate_users", out_dir)
    outcomes = stage(spark, mt.deactivate_user_outcomes(t, t.user_requests), f"{run}/outcomes")
    table = stage(spark, mt.deactivate_users(t, outcomes, as_of), f"{run}/usuarios")
    return table.select("user_id", "activo", "updated_at")


def run_delete_rows(spark, root, out_dir=None) -> DataFrame:
    """Hard-delete decisions for requested meters; writes meters without the deleted ones."""
    t, run = _run(spark, root, "delete_rows", out_dir)
    outcomes = stage(spark, mt.delete_meter_outcomes(t, t.meter_requests), f"{run}/outcomes")
    write_parquet(mt.delete_meters(t, outcomes), f"{run}/medidores")
    return outcomes


def run_register_meters(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Outcomes of meter creation requests in order; created meters are appended."""
    t, run = _run(spark, root, "register_meters", out_dir)
    outcomes = stage(spark, mt.register_meter_outcomes(t, t.meter_requests, as_of), f"{run}/outcomes")
    created = outcomes.where(F.col("estado") == "creado")
    write_parquet(conform("medidores", created, as_of), f"{run}/medidores")
    return outcomes


def run_register_users(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Outcomes of admin user creation requests in order; created users are appended."""
    t, run = _run(spark, root, "register_users", out_dir)
    outcomes = stage(spark, mt.register_user_outcomes(t, t.user_requests), f"{run}/outcomes")
    created = outcomes.where(F.col("estado") == "creado")
    write_parquet(conform("usuarios", created, as_of), f"{run}/usuarios")
    return outcomes


def run_update_users(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Users after allowed patches in order; writes outcomes and the updated table."""
    t, run = _run(spark, root, "update_users", out_dir)
    outcomes = stage(spark, mt.update_user_outcomes(t, t.user_requests), f"{run}/outcomes")
    table = stage(spark, mt.update_users(t, outcomes, as_of), f"{run}/usuarios")
    return table.select("user_id", "nombre", "telefono", "zona_id", "activo", "email", "rol", "updated_at")


def run_patch_rows(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Meters after update requests without checks, latest request winning per column."""
    t, run = _run(spark, root, "patch_rows", out_dir)
    table = stage(spark, mt.patch_meters(t, t.meter_requests, as_of), f"{run}/medidores")
    return table.select("medidor_id", "serial", "ubicacion", "user_id", "activo", "updated_at")


def run_upsert_meters(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Meters after a bulk load keyed by serial (update location or insert)."""
    t, run = _run(spark, root, "upsert_meters", out_dir)
    table = stage(spark, mt.upsert_meters(t, t.meter_requests, as_of), f"{run}/medidores")
    return table.select("medidor_id", "serial", "ubicacion", "user_id", "activo", "updated_at")


def run_insert_new_meters(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Meters after a bulk load that adds unknown serials and leaves stored meters alone."""
    t, run = _run(spark, root, "insert_new_meters", out_dir)
    return stage(spark, mt.insert_new_meters(t, t.meter_requests, as_of), f"{run}/medidores")


def run_check_constraints(spark, root) -> DataFrame:
    """Every row of the six stored tables breaking a declared rule."""
    return mt.check_constraints(Tables(spark, root))


def run_update_meters(spark, root, as_of=MAINTENANCE_CLOCK, out_dir=None) -> DataFrame:
    """Meter patches in seq order with ownership and serial checks; the patched table."""
    t, run = _run(spark, root, "update_meters", out_dir)
    outcomes = stage(spark, mt.update_meter_outcomes(t, t.meter_requests), f"{run}/outcomes")
    table = stage(spark, mt.update_meters(t, outcomes, as_of), f"{run}/medidores")
    return table.select("medidor_id", "serial", "ubicacion", "user_id", "activo", "updated_at")


def run_consumption_by_past_owner(spark, root, out_dir=None) -> DataFrame:
    """Consumption per meter and the owner it had when each reading was taken."""
    t, run = _run(spark, root, "consumption_by_past_owner", out_dir)
    outcomes = stage(spark, mt.update_meter_outcomes(t, t.meter_requests).join(
        t.meter_requests.select("seq", "requested_at"), "seq"), f"{run}/outcomes")
    return consumption_by_past_owner(t, outcomes)


def run_duplicate_readings(spark, root) -> DataFrame:
    """Readings stored more than once under different ids, with the first copy's id."""
    return mt.duplicate_readings(Tables(spark, root))


def run_near_duplicate_keys(spark, root) -> DataFrame:
    """Serials and emails equal up to case and outer spaces, and zones loaded twice."""
    return mt.near_duplicate_keys(Tables(spark, root))


def run_merge_duplicates(spark, root, out_dir=None) -> DataFrame:
    """Zones and readings stored twice, and the users and alerts that named the copies; writes the
    files of the four tables anew that hold such rows."""
    t, run = _run(spark, root, "merge_duplicates", out_dir)
    merged = stage(spark, mt.merged_duplicates(t), f"{run}/merged")
    clean_tables(t, merged, run)
    return merged


def clean_tables(t: Tables, merged: DataFrame, run: str) -> Tables:
    """The tables without the duplicates in ``merged``."""
    for name in ("zonasrurales", "lecturas", "usuarios", "alertas"):
        keys = merged.where(F.col("table_name") == name).select(F.col("row_key").alias(PRIMARY_KEYS[name]))
        t = rewrite_changed_files(t, name, keys, lambda part, name=name: mt.without_merged(part.table(name), name, merged), f"{run}/{name}")
    return t
