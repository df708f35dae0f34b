"""What a viewer may see, and per-request access decisions.

An administrator (role exactly ``admin``) sees everything, including readings
whose meter is unknown.  Anyone else sees their own meters, the readings of
those meters, the alerts on those readings and their own report runs; rows
without an owner are admin-only.  These are data filters, not a security
boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.ranking import checked_broadcast
from caudal.schema import ROLE_ADMIN, Viewer
from caudal.sources.tables import Tables

OK, NOT_FOUND, FORBIDDEN = "ok", "not_found", "forbidden"


def is_admin_role(role: Column | str) -> Column:
    """True only for the exact role text ``admin``."""
    c = F.col(role) if isinstance(role, str) else role
    return F.coalesce(c == F.lit(ROLE_ADMIN), F.lit(False))


def owns(owner: Column | str, viewer: Column | str) -> Column:
    """True only when both ids are present and equal (a missing owner is nobody)."""
    o = F.col(owner) if isinstance(owner, str) else owner
    v = F.col(viewer) if isinstance(viewer, str) else viewer
    return F.coalesce(o == v, F.lit(False))


def visible_meters(medidores: DataFrame, viewer: Viewer) -> DataFrame:
    """Meters a viewer may see: all for an admin, their own otherwise."""
    if viewer.is_admin:
        return medidores
    return medidores.where(F.col("user_id") == F.lit(viewer.user_id))


OWN_METERS_BROADCAST_ROWS = 1_000_000


def visible_readings(lecturas: DataFrame, medidores: DataFrame, viewer: Viewer) -> DataFrame:
    """Readings a viewer may see (semi-join to their meters for non-admins).

    A viewer's meters are broadcast when their count allows, so the readings
    are filtered where they lie instead of being shuffled.
    """
    if viewer.is_admin:
        return lecturas
    own = visible_meters(medidores, viewer).select("medidor_id")
    return lecturas.join(checked_broadcast(own, OWN_METERS_BROADCAST_ROWS), "medidor_id", "left_semi")


def visible_alerts(alertas: DataFrame, lecturas: DataFrame, medidores: DataFrame,
                   viewer: Viewer) -> DataFrame:
    """Alerts a viewer may see: on readings of their meters for non-admins."""
    if viewer.is_admin:
        return alertas
    own_readings = visible_readings(lecturas.select("lectura_id", "medidor_id"), medidores, viewer)
    return alertas.join(own_readings.select("lectura_id"), "lectura_id", "left_semi")


def visible_reports(reportes: DataFrame, viewer: Viewer) -> DataFrame:
    """Report runs a viewer may see: all for an admin, their own otherwise."""
    if viewer.is_admin:
        return reportes
    return reportes.where(F.col("user_id") == F.lit(viewer.user_id))


def scope_to_viewer(t: Tables, viewer: Viewer) -> DataFrame:
    """Ids of the readings a viewer may see."""
    return visible_readings(t.lecturas.select("lectura_id", "medidor_id"), t.medidores, viewer).select(
        "lectura_id", "medidor_id")


def decide(exists: Column, allowed: Column, permission_first: bool = False) -> Column:
    """``ok``/``not_found``/``forbidden``; existence is tested first unless ``permission_first``."""
    if permission_first:
        return F.when(~allowed, F.lit(FORBIDDEN)).when(~exists, F.lit(NOT_FOUND)).otherwise(F.lit(OK))
    return F.when(~exists, F.lit(NOT_FOUND)).when(~allowed, F.lit(FORBIDDEN)).otherwise(F.lit(OK))


def meter_owners(t: Tables) -> DataFrame:
    """Each meter with its owner id."""
    return t.medidores.select("medidor_id", F.col("user_id").alias("owner_id"))


def _only(df: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return df
    return df.join(ids.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def reading_owners(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Readings (all, or those in ``ids``) with the owner of their meter (null when missing)."""
    readings = _only(t.lecturas.select("lectura_id", "medidor_id"), "lectura_id", ids)
    return readings.join(meter_owners(t), "medidor_id", "left")


def alert_owners(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Alerts (all, or those in ``ids``) with the owner of their reading's meter."""
    alerts = _only(t.alertas.select("alerta_id", "lectura_id"), "alerta_id", ids)
    return (alerts.join(t.lecturas.select("lectura_id", "medidor_id"), "lectura_id", "left")
            .join(meter_owners(t), "medidor_id", "left").select("alerta_id", "lectura_id", "owner_id"))


def access_decisions(t: Tables) -> DataFrame:
    """Label every change request as ok, not found or forbidden for its submitter.

    Meter, reading and alert requests test existence first; user requests test
    permission first (a user may act on themself).
    """
    def judge(requests: DataFrame, entity: str, id_col: str, owners: DataFrame, owner_key: str,
              permission_first: bool = False) -> DataFrame:
        found = owners.select(F.col(owner_key).alias("_id"), "owner_id", F.lit(True).alias("_found"))
        req = requests.select("seq", F.col(id_col).alias("_id"), "submitter_id", "submitter_role")
        j = req.join(found, "_id", "left")
        owner = "_id" if permission_first else "owner_id"
        allowed = is_admin_role("submitter_role") | owns(owner, "submitter_id")
        return j.select(
            F.lit(entity).alias("entity"), "seq", F.col("_id").alias("id"),
            decide(F.col("_found").isNotNull(), allowed, permission_first).alias("decision"),
        )

    meters = judge(t.meter_requests.where(F.col("medidor_id").isNotNull()), "medidor",
                   "medidor_id", meter_owners(t), "medidor_id")
    users = judge(t.user_requests.where(F.col("user_id").isNotNull()), "usuario", "user_id",
                  t.usuarios.select("user_id", F.col("user_id").alias("owner_id")), "user_id",
                  permission_first=True)
    ar = t.alert_requests
    alert_req = ar.where(F.col("alerta_id").isNotNull())
    alerts = judge(alert_req, "alerta", "alerta_id",
                   alert_owners(t, alert_req).select("alerta_id", "owner_id"), "alerta_id")
    reading_req = ar.where(F.col("alerta_id").isNull() & F.col("lectura_id").isNotNull())
    readings = judge(reading_req, "lectura", "lectura_id",
                     reading_owners(t, reading_req).select("lectura_id", "owner_id"), "lectura_id")
    return meters.unionByName(users).unionByName(alerts).unionByName(readings)
