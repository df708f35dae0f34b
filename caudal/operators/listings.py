"""Listings and lookups of readings, meters, users, alerts and report runs.

Paged listings return every matching row with its position ``rn`` and ``page``
(the client slices a page); positions come from ``caudal.operators.ranking``,
never from an unpartitioned window.  Top-k listings limit first and enrich
after.  Lookups take a DataFrame of requests and answer each with an access
decision; details are filled only for allowed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.periods import in_last_days, in_range
from caudal.functions.text import (
    ALERT_TYPE_LABELS,
    PENDING_LABEL,
    RESOLVED_LABEL,
    code_label,
    flag_label,
    like_pattern,
    name_or_missing,
)
from caudal.operators.access import OK, decide, is_admin_role, owns, visible_alerts, visible_readings
from caudal.operators.ranking import group_row_number, listed_pages, ranked_pages
from caudal.schema import Viewer
from caudal.sources.tables import Tables

LECTURA_COLUMNS = ["lectura_id", "medidor_id", "fecha", "valor", "observacion", "latitud", "longitud",
                   "sincronizado", "created_at", "updated_at"]


def _serials(t: Tables) -> DataFrame:
    return t.medidores.select("medidor_id", F.col("serial").alias("medidor_serial"),
                              F.col("user_id").alias("owner_id"))


def _names(t: Tables) -> DataFrame:
    return t.usuarios.select(F.col("user_id").alias("owner_id"), F.col("nombre").alias("usuario_nombre"))


def _with_meter_and_owner(df: DataFrame, t: Tables) -> DataFrame:
    """Left-join ``medidor_serial``, ``owner_id`` and ``usuario_nombre`` by ``medidor_id``."""
    owned = _serials(t).join(_names(t), "owner_id", "left")  # meters are few; ``df`` is joined, and shuffled, once
    return df.join(owned, "medidor_id", "left")


def _top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank ``rn`` (k bounds the final window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _newest(fecha: str, key: str) -> list[Column]:
    return [F.col(fecha).desc(), F.col(key).desc()]


def _oldest(fecha: str, key: str) -> list[Column]:
    return [F.col(fecha).asc(), F.col(key).asc()]


# Readings ------------------------------------------------------------------------------------

def list_readings(t: Tables, viewer: Viewer, medidor_id: int | None = None, start=None, end=None,
                  sincronizado: str | None = None, limit: int = 20) -> DataFrame:
    """Visible readings with optional meter, date and sync filters, newest first, paged."""
    r = t.lecturas.where(in_range("fecha", start, end))
    if medidor_id is not None:
        r = r.where(F.col("medidor_id") == F.lit(medidor_id))
    if sincronizado is not None:
        r = r.where(F.col("sincronizado") == F.lit(sincronizado == "true"))
    listed = listed_pages(visible_readings(r, t.medidores, viewer), _newest("fecha", "lectura_id"), limit, ["fecha", "lectura_id"])
    return _with_meter_and_owner(listed, t).select("rn", "page", *LECTURA_COLUMNS, "medidor_serial", "usuario_nombre")


def meter_readings(t: Tables, viewer: Viewer, medidor_id: int, limit: int = 20) -> DataFrame:
    """One meter's whole history, newest first, paged; empty for a non-owner."""
    r = visible_readings(t.lecturas.where(F.col("medidor_id") == F.lit(medidor_id)), t.medidores, viewer)
    listed = listed_pages(r, _newest("fecha", "lectura_id"), limit, ["fecha", "lectura_id"])
    return _with_meter_and_owner(listed, t).select(
        "rn", "page", "lectura_id", "fecha", "valor", "observacion", "sincronizado", "medidor_serial", "usuario_nombre")


def user_recent_readings(t: Tables, user_id: int, days: int = 30, as_of=None) -> DataFrame:
    """An owner's readings of the last ``days`` days with serial and location, newest first."""
    meters = t.medidores.where(F.col("user_id") == F.lit(user_id)).select(
        "medidor_id", F.col("serial").alias("medidor_serial"), "ubicacion")
    r = t.lecturas.where(in_last_days("fecha", days, as_of)).join(meters, "medidor_id")
    out = r.select("lectura_id", "medidor_id", "fecha", "valor", "observacion", "medidor_serial", "ubicacion")
    return listed_pages(out, _newest("fecha", "lectura_id"), 1, ["fecha", "lectura_id"]).drop("page")


def unsynced_readings(t: Tables) -> DataFrame:
    """Readings not yet synced (null excluded), oldest first."""
    listed = listed_pages(t.lecturas.where(F.col("sincronizado") == F.lit(False)), _oldest("fecha", "lectura_id"), 1, ["fecha", "lectura_id"])
    return _with_meter_and_owner(listed, t).select(
        "rn", "lectura_id", "medidor_id", "fecha", "valor", "observacion", "medidor_serial", "usuario_nombre")


def reading_detail(t: Tables, requests: DataFrame) -> DataFrame:
    """Answer reading lookups ``(seq, lectura_id, submitter_id, submitter_role)``."""
    req = requests.select("seq", "lectura_id", "submitter_id", "submitter_role")
    wanted = t.lecturas.select("lectura_id", "medidor_id", "fecha", "valor", "observacion").join(
        req.select("lectura_id").where(F.col("lectura_id").isNotNull()).distinct(), "lectura_id", "left_semi")
    readings = _with_meter_and_owner(wanted, t).withColumn("_found", F.lit(True))
    j = req.join(readings, "lectura_id", "left")
    estado = decide(F.col("_found").isNotNull(),
                    is_admin_role("submitter_role") | owns("owner_id", "submitter_id"))
    j = j.withColumn("estado", estado)
    ok = F.col("estado") == F.lit(OK)
    return j.select(
        "seq", "lectura_id", "estado",
        *[F.when(ok, F.col(c)).alias(c) for c in
          ["medidor_id", "fecha", "valor", "observacion", "medidor_serial", "usuario_nombre", "owner_id"]],
    )


# Meters --------------------------------------------------------------------------------------

def _latest_and_count(t: Tables) -> DataFrame:
    """Per meter: the whole latest reading and the reading count (partial aggregation)."""
    latest = F.struct("lectura_id", "fecha", "valor", "observacion", "latitud", "longitud", "sincronizado")
    return t.lecturas.where(F.col("medidor_id").isNotNull()).groupBy("medidor_id").agg(
        F.max_by(latest, F.struct("fecha", "lectura_id")).alias("ultima_lectura"),
        F.count(F.lit(1)).alias("total_lecturas_conteo"),
    )


def _owner_struct(t: Tables, with_zone: bool) -> DataFrame:
    users = t.usuarios.select("user_id", "nombre", "email", "zona_id")
    if with_zone:
        zones = t.zonas.select("zona_id", "nombre_zona")
        users = users.join(F.broadcast(zones).withColumn("_z", F.lit(True)), "zona_id", "left")
        zona = F.when(F.col("_z").isNotNull(), F.struct("zona_id", "nombre_zona"))
        usuario = F.struct("user_id", "nombre", "email", zona.alias("zona"))
    else:
        usuario = F.struct("user_id", "nombre", "email")
    return users.select("user_id", usuario.alias("usuario"))


def list_meters(t: Tables, viewer: Viewer, user_id: int | None = None, activo: bool | None = None,
                serial: str | None = None, limit: int = 10) -> DataFrame:
    """Meters with nested owner and zone, latest reading and reading count, filtered and paged."""
    m = t.medidores
    if not viewer.is_admin:
        m = m.where(F.col("user_id") == F.lit(viewer.user_id))
    if user_id is not None:
        m = m.where(F.col("user_id") == F.lit(user_id))
    if activo is not None:
        m = m.where(F.col("activo") == F.lit(activo))
    if serial:
        m = m.where(F.col("serial").like("%" + like_pattern(serial) + "%"))
    out = (
        m.select("medidor_id", "serial", "ubicacion", "user_id", "activo")
        .join(_owner_struct(t, True), "user_id", "left")
        .join(_latest_and_count(t), "medidor_id", "left")
        .select("medidor_id", "serial", "ubicacion", "user_id", "activo", "usuario", "ultima_lectura",
                F.coalesce("total_lecturas_conteo", F.lit(0)).cast("bigint").alias("total_lecturas_conteo"))
    )
    return ranked_pages(out, [F.col("medidor_id").asc()], limit)


def meter_detail(t: Tables, requests: DataFrame, latest: int = 10) -> DataFrame:
    """Answer meter lookups ``(seq, medidor_id, submitter_id, submitter_role)`` with the latest readings."""
    req = requests.select("seq", "medidor_id", "submitter_id", "submitter_role")
    wanted = req.select("medidor_id").where(F.col("medidor_id").isNotNull()).distinct()
    top = Window.partitionBy("medidor_id").orderBy(F.col("fecha").desc(), F.col("lectura_id").desc())
    recent = (
        t.lecturas.select("medidor_id", "lectura_id", "fecha", "valor", "observacion")
        .join(wanted, "medidor_id", "left_semi")
        .withColumn("_r", F.row_number().over(top)).where(F.col("_r") <= latest)
        .groupBy("medidor_id").agg(F.sort_array(F.collect_list(F.struct(
            F.col("fecha"), F.col("lectura_id"), F.col("valor"), F.col("observacion"))), asc=False).alias("_a"))
        .select("medidor_id", F.transform("_a", lambda x: F.struct(
            x["lectura_id"].alias("lectura_id"), x["fecha"].alias("fecha"), x["valor"].alias("valor"),
            x["observacion"].alias("observacion"))).alias("ultimas_lecturas"))
    )
    meters = t.medidores.select("medidor_id", "serial", "ubicacion", "user_id", "activo",
                                F.lit(True).alias("_found"))
    j = (req.join(meters, "medidor_id", "left").join(_owner_struct(t, False), "user_id", "left")
         .join(recent, "medidor_id", "left"))
    estado = decide(F.col("_found").isNotNull(),
                    is_admin_role("submitter_role") | owns("user_id", "submitter_id"))
    j = j.withColumn("estado", estado)
    ok = F.col("estado") == F.lit(OK)
    empty = F.array().cast(recent.schema["ultimas_lecturas"].dataType)
    return j.select(
        "seq", "medidor_id", "estado",
        *[F.when(ok, F.col(c)).alias(c) for c in ["serial", "ubicacion", "user_id", "activo", "usuario"]],
        F.when(ok, F.coalesce("ultimas_lecturas", empty)).alias("ultimas_lecturas"),
    )


def user_meters(t: Tables) -> DataFrame:
    """Every owner's active meters with the owner's name, numbered per owner by serial."""
    m = t.medidores.where(F.col("activo") & F.col("user_id").isNotNull()).select(
        "user_id", "medidor_id", "serial", "ubicacion").join(
        t.usuarios.select("user_id", F.col("nombre").alias("usuario_nombre")), "user_id", "left")
    ranked = group_row_number(m, ["user_id"], [F.col("serial").asc(), F.col("medidor_id").asc()])
    return ranked.select("user_id", "rn", "medidor_id", "serial", "ubicacion", "usuario_nombre")


def zone_meters(t: Tables) -> DataFrame:
    """Every zone's active meters (through the owner's zone), numbered per zone by serial."""
    m = t.medidores.where(F.col("activo")).select("medidor_id", "serial", "ubicacion", "user_id").join(
        t.usuarios.where(F.col("zona_id").isNotNull()).select(
            "user_id", "zona_id", F.col("nombre").alias("usuario_nombre")), "user_id")
    ranked = group_row_number(m, ["zona_id"], [F.col("serial").asc(), F.col("medidor_id").asc()])
    return ranked.select("zona_id", "rn", "medidor_id", "serial", "ubicacion", "user_id", "usuario_nombre")


# Users ---------------------------------------------------------------------------------------

USER_COLUMNS = ["user_id", "nombre", "email", "telefono", "rol", "activo", "ultimo_login", "zona_id",
                "created_at", "updated_at"]


def _with_zone_struct(users: DataFrame, t: Tables) -> DataFrame:
    zones = t.zonas.select("zona_id", F.struct("zona_id", "nombre_zona", "comuna", "region").alias("zona"))
    return users.join(F.broadcast(zones), "zona_id", "left")


def list_users(t: Tables, viewer: Viewer, zona_id: int | None = None, activo: bool | None = None,
               limit: int = 10) -> DataFrame:
    """Admin listing of users with the zone nested; credentials are never read."""
    u = t.usuarios
    if zona_id is not None:
        u = u.where(F.col("zona_id") == F.lit(zona_id))
    if activo is not None:
        u = u.where(F.col("activo") == F.lit(activo))
    if not viewer.is_admin:
        u = u.where(F.lit(False))
    out = _with_zone_struct(u.select(*USER_COLUMNS), t).select(*USER_COLUMNS, "zona")
    return ranked_pages(out, [F.col("user_id").asc()], limit)


def user_detail(t: Tables, requests: DataFrame) -> DataFrame:
    """Answer user lookups ``(seq, user_id, submitter_id, submitter_role)``; permission first."""
    users = _with_zone_struct(t.usuarios.select(*USER_COLUMNS), t).withColumn("_found", F.lit(True))
    j = requests.select("seq", "user_id", "submitter_id", "submitter_role").join(users, "user_id", "left")
    estado = decide(F.col("_found").isNotNull(),
                    is_admin_role("submitter_role") | owns("user_id", "submitter_id"), permission_first=True)
    j = j.withColumn("estado", estado)
    ok = F.col("estado") == F.lit(OK)
    return j.select("seq", "user_id", "estado", *[F.when(ok, F.col(c)).alias(c) for c in
                    ["nombre", "email", "telefono", "rol", "activo", "ultimo_login", "zona_id", "zona"]])


def zone_users(t: Tables) -> DataFrame:
    """Active users of every zone with the zone name (null when the zone id is unknown)."""
    u = t.usuarios.where(F.col("activo") & F.col("zona_id").isNotNull()).select(
        "user_id", "nombre", "email", "telefono", "rol", "zona_id")
    return u.join(F.broadcast(t.zonas.select("zona_id", "nombre_zona")), "zona_id", "left").select(
        "user_id", "nombre", "email", "telefono", "rol", "zona_id", "nombre_zona")


# Alerts --------------------------------------------------------------------------------------

def _enrich_alerts(alerts: DataFrame, t: Tables) -> DataFrame:
    """Left-join each alert to its reading (value, time), the reading's meter and the meter's owner.

    The alerts (usually filtered or requested) probe the readings first, so a
    small alert set never forces a join of every reading with every meter.
    """
    readings = t.lecturas.select("lectura_id", "medidor_id", F.col("valor").alias("lectura_valor"),
                                 F.col("fecha").alias("lectura_fecha"))
    meters = t.medidores.select("medidor_id", F.col("serial").alias("medidor_serial"),
                                F.col("ubicacion").alias("medidor_ubicacion"), F.col("user_id").alias("owner_id"))
    owners = t.usuarios.select(F.col("user_id").alias("owner_id"), F.col("nombre").alias("usuario_nombre"),
                               F.col("email").alias("usuario_email"))
    return (alerts.join(readings, "lectura_id", "left").join(meters, "medidor_id", "left")
            .join(owners, "owner_id", "left"))


def list_alerts(t: Tables, viewer: Viewer, tipo: str | None = None, resuelta: bool | None = None,
                pendientes: bool = False, limit: int = 20) -> DataFrame:
    """Visible alerts with optional type and resolution filters, newest first, paged."""
    a = t.alertas
    if tipo is not None:
        a = a.where(F.col("tipo") == F.lit(tipo))
    if resuelta is not None:
        a = a.where(F.col("resuelta") == F.lit(resuelta))
    if pendientes:
        a = a.where(F.col("resuelta") == F.lit(False))
    a = visible_alerts(a, t.lecturas, t.medidores, viewer)
    out = (_enrich_alerts(a, t)
           .select("alerta_id", "lectura_id", "tipo", "mensaje", "resuelta", "fecha", "created_at",
                   "lectura_valor", "medidor_serial", "usuario_nombre", F.col("owner_id").alias("usuario_id")))
    return ranked_pages(out, _newest("fecha", "alerta_id"), limit)


def pending_alerts(t: Tables, viewer: Viewer) -> DataFrame:
    """Visible unresolved alerts (null excluded), oldest first."""
    a = visible_alerts(t.alertas.where(F.col("resuelta") == F.lit(False)), t.lecturas, t.medidores, viewer)
    out = (_enrich_alerts(a, t)
           .select("alerta_id", "lectura_id", "tipo", "mensaje", "fecha", "lectura_valor", "medidor_serial",
                   "usuario_nombre"))
    return ranked_pages(out, _oldest("fecha", "alerta_id"), 1).drop("page")


def alert_detail(t: Tables, requests: DataFrame) -> DataFrame:
    """Answer alert lookups ``(seq, alerta_id, submitter_id, submitter_role)``."""
    req = requests.select("seq", "alerta_id", "submitter_id", "submitter_role")
    wanted = t.alertas.join(req.select("alerta_id").where(F.col("alerta_id").isNotNull()).distinct(),
                            "alerta_id", "left_semi")
    alerts = (_enrich_alerts(wanted.select("alerta_id", "lectura_id", "tipo", "mensaje", "resuelta", "fecha"), t)
              .withColumn("_found", F.lit(True)))
    j = req.join(alerts, "alerta_id", "left")
    estado = decide(F.col("_found").isNotNull(),
                    is_admin_role("submitter_role") | owns("owner_id", "submitter_id"))
    j = j.withColumn("estado", estado)
    ok = F.col("estado") == F.lit(OK)
    cols = ["tipo", "mensaje", "resuelta", "fecha", "lectura_valor", "lectura_fecha", "medidor_serial",
            "medidor_ubicacion", "usuario_nombre", "usuario_email", "owner_id"]
    return j.select("seq", "alerta_id", "estado", *[F.when(ok, F.col(c)).alias(c) for c in cols])


def reading_alerts(t: Tables, lectura_ids: DataFrame) -> DataFrame:
    """All alerts of the given readings with value and serial, numbered per reading newest first."""
    ids = lectura_ids.select("lectura_id").where(F.col("lectura_id").isNotNull()).distinct()
    a = _enrich_alerts(t.alertas.join(ids, "lectura_id", "left_semi"), t)
    ranked = group_row_number(a, ["lectura_id"], _newest("fecha", "alerta_id"))
    return ranked.select("alerta_id", "lectura_id", "rn", "tipo", "mensaje", "resuelta", "fecha",
                         "lectura_valor", "medidor_serial")


def alerts_of_type(t: Tables, tipo: str, limit: int = 100) -> DataFrame:
    """The latest ``limit`` alerts of one exact type with value, serial and owner name."""
    top = _top_k(t.alertas.where(F.col("tipo") == F.lit(tipo)).select(
        "alerta_id", "lectura_id", "tipo", "mensaje", "resuelta", "fecha"), _newest("fecha", "alerta_id"), limit)
    return (_enrich_alerts(top, t)
            .select("rn", "alerta_id", "lectura_id", "tipo", "mensaje", "resuelta", "fecha", "lectura_valor",
                    "medidor_serial", "usuario_nombre").orderBy("rn"))


def with_display_labels(t: Tables) -> DataFrame:
    """Alerts with the labels shown to people: type name, status word and serial or N/A."""
    return _enrich_alerts(t.alertas, t).select(
        "alerta_id",
        code_label("tipo", ALERT_TYPE_LABELS).alias("tipo_label"),
        flag_label("resuelta", RESOLVED_LABEL, PENDING_LABEL).alias("estado_label"),
        name_or_missing("medidor_serial").alias("medidor_serial_label"),
    )


# Report runs ---------------------------------------------------------------------------------

REPORT_COLUMNS = ["reporte_id", "user_id", "tipo_reporte", "parametros", "fecha_generacion", "resumen",
                  "created_at"]


def list_reports(t: Tables, viewer: Viewer, tipo_reporte: str | None = None, limit: int = 10) -> DataFrame:
    """Report runs visible to a viewer, optionally of one type, newest first, paged."""
    r = t.reportes if viewer.is_admin else t.reportes.where(F.col("user_id") == F.lit(viewer.user_id))
    if tipo_reporte is not None:
        r = r.where(F.col("tipo_reporte") == F.lit(tipo_reporte))
    return ranked_pages(r.select(*REPORT_COLUMNS), _newest("fecha_generacion", "reporte_id"), limit)


def _author(t: Tables) -> DataFrame:
    return t.usuarios.select("user_id", F.col("nombre").alias("usuario_nombre"))


def user_reports(t: Tables, user_id: int) -> DataFrame:
    """One author's report runs with the author's name, newest first."""
    r = t.reportes.where(F.col("user_id") == F.lit(user_id)).join(_author(t), "user_id", "left")
    out = r.select(*REPORT_COLUMNS, "usuario_nombre")
    return ranked_pages(out, _newest("fecha_generacion", "reporte_id"), 1).drop("page")


def reports_of_type(t: Tables, tipo_reporte: str, limit: int = 50) -> DataFrame:
    """The newest ``limit`` report runs of one type with the author's name."""
    top = _top_k(t.reportes.where(F.col("tipo_reporte") == F.lit(tipo_reporte)).select(*REPORT_COLUMNS),
                 _newest("fecha_generacion", "reporte_id"), limit)
    return top.join(_author(t), "user_id", "left").select("rn", *REPORT_COLUMNS, "usuario_nombre").orderBy("rn")


# Generic filters -----------------------------------------------------------------------------

def _predicate(conditions: dict | None, patterns: dict | None) -> Column:
    cond = F.lit(True)
    for col, value in (conditions or {}).items():
        cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
    for col, pattern in (patterns or {}).items():
        cond = cond & F.coalesce(F.col(col).like(pattern.replace("\\", "\\\\")), F.lit(False))
    return cond


def filter_rows(table: DataFrame, conditions: dict | None = None, patterns: dict | None = None,
                limit: int | None = None, offset: int | None = None, key: str | None = None) -> DataFrame:
    """Rows meeting AND-ed equalities and case-sensitive LIKE patterns; a limit of 0 means none."""
    rows = table.where(_predicate(conditions, patterns))
    if limit or offset:
        rows = rows.orderBy(key or table.columns[0])
        if offset:
            rows = rows.offset(int(offset))
        if limit:
            rows = rows.limit(int(limit))
    return rows


def count_rows(table: DataFrame, conditions: dict | None = None, patterns: dict | None = None) -> DataFrame:
    """The number of rows ``filter_rows`` returns for the same conditions."""
    return table.where(_predicate(conditions, patterns)).agg(F.count(F.lit(1)).alias("n"))


def lookup_by_key(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Stored rows whose key is among ``ids`` (repeats count once; unknown ids give nothing)."""
    return table.join(ids.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def meters_by_serial(t: Tables, serials: DataFrame) -> DataFrame:
    """Meters whose serial equals a requested serial exactly (case, spaces and zeros matter)."""
    wanted = serials.select("serial").where(F.col("serial").isNotNull()).distinct()
    return t.medidores.join(wanted, "serial", "left_semi").select(
        "medidor_id", "serial", "ubicacion", "user_id", "activo")


def users_by_email(t: Tables, probes: DataFrame) -> DataFrame:
    """Users whose email equals a probe after lower-casing both; one row per (probe, user)."""
    p = probes.select(F.col("email").alias("probe")).where(F.col("probe").isNotNull()).distinct() \
        .withColumn("_k", F.lower("probe"))
    u = t.usuarios.where(F.col("email").isNotNull()).select(
        "user_id", "email", "nombre", "activo", F.lower("email").alias("_k"))
    return p.join(u, "_k").select("probe", "user_id", "email", "nombre", "activo")
