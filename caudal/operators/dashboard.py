"""Dashboard figures and panels for one viewer and one clock (``as_of``).

Each table is scanned once per figure set and aggregated to one row; the
one-row results are combined with scalar subqueries, never by joining facts.
Top-k panels take the k newest rows first (Spark's distributed top-k) and only
then look up serials and names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.exact import mean2
from caudal.functions.periods import date_literal, in_last_days, midnight, since_midnight, ts_literal
from caudal.operators.access import visible_alerts, visible_meters, visible_readings
from caudal.schema import Viewer
from caudal.session import checkpoint_root
from caudal.sources.tables import Tables


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)")


def daily_totals(readings: DataFrame) -> DataFrame:
    """Count ``n`` and sum ``s`` of each meter's readings of each day.

    Totals of several parts of the readings may be put together: whoever reads them adds them up.  A job
    that keeps them for every batch of readings, on whatever days these fall, needs no scan of all readings.
    """
    return readings.groupBy("medidor_id", F.to_date("fecha").alias("dia")).agg(_count().alias("n"), F.sum("valor").alias("s"))


def _in_days(by_day: DataFrame, days: int, as_of) -> DataFrame:
    return by_day.where(F.col("dia") >= date_literal(midnight(as_of, days)))


def fleet_summary(t: Tables) -> DataFrame:
    """Unscoped fleet counts and the time of the latest reading."""
    latest = t.lecturas.select(F.max("fecha")).scalar()
    return t.medidores.agg(
        _count().alias("total_medidores"),
        F.count_if(F.col("activo") == F.lit(True)).alias("medidores_activos"),
        F.count_if(F.col("activo") == F.lit(False)).alias("medidores_inactivos"),
    ).select("*", latest.alias("ultima_lectura_fecha"))


def period_kpis(t: Tables, viewer: Viewer, days: int = 30, as_of=None, by_day: DataFrame | None = None) -> DataFrame:
    """Headline figures of the last ``days`` days; pending alerts are all-time.  ``by_day``: ``daily_totals``, if kept."""
    meters = visible_meters(t.medidores, viewer)
    if by_day is None:
        readings = visible_readings(t.lecturas.where(in_last_days("fecha", days, as_of)), t.medidores, viewer)
        r = readings.agg(_count().alias("n"), _sum_or_zero("valor").alias("s"))
    else:
        r = visible_readings(_in_days(by_day, days, as_of), t.medidores, viewer).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"), _sum_or_zero("s").alias("s"))
    pending = visible_alerts(t.alertas.where(F.col("resuelta") == F.lit(False)), t.lecturas, t.medidores,
                             viewer).select(_count()).scalar()
    users = t.usuarios.select(_count()).scalar() if viewer.is_admin else F.lit(None).cast("bigint")
    return meters.agg(_count().alias("total_medidores")).select(
        "total_medidores",
        r.select("n").scalar().alias("total_lecturas"),
        r.select("s").scalar().alias("consumo_total"),
        pending.alias("alertas_pendientes"),
        users.alias("total_usuarios"),
        F.lit(int(days)).cast("int").alias("periodo_dias"),
    )


def today_kpis(t: Tables, viewer: Viewer, as_of) -> DataFrame:
    """Figures since midnight of the clock's date; alerts counted are unresolved ones raised today."""
    meters = visible_meters(t.medidores, viewer)
    readings = visible_readings(t.lecturas.where(since_midnight("fecha", as_of)), t.medidores, viewer)
    r = readings.agg(_count().alias("n"), _sum_or_zero("valor").alias("s"))
    alerts = visible_alerts(
        t.alertas.where(since_midnight("fecha", as_of) & (F.col("resuelta") == F.lit(False))),
        t.lecturas, t.medidores, viewer)
    return meters.agg(_count().alias("total_medidores")).select(
        "total_medidores",
        r.select("n").scalar().alias("lecturas_hoy"),
        r.select("s").scalar().alias("consumo_hoy"),
        alerts.select(_count()).scalar().alias("alertas_hoy"),
        ts_literal(as_of).alias("ultima_actualizacion"),
    )


def daily_consumption(t: Tables, viewer: Viewer, days: int = 30, as_of=None, keep: int = 15,
                      by_day: DataFrame | None = None) -> DataFrame:
    """Per calendar day in the period: count, mean and total; the latest ``keep`` days with data.

    ``by_day``: ``daily_totals``, if kept."""
    if by_day is None:
        readings = visible_readings(t.lecturas.where(in_last_days("fecha", days, as_of)), t.medidores, viewer)
        per_day = readings.groupBy(F.to_date("fecha").alias("fecha")).agg(
            _count().alias("total_lecturas"), F.sum("valor").alias("s"))
    else:
        per_day = visible_readings(_in_days(by_day, days, as_of), t.medidores, viewer).groupBy(F.col("dia").alias("fecha")).agg(
            F.sum("n").alias("total_lecturas"), F.sum("s").alias("s"))
    return per_day.orderBy(F.col("fecha").desc()).limit(keep).select(
        "fecha", "total_lecturas", mean2("s", "total_lecturas").alias("consumo_promedio"),
        F.col("s").cast("decimal(20,2)").alias("consumo_total"),
    ).orderBy(F.col("fecha").desc())


def alert_stats(t: Tables, viewer: Viewer, days: int = 30, as_of=None) -> DataFrame:
    """Per type over the period: total, resolved, pending (a null flag counts only in total)."""
    alerts = visible_alerts(t.alertas.where(in_last_days("fecha", days, as_of)), t.lecturas,
                            t.medidores, viewer)
    return alerts.groupBy("tipo").agg(
        _count().alias("total"),
        F.count_if(F.col("resuelta") == F.lit(True)).alias("resueltas"),
        F.count_if(F.col("resuelta") == F.lit(False)).alias("pendientes"),
    ).orderBy(F.col("total").desc(), "tipo")


def alert_totals(stats: DataFrame, days: int = 30) -> DataFrame:
    """Grand totals of ``alert_stats`` (zeros when empty) with the period echoed."""
    return stats.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("resueltas"), F.lit(0)).cast("bigint").alias("resueltas"),
        F.coalesce(F.sum("pendientes"), F.lit(0)).cast("bigint").alias("pendientes"),
    ).select("*", F.lit(int(days)).cast("int").alias("periodo_dias"))


def alert_type_counts(t: Tables, viewer: Viewer) -> DataFrame:
    """All-time per-type totals and resolved counts."""
    alerts = visible_alerts(t.alertas, t.lecturas, t.medidores, viewer)
    return alerts.groupBy("tipo").agg(
        _count().alias("total"), F.count_if(F.col("resuelta") == F.lit(True)).alias("resueltas"),
    ).orderBy(F.col("total").desc(), "tipo")


def recent_readings(t: Tables, viewer: Viewer, k: int = 5) -> DataFrame:
    """The viewer's ``k`` newest readings with meter serial and owner name."""
    top = visible_readings(t.lecturas, t.medidores, viewer).select(
        "lectura_id", "medidor_id", "valor", "fecha", "observacion"
    ).orderBy(F.col("fecha").desc(), F.col("lectura_id").desc()).limit(k)
    meters = t.medidores.select("medidor_id", F.col("serial").alias("medidor_serial"), "user_id")
    users = t.usuarios.select("user_id", F.col("nombre").alias("usuario_nombre"))
    return (
        top.join(meters, "medidor_id", "left").join(users, "user_id", "left")
        .select("lectura_id", "valor", "fecha", "observacion", "medidor_serial", "usuario_nombre")
        .orderBy(F.col("fecha").desc(), F.col("lectura_id").desc())
    )


def recent_pending_alerts(t: Tables, viewer: Viewer, k: int = 5) -> DataFrame:
    """The viewer's ``k`` newest unresolved alerts with the meter serial."""
    top = visible_alerts(t.alertas.where(F.col("resuelta") == F.lit(False)), t.lecturas, t.medidores,
                         viewer).select("alerta_id", "lectura_id", "tipo", "mensaje", "fecha", "resuelta") \
        .orderBy(F.col("fecha").desc(), F.col("alerta_id").desc()).limit(k)
    return (
        top.join(t.lecturas.select("lectura_id", "medidor_id"), "lectura_id", "left")
        .join(t.medidores.select("medidor_id", F.col("serial").alias("medidor_serial")), "medidor_id", "left")
        .select("alerta_id", "tipo", "mensaje", "fecha", "resuelta", "medidor_serial")
        .orderBy(F.col("fecha").desc(), F.col("alerta_id").desc())
    )


def _panel(df: DataFrame, keys: list[Column], fields: list[str], descending: bool = False) -> Column:
    """A bounded panel as one array of structs in panel order (scalar subquery).

    Rows are ordered by the ``keys`` struct (all ascending, or all descending).
    """
    keyed = df.select(F.struct(*keys).alias("_k"), F.struct(*fields).alias("_v"))
    arr = keyed.agg(F.sort_array(F.collect_list(F.struct("_k", "_v")), asc=not descending).alias("a"))
    return arr.select(F.transform("a", lambda x: x["_v"])).scalar()


def dashboard_snapshot(t: Tables, viewer: Viewer, days: int = 30, as_of=None, by_day: DataFrame | None = None) -> DataFrame:
    """All dashboard panels for one viewer and clock as one nested row.

    All counts and sums of readings come from ``by_day``, the ``daily_totals``; without it they are taken once.
    """
    from caudal.operators.reports import zone_coverage

    if by_day is None:
        checkpoint_root(t.spark)
        by_day = daily_totals(t.lecturas).checkpoint()
    general = period_kpis(t, viewer, days, as_of, by_day)
    readings = recent_readings(t, viewer).select(
        "lectura_id", "valor", "fecha", "observacion", "medidor_serial", "usuario_nombre")
    alerts = recent_pending_alerts(t, viewer)
    daily = daily_consumption(t, viewer, days, as_of, by_day=by_day)
    types = alert_type_counts(t, viewer)
    zone_fields = ["zona_id", "nombre_zona", "comuna", "region", "total_usuarios", "total_medidores",
                   "total_lecturas"]
    if viewer.is_admin:
        zones = _panel(zone_coverage(t, by_day), [F.col("nombre_zona"), F.col("zona_id")], zone_fields)
    else:
        zones = F.array().cast(
            "array<struct<zona_id:bigint,nombre_zona:string,comuna:string,region:string,"
            "total_usuarios:bigint,total_medidores:bigint,total_lecturas:bigint>>")
    return general.select(
        F.struct(*general.columns).alias("general"),
        _panel(readings, [F.col("fecha"), F.col("lectura_id")], readings.columns,
               descending=True).alias("lecturas_recientes"),
        _panel(alerts, [F.col("fecha"), F.col("alerta_id")], alerts.columns,
               descending=True).alias("alertas_recientes"),
        _panel(daily, [F.col("fecha")], daily.columns, descending=True).alias("consumo_por_dia"),
        _panel(types, [-F.col("total"), F.col("tipo")], types.columns).alias("alertas_por_tipo"),
        zones.alias("zonas"),
        F.lit(int(days)).cast("int").alias("periodo_dias"),
    )
