"""Consumption and alert reports.

Readings are aggregated per meter first (Spark's partial aggregation combines
map-side, so a meter holding a large share of all readings never lands whole in
one task) and only the small per-meter result is joined to meters, owners and
zones.  A meter's zone is its owner's zone.  Means are exact (see
``caudal.functions.exact``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.exact import mean2, mean6
from caudal.functions.periods import date_literal, in_range, ts_literal
from caudal.operators.access import visible_alerts
from caudal.schema import Viewer
from caudal.sources.tables import Tables

REPORT_COLUMNS = [
    "medidor_id", "serial", "ubicacion", "user_id", "usuario_nombre", "zona_id", "nombre_zona",
    "comuna", "region", "total_lecturas", "consumo_promedio", "consumo_total", "consumo_minimo",
    "consumo_maximo", "primera_lectura", "ultima_lectura",
]


def per_meter_totals(readings: DataFrame) -> DataFrame:
    """Count, exact sum, min, max and first/last time of readings per ``medidor_id``."""
    return readings.groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("total_lecturas"),
        F.sum("valor").alias("consumo_total"),
        F.min("valor").alias("consumo_minimo"),
        F.max("valor").alias("consumo_maximo"),
        F.min("fecha").alias("primera_lectura"),
        F.max("fecha").alias("ultima_lectura"),
    )


def meter_dimensions(t: Tables) -> DataFrame:
    """Each meter with its owner and the owner's zone (zone columns null when unknown)."""
    meters = t.medidores.select("medidor_id", "serial", "ubicacion", "user_id")
    users = t.usuarios.select("user_id", F.col("nombre").alias("usuario_nombre"),
                              F.col("zona_id").alias("owner_zona_id"))
    zones = t.zonas.select(F.col("zona_id").alias("owner_zona_id"), "zona_id", "nombre_zona",
                           "comuna", "region")
    return (
        meters.join(users, "user_id", "left")
        .join(F.broadcast(zones), "owner_zona_id", "left")
    )


def consumption_report(t: Tables, viewer: Viewer, start, end, zona_id: int | None = None,
                       user_id: int | None = None) -> DataFrame:
    """Per-meter consumption between two dates (inclusive midnights), with owner and zone.

    Readings without a meter form one row of nulls (admins only); an unknown
    meter id keeps its id with null details.  Sorted by zone name, owner name
    and serial, nulls last.
    """
    readings = t.lecturas.where(in_range("fecha", start, end)).select("medidor_id", "fecha", "valor")
    report = per_meter_totals(readings).join(meter_dimensions(t), "medidor_id", "left")
    if not viewer.is_admin:
        report = report.where(F.col("user_id") == F.lit(viewer.user_id))
    if zona_id is not None:
        report = report.where(F.col("owner_zona_id") == F.lit(zona_id))
    if user_id is not None:
        report = report.where(F.col("user_id") == F.lit(user_id))
    report = report.withColumn("consumo_promedio", mean2("consumo_total", "total_lecturas"))
    return report.select(*REPORT_COLUMNS).orderBy(
        F.col("nombre_zona").asc_nulls_last(), F.col("usuario_nombre").asc_nulls_last(),
        F.col("serial").asc_nulls_last(), F.col("medidor_id").asc_nulls_last(),
    )


def consumption_summary(report: DataFrame, start, end) -> DataFrame:
    """One row over a consumption report; the global mean weighs every meter the same."""
    n = F.count(F.lit(1))
    return report.agg(
        n.alias("total_medidores"),
        F.coalesce(F.sum("total_lecturas"), F.lit(0)).cast("bigint").alias("total_lecturas"),
        F.coalesce(F.sum("consumo_total"), F.lit(0)).cast("decimal(30,2)").alias("consumo_total"),
        F.when(n > 0, F.sum("consumo_promedio").cast("double") / n).alias("consumo_promedio_global"),
    ).select(
        "total_medidores", "total_lecturas", "consumo_total", "consumo_promedio_global",
        date_literal(start).alias("periodo_inicio"), date_literal(end).alias("periodo_fin"),
    )


def consumption_by_zone_reports(t: Tables, start, end) -> DataFrame:
    """The consumption report of every zone at once, keyed by ``report_zona_id``.

    Equals running the zone-filtered report once per zone: a meter belongs to
    exactly one zone's report (its owner's), so a single aggregation serves all.
    """
    readings = t.lecturas.where(in_range("fecha", start, end)).select("medidor_id", "fecha", "valor")
    report = (
        per_meter_totals(readings)
        .join(meter_dimensions(t).where(F.col("zona_id").isNotNull()), "medidor_id", "inner")
        .withColumn("consumo_promedio", mean2("consumo_total", "total_lecturas"))
    )
    return report.select(
        F.col("zona_id").alias("report_zona_id"), "medidor_id", "serial", "user_id",
        "usuario_nombre", "nombre_zona", "total_lecturas", "consumo_promedio", "consumo_total",
        "consumo_minimo", "consumo_maximo", "primera_lectura", "ultima_lectura",
    )


def consumption_by_serial(t: Tables, start=None, end=None, zona_id: int | None = None) -> DataFrame:
    """Unscoped statistics by (serial, owner name, zone name); meters sharing all three merge."""
    readings = t.lecturas.where(in_range("fecha", start, end)).select("medidor_id", "fecha", "valor")
    per_meter = per_meter_totals(readings).join(meter_dimensions(t), "medidor_id", "left")
    if zona_id is not None:
        per_meter = per_meter.where(F.col("owner_zona_id") == F.lit(zona_id))
    grouped = per_meter.groupBy("serial", "usuario_nombre", "nombre_zona").agg(
        F.sum("total_lecturas").alias("total_lecturas"),
        F.sum("consumo_total").cast("decimal(20,2)").alias("consumo_total"),
        F.min("consumo_minimo").alias("consumo_minimo"),
        F.max("consumo_maximo").alias("consumo_maximo"),
    )
    return grouped.select(
        "serial", "usuario_nombre", "nombre_zona", "total_lecturas",
        mean6("consumo_total", "total_lecturas").alias("consumo_promedio"),
        "consumo_total", "consumo_minimo", "consumo_maximo",
    ).orderBy(F.col("nombre_zona").asc_nulls_last(), F.col("usuario_nombre").asc_nulls_last(),
              F.col("serial").asc_nulls_last())


def meter_consumption_stats(t: Tables, meter_ids: DataFrame, start=None, end=None) -> DataFrame:
    """Statistics of each requested meter over a period; 0 and nulls when it has none.

    Readings are aggregated per meter first, so however many meters are asked
    for, only per-meter partial results are shuffled.
    """
    readings = t.lecturas.where(in_range("fecha", start, end)).select("medidor_id", "fecha", "valor")
    stats = per_meter_totals(readings)
    return meter_ids.select("medidor_id").distinct().join(stats, "medidor_id", "left").select(
        "medidor_id",
        F.coalesce("total_lecturas", F.lit(0)).cast("bigint").alias("total_lecturas"),
        mean6("consumo_total", "total_lecturas").alias("consumo_promedio"),
        "consumo_minimo", "consumo_maximo",
        F.col("consumo_total").alias("total_consumo"),
    )


def active_meter_stats(t: Tables) -> DataFrame:
    """Every active meter with owner and zone names and lifetime reading statistics."""
    life = t.lecturas.where(F.col("medidor_id").isNotNull()).groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"), F.max("fecha").alias("ultima_lectura"),
    )
    meters = meter_dimensions(t).join(
        t.medidores.where(F.col("activo")).select("medidor_id"), "medidor_id", "left_semi"
    )
    return meters.join(life, "medidor_id", "left").select(
        "medidor_id", "serial", "ubicacion", "user_id", "usuario_nombre", "nombre_zona",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_lecturas"),
        "ultima_lectura",
        mean6("s", "n").alias("consumo_promedio"),
    ).orderBy(F.col("nombre_zona").asc_nulls_last(), F.col("serial").asc_nulls_last(), "medidor_id")


def _readings_per_meter(t: Tables) -> DataFrame:
    return t.lecturas.where(F.col("medidor_id").isNotNull()).groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("n_readings")
    )


def zone_coverage(t: Tables, by_day: DataFrame | None = None) -> DataFrame:
    """Every zone with its users, their meters and those meters' readings.

    Keys are unique, so the distinct counts are plain counts summed up the
    hierarchy reading -> meter -> user -> zone; no fan-out join is built.
    ``by_day`` holds counts ``n`` of each meter's readings, where a job keeps them.
    """
    readings = _readings_per_meter(t) if by_day is None else by_day.groupBy("medidor_id").agg(F.sum("n").alias("n_readings"))
    per_meter = t.medidores.select("medidor_id", "user_id").join(readings, "medidor_id", "left")
    per_user = per_meter.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_meters"), F.sum("n_readings").alias("n_readings"),
    )
    per_zone = (
        t.usuarios.where(F.col("zona_id").isNotNull()).select("user_id", "zona_id")
        .join(per_user, "user_id", "left")
        .groupBy("zona_id").agg(
            F.count(F.lit(1)).alias("u"), F.sum("n_meters").alias("m"), F.sum("n_readings").alias("r"),
        )
    )
    return t.zonas.join(per_zone, "zona_id", "left").select(
        "zona_id", "nombre_zona", "comuna", "region",
        F.coalesce("u", F.lit(0)).cast("bigint").alias("total_usuarios"),
        F.coalesce("m", F.lit(0)).cast("bigint").alias("total_medidores"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("total_lecturas"),
    ).orderBy("nombre_zona", "zona_id")


def zone_coverage_approx(t: Tables, lg_k: int = 14) -> DataFrame:
    """Zone coverage from mergeable HLL sketches of the distinct ids.

    Sketches are built per meter and unioned up to owners and zones, so the
    counts stay distinct even if a key were repeated, with no exact-distinct
    shuffle.  A zone with nothing below it reports exactly 0.
    """
    readings = t.lecturas.where(F.col("medidor_id").isNotNull()).groupBy("medidor_id").agg(
        F.hll_sketch_agg("lectura_id", lg_k).alias("sk_r")
    )
    per_meter = t.medidores.select("medidor_id", "user_id").join(readings, "medidor_id", "left")
    per_user = per_meter.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.hll_sketch_agg("medidor_id", lg_k).alias("sk_m"),
        F.hll_union_agg("sk_r", True).alias("sk_r"),
    )
    per_zone = (
        t.usuarios.where(F.col("zona_id").isNotNull()).select("user_id", "zona_id")
        .join(per_user, "user_id", "left")
        .groupBy("zona_id").agg(
            F.hll_sketch_agg("user_id", lg_k).alias("sk_u"),
            F.hll_union_agg("sk_m", True).alias("sk_m"),
            F.hll_union_agg("sk_r", True).alias("sk_r"),
        )
    )

    def estimate(c: str):
        return F.coalesce(F.hll_sketch_estimate(c).cast("double"), F.lit(0.0))

    return t.zonas.join(per_zone, "zona_id", "left").select(
        "zona_id", "nombre_zona", "comuna", "region",
        estimate("sk_u").alias("total_usuarios"),
        estimate("sk_m").alias("total_medidores"),
        estimate("sk_r").alias("total_lecturas"),
    ).orderBy("nombre_zona", "zona_id")


def zone_consumption(t: Tables, viewer: Viewer, start="2025-01-01", end=None) -> DataFrame:
    """Consumption per zone of the owners' meters, largest total first; admin only."""
    readings = t.lecturas.where(in_range("fecha", start, end)).select("medidor_id", "valor")
    per_meter = readings.groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    per_zone = (
        per_meter.join(t.medidores.select("medidor_id", "user_id"), "medidor_id")
        .join(t.usuarios.select("user_id", "zona_id"), "user_id")
        .groupBy("zona_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    out = F.broadcast(t.zonas.select("zona_id", "nombre_zona", "comuna", "region")).join(
        per_zone, "zona_id").select(
        "zona_id", "nombre_zona", "comuna", "region",
        F.col("n").cast("bigint").alias("total_lecturas"),
        mean2("s", "n").alias("consumo_promedio"),
        F.col("s").cast("decimal(20,2)").alias("consumo_total"),
    )
    if not viewer.is_admin:
        out = out.where(F.lit(False))
    return out.orderBy(F.col("consumo_total").desc_nulls_last(), "zona_id")


def monthly_consumption_by_zone(t: Tables) -> DataFrame:
    """Month-by-zone consumption over all readings; readings without a zone form their own group."""
    mes = F.trunc(F.to_date("fecha"), "month")
    per_meter_month = t.lecturas.groupBy("medidor_id", mes.alias("mes")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    meter_zone = (
        t.medidores.select("medidor_id", "user_id")
        .join(t.usuarios.select("user_id", F.col("zona_id").alias("uz")), "user_id", "left")
        .join(F.broadcast(t.zonas.select(F.col("zona_id").alias("uz"), "zona_id")), "uz", "left")
        .select("medidor_id", "zona_id")
    )
    grouped = per_meter_month.join(meter_zone, "medidor_id", "left").groupBy("zona_id", "mes").agg(
        F.sum("n").alias("n"), F.count("medidor_id").alias("m"), F.sum("s").alias("s"))
    return grouped.select(
        "zona_id", "mes",
        F.col("n").cast("bigint").alias("total_lecturas"),
        F.col("m").cast("bigint").alias("medidores_con_lectura"),
        F.col("s").cast("decimal(20,2)").alias("consumo_total"),
        mean2("s", "n").alias("consumo_promedio"),
    )


ALERT_REPORT_COLUMNS = ["alerta_id", "tipo", "mensaje", "fecha", "resuelta", "lectura_valor",
                        "medidor_serial", "usuario_nombre", "nombre_zona"]


def alert_report(t: Tables, viewer: Viewer, start, end, tipo: str | None = None) -> DataFrame:
    """Alerts whose own time lies in the range, with reading, meter, owner and zone."""
    alerts = t.alertas.where(in_range("fecha", start, end))
    if tipo is not None:
        alerts = alerts.where(F.col("tipo") == F.lit(tipo))
    alerts = visible_alerts(alerts, t.lecturas, t.medidores, viewer)
    readings = t.lecturas.select("lectura_id", "medidor_id", F.col("valor").alias("lectura_valor"))
    meters = t.medidores.select("medidor_id", F.col("serial").alias("medidor_serial"), "user_id")
    users = t.usuarios.select("user_id", F.col("nombre").alias("usuario_nombre"), "zona_id")
    zones = t.zonas.select("zona_id", "nombre_zona")
    return (
        alerts.select("alerta_id", "lectura_id", "tipo", "mensaje", "fecha", "resuelta")
        .join(readings, "lectura_id", "left")
        .join(meters, "medidor_id", "left")
        .join(users, "user_id", "left")
        .join(F.broadcast(zones), "zona_id", "left")
        .select(*ALERT_REPORT_COLUMNS)
        .orderBy(F.col("fecha").desc(), F.col("alerta_id").desc())
    )


def alert_report_summary(report: DataFrame, start, end) -> DataFrame:
    """Totals of an alert report and per-type counts; a null ``resuelta`` is pending."""
    resolved = F.coalesce(F.col("resuelta"), F.lit(False))
    per_type = report.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(resolved).alias("resueltas"),
        F.count_if(~resolved).alias("pendientes"),
    )
    stats_type = "struct<total:bigint,resueltas:bigint,pendientes:bigint>"
    return per_type.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_alertas"),
        F.coalesce(F.sum("resueltas"), F.lit(0)).cast("bigint").alias("total_resueltas"),
        F.coalesce(F.sum("pendientes"), F.lit(0)).cast("bigint").alias("total_pendientes"),
        F.map_from_entries(F.collect_list(F.struct(
            "tipo", F.struct("total", "resueltas", "pendientes").cast(stats_type))))
        .alias("estadisticas"),
    ).select(
        "total_alertas", "total_resueltas", "total_pendientes", "estadisticas",
        date_literal(start).alias("periodo_inicio"), date_literal(end).alias("periodo_fin"),
    )


def meter_health(t: Tables, as_of, high_threshold: int = 1000) -> DataFrame:
    """Per stored meter, the signals a field crew checks first.

    ``total_lecturas``, ``ultima_lectura``, ``dias_sin_lectura`` (days from the
    last reading's date to the clock's date, null without readings),
    ``lecturas_cero`` and ``lecturas_altas`` (above the high-consumption
    threshold), and ``alertas_pendientes`` (unresolved alerts on its readings).
    Readings are aggregated per meter and alerts per reading's meter before the
    join, so no meter's rows are gathered in one place.
    """
    per_meter = t.lecturas.where(F.col("medidor_id").isNotNull()).groupBy("medidor_id").agg(
        F.count(F.lit(1)).alias("total_lecturas"), F.max("fecha").alias("ultima_lectura"),
        F.count_if(F.col("valor") == 0).alias("lecturas_cero"),
        F.count_if(F.col("valor") > F.lit(high_threshold)).alias("lecturas_altas"))
    pending = (t.alertas.where(F.col("resuelta") == F.lit(False)).select("lectura_id")
               .join(t.lecturas.select("lectura_id", "medidor_id"), "lectura_id")
               .groupBy("medidor_id").agg(F.count(F.lit(1)).alias("alertas_pendientes")))
    out = (t.medidores.select("medidor_id", "serial", "activo")
           .join(per_meter, "medidor_id", "left").join(pending, "medidor_id", "left"))
    return out.select(
        "medidor_id", "serial", "activo",
        F.coalesce("total_lecturas", F.lit(0)).cast("bigint").alias("total_lecturas"),
        "ultima_lectura",
        F.datediff(date_literal(as_of), F.to_date("ultima_lectura")).alias("dias_sin_lectura"),
        F.coalesce("lecturas_cero", F.lit(0)).cast("bigint").alias("lecturas_cero"),
        F.coalesce("lecturas_altas", F.lit(0)).cast("bigint").alias("lecturas_altas"),
        F.coalesce("alertas_pendientes", F.lit(0)).cast("bigint").alias("alertas_pendientes"),
    )


def meter_reading_gaps(t: Tables, start, end, days: int = 30) -> DataFrame:
    """Stretches of more than ``days`` days without a reading that finish after ``start``.

    Readings up to ``end`` count.  Only the first and last reading of each meter and day
    can border such a stretch, so the window sees at most one row a meter and day.
    """
    order = F.struct("fecha", "lectura_id")
    daily = t.lecturas.where(F.col("medidor_id").isNotNull() & (F.col("fecha") <= ts_literal(end))).groupBy(
        "medidor_id", F.to_date("fecha").alias("dia")).agg(F.min("fecha").alias("first"), F.max(order).alias("last"))
    after = F.lead("first").over(Window.partitionBy("medidor_id").orderBy("dia"))
    gaps = daily.select("medidor_id", F.col("last.lectura_id").alias("lectura_id"), F.col("last.fecha").alias("desde"),
                        after.alias("hasta")).withColumn("fin", F.coalesce("hasta", ts_literal(end)))
    found = gaps.where((F.col("fin") > ts_literal(start)) & (F.col("fin") - F.col("desde") > F.expr(f"interval '{int(days)}' day")))
    return found.join(t.medidores.select("medidor_id", "serial"), "medidor_id", "left").select(
        "medidor_id", "serial", "lectura_id", "desde", "hasta", F.expr("cast(extract(day from fin - desde) as bigint)").alias("dias"))
