"""Readings that reach the service late: how late, and which earlier reports they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.operators.ranking import checked_broadcast, task_count
from caudal.sources.tables import Tables

SUM = "decimal(20,2)"
FEW_SCOPES = 1_000_000


def _owner_zones(t: Tables) -> DataFrame:
    return t.medidores.select("medidor_id", "user_id").join(t.usuarios.select("user_id", "zona_id"), "user_id", "left")


def sync_delay_by_zone(t: Tables) -> DataFrame:
    """Median, 95th percentile and maximum of the time from the field to the service, per zone and month.

    Delays are whole seconds.  Readings are counted for each distinct delay before percentiles
    are taken, so a group's size is bounded by the range of its delays and not by its readings.
    """
    # Parts of the interval, since a cast to seconds would depend on the session's time zone.
    delay = F.floor(F.expr("""extract(day from created_at - fecha) * 86400 + extract(hour from created_at - fecha) * 3600
        + extract(minute from created_at - fecha) * 60 + extract(second from created_at - fecha)""")).cast("bigint")
    per_meter = t.lecturas.where(F.col("created_at").isNotNull()).groupBy(
        "medidor_id", F.trunc("fecha", "month").alias("mes"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_meter.join(_owner_zones(t), "medidor_id", "left").groupBy("zona_id", "mes", "delay").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("zona_id", "mes")
    ranked = counts.withColumns({"upto": F.sum("n").over(group.orderBy("delay")), "total": F.sum("n").over(group)})

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("delay")))

    return ranked.groupBy("zona_id", "mes").agg(
        F.sum("n").alias("total_lecturas"), reached(50).alias("retraso_mediano"), reached(95).alias("retraso_p95"),
        F.max("delay").alias("retraso_maximo"))


def logged_consumption_reports(t: Tables) -> DataFrame:
    """Consumption reports whose parameters hold two dates: their period, and whose readings they cover.

    ``scope`` is ``all``, an owner (``user 7``) or a zone (``zone 3``); null where nobody's readings fit.
    """
    p = F.from_json("parametros", "start_date string, end_date string, user_id string, zona_id string")
    runs = t.reportes.where((F.col("tipo_reporte") == "consumo") & F.ltrim("parametros").startswith("{")).select(
        "reporte_id", "fecha_generacion", p.alias("p"))

    def day(name: str) -> Column:
        text = F.col(f"p.{name}")
        return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))

    def number(name: str) -> Column:
        return F.trim(f"p.{name}").try_cast("bigint")

    dated = runs.select("reporte_id", "fecha_generacion", day("start_date").alias("desde"), day("end_date").alias("hasta"),
                        F.coalesce(F.col("p.user_id") != "", F.lit(False)).alias("by_user"), number("user_id").alias("user_id"),
                        F.coalesce(F.col("p.zona_id") != "", F.lit(False)).alias("by_zone"), number("zona_id").alias("zone")).where(
        "desde is not null and hasta is not null")
    # A meter's zone is its owner's, so an owner and a zone together mean the owner or nobody.
    known = dated.join(t.usuarios.select("user_id", "zona_id"), "user_id", "left")
    scope = (F.when(F.col("by_user") & F.col("by_zone") & ~F.col("zone").eqNullSafe(F.col("zona_id")), None)
             .when(F.col("by_user"), F.concat(F.lit("user "), "user_id"))
             .when(F.col("by_zone"), F.concat(F.lit("zone "), "zone")).otherwise(F.lit("all")))
    return known.select("reporte_id", "fecha_generacion", "desde", "hasta", scope.alias("scope"))


def report_restatements(t: Tables) -> DataFrame:
    """Every logged consumption report: what was stored of its period when it ran, and what is now.

    Each report asks, for every day that it covers, how many readings of that day had arrived by
    the time it ran.  Questions and readings of a day are merged in the order of time and answered
    by running sums, so no report meets single readings.  The sums run within each hour of arrival and start
    from the totals of earlier hours, which keeps a busy day from being one task's work.
    """
    reports = logged_consumption_reports(t).checkpoint()
    # Periods end at midnight: a day's readings at 00:00:00 sharp are a part of their own.
    part = F.array(F.lit(0), F.lit(1))
    asked = (reports.where("scope is not null and desde <= hasta")
             .select("reporte_id", "scope", "hasta", F.col("fecha_generacion").alias("at"),
                     F.explode(F.sequence("desde", "hasta")).alias("dia"))
             .select("*", F.explode(part).alias("later")).where("dia < hasta or later = 0").drop("hasta"))
    place = ["scope", "dia", "later"]

    scopes = checked_broadcast(reports.select("scope").where("scope is not null").distinct(), FEW_SCOPES)
    day = F.to_date("fecha")
    readings = t.lecturas.select("medidor_id", day.alias("dia"), (F.col("fecha") > day.cast("timestamp_ntz")).cast("int").alias("later"),
                                 F.col("created_at").alias("at"), "valor")
    covered = F.array_compact(F.array(F.lit("all"), F.concat(F.lit("user "), "user_id"), F.concat(F.lit("zone "), "zona_id")))
    # Hardly two readings arrive at the same moment, so there are more sums than readings: they are dealt to enough tasks first.
    stored = (readings.join(_owner_zones(t), "medidor_id", "left").select("dia", "later", "at", "valor", F.explode(covered).alias("scope"))
              .join(scopes, "scope", "left_semi").repartition(task_count(t.lecturas), *place, "at")
              .groupBy(*place, "at").agg(F.count(F.lit(1)).alias("n"), F.sum("valor").cast(SUM).alias("s")))

    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    events = stored.select(*place, "at", "n", "s", F.lit(None).cast("bigint").alias("reporte_id")).unionByName(
        asked.select(*place, "at", F.lit(0).cast("bigint").alias("n"), F.lit(0).cast(SUM).alias("s"), "reporte_id")).withColumn("hour", hour)
    # Readings of unknown arrival (null) sort first, and those of a report's very moment count for it.
    sweep = Window.partitionBy(*place, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = events.withColumns({"n": F.sum("n").over(sweep), "s": F.sum("s").over(sweep)}).where("reporte_id is not null")
    hours = events.groupBy(*place, "hour").agg(F.sum("n").alias("hn"), F.sum("s").alias("hs"))
    whole = Window.partitionBy(*place)
    earlier = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hours.select(*place, "hour", F.coalesce(F.sum("hn").over(earlier), F.lit(0)).alias("before_n"),
                          F.coalesce(F.sum("hs").over(earlier), F.lit(0)).alias("before_s"),
                          F.sum("hn").over(whole).alias("all_n"), F.sum("hs").over(whole).alias("all_s"))
    found = answers.join(totals, [*place, "hour"]).groupBy("reporte_id").agg(
        F.sum(F.col("n") + F.col("before_n")).alias("then_n"), F.sum("all_n").alias("all_n"),
        F.sum(F.col("s") + F.col("before_s")).alias("then_s"), F.sum("all_s").alias("all_s"))

    def or_zero(name: str, kind: str, alias: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(alias)

    return reports.join(found, "reporte_id", "left").select(
        "reporte_id", "fecha_generacion", or_zero("then_n", "bigint", "lecturas_entonces"), or_zero("all_n", "bigint", "lecturas_actuales"),
        or_zero("then_s", SUM, "consumo_entonces"), or_zero("all_s", SUM, "consumo_actual"))
