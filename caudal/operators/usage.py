"""Who used how much water, and when: demand by day, statements for owners, use by past owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.periods import seconds_between, ts_literal
from caudal.operators.maintenance import OK, meter_patch_fields
from caudal.operators.ranking import previous_in_time, task_count
from caudal.sources.tables import Tables

SUM = "decimal(20,2)"


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_lecturas"), F.sum("valor").cast(SUM).alias("consumo_total")]


def daily_demand_by_zone(t: Tables) -> DataFrame:
    """Water used per zone and day, each reading's consumption spread over the time it covers.

    A reading covers the time since its meter's previous one, and each day gets the part of ``valor`` that
    matches its part of that time.  A meter's first reading, one at the same time as the previous and one without
    a meter count on their own day.  The times of one meter do not overlap, so it has at most as many
    rows as days and readings.  Those rows are many more than the readings, so each task gets a bounded number of readings.
    """
    readings = t.lecturas.select("lectura_id", "medidor_id", "fecha", "valor")
    known = previous_in_time(readings.where(F.col("medidor_id").isNotNull()), "medidor_id", "fecha", ["lectura_id"], ["fecha"],
                             partitions=task_count(t.lecturas))
    start = F.coalesce("previous.fecha", "fecha")
    spread = F.col("fecha") > start
    # What ends at midnight leaves nothing for the day that begins then.
    last = F.to_date(F.when(spread, F.col("fecha") - F.expr("interval 1 microsecond")).otherwise(F.col("fecha")))
    days = known.select("medidor_id", "fecha", "valor", start.alias("start"), spread.alias("spread"),
                        F.explode(F.sequence(F.to_date(start), last)).alias("dia"))
    midnight = F.col("dia").cast("timestamp_ntz")
    inside = seconds_between(F.greatest("start", midnight), F.least("fecha", midnight + F.expr("interval 1 day")))
    part = F.when(F.col("spread"), F.col("valor").cast("double") * inside / seconds_between(F.col("start"), F.col("fecha")))
    per_meter = days.groupBy("medidor_id", "dia").agg(F.sum(F.coalesce(part, F.col("valor").cast("double"))).alias("consumo"))
    without = readings.where(F.col("medidor_id").isNull()).groupBy("medidor_id", F.to_date("fecha").alias("dia")).agg(
        F.sum(F.col("valor").cast("double")).alias("consumo"))
    zones = t.medidores.select("medidor_id", "user_id").join(t.usuarios.select("user_id", "zona_id"), "user_id", "left")
    return per_meter.unionByName(without).join(zones, "medidor_id", "left").groupBy("zona_id", "dia").agg(
        F.sum("consumo").alias("consumo"))


def owner_monthly_statements(t: Tables) -> DataFrame:
    """One statement per owner and month with readings.

    Holds the owner's readings and consumption with the same figures for each meter, the consumption of the month before, the
    median consumption of the owners of the zone in that month and the number of pending alerts.  Readings are
    summed per meter and month before anything is joined.
    """
    month = F.trunc("fecha", "month").alias("mes")
    per_meter = t.lecturas.groupBy("medidor_id", month).agg(*_totals())
    pending = t.alertas.where(~F.col("resuelta")).groupBy("lectura_id").agg(F.count(F.lit(1)).alias("n"))
    alerts = t.lecturas.select("lectura_id", "medidor_id", month).join(pending, "lectura_id").groupBy("medidor_id", "mes").agg(
        F.sum("n").alias("pendientes"))
    owners = t.medidores.select("medidor_id", "serial", "user_id").join(t.usuarios.select("user_id", "nombre", "zona_id"), "user_id")
    meter = F.struct("medidor_id", "serial", "total_lecturas", "consumo_total")
    rows = per_meter.join(alerts, ["medidor_id", "mes"], "left").join(owners, "medidor_id").groupBy(
        "user_id", "nombre", "zona_id", "mes").agg(
        F.sum("total_lecturas").alias("total_lecturas"), F.sum("consumo_total").cast(SUM).alias("consumo_total"),
        F.array_sort(F.collect_list(meter)).alias("medidores"),
        F.coalesce(F.sum("pendientes"), F.lit(0)).alias("alertas_pendientes"))
    mine = Window.partitionBy("user_id").orderBy("mes")
    before = F.when(F.lag("mes").over(mine) == F.add_months("mes", -1), F.lag("consumo_total").over(mine))

    group = Window.partitionBy("zona_id", "mes")
    ranked = rows.where(F.col("zona_id").isNotNull()).select("zona_id", "mes", "consumo_total").withColumns({
        "rank": F.row_number().over(group.orderBy("consumo_total")), "n": F.count(F.lit(1)).over(group)})
    middle = F.col("rank").isin(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    median = ranked.where(middle).groupBy("zona_id", "mes").agg(
        (F.sum("consumo_total") / F.count(F.lit(1))).cast("decimal(21,3)").alias("mediana_zona"))
    return rows.withColumn("consumo_anterior", before).join(median, ["zona_id", "mes"], "left").select(
        "user_id", "nombre", "zona_id", "mes", "total_lecturas", "consumo_total", "medidores", "consumo_anterior",
        "mediana_zona", "alertas_pendientes")


def ownership_periods(t: Tables, outcomes: DataFrame) -> DataFrame:
    """``(medidor_id, user_id, desde, hasta)``: who owned each meter when; null ends are open.

    ``outcomes`` are the judged meter patches with their ``requested_at``.  Of the patches that hold at a time, the one with the
    greatest ``seq`` names the owner, so one that comes after a later request changes nothing.
    """
    changes = outcomes.where((F.col("estado") == OK) & meter_patch_fields()["user_id"]).select(
        "medidor_id", "user_id", F.col("requested_at").alias("desde"), "seq")
    start = t.medidores.select("medidor_id", "user_id", F.lit(None).cast("timestamp_ntz").alias("desde"), F.lit(-1).cast("bigint").alias("seq"))
    # Meter patches are entered by people, so one meter has few of them.
    order = Window.partitionBy("medidor_id").orderBy(F.col("desde").asc_nulls_first(), F.col("seq").desc())
    newest = F.max("seq").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return start.unionByName(changes).withColumn("newest", newest).where(F.col("seq") == F.col("newest")).select(
        "medidor_id", "user_id", "desde", F.lead("desde").over(order).alias("hasta"))


def consumption_by_past_owner(t: Tables, outcomes: DataFrame) -> DataFrame:
    """Readings and consumption of each meter for each owner it had when they were taken.

    Readings meet the periods of their meter month by month, which divides a meter with very many readings.
    """
    span = t.lecturas.agg(F.min("fecha"), F.max("fecha")).first()
    first, last = (F.trunc(ts_literal(x or "2000-01-01"), "month") for x in span)
    a, b = F.greatest(first, F.trunc("desde", "month")), F.least(last, F.trunc("hasta", "month"))
    months = F.when(a <= b, F.sequence(a, b, F.expr("interval 1 month")))
    periods = ownership_periods(t, outcomes).withColumn("mes", F.explode(months)).alias("p")
    readings = t.lecturas.select("medidor_id", "fecha", "valor", F.trunc("fecha", "month").alias("mes")).alias("l")
    same = ((F.col("l.medidor_id") == F.col("p.medidor_id")) & (F.col("l.mes") == F.col("p.mes"))
            & (F.col("p.desde").isNull() | (F.col("fecha") >= F.col("desde")))
            & (F.col("p.hasta").isNull() | (F.col("fecha") < F.col("hasta"))))
    return readings.join(periods, same).groupBy("l.medidor_id", "p.user_id").agg(
        *_totals(), F.min("fecha").alias("primera_lectura"), F.max("fecha").alias("ultima_lectura"))
