"""Report runs: compute, log the run in ``reportes``, write the export, return the rows.

Each run reads the table folder ``root``, writes its outputs under a fresh run
folder (see ``caudal.session.new_run_dir``) and returns a DataFrame read back
from what it wrote, so the report is computed once.  Logging a run appends:
``<run>/reportes`` holds only the new log rows, and the log after the run is the
stored files plus these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.periods import to_datetime
from caudal.operators import late_readings as late
from caudal.operators import reports as rp
from caudal.operators import usage
from caudal.operators.alerts import consumption_anomaly_by_zone
from caudal.operators.forecast import zone_demand_forecast
from caudal.schema import CENTRAL_ADMIN, Viewer
from caudal.session import checkpoint_root, new_run_dir
from caudal.sources import exports
from caudal.sources.sinks import report_log_rows, stage, write_parquet
from caudal.sources.tables import Tables

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"
RUN_CLOCK = "2025-01-01 00:00:00"


def _day(value) -> str:
    return to_datetime(value).date().isoformat()


def consumption_run_log(t: Tables, viewer: Viewer, report: DataFrame, start, end, as_of,
                        zona_id=None, user_id=None) -> DataFrame:
    """The ``reportes`` row logging one consumption report run."""
    given = {"start_date": ("del", start), "end_date": ("al", end)}
    given = {k: (word, _day(v)) for k, (word, v) in given.items() if v is not None}
    period = "".join(f" {word} {day}" for word, day in given.values())
    params = [F.lit(day).alias(k) for k, (_, day) in given.items()]
    if zona_id is not None:
        params.append(F.lit(str(zona_id)).alias("zona_id"))
    if user_id is not None:
        params.append(F.lit(int(user_id)).cast("bigint").alias("user_id"))
    runs = report.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(viewer.user_id).cast("bigint").alias("user_id"),
        F.lit("consumo").alias("tipo_reporte"),
        F.to_json(F.struct(*params)).alias("parametros"),
        F.format_string(f"Reporte de consumo{period}. %d medidores analizados.",
                        F.col("n")).alias("resumen"),
    )
    return report_log_rows(t.reportes, runs, as_of, single=True)


def run_consumption_report(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                           start=YEAR_START, end=YEAR_END, zona_id: int | None = None,
                           user_id: int | None = None, as_of=RUN_CLOCK,
                           out_dir: str | None = None) -> DataFrame:
    """Consumption report run: rows, logged run in ``reportes``, JSON Lines export.

    Writes ``report`` (Parquet), ``reportes`` (the log with the new row appended)
    and ``export`` (one JSON object per row, in report order).
    """
    t = Tables(spark, root)
    run = new_run_dir(spark, "consumption_report", out_dir)
    report = stage(spark, rp.consumption_report(t, viewer, start, end, zona_id, user_id),
                   f"{run}/report")
    write_parquet(consumption_run_log(t, viewer, report, start, end, as_of, zona_id, user_id),
                  f"{run}/reportes")
    exports.report_json_text(report).write.text(f"{run}/export")
    return report.orderBy(*exports.report_order())


def run_consumption_summary(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                            start=YEAR_START, end=YEAR_END) -> DataFrame:
    """One-row summary of the consumption report."""
    t = Tables(spark, root)
    return rp.consumption_summary(rp.consumption_report(t, viewer, start, end), start, end)


def run_consumption_csv_export(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                               start=YEAR_START, end=YEAR_END, as_of=RUN_CLOCK,
                               out_dir: str | None = None) -> DataFrame:
    """The CSV export as ``(n, line)``; also written as ``reporte_consumo_<date>.csv``."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "consumption_csv", out_dir)
    report = stage(spark, rp.consumption_report(t, viewer, start, end), f"{run}/report")
    lines = stage(spark, exports.consumption_csv_lines(report, rp.consumption_summary(report, start, end)),
                  f"{run}/lines")
    exports.write_ordered_lines(lines, f"{run}/{exports.csv_file_name(as_of)}")
    return lines.orderBy("n")


def run_report_json_export(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                           start=YEAR_START, end=YEAR_END, as_of=RUN_CLOCK,
                           out_dir: str | None = None) -> DataFrame:
    """Detail rows as JSON objects ``(rn, datos)``; the header file holds the run row and summary."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "report_json", out_dir)
    report = stage(spark, rp.consumption_report(t, viewer, start, end), f"{run}/report")
    log = consumption_run_log(t, viewer, report, start, end, as_of)
    summary = rp.consumption_summary(report, start, end)
    exports.report_json_header(log, summary).write.text(f"{run}/header")
    rows = stage(spark, exports.report_json_rows(report), f"{run}/rows")
    rows.select("datos").write.text(f"{run}/datos")
    return rows.orderBy("rn")


def run_log_report(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                   start=YEAR_START, end=YEAR_END, as_of=RUN_CLOCK,
                   out_dir: str | None = None) -> DataFrame:
    """The ``reportes`` table after logging one consumption report run."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "log_report", out_dir)
    report = rp.consumption_report(t, viewer, start, end)
    logged = stage(spark, consumption_run_log(t, viewer, report, start, end, as_of), f"{run}/reportes")
    return t.reportes.unionByName(logged)


def alert_run_log(t: Tables, viewer: Viewer, report: DataFrame, start, end, tipo: str | None, as_of) -> DataFrame:
    """The new ``reportes`` row of an alert report run."""
    params = [F.lit(_day(start)).alias("start_date"), F.lit(_day(end)).alias("end_date")]
    if tipo is not None:
        params.append(F.lit(tipo).alias("tipo"))
    runs = report.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(viewer.user_id).cast("bigint").alias("user_id"), F.lit("alertas").alias("tipo_reporte"),
        F.to_json(F.struct(*params)).alias("parametros"),
        F.format_string(f"Resumen de alertas del {_day(start)} al {_day(end)}. %d alertas encontradas.",
                        F.col("n")).alias("resumen"),
    )
    return report_log_rows(t.reportes, runs, as_of, single=True)


def run_alert_report_json_export(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                                 start=YEAR_START, end=YEAR_END, tipo: str | None = None, as_of=RUN_CLOCK,
                                 out_dir: str | None = None) -> DataFrame:
    """Alerts as JSON objects ``(rn, alerta)``; the header file holds the run row and summary."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "alert_report_json", out_dir)
    report = stage(spark, rp.alert_report(t, viewer, start, end, tipo), f"{run}/report")
    log = stage(spark, alert_run_log(t, viewer, report, start, end, tipo, as_of), f"{run}/reportes")
    exports.report_json_header(log, rp.alert_report_summary(report, start, end)).write.text(f"{run}/header")
    rows = stage(spark, exports.alert_json_rows(report), f"{run}/rows")
    rows.select("alerta").write.text(f"{run}/alertas")
    return rows.orderBy("rn")


def run_meter_reading_gaps(spark: SparkSession, root: str, start="2024-04-01", end="2024-09-30",
                           days: int = 30) -> DataFrame:
    """Stretches of more than ``days`` days without readings, per meter."""
    return rp.meter_reading_gaps(Tables(spark, root), start, end, days)


def run_consumption_anomaly_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings that raise each alert type, per zone and day."""
    return consumption_anomaly_by_zone(Tables(spark, root))


def run_alert_report(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                     start=YEAR_START, end=YEAR_END, tipo: str | None = None, as_of=RUN_CLOCK,
                     out_dir: str | None = None) -> DataFrame:
    """Alert report run: rows, and a logged ``alertas`` run in ``reportes``."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "alert_report", out_dir)
    report = stage(spark, rp.alert_report(t, viewer, start, end, tipo), f"{run}/report")
    write_parquet(alert_run_log(t, viewer, report, start, end, tipo, as_of), f"{run}/reportes")
    return report.orderBy(F.col("fecha").desc(), F.col("alerta_id").desc())


def run_alert_report_summary(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                             start=YEAR_START, end=YEAR_END, tipo: str | None = None) -> DataFrame:
    """Totals and per-type counts of the alert report."""
    t = Tables(spark, root)
    return rp.alert_report_summary(rp.alert_report(t, viewer, start, end, tipo), start, end)


def run_consumption_by_serial(spark: SparkSession, root: str, start="2024-03-01", end="2024-06-30",
                              zona_id: int | None = None, viewer: Viewer = CENTRAL_ADMIN,
                              as_of=RUN_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Statistics by serial, owner and zone name; the run is logged in ``reportes``."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "consumption_by_serial", out_dir)
    stats = stage(spark, rp.consumption_by_serial(t, start, end, zona_id), f"{run}/stats")
    given = {"start_date": ("del", start), "end_date": ("al", end)}
    given = {k: (word, _day(v)) for k, (word, v) in given.items() if v is not None}
    period = "".join(f" {word} {day}" for word, day in given.values())
    params = [F.lit(day).alias(k) for k, (_, day) in given.items()]
    if zona_id is not None:
        params.append(F.lit(str(zona_id)).alias("zona_id"))
    runs = stats.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(viewer.user_id).cast("bigint").alias("user_id"), F.lit("consumo").alias("tipo_reporte"),
        F.to_json(F.struct(*params)).alias("parametros"),
        F.format_string(f"Reporte de consumo{period}. %d medidores analizados.", F.col("n")).alias("resumen"),
    )
    write_parquet(report_log_rows(t.reportes, runs, as_of, single=True), f"{run}/reportes")
    return stats.orderBy(F.col("nombre_zona").asc_nulls_last(), F.col("usuario_nombre").asc_nulls_last(),
                         F.col("serial").asc_nulls_last())


def run_meter_consumption_stats(spark: SparkSession, root: str, start=YEAR_START,
                                end=YEAR_END) -> DataFrame:
    """Statistics of every meter in ``medidores`` over the period."""
    t = Tables(spark, root)
    return rp.meter_consumption_stats(t, t.medidores.select("medidor_id"), start, end)


def run_active_meter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Active meters with owner and zone names and lifetime reading statistics."""
    return rp.active_meter_stats(Tables(spark, root))


def run_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every zone with its users, their meters and those meters' readings."""
    return rp.zone_coverage(Tables(spark, root))


def run_zone_coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    """Zone coverage from mergeable distinct-count sketches."""
    return rp.zone_coverage_approx(Tables(spark, root))


def run_zone_consumption(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                         start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Consumption per owner zone over a date range, largest first; admin only."""
    return rp.zone_consumption(Tables(spark, root), viewer, start, end)


def run_monthly_consumption_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-zone consumption over all readings."""
    return rp.monthly_consumption_by_zone(Tables(spark, root))


def run_consumption_reports_all_zones(spark: SparkSession, root: str, viewer: Viewer = CENTRAL_ADMIN,
                                      start="2024-06-01", end="2024-07-01", as_of=RUN_CLOCK,
                                      out_dir: str | None = None) -> DataFrame:
    """Monthly batch: every zone's consumption report, one folder and one logged run per zone."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "consumption_reports_all_zones", out_dir)
    reports = stage(spark, rp.consumption_by_zone_reports(t, start, end), f"{run}/all")
    write_parquet(reports, f"{run}/by_zone", partition_by=["report_zona_id"])
    per_zone = reports.groupBy("report_zona_id").agg(F.count(F.lit(1)).alias("n"))
    runs = t.zonas.select("zona_id").join(
        per_zone.withColumnRenamed("report_zona_id", "zona_id"), "zona_id", "left").select(
        F.lit(viewer.user_id).cast("bigint").alias("user_id"), F.lit("consumo").alias("tipo_reporte"),
        F.to_json(F.struct(F.lit(_day(start)).alias("start_date"), F.lit(_day(end)).alias("end_date"),
                           F.col("zona_id").cast("string").alias("zona_id"))).alias("parametros"),
        F.format_string(f"Reporte de consumo del {_day(start)} al {_day(end)}. %d medidores analizados.",
                        F.coalesce("n", F.lit(0))).alias("resumen"),
        "zona_id",
    )
    write_parquet(report_log_rows(t.reportes, runs, as_of, order=["zona_id"]), f"{run}/reportes")
    return reports


def run_meter_health(spark: SparkSession, root: str, as_of="2024-12-31 12:00:00") -> DataFrame:
    """Per-meter health signals for field maintenance at a clock."""
    return rp.meter_health(Tables(spark, root), as_of)


def run_sync_delay_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """How long readings take to reach the service, per zone and month."""
    return late.sync_delay_by_zone(Tables(spark, root))


def run_report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every logged consumption report with what was known when it ran and what is known now."""
    checkpoint_root(spark)
    return late.report_restatements(Tables(spark, root))


def run_zone_demand_forecast(spark: SparkSession, root: str, start="2024-12-01", days: int = 28) -> DataFrame:
    """Forecast of each zone's daily consumption for four weeks."""
    return zone_demand_forecast(Tables(spark, root), start, days)


def run_daily_demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Water used per zone and day, each reading's consumption spread over the time it covers."""
    return usage.daily_demand_by_zone(Tables(spark, root))


def run_owner_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """One statement per meter owner and month with readings."""
    return usage.owner_monthly_statements(Tables(spark, root))
