"""Report exports: the service's CSV layout and JSON documents.

Spark's own CSV writer quotes differently from the layout users already load
(header and numbers bare, text and timestamps always quoted, numbers without
trailing zeros), so the lines are built as a column and written in order as
text part files whose concatenation, in part order, is the CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.exact import plain_double, plain_number
from caudal.functions.periods import to_datetime
from caudal.operators.ranking import global_row_number

CSV_HEADER = (
    "Serial Medidor,Ubicación,Usuario,Zona Rural,Total Lecturas,Consumo Promedio,"
    "Consumo Total,Consumo Mínimo,Consumo Máximo,Primera Lectura,Última Lectura"
)
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

def report_order() -> list[Column]:
    """Order of consumption report rows: zone name, owner name, serial (nulls last), meter id."""
    return [
        F.col("nombre_zona").asc_nulls_last(), F.col("usuario_nombre").asc_nulls_last(),
        F.col("serial").asc_nulls_last(), F.col("medidor_id").asc_nulls_last(),
    ]


def quoted(c: Column | str) -> Column:
    """Text in double quotes with inner quotes doubled; null gives ``""``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit('"'), F.replace(F.coalesce(col, F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))


def iso_millis(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, ISO_MILLIS)


def consumption_csv_lines(report: DataFrame, summary: DataFrame) -> DataFrame:
    """The CSV file of a consumption report as ``(n, line)``, n being the 1-based line number."""
    body = global_row_number(report, report_order(), "rn").select(
        (F.col("rn") + 1).alias("n"),
        F.concat_ws(
            ",",
            quoted("serial"), quoted("ubicacion"), quoted("usuario_nombre"), quoted("nombre_zona"),
            F.col("total_lecturas").cast("string"),
            plain_number("consumo_promedio"), plain_number("consumo_total"),
            plain_number("consumo_minimo"), plain_number("consumo_maximo"),
            quoted(iso_millis("primera_lectura")), quoted(iso_millis("ultima_lectura")),
        ).alias("line"),
    )
    r = F.col("total_medidores")
    tail = summary.select(F.inline(F.array(
        F.struct((r + 2).alias("n"), F.lit("").alias("line")),
        F.struct((r + 3).alias("n"), F.lit("RESUMEN GENERAL").alias("line")),
        F.struct((r + 4).alias("n"), F.concat(F.lit("Total Medidores,"), r.cast("string")).alias("line")),
        F.struct((r + 5).alias("n"), F.concat(F.lit("Total Lecturas,"),
                                              F.col("total_lecturas").cast("string")).alias("line")),
        F.struct((r + 6).alias("n"), F.concat(F.lit("Consumo Total,"),
                                              plain_number("consumo_total")).alias("line")),
        F.struct((r + 7).alias("n"), F.concat(
            F.lit("Consumo Promedio Global,"),
            F.coalesce(plain_double("consumo_promedio_global"), F.lit("NaN"))).alias("line")),
    )))
    header = summary.select(F.lit(1).cast("bigint").alias("n"), F.lit(CSV_HEADER).alias("line"))
    return header.unionByName(body).unionByName(tail.select(F.col("n").cast("bigint"), "line"))


def csv_file_name(as_of) -> str:
    """``reporte_consumo_<date>.csv`` for the run's clock."""
    return f"reporte_consumo_{to_datetime(as_of).date().isoformat()}.csv"


def write_ordered_lines(lines: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``(n, line)`` as text part files; reading the parts in name order gives the file."""
    n = partitions or max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    (lines.repartitionByRange(n, "n").sortWithinPartitions("n").select("line")
     .write.mode("errorifexists").text(path))
    return path


def report_json_text(report: DataFrame) -> DataFrame:
    """Each report row as a JSON object (nulls omitted), sorted in report order."""
    return report.orderBy(*report_order()).select(F.to_json(
        F.struct(*report.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}).alias("datos"))


def report_json_rows(report: DataFrame) -> DataFrame:
    """Each report row as a JSON object ``datos`` (nulls omitted) with its 1-based position ``rn``."""
    ranked = global_row_number(report, report_order(), "rn")
    return ranked.select("rn", F.to_json(F.struct(*report.columns),
                                         {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
                         .alias("datos"))


def report_json_header(log_row: DataFrame, summary: DataFrame) -> DataFrame:
    """One row ``{"reporte": <log row>, "resumen": <summary>}`` as JSON text."""
    reporte = log_row.select(F.struct(*log_row.columns)).scalar()
    return summary.select(F.to_json(F.struct(
        reporte.alias("reporte"), F.struct(*summary.columns).alias("resumen"))).alias("json"))


ALERT_KEYS = ("tipo", "mensaje", "fecha", "resuelta", "lectura_valor", "medidor_serial", "usuario_nombre", "nombre_zona")


def alert_json_rows(report: DataFrame) -> DataFrame:
    """Each alert as a JSON object ``alerta`` (nulls kept) with its 1-based position ``rn``, newest first."""
    ranked = global_row_number(report, [F.col("fecha").desc(), F.col("alerta_id").desc()], "rn")
    keys = [iso_millis("fecha").alias("fecha") if k == "fecha" else F.col(k) for k in ALERT_KEYS]
    return ranked.select("rn", F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("alerta"))
