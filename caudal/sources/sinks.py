"""Writing tables: appends with ids and defaults, report-run log rows, staged results.

Appends write only the new rows as new files of the table; updates write a new
version of the table to a fresh folder, since Parquet files cannot be changed
in place.  New keys continue above the current maximum in a stated order (see
``caudal.operators.ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.periods import ts_literal
from caudal.operators.ranking import assign_ids, max_key
from caudal.schema import PRIMARY_KEYS, ROLE_READER, SCHEMAS


def column_defaults(table: str, as_of) -> dict[str, Column]:
    """Declared defaults of a table's columns; ``now`` is the run's ``as_of``."""
    now = ts_literal(as_of)
    common = {"created_at": now, "updated_at": now}
    per_table = {
        "zonasrurales": {},
        "usuarios": {"rol": F.lit(ROLE_READER), "activo": F.lit(True)},
        "medidores": {"activo": F.lit(True)},
        "lecturas": {"fecha": now, "sincronizado": F.lit(False)},
        "alertas": {"resuelta": F.lit(False), "fecha": now},
        "reportes": {"fecha_generacion": now},
    }[table]
    names = {f.name for f in SCHEMAS[table].fields}
    out = {k: v for k, v in common.items() if k in names}
    out.update(per_table)
    return out


def conform(table: str, rows: DataFrame, as_of, fill_defaults: bool = True) -> DataFrame:
    """Rows shaped as ``table``: declared column order and types, defaults for absent columns."""
    defaults = column_defaults(table, as_of) if fill_defaults else {}
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            c = F.col(field.name)
            if field.name in defaults:
                c = F.coalesce(c, defaults[field.name])
        elif field.name in defaults:
            c = defaults[field.name]
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def new_rows(table: str, existing: DataFrame, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows to insert into ``table`` with fresh keys above the current maximum, in ``order``."""
    key = PRIMARY_KEYS[table]
    ided = assign_ids(rows.drop(key) if key in rows.columns else rows, order, key,
                      max_key(existing, key))
    return ided


def append_rows(table: str, existing: DataFrame, rows: DataFrame, order: Sequence[Column | str],
                as_of) -> tuple[DataFrame, DataFrame]:
    """Insert rows: assign keys, fill defaults for absent columns.

    Returns ``(inserted, new_table)``; existing rows are unchanged.
    """
    inserted = conform(table, new_rows(table, existing, rows, order), as_of)
    return inserted, conform(table, existing, as_of, fill_defaults=False).unionByName(inserted)


def report_log_rows(existing: DataFrame, runs: DataFrame, as_of, order: Sequence[str] = (),
                    single: bool = False) -> DataFrame:
    """``reportes`` rows for report runs given as (user_id, tipo_reporte, parametros, resumen).

    With ``single`` (``runs`` is one aggregated row) the new id is simply the
    current maximum plus one.
    """
    if single:
        return conform("reportes", runs.withColumn("reporte_id", max_key(existing, "reporte_id") + 1), as_of)
    ordered = list(order) or ["user_id", "tipo_reporte", "parametros", "resumen"]
    rows = runs.select("user_id", "tipo_reporte", "parametros", "resumen", *[
        c for c in ordered if c not in ("user_id", "tipo_reporte", "parametros", "resumen")])
    ided = assign_ids(rows, [F.col(c).asc_nulls_first() for c in ordered], "reporte_id",
                      max_key(existing, "reporte_id"))
    return conform("reportes", ided, as_of)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path`` (refusing to overwrite by default)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and continue from the written copy (cuts lineage, no recompute)."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``; None only where nothing was written yet."""
    try:
        df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return df
