"""Small builders shared by the tests: in-memory tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

from caudal.schema import SCHEMAS
from caudal.sources.tables import Tables

PLANS = Path(__file__).resolve().parent.parent / "caudal" / "plans"
TABLE_NAMES = list(SCHEMAS)


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` from dicts; absent columns are null."""
    fields = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def tables(spark, **given) -> Tables:
    """In-memory ``Tables``: every table empty unless given as a list of dicts."""
    t = Tables(spark, "/nonexistent")
    for name in TABLE_NAMES:
        t = t.override(name, frame(spark, name, given.get(name, [])))
    return t


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("D", str(v.normalize()))
    if isinstance(v, float):
        return ("F", repr(v))
    if isinstance(v, int):
        return ("I", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("T", v.isoformat())
    if isinstance(v, dict):
        return ("M", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("M", tuple(sorted((k, norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def reference_rows(folder: Path, name: str) -> list:
    con = duckdb.connect()
    for table in TABLE_NAMES:
        p = folder / f"{table}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{p}')")
    sql = (PLANS / f"{name}.sql").read_text()
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def spark_rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
