"""A log of table versions: which files form each table after each run.

Parquet files are never changed in place.  A run writes new files, and its commit lists all
files that now form each table, whether old or new.  The next run starts from the latest commit.
Files of a run that stopped before its commit belong to no version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators.ranking import checked_broadcast
from caudal.schema import PRIMARY_KEYS
from caudal.sources.sinks import read_written
from caudal.sources.tables import Tables

ENTRY = "name string, file string"
FEW_KEYS = 1_000_000


def latest_version(spark: SparkSession, log: str) -> tuple[int, dict[str, list[str]]]:
    """Number and files of the latest version in ``log``; 0 and no files before the first commit."""
    entries = read_written(spark, log, f"{ENTRY}, version int")
    version = entries and entries.agg(F.max("version")).first()[0]
    if not version:
        return 0, {}
    files: dict[str, list[str]] = {}
    for r in entries.where(F.col("version") == version).orderBy("name", "file").collect():
        files.setdefault(r.name, []).append(r.file)
    return version, files


def commit(spark: SparkSession, log: str, version: int, files: Mapping[str, Sequence[str]]) -> None:
    """Add ``version``, which must be new, to ``log``: all its entries appear at once, in one file."""
    rows = [(name, file) for name, paths in files.items() for file in paths]
    spark.createDataFrame(rows, ENTRY).coalesce(1).write.parquet(f"{log}/version={version}")


def rewrite_changed_files(t: Tables, name: str, keys: DataFrame, change: Callable[[Tables], DataFrame], path: str) -> Tables:
    """The tables after ``change`` has been applied to the rows of ``name`` whose key is in ``keys``.

    Only files that hold such rows are read whole and written anew, to ``path``; all others stay as they
    are.  ``change`` takes tables of which ``name`` holds the rows of those files, and returns their new rows.
    """
    key = PRIMARY_KEYS[name]
    wanted = checked_broadcast(keys.select(key).distinct().withColumn("_wanted", F.lit(True)), FEW_KEYS)
    found = (t.table(name).select(key, F.col("_metadata.file_path").alias("file")).join(wanted, key, "left")
             .groupBy("file").agg(F.coalesce(F.bool_or("_wanted"), F.lit(False)).alias("changed")).collect())
    changed = [unquote(r.file) for r in found if r.changed]
    if not changed:
        return t
    change(t.stored_as(name, changed)).write.parquet(path)
    return t.stored_as(name, [*[unquote(r.file) for r in found if not r.changed], path])
