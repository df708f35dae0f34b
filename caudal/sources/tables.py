"""Typed scans of the stored tables and raw inputs.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  A scan checks the
file schema against the declared one and refuses a mismatch instead of
inferring or silently widening types; columns outside the declaration (such as
credentials) are never selected.  Scans stay lazy, so Catalyst prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from caudal.schema import SCHEMAS
from caudal.session import ship_package

FOOTER_TASKS = 1000


class SchemaMismatchError(ValueError):
    """A stored file's column types differ from the declared schema."""


def table_path(root, name: str) -> str:
    """``<root>/<name>.parquet``; ``root`` may be a string, a URI or a path object."""
    return f"{str(root).rstrip('/')}/{name}.parquet"


def schema_problems(found: StructType, declared: StructType) -> str:
    """Declared columns that ``found`` lacks or types differently, as text; empty if there are none."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"{field.name}: missing")
        elif got != field.dataType:
            problems.append(f"{field.name}: {got.simpleString()} != {field.dataType.simpleString()}")
    return "; ".join(problems)


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatchError`` when a declared column is missing or typed differently."""
    if problems := schema_problems(found, declared):
        raise SchemaMismatchError(f"{name}: {problems}")


def check_footers(spark: SparkSession, name: str, files: Sequence[str], declared: StructType) -> None:
    """Check the footer of every file, in one Spark job over the list of files."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                system, path = ((fs.LocalFileSystem(), unquote(re.sub("^file:/+", "/", file))) if file.startswith("file:")
                                else fs.FileSystem.from_uri(file))
                found = from_arrow_schema(pq.read_schema(system.open_input_file(path)), prefer_timestamp_ntz=True)
                if problems := schema_problems(found, declared):
                    yield pa.record_batch({"file": [file], "problems": [problems]})

    rows = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), FOOTER_TASKS))
    bad = rows.mapInArrow(run, "file string, problems string").orderBy("file").limit(10).collect()
    if bad:
        raise SchemaMismatchError("\n".join(f"{name} ({r.file}): {r.problems}" for r in bad))


def scan_table(spark: SparkSession, root: str, name: str, path: str | None = None,
               check_every_file: bool = False, extra_paths: tuple[str, ...] = ()) -> DataFrame:
    """Load one table with its declared schema, failing when the file types differ.

    By default the schema Spark infers from the dataset's footer is checked
    (cheap).  ``check_every_file`` compares each file's own footer, so a single file
    with other or missing columns is refused too.  ``extra_paths`` adds appended files written by earlier runs.
    """
    declared = SCHEMAS[name]
    paths = [path or table_path(root, name), *extra_paths]
    df = spark.read.parquet(*paths)
    if check_every_file:
        check_footers(spark, name, df.inputFiles(), declared)
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """Lazy, cached typed scans of every table under one folder.

    ``appended`` names files written by earlier runs that add to a table; ``files`` names all files
    and folders that form a table, instead of the one under the folder.
    """

    def __init__(self, spark: SparkSession, root, appended: Mapping[str, Sequence[str]] | None = None,
                 files: Mapping[str, Sequence[str]] | None = None):
        self.spark = spark
        self.root = str(root)
        self._files = {name: list(paths) for name, paths in (files or {}).items()}
        for name, paths in (appended or {}).items():
            self._files[name] = [*self.files(name), *paths]
        self._cache: dict[str, DataFrame] = {}

    def files(self, name: str) -> list[str]:
        """The files and folders that form ``name``."""
        return self._files.get(name) or [table_path(self.root, name)]

    def table(self, name: str) -> DataFrame:
        """The rows of ``name``."""
        if name not in self._cache:
            first, *more = self.files(name)
            self._cache[name] = scan_table(self.spark, self.root, name, path=first, extra_paths=tuple(more))
        return self._cache[name]

    def _copy(self) -> "Tables":
        other = Tables(self.spark, self.root, files=self._files)
        other._cache = dict(self._cache)
        return other

    def override(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose ``name`` table is ``df`` (for jobs that chain table versions)."""
        other = self._copy()
        other._cache[name] = df
        return other

    def stored_as(self, name: str, files: Sequence[str]) -> "Tables":
        """A copy whose ``name`` table is formed by ``files``."""
        other = self._copy()
        other._files[name] = list(files)
        other._cache.pop(name, None)
        return other

    def plus(self, name: str, path: str) -> "Tables":
        """A copy whose ``name`` table also has the rows written to ``path``."""
        return self.stored_as(name, [*self.files(name), path])

    zonas = property(lambda self: self.table("zonasrurales"))
    usuarios = property(lambda self: self.table("usuarios"))
    medidores = property(lambda self: self.table("medidores"))
    lecturas = property(lambda self: self.table("lecturas"))
    alertas = property(lambda self: self.table("alertas"))
    reportes = property(lambda self: self.table("reportes"))
    sync_payloads = property(lambda self: self.table("sync_payloads"))
    sync_acks = property(lambda self: self.table("sync_acks"))
    login_events = property(lambda self: self.table("login_events"))
    meter_requests = property(lambda self: self.table("meter_requests"))
    user_requests = property(lambda self: self.table("user_requests"))
    alert_requests = property(lambda self: self.table("alert_requests"))


def scan_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
              partitions: int = 64) -> DataFrame:
    """Load one table from a live database, split into ``partitions`` key ranges read in parallel.

    The key range comes from one ``min``/``max`` query; the rows are then read as
    ranges of the primary key and cast to the declared types (credentials columns are never selected).
    """
    from caudal.schema import PRIMARY_KEYS

    declared = SCHEMAS[name]
    key = PRIMARY_KEYS[name]
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {name}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=partitions, properties=properties)
    cols = [f.name for f in declared.fields]
    # Databases name and size types in their own ways, so columns are cast, but none may be missing.
    if missing := [c for c in cols if c not in df.columns]:
        raise SchemaMismatchError(f"{name}: missing {', '.join(missing)}")
    return df.select(*[df[c].cast(declared[c].dataType).alias(c) for c in cols])
