"""Small plumbing that the text operators share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from caudal.session import new_run_dir, ship_package


def prepared(spark: SparkSession) -> SparkSession:
    """The session, with this library importable by its Python workers."""
    ship_package(spark)
    return spark


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and later steps read just the columns they need.
    """
    path = new_run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it (``file:/a`` included)."""
    if not re.match(r"\w[\w+.-]+:", path) or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)
