"""Spark session settings and the shared work folder.

Jobs that cut lineage or write outputs use the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).  Only when a session has none, as in local
tests, a private temporary folder is set.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "spark.caudal.output.dir"


def build_session(
    app: str = "caudal",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume (UTC wall clock, AQE, ANSI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, settings[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster, set locally only when absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="caudal-checkpoint-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.caudal.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/caudal-output"


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    root = (out_dir or output_root(spark)).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``caudal`` importable by Python workers (once per Spark context).

    The jobs with Python-side work (payload parsing, keyed stream state) run
    library functions on executors.  When the package is not installed there,
    a zip of it is added to the context with ``addPyFile``; Spark copies it to
    every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil
    from pathlib import Path

    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="caudal-pkg-")
    archive = shutil.make_archive(f"{folder}/caudal", "zip", root_dir=package.parent, base_dir=package.name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
