"""Continuous alerting: judge readings as they arrive.

The arrival-time baseline of a reading is the meter's five greatest (fecha, lectura_id)
stored so far.  Each micro-batch is judged by the rules of the batch job, and then writes each
meter's current five for the next one.  So neither the stored history nor the readings kept by
older micro-batches are read again.  There is no lateness limit:
back-dated readings are judged like others, and the kept readings never expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.alerts import alerts_for_new_readings, newest_readings
from caudal.sources.sinks import read_written

ALERTS = "lectura_id bigint, tipo string, mensaje string, fecha timestamp_ntz, resuelta boolean"
NEWEST = "lectura_id bigint, medidor_id bigint, fecha timestamp_ntz, valor decimal(10,2), epoch bigint"


def alert_batch_writer(medidores: DataFrame, out: str) -> Callable[[DataFrame, int], None]:
    """A function that judges a micro-batch of readings (ids above all earlier ones) and writes its
    alerts to ``out/alerts``; only readings of meters in the static ``medidores`` count."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.join(medidores.select("medidor_id"), "medidor_id", "left_semi")
        newest = read_written(spark, f"{out}/newest", NEWEST)
        if newest is None:
            newest = spark.createDataFrame([], NEWEST)
        # A repeated micro-batch starts, like the first time, from what the one before it kept.
        before = newest.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
        earlier = newest.where(F.col("epoch") == F.lit(before)).drop("epoch")
        alerts_for_new_readings(earlier, new).write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch}")
        newest_readings(earlier.unionByName(new.select(earlier.columns))).write.mode("overwrite").parquet(f"{out}/newest/epoch={epoch}")

    return write
