"""Readings sent from places that nobody can have travelled between in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.periods import seconds_between
from caudal.operators.ranking import previous_in_time

EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_journeys(outcomes: DataFrame, km_per_hour: float = 120.0, min_km: float = 1.0) -> DataFrame:
    """Accepted synced readings too far from the same person's reading before, for the time between them.

    ``outcomes`` are the judged elements of sync batches.  Only readings with a time of day and a real place count: coordinates
    that are absent, out of range or both 0 say nothing.  A row needs more than ``min_km`` and more than ``km_per_hour``.
    """
    lat, lon = F.col("_lat").cast("double"), F.col("_lon").cast("double")
    placed = outcomes.where(F.col("reason").isNull() & F.col("_f").isNotNull() & F.col("fecha").rlike(r"\d[T ]\s*\d")).select(
        "submitter_id", "batch_id", "pos", F.col("_f").alias("fecha"), lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ((F.col("lat") != 0) | (F.col("lon") != 0)))
    pairs = previous_in_time(placed, "submitter_id", "fecha", ["batch_id", "pos"], ["fecha", "batch_id", "pos", "lat", "lon"]).where(
        F.col("previous").isNotNull())
    return pairs.select(
        "submitter_id", "batch_id", "pos", F.col("previous.batch_id").alias("batch_anterior"),
        F.col("previous.pos").alias("pos_anterior"),
        distance_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")).alias("distancia_km"),
        (seconds_between(F.col("previous.fecha"), F.col("fecha")) / 3600).alias("horas")).where(
        (F.col("distancia_km") > min_km) & (F.col("distancia_km") > km_per_hour * F.col("horas")))
