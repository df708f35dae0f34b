"""Forecasts beat the repeat of the latest four weeks, and see nothing of the days they forecast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.operators.forecast import forecast_series, zone_demand_forecast
from caudal.sources.tables import Tables


def daily(t, first, last):
    """Consumption of each zone and day from ``first`` to ``last``."""
    owned = t.lecturas.join(t.medidores.select("medidor_id", "user_id"), "medidor_id").join(t.usuarios.select("user_id", "zona_id"), "user_id")
    rows = owned.groupBy("zona_id", F.to_date("fecha").alias("dia")).agg(F.sum("valor").cast("double").alias("v")).where(
        F.col("dia").between(first, last)).collect()
    return {(r.zona_id, r.dia.toordinal()): r.v for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_latest_four_weeks(spark, data_dir, folder):
    if not (data_dir / folder).exists():
        pytest.skip(f"{folder} absent")
    t = Tables(spark, str(data_dir / folder))
    rows = zone_demand_forecast(t, "2024-12-01").collect()
    assert len(rows) == 28 * t.zonas.count() and all(r.consumo_previsto >= 0 for r in rows)
    actual, before = daily(t, "2024-12-01", "2024-12-28"), daily(t, "2024-11-03", "2024-11-30")
    error = repeat = 0.0
    for r in rows:
        place = r.zona_id, r.fecha.toordinal()
        error += (r.consumo_previsto - actual.get(place, 0)) ** 2
        repeat += (before.get((r.zona_id, place[1] - 28), 0) - actual.get(place, 0)) ** 2
    assert error < 0.8 * repeat


def test_later_readings_change_nothing(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    early = t.override("lecturas", t.lecturas.where("fecha < timestamp_ntz '2024-12-01 00:00:00'"))
    assert sorted(zone_demand_forecast(t, "2024-12-01").collect()) == sorted(zone_demand_forecast(early, "2024-12-01").collect())


def test_a_weekly_pattern_is_found():
    days = 1000 + np.arange(200)
    week = np.array([5.0, 9, 1, 4, 4, 20, 30])
    noise = np.random.default_rng(1).normal(0, 0.5, 200)
    assert np.abs(forecast_series(week[days % 7] + noise, 1000, 28) - week[(1200 + np.arange(28)) % 7]).max() < 3


def test_short_and_empty_histories():
    assert forecast_series(np.zeros(1), 5, 28).tolist() == [0] * 28
    assert np.isfinite(forecast_series(np.array([3.0, 0, 6]), 5, 28)).all()
