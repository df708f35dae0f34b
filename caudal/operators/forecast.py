"""Forecasts of each zone's daily consumption.

Spark adds up the readings of each zone and day; the series of a zone, a number for each
day of its history, is then fitted on its own.  A forecast is a recency-weighted regression on
a level, and optionally a trend and the days of the week.  Which of these a zone gets, and how
fast its past is forgotten, is decided by how well each variant would have forecast the
latest weeks from the days before them.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.periods import date_literal, to_datetime, ts_literal
from caudal.session import ship_package
from caudal.sources.tables import Tables

HALF_LIVES = (14, 42, 126, 100_000)  # days after which a day counts half
# Effects of weekday and trend are drawn to zero as if by so many days without them; None leaves them out.
WEEKDAY_PRIORS, TREND_PRIORS = (None, 1, 20), (None, 10)


def _design(days: np.ndarray, last: int, weekday: int | None, trend: int | None) -> np.ndarray:
    """Columns for level, trend (in months before ``last``, not carried on after it) and weekdays."""
    columns = [np.ones(len(days))]
    if trend is not None:
        columns.append(np.minimum(days - last, 0) / 30)
    if weekday is not None:
        columns += [(days % 7 == d) - 1 / 7 for d in range(7)]
    return np.stack(columns, axis=1)


def fit(days: np.ndarray, values: np.ndarray, ahead: np.ndarray, half_life: float, weekday: int | None,
        trend: int | None) -> np.ndarray:
    """Forecast for the days ``ahead`` from ``values`` of ``days`` (both day numbers), never negative."""
    last = days[-1]
    x, weight = _design(days, last, weekday, trend), 0.5 ** ((last - days) / half_life)
    priors = [1e-9] + ([] if trend is None else [trend]) + ([] if weekday is None else [weekday] * 7)
    penalty = np.diag(np.array(priors, float))
    effects = np.linalg.solve((x.T * weight) @ x + penalty, (x.T * weight) @ values)
    return np.maximum(_design(ahead, last, weekday, trend) @ effects, 0)


def forecast_series(values: np.ndarray, first_day: int, horizon: int) -> np.ndarray:
    """Forecast ``horizon`` days after a series without gaps that begins on day number ``first_day``."""
    days = first_day + np.arange(len(values))
    ahead = days[-1] + 1 + np.arange(horizon)
    variants = list(product(HALF_LIVES, WEEKDAY_PRIORS, TREND_PRIORS))
    best = HALF_LIVES[-1], None, None  # the plain mean, for histories too short to compare
    errors = np.zeros(len(variants))
    for k in (1, 2, 3):  # the latest spans of the length to forecast
        cut = len(values) - k * horizon
        if cut >= 2 * horizon:
            held = slice(cut, cut + horizon)
            errors += [((fit(days[:cut], values[:cut], days[held], *v) - values[held]) ** 2).sum() for v in variants]
    if errors.any():
        best = variants[int(np.argmin(errors))]
    return fit(days, values, ahead, *best)


def zone_demand_forecast(t: Tables, start, days: int = 28) -> DataFrame:
    """The consumption forecast of every zone for ``days`` days from ``start``, from readings before it.

    Days without readings count as 0 from the first day with readings on; a zone without any gets 0.
    """
    ship_package(t.spark)
    begin = to_datetime(start).date()
    per_meter = t.lecturas.where(F.col("fecha") < ts_literal(begin)).groupBy("medidor_id", F.to_date("fecha").alias("dia")).agg(
        F.sum("valor").alias("total"))
    owners = t.medidores.select("medidor_id", "user_id").join(t.usuarios.select("user_id", "zona_id"), "user_id")
    daily = per_meter.join(owners, "medidor_id").groupBy("zona_id", "dia").agg(F.sum("total").cast("double").alias("total"))
    # Every zone has a row for the day before the forecast, so that its series ends there.
    ends = t.zonas.select("zona_id", (date_literal(begin) - F.expr("interval '1' day")).cast("date").alias("dia"), F.lit(0.0).alias("total"))
    series = daily.join(F.broadcast(t.zonas.select("zona_id")), "zona_id").unionByName(ends)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        number = np.array([d.toordinal() for d in rows["dia"]])
        values = np.bincount(number - number.min(), rows["total"])
        return pd.DataFrame({"zona_id": key[0], "fecha": [begin + dt.timedelta(days=i) for i in range(days)],
                             "consumo_previsto": forecast_series(values, int(number.min()), days)})

    return series.groupBy("zona_id").applyInPandas(run, "zona_id bigint, fecha date, consumo_previsto double")
