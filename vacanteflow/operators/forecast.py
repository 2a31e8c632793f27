"""How many postings each department will publish in the coming weeks."""

from __future__ import annotations

import datetime as _dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 4
RECENT_WEEKS = 26  # of which a department's share of all postings is taken
# Smoothing of the level, smoothing of the trend, and what is left of the trend after each week.
SETTINGS = np.array(list(itertools.product((0.05, 0.1, 0.2, 0.3, 0.5), (0.0, 0.05, 0.1, 0.2), (0.9, 0.98))))


def smoothed_forecast(counts: np.ndarray, weeks: int = WEEKS) -> np.ndarray:
    """The ``weeks`` values after ``counts`` by exponential smoothing with a damped trend.

    All settings run side by side. The one whose forecasts of the series' own last
    two thirds erred least is taken.
    """
    level_rate, trend_rate, damping = SETTINGS.T
    ahead = np.cumsum(damping[:, None] ** np.arange(1, weeks + 1), axis=1)
    level, trend = np.full(len(SETTINGS), counts[:4].mean()), np.zeros(len(SETTINGS))
    errors = np.zeros(len(SETTINGS))
    for week, count in enumerate(counts):
        expected = level + damping * trend
        level = expected + level_rate * (count - expected)
        trend = damping * trend + trend_rate * level_rate * (count - expected)
        forecast = np.maximum(level[:, None] + ahead * trend[:, None], 0)
        if week >= len(counts) // 3:
            known = counts[week + 1:week + 1 + weeks]
            errors += np.abs(forecast[:, :len(known)] - known).sum(axis=1)
    return forecast[np.argmin(errors)]


def _fit(series: pd.DataFrame) -> pd.DataFrame:
    """Forecast of one department from its rows (weeks_ago, postings); weeks without a row had none."""
    counts = np.zeros(int(series["weeks_ago"].max()) + 1)
    counts[series["weeks_ago"]] = series["postings"]
    return pd.DataFrame({"departamento": series["departamento"].iloc[0], "week": np.arange(WEEKS, dtype=np.int32),
                         "own": smoothed_forecast(counts[::-1]), "recent": counts[:RECENT_WEEKS].sum()})


def department_forecast(postings: DataFrame, start: _dt.date) -> DataFrame:
    """Postings that each department will publish (prediccion) in each of the four weeks (semana) from ``start``, a Monday.

    The forecast is the mean of two: one from the department's own weeks, and its
    recent share of the forecast for all departments, which is steadier where a
    department publishes little. Only postings published before ``start`` count.
    They are counted by week first, so a fit reads one number per week, however
    large the department. A department without any gets no row.
    """
    if start.weekday():
        raise ValueError("start must be a Monday")
    age = F.datediff(F.lit(start), "fecha_publicacion")
    weekly = (postings.where(F.col("departamento").isNotNull() & (F.col("fecha_publicacion") < F.lit(start)))
              .groupBy("departamento", F.floor((age - 1) / 7).cast("int").alias("weeks_ago"))
              .agg(F.count(F.lit(1)).alias("postings")))
    total = weekly.groupBy("weeks_ago").agg(F.sum("postings").alias("postings")).withColumn("departamento", F.lit(None).cast("string"))
    fitted = "departamento string, week int, own double, recent double"
    everywhere = total.groupBy("departamento").applyInPandas(_fit, fitted).select(
        "week", F.col("own").alias("_all"), F.col("recent").alias("_all_recent"))
    share = F.coalesce(F.try_divide("recent", "_all_recent"), F.lit(0.0))
    return (weekly.groupBy("departamento").applyInPandas(_fit, fitted).join(everywhere, "week")
            .select("departamento", F.date_add(F.lit(start), F.col("week") * 7).alias("semana"),
                    ((F.col("own") + share * F.col("_all")) / 2).alias("prediccion")))
