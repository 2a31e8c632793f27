"""Forecasts against what was published, and against repeating the last week."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from vacanteflow.operators.forecast import department_forecast, smoothed_forecast
from vacanteflow.schemas import POSTINGS
from vacanteflow.sources.tables import read_table

START = dt.date(2024, 6, 17)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_errors_are_below_those_of_the_last_week(spark, sf):
    postings = read_table(spark, data_dir(sf), "postings")
    published = Counter((r[0], r[1] - dt.timedelta(r[1].weekday()))
                        for r in postings.select("departamento", "fecha_publicacion").collect() if r[0] is not None and r[1])
    rows = department_forecast(postings, START).collect()
    weeks = [START + dt.timedelta(7 * i) for i in range(4)]
    assert {(r.departamento, r.semana) for r in rows} == {(d, w) for d, first in published if first < START for w in weeks}
    assert len(rows) == len({(r.departamento, r.semana) for r in rows})
    assert all(np.isfinite(r.prediccion) and r.prediccion >= 0 for r in rows)
    error = sum(abs(r.prediccion - published[r.departamento, r.semana]) for r in rows)
    repeated = sum(abs(published[r.departamento, START - dt.timedelta(7)] - published[r.departamento, r.semana]) for r in rows)
    assert error < 0.9 * repeated


def test_later_postings_change_nothing(spark):
    postings = read_table(spark, data_dir("odd"), "postings")
    known = postings.where(postings.fecha_publicacion < START)
    rows = [sorted(department_forecast(p, START).collect()) for p in (postings, known)]
    assert rows[0] == rows[1] and rows[0]


def test_series(spark):
    assert np.allclose(smoothed_forecast(np.full(30, 7.0)), 7)
    assert np.all(np.diff(smoothed_forecast(np.arange(60.0))) > 0)
    assert smoothed_forecast(np.array([3.0])).shape == (4,)
    assert department_forecast(spark.createDataFrame([], POSTINGS), START).collect() == []
    with pytest.raises(ValueError):
        department_forecast(spark.createDataFrame([], POSTINGS), dt.date(2024, 6, 18))
