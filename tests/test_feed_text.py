"""Exact spelling of raw feed values, and bodies that hold more than one JSON value; made-up pages."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from vacanteflow.functions import json as J
from vacanteflow.operators import approx, landing


@pytest.mark.parametrize("written,text,kind", [
    ("17.0", "17.0", "decimal"), ("1.5", "1.5", "decimal"), ("6", "6", "integer"), ("6.0", "6.0", "decimal"),
    ("12345678901234567890", "12345678901234567890", "integer"), ('"6.0"', "6.0", "string")])
def test_numbers_keep_their_text(spark, written, text, kind):
    value = F.parse_json(F.lit(written))
    row = spark.range(1).select(J.as_text(value).alias("text"), J.json_type(value).alias("kind")).first()
    assert (row.text, row.kind) == (text, kind)


def test_only_one_json_value_makes_a_page_usable(spark):
    good = '{"resultados":[{"CODIGO_VACANTE":"1"}]}'
    bodies = [good, f" {good}\n", f"{good} <html>cut", f"{good}{good}", f"{good},{good}", f"{good}]", "", None, '{"resultados":[']
    at = dt.datetime(2024, 5, 1)
    feed = spark.createDataFrame([(1, i, b, 1, None, at) for i, b in enumerate(bodies)],
                                 "run_id long, page int, body string, attempts int, error string, fetched_at timestamp")
    got = {r.page: r.usable for r in landing.with_parsed_body(feed).select("page", "usable").collect()}
    assert [i for i, usable in got.items() if usable] == [0, 1]
    assert sorted(r.page for r in landing.raw_records(feed).collect()) == [0, 1]


def test_sketches_count_the_empty_string(spark):
    data = spark.createDataFrame([("",), ("",), ("a",), (None,)], "x string")
    assert data.agg(approx.approx_distinct("x").alias("n")).first().n == 2
