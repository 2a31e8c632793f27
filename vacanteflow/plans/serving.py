"""Jobs that write tables for screens to read, from the postings below ``location``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.operators import forecast, labels, serving
from vacanteflow.session import configure, stored
from vacanteflow.sources.tables import read_table


def _postings(spark: SparkSession, location: str) -> DataFrame:
    return read_table(configure(spark), location, "postings")


def filter_cube(spark: SparkSession, location: str) -> DataFrame:
    """Counts for every combination of the listing screen's filters."""
    return stored(serving.filter_cube(_postings(spark, location)), "filter-cube")


def search_index(spark: SparkSession, location: str) -> DataFrame:
    """The word index of all postings, in files by word."""
    return stored(serving.search_index(_postings(spark, location)), "search-index")


def sector_words(spark: SparkSession, location: str) -> DataFrame:
    """The 20 words that set each sector's postings apart from all others."""
    return serving.sector_words(_postings(spark, location))


def vacancy_stock(spark: SparkSession, location: str) -> DataFrame:
    """Open postings by department, on every day on which they change."""
    return serving.vacancy_stock(_postings(spark, location))


def listing_positions(spark: SparkSession, location: str) -> DataFrame:
    """The place of each posting in every filtered listing, in files by listing and place."""
    places = serving.listing_positions(_postings(spark, location))
    key = [*serving.FILTERS, "posicion"]
    return stored(places.repartitionByRange(*key).sortWithinPartitions(*key), "listing-positions")


def label_variants(spark: SparkSession, location: str) -> DataFrame:
    """Labels of postings and providers that are spellings of one another."""
    return labels.label_variants(_postings(spark, location), read_table(spark, location, "providers"))


def department_forecast(spark: SparkSession, location: str, start: _dt.date = _dt.date(2024, 6, 17)) -> DataFrame:
    """Postings that each department will publish in the four weeks from ``start``."""
    return forecast.department_forecast(_postings(spark, location), start)
