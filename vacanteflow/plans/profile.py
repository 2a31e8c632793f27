"""Profiling and approximate-report jobs over the tables below ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.operators import approx, landing, profile
from vacanteflow.session import configure
from vacanteflow.sources.tables import read_table


def _records(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return landing.raw_records(read_table(spark, location, "feed_pages"))


def profile_types(spark: SparkSession, location: str) -> DataFrame:
    return profile.profile_types(_records(spark, location))


def profile_missing(spark: SparkSession, location: str) -> DataFrame:
    return profile.profile_missing(_records(spark, location))


def profile_distinct(spark: SparkSession, location: str) -> DataFrame:
    return profile.profile_distinct(_records(spark, location))


def sample_nested(spark: SparkSession, location: str) -> DataFrame:
    return profile.sample_nested(_records(spark, location))


def sector_repairs(spark: SparkSession, location: str) -> DataFrame:
    return profile.sector_repairs(_records(spark, location))


def approx_provider_reach(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_provider_reach(read_table(spark, location, "providers"))


def approx_top_providers(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_providers(read_table(spark, location, "postings"), read_table(spark, location, "providers"))


def approx_sector_gap(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_sector_gap(read_table(spark, location, "postings"))


def approx_experience_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_experience_quantiles(read_table(spark, location, "postings"))
