"""Jobs for the re-publication clusters and the two learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.operators import clusters, models
from vacanteflow.sources.tables import read_table


def repost_clusters(spark: SparkSession, location: str) -> DataFrame:
    return clusters.repost_clusters(read_table(spark, location, "postings"), read_table(spark, location, "providers"))


def salary_band_model(spark: SparkSession, location: str) -> DataFrame:
    return models.salary_band_model(read_table(spark, location, "postings"))


def sector_classifier(spark: SparkSession, location: str) -> DataFrame:
    return models.sector_classifier(read_table(spark, location, "postings"))
