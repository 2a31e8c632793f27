"""Listing export: every posting matching the listing filters, written as sorted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.operators import reports
from vacanteflow.schemas import LISTING_COLUMNS
from vacanteflow.session import scratch_path
from vacanteflow.sources.tables import read_table


def export_listing(postings: DataFrame, path: str, **filters) -> DataFrame:
    """Write all matches to the new folder ``path``, sorted like the listing, and return the written rows.

    A global sort range-partitions the matches, so files come out in listing
    order (part 0 first) and no task holds more than its range.
    """
    matches = reports.filter_listing(postings, **filters).select(*LISTING_COLUMNS)
    matches.orderBy(*reports.listing_order()).write.mode("errorifexists").parquet(path)
    return postings.sparkSession.read.parquet(path)


def listing_export_top_department(spark: SparkSession, location: str) -> DataFrame:
    """Export the listing of the most frequent department below the shared folder."""
    postings = read_table(spark, location, "postings")
    top = reports.count_by(postings, "departamento", top=1).first()
    return export_listing(postings, scratch_path(spark, "listing-export"),
                          departamento=None if top is None else top["departamento"])
