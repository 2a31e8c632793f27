"""Report jobs over the stored tables found below ``location``.

Each job reads ``postings`` (and ``providers`` where needed) with fixed
schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators import quality, reports
from vacanteflow.sources.tables import read_table


def _postings(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "postings")


def _providers(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "providers")


def summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.summary(_postings(spark, location))


def by_department(spark: SparkSession, location: str) -> DataFrame:
    return reports.by_department(_postings(spark, location))


def by_salary(spark: SparkSession, location: str) -> DataFrame:
    return reports.by_salary(_postings(spark, location))


def by_education(spark: SparkSession, location: str) -> DataFrame:
    return reports.by_education(_postings(spark, location))


def top_sectors(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_sectors(_postings(spark, location))


def by_contract(spark: SparkSession, location: str) -> DataFrame:
    return reports.by_contract(_postings(spark, location))


def _most_frequent(postings: DataFrame, column: str) -> str | None:
    row = reports.count_by(postings, column, top=1).first()
    return None if row is None else row[column]


def listing_count_top_department(spark: SparkSession, location: str) -> DataFrame:
    """Listing count filtered on the most frequent department and education level."""
    postings = _postings(spark, location)
    return reports.listing_count(postings, departamento=_most_frequent(postings, "departamento"),
                                 nivel_estudios=_most_frequent(postings, "nivel_estudios"))


def listing_page_top_department(spark: SparkSession, location: str) -> DataFrame:
    """Second listing page (20 rows) for the most frequent department."""
    postings = _postings(spark, location)
    return reports.listing_page(postings, page=2, limit=20,
                                departamento=_most_frequent(postings, "departamento"))


def listing_envelope_top_department(spark: SparkSession, location: str) -> DataFrame:
    """The listing document (total, page 2 of 20 rows) for the most frequent department."""
    postings = _postings(spark, location)
    return reports.listing_envelope(postings, page=2, limit=20,
                                    departamento=_most_frequent(postings, "departamento"))


def latest_landing_date(spark: SparkSession, location: str):
    """Calendar day (UTC) of the latest feed landing, or None without landings."""
    feed = read_table(spark, location, "feed_pages")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    row = feed.agg(F.max(utc_day).alias("d")).first()
    return None if row is None else row["d"]


def daily_trend_latest_landing(spark: SparkSession, location: str) -> DataFrame:
    """Daily trend as of the day of the latest feed landing (today when there is none)."""
    return reports.daily_trend(_postings(spark, location), as_of=latest_landing_date(spark, location))


def expiry_by_department_latest_landing(spark: SparkSession, location: str) -> DataFrame:
    """Expiry status per department as of the day of the latest feed landing."""
    return reports.expiry_by_department(_postings(spark, location), as_of=latest_landing_date(spark, location))


def top_municipalities(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_municipalities(_postings(spark, location))


def salary_by_department(spark: SparkSession, location: str) -> DataFrame:
    return reports.salary_by_department(_postings(spark, location))


def experience_by_education(spark: SparkSession, location: str) -> DataFrame:
    return reports.experience_by_education(_postings(spark, location))


def inclusion_totals(spark: SparkSession, location: str) -> DataFrame:
    return reports.inclusion_totals(_postings(spark, location))


def disability_by_department(spark: SparkSession, location: str) -> DataFrame:
    return reports.disability_by_department(_postings(spark, location))


def telework_by_sector(spark: SparkSession, location: str) -> DataFrame:
    return reports.telework_by_sector(_postings(spark, location))


def disability_by_education(spark: SparkSession, location: str) -> DataFrame:
    return reports.disability_by_education(_postings(spark, location))


def sector_gap(spark: SparkSession, location: str) -> DataFrame:
    return reports.sector_gap(_postings(spark, location))


def top_providers(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_providers(_postings(spark, location), _providers(spark, location))


def provider_stats(spark: SparkSession, location: str) -> DataFrame:
    return reports.provider_stats(_postings(spark, location), _providers(spark, location))


def provider_department_matrix(spark: SparkSession, location: str) -> DataFrame:
    return reports.provider_department_matrix(_postings(spark, location), _providers(spark, location))


def department_dashboard(spark: SparkSession, location: str) -> DataFrame:
    return reports.department_dashboard(_postings(spark, location))


def inclusion_bundle(spark: SparkSession, location: str) -> DataFrame:
    return reports.inclusion_bundle(_postings(spark, location))


def by_department_folded(spark: SparkSession, location: str) -> DataFrame:
    return quality.by_department_folded(_postings(spark, location))


def column_null_rates(spark: SparkSession, location: str) -> DataFrame:
    return quality.column_null_rates(_postings(spark, location))


def validate_postings(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_postings(_postings(spark, location))


def orphan_providers(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_providers(_postings(spark, location), _providers(spark, location))
