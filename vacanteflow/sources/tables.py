"""Reading the landed feed and the stored tables with fixed schemas.

A fixed schema avoids schema inference (a full footer scan at scale) and keeps
column types stable whatever the files hold. Parquet column pruning and filter
pushdown apply to every report built on these readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.schemas import SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table (``feed_pages``, ``postings`` or ``providers``) below ``location``.

    ``location/name.parquet`` may be a single file or a folder of part files.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]
