"""Importing postings and providers from an existing SQL database into the store.

Each table is read in parallel slices: the slices are WHERE predicates that
bucket rows by a hash of the posting code, so every slice is a similar size
whatever the code format and no slice needs a numeric key range. The
predicate template is dialect specific; the default suits MySQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacanteflow.schemas import POSTING_COLUMNS, PROVIDER_COLUMNS
from vacanteflow.sources.store import TableStore

MYSQL_BUCKET = "MOD(CRC32({key}), {buckets}) = {bucket}"


def bucket_predicates(key: str, buckets: int, template: str = MYSQL_BUCKET) -> list[str]:
    return [template.format(key=key, buckets=buckets, bucket=b) for b in range(buckets)]


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict, buckets: int = 16,
                   key: str = "codigo_vacante", template: str = MYSQL_BUCKET) -> DataFrame:
    return spark.read.jdbc(url, table, predicates=bucket_predicates(key, buckets, template),
                           properties=properties)


def import_sql_tables(spark: SparkSession, url: str, store: TableStore, properties: dict,
                      tables: dict[str, str] | None = None, buckets: int = 16,
                      template: str = MYSQL_BUCKET, version: int | None = None) -> int:
    """Copy the two tables (``{"postings": "vacantes", "providers": "prestadores"}``) into one store version."""
    tables = tables or {"postings": "vacantes", "providers": "prestadores"}
    columns = {"postings": POSTING_COLUMNS, "providers": PROVIDER_COLUMNS}
    frames = {name: read_sql_table(spark, url, sql_name, properties, buckets, template=template)
              .select(*columns[name]) for name, sql_name in tables.items()}
    if version is None:
        latest = store.latest_version()
        version = 0 if latest is None else latest + 1
    return store.publish(version, frames, note=f"imported from {url.split('?')[0]}")
