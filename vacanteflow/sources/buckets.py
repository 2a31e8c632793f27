"""A store of tables in buckets by posting code, whose versions share the buckets that did not change.

Each table is split by a hash of ``codigo_vacante``. A version is a list of the
folders that hold its buckets: those that a load rewrote are new, all others are
the folders of earlier versions. The list is committed as one JSON record after
the data is written, for all tables at once, so readers see either all of a load
or nothing of it. Nothing is overwritten or deleted; folders of a stopped load
are named by no version.

The list has one entry per table and bucket, whatever the size of the tables.
Choose the number of buckets so that one bucket is a file of a few hundred MB.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.schemas import SCHEMAS

KEY = "codigo_vacante"
_COMMIT = ("version bigint, buckets int, files array<struct<name:string,bucket:int,path:string>>, "
           "counts map<string,bigint>, committed_at timestamp")
Files = dict[tuple[str, int], str]


class BucketStore:
    """Tables below ``root``; ``buckets`` counts only when the store is new."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        last = self._commit()
        self.buckets = last["buckets"] if last else buckets

    def commits(self) -> DataFrame:
        """One row per committed version; of a version committed twice the first one counts."""
        try:
            log = self.spark.read.schema(_COMMIT).json(f"{self.root}/_commits")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)  # nothing committed yet
        return (log.groupBy("version")
                .agg(F.min_by(F.struct("buckets", "files", "counts", "committed_at"), "committed_at").alias("c"))
                .select("version", "c.*"))

    def _commit(self, version: int | None = None):
        commits = self.commits() if version is None else self.commits().where(F.col("version") == version)
        return commits.orderBy(F.desc("version")).first()

    def latest_version(self) -> int | None:
        last = self._commit()
        return last["version"] if last else None

    def bucket(self) -> Column:
        """The bucket that a row belongs to."""
        return F.pmod(F.xxhash64(KEY), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the codes of ``rows``; no more than the store has."""
        return [r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()]

    def files(self, version: int | None = None) -> Files:
        """(table, bucket) -> folder, for a version, by default the latest."""
        commit = self._commit(version)
        return {(f["name"], f["bucket"]): f["path"] for f in commit["files"]} if commit else {}

    def read(self, name: str, files: Files | None = None, buckets: list[int] | None = None) -> DataFrame:
        """A table as ``files`` hold it, by default those of the latest version, or only some of its buckets."""
        files = self.files() if files is None else files
        paths = [path for (table, bucket), path in files.items() if table == name and (buckets is None or bucket in buckets)]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def write(self, name: str, rows: DataFrame, buckets: list[int] | None = None,
              merged: Callable[[DataFrame, list[str]], DataFrame] | None = None) -> Files:
        """Write the rows that ``buckets`` (None: all) now hold; the latest files with these in place of theirs.

        ``merged`` makes them from ``rows`` once these lie together by bucket, so that merging moves no row again.
        It also gets the columns to group by.
        """
        files = {k: path for k, path in self.files().items() if k[0] != name or buckets is not None and k[1] not in buckets}
        if buckets != []:
            path = f"{self.root}/{name}/{uuid.uuid4().hex}"
            rows = (rows if merged else rows.select(*SCHEMAS[name].names)).withColumn("bucket", self.bucket()).repartition("bucket")
            rows = merged(rows, ["bucket", KEY]) if merged else rows
            (rows.select(*SCHEMAS[name].names, "bucket").sortWithinPartitions("bucket", KEY)
             .write.option("compression", "zstd").partitionBy("bucket").parquet(path))
            filled = self.spark.read.schema("bucket int").parquet(path).distinct().collect()
            files |= {(name, r.bucket): f"{path}/bucket={r.bucket}" for r in filled}
        return {k: path for k, path in files.items() if k[0] == name}

    def commit(self, version: int, files: Files, counts: dict[str, int | None]) -> None:
        """Make ``files`` the tables of ``version``; ``counts`` are kept with it."""
        record = [(int(version), self.buckets, [(*key, path) for key, path in sorted(files.items())], counts)]
        (self.spark.createDataFrame(record, _COMMIT.rsplit(",", 1)[0]).withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").json(f"{self.root}/_commits"))
