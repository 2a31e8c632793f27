"""A versioned Parquet store that publishes postings and providers together.

Parquet cannot be updated in place, and overwriting a path that the same job
reads destroys the input. Each load therefore writes its tables into a fresh
attempt folder of a new version and then appends one commit record naming
that attempt; readers take the newest committed version, so they never see
one table without the other. Nothing is overwritten or deleted: a crashed
attempt leaves an uncommitted folder that no reader looks at. Versions are
named by the caller (for a stream, after the micro-batch id), which makes a
replayed batch a no-op once its commit record exists.

The commit log is itself a small JSON dataset read with Spark, so the store
works on any file system Spark can reach (HDFS, object stores, local disk).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.StringType()),
    T.StructField("note", T.StringType()),
])


class TableStore:
    """Folder ``root`` holding ``v=<n>/<attempt>/<table>.parquet`` and a ``_commits`` log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _path(self, version: int, attempt: str, name: str) -> str:
        return f"{self.root}/v={int(version)}/{attempt}/{name}.parquet"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(self.commits_path)
        except Exception as exc:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def _committed(self) -> dict[int, str]:
        """Committed version -> attempt folder (the earliest commit wins if one was repeated)."""
        rows = self.commits().select("version", "attempt", "committed_at").collect()
        out: dict[int, tuple[str, str]] = {}
        for r in rows:
            v = int(r["version"])
            if v not in out or r["committed_at"] < out[v][1]:
                out[v] = (r["attempt"], r["committed_at"])
        return {v: a for v, (a, _) in out.items()}

    def versions(self) -> list[int]:
        """Committed versions, ascending (one small read of the commit log)."""
        return sorted(self._committed())

    def latest_version(self) -> int | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def is_committed(self, version: int) -> bool:
        return int(version) in self._committed()

    def path(self, name: str, version: int | None = None) -> str:
        committed = self._committed()
        if not committed:
            raise FileNotFoundError(f"no committed version in {self.root}")
        version = max(committed) if version is None else int(version)
        return self._path(version, committed[version], name)

    def paths(self, name: str) -> list[str]:
        """The folder of ``name`` in every committed version, oldest first (one read of the commit log)."""
        return [self._path(version, attempt, name) for version, attempt in sorted(self._committed().items())]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def write_ahead(self, version: int, attempt: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table that ``publish`` will commit under ``attempt``, and read it back for the tables that need it."""
        path = self._path(version, attempt, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, version: int, tables: dict[str, DataFrame], note: str = "",
                sort_within: dict[str, list[str]] | None = None, checked: bool = False,
                attempt: str | None = None, written: tuple[str, ...] = ()) -> int:
        """Write every table of ``tables`` under version ``version``, then commit.

        A version that is already committed is left alone, so a replayed batch
        cannot publish twice. ``checked`` skips the commit-log read when the
        caller has just checked that the version is not committed. The tables
        are written as concurrent jobs; the commit follows only when all of
        them succeeded. ``written`` names the tables that ``write_ahead`` has
        put under ``attempt``.
        """
        if not checked and self.is_committed(version):
            return version
        attempt = attempt or uuid.uuid4().hex

        def write(item):
            name, df = item
            if sort_within and name in sort_within:
                df = df.sortWithinPartitions(*sort_within[name])
            df.write.mode("errorifexists").parquet(self._path(version, attempt, name))

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write, tables.items()))
        record = [(int(version), attempt, sorted([*tables, *written]), _dt.datetime.now(_dt.timezone.utc).isoformat(), note)]
        (self.spark.createDataFrame(record, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self.commits_path))
        return version

    def work_dir(self, version: int) -> str:
        """A fresh folder for the intermediate tables of one attempt at ``version``."""
        return f"{self.root}/_work/v={int(version)}/{uuid.uuid4().hex}"
