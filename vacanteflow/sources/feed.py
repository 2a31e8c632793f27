"""Fetching a paged JSON vacancy feed as a Spark data source.

``spark.read.format("vacancy_feed")`` splits the requested page numbers into
contiguous ranges, one input partition each, and fetches them inside tasks,
so fetching scales with the cluster instead of running in one loop. Each page
gets up to ``max_attempts`` tries; any error (transport, HTTP status,
unparsable JSON) triggers a retry after ``attempt * backoff_seconds``. A page
that keeps failing still yields a row, with a NULL body and the last error,
so it can be backfilled later (see ``pending_pages``).

Options:
  url            page URL template containing ``{page}`` (http, https or file)
  run_id         crawl run id stamped on every row
  pages          ``first-last`` (inclusive) or a comma-separated list
  partitions     number of page ranges (default 8); bounds the parallel load on the feed
  max_attempts   default 3
  backoff_seconds  default 3 (waits 3 s, then 6 s)
  timeout_seconds  default 30
  min_interval_seconds  pause after each page within a partition (default 0)
  user_agent     optional request header
"""

from __future__ import annotations

import datetime as _dt
import json
import sys
import time
import urllib.request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "run_id bigint, page int, body string, attempts int, error string, fetched_at timestamp"
BATCH_CHARS = 1 << 22  # of the bodies that a task holds before it hands them to Spark
_ARROW_SCHEMA = pa.schema([("run_id", pa.int64()), ("page", pa.int32()), ("body", pa.string()), ("attempts", pa.int32()),
                           ("error", pa.string()), ("fetched_at", pa.timestamp("us", "UTC"))])


def parse_pages(spec: str) -> list[int]:
    """'1-5' -> [1, 2, 3, 4, 5]; '3,7,9' -> [3, 7, 9]."""
    spec = spec.strip()
    if "," in spec or "-" not in spec:
        return [int(p) for p in spec.split(",") if p.strip()]
    first, last = (int(p) for p in spec.split("-", 1))
    return list(range(first, last + 1))


class PageRange(InputPartition):
    def __init__(self, pages: list[int]):
        super().__init__(pages)
        self.pages = pages


def fetch_page(url: str, timeout: float, user_agent: str | None = None) -> str:
    """Fetch one page and check that it is JSON; raise on any failure."""
    request = urllib.request.Request(url, headers={"User-Agent": user_agent} if user_agent else {})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        status = getattr(response, "status", None)
        if status is not None and status >= 400:
            raise OSError(f"HTTP {status}")
        text = response.read().decode("utf-8")
    json.loads(text)
    return text


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW_SCHEMA)],
                                      schema=_ARROW_SCHEMA)


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.run_id = int(options["run_id"])
        self.pages = parse_pages(options["pages"])
        self.n_partitions = max(1, int(options.get("partitions", 8)))
        self.max_attempts = max(1, int(options.get("max_attempts", 3)))
        self.backoff = float(options.get("backoff_seconds", 3))
        self.timeout = float(options.get("timeout_seconds", 30))
        self.interval = float(options.get("min_interval_seconds", 0))
        self.user_agent = options.get("user_agent")

    def partitions(self):
        n = min(self.n_partitions, max(1, len(self.pages)))
        size = -(-len(self.pages) // n)
        return [PageRange(self.pages[i:i + size]) for i in range(0, len(self.pages), size)]

    def read(self, partition: PageRange):
        """Record batches of about ``BATCH_CHARS``, so that memory does not grow with the number of pages."""
        rows, chars = [], 0
        for row in self.fetched(partition.pages):
            rows.append(row)
            chars += len(row[2] or "")
            if chars >= BATCH_CHARS:
                yield _record_batch(rows)
                rows, chars = [], 0
        if rows:
            yield _record_batch(rows)

    def fetched(self, pages: list[int]):
        """One row per page, in the order of ``FEED_SCHEMA``."""
        for page in pages:
            body, error, attempt = None, None, 0
            for attempt in range(1, self.max_attempts + 1):
                try:
                    body = fetch_page(self.url.format(page=page), self.timeout, self.user_agent)
                    break
                except Exception as exc:  # any failure is retried, as the feed is unreliable
                    error = f"{type(exc).__name__}: {exc}"
                    if attempt < self.max_attempts:
                        time.sleep(attempt * self.backoff)
            fetched = _dt.datetime.now(_dt.timezone.utc)
            yield (self.run_id, page, body, attempt, error, fetched)
            if self.interval:
                time.sleep(self.interval)


class FeedPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "vacancy_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedPagesReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedPagesSource)


def fetch_pages(spark: SparkSession, url: str, run_id: int, pages: str, **options) -> DataFrame:
    """Fetch ``pages`` of one crawl run; one row per page (NULL body when every attempt failed)."""
    register(spark)
    reader = spark.read.format("vacancy_feed").option("url", url).option("run_id", str(run_id)) \
        .option("pages", pages)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append fetched pages to the landing folder that the loads and the stream read."""
    pages.write.mode("append").parquet(landing_dir)


# Tasks run code from this module; ship it with each task by value so executors
# do not need the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
