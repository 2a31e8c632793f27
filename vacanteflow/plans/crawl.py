"""Finishing a crawl run that stopped early.

The landing folder is the record of progress: every fetched page is appended to
it, failed ones with a NULL body, before anything is loaded. Another start finds
the pages that still have no usable landing, and fetches only those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators import landing, metrics
from vacanteflow.plans.load import full_load
from vacanteflow.schemas import FEED_PAGES
from vacanteflow.session import stored
from vacanteflow.sources.feed import fetch_pages, land_pages
from vacanteflow.sources.store import TableStore

Fetch = Callable[[DataFrame], DataFrame]  # pages (run_id, page) to fetch -> rows of ``feed_pages``


def http_source(spark: SparkSession, url: str, **options) -> Fetch:
    """Fetches pages from a feed; ``url`` holds ``{page}``. Options are those of the ``vacancy_feed`` source."""
    def fetch(pages: DataFrame) -> DataFrame:
        wanted = pages.orderBy("page").collect()  # numbers only, as many as a crawl has pages
        if not wanted:
            return spark.createDataFrame([], FEED_PAGES)
        return fetch_pages(spark, url, wanted[0].run_id, ",".join(str(r.page) for r in wanted), **options)

    return fetch


def landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What the landing folder holds; nothing if it does not exist yet."""
    try:
        return spark.read.schema(FEED_PAGES).parquet(landing_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FEED_PAGES)


def fetch_pending(feed: DataFrame, fetch: Fetch, landing_dir: str, run_id: int, last_page: int) -> DataFrame:
    """Fetch and land the pages 1 to ``last_page`` that a run lacks in ``feed`` and in the folder; returns what was fetched."""
    spark = feed.sparkSession
    landed = feed.unionByName(landed_pages(spark, landing_dir))
    fetched = stored(fetch(landing.pending_pages(spark, landed, run_id, last_page)), "fetched-pages")
    land_pages(fetched, landing_dir)
    return fetched


def resume_crawl(feed: DataFrame, postings: DataFrame, providers: DataFrame, fetch: Fetch, landing_dir: str,
                 store: TableStore, run_id: int, last_page: int, loaded_at=None) -> DataFrame:
    """Finish a run, load the feed with its new landings, and report each fetched page.

    Columns: run_id, page, attempts, failed, and the page's records by status.
    Postings and providers are published together as a new version of ``store``.
    """
    fetched = fetch_pending(feed, fetch, landing_dir, run_id, last_page)
    full_load(feed.sparkSession, feed.unionByName(landed_pages(feed.sparkSession, landing_dir)), postings, providers, store,
              loaded_at=loaded_at)
    attempts = fetched.groupBy(*landing.PAGE_KEY).agg(F.sum("attempts").cast("int").alias("attempts"))
    return attempts.join(metrics.load_metrics(fetched), landing.PAGE_KEY).select(
        *landing.PAGE_KEY, "attempts", "failed", *metrics.STATUSES)
