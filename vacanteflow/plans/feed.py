"""Jobs over the landed feed found below ``location`` (``feed_pages``, ``postings``, ``providers``).

Record-level jobs return one row per raw record of the chosen landings; load
jobs run the batch load into a fresh store below the shared folder and return
what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators import history, landing, merge, metrics, records
from vacanteflow.plans import load, runs
from vacanteflow.session import configure, scratch_path, stored
from vacanteflow.sources.buckets import BucketStore
from vacanteflow.sources.store import TableStore
from vacanteflow.sources.tables import read_table


def _feed(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return read_table(spark, location, "feed_pages")


def _records(spark: SparkSession, location: str) -> DataFrame:
    return landing.raw_records(_feed(spark, location))


def explode_records(spark: SparkSession, location: str) -> DataFrame:
    return landing.explode_records(_feed(spark, location))


def project_postings(spark: SparkSession, location: str) -> DataFrame:
    return records.project_postings(_records(spark, location))


def drop_keyless(spark: SparkSession, location: str) -> DataFrame:
    return records.drop_keyless(_records(spark, location))


def parse_dates(spark: SparkSession, location: str) -> DataFrame:
    return records.parse_dates(_records(spark, location))


def repair_sector(spark: SparkSession, location: str) -> DataFrame:
    return records.repair_sector(_records(spark, location))


def coerce_flags(spark: SparkSession, location: str) -> DataFrame:
    return records.coerce_flags(_records(spark, location))


def classify_records(spark: SparkSession, location: str) -> DataFrame:
    return records.classify_records(_records(spark, location))


def explode_providers(spark: SparkSession, location: str) -> DataFrame:
    return records.explode_providers(_records(spark, location))


def latest_per_key(spark: SparkSession, location: str) -> DataFrame:
    return merge.latest_per_key(_records(spark, location))


def posting_version_counts(spark: SparkSession, location: str) -> DataFrame:
    return merge.posting_version_counts(_records(spark, location))


def posting_changes(spark: SparkSession, location: str) -> DataFrame:
    postings = read_table(spark, location, "postings")
    return merge.posting_changes(postings, merge.winners(_records(spark, location), with_providers=False))


def page_landing_status(spark: SparkSession, location: str) -> DataFrame:
    return landing.page_landing_status(_feed(spark, location))


def duplicate_landings(spark: SparkSession, location: str) -> DataFrame:
    return landing.duplicate_landings(_feed(spark, location))


def records_per_run(spark: SparkSession, location: str) -> DataFrame:
    return metrics.records_per_run(_feed(spark, location))


def load_totals(spark: SparkSession, location: str) -> DataFrame:
    return metrics.load_totals(_feed(spark, location))


def _last_page_of_latest_run(feed: DataFrame) -> tuple[int | None, int | None]:
    """(run, highest landed page of any run) — the run most likely left incomplete."""
    row = feed.agg(F.max("run_id").alias("r"), F.max("page").alias("m")).first()
    return (None, None) if row is None or row["r"] is None else (int(row["r"]), int(row["m"]))


def pending_pages_latest_run(spark: SparkSession, location: str) -> DataFrame:
    """Pages still to fetch for the latest run, taking the longest run seen as its page count."""
    feed = _feed(spark, location)
    run_id, last_page = _last_page_of_latest_run(feed)
    if run_id is None:
        return spark.createDataFrame([], "run_id bigint, page int")
    return landing.pending_pages(spark, feed, run_id, last_page)


def latest_landing(spark: SparkSession, location: str):
    feed = read_table(spark, location, "feed_pages")
    return feed.agg(F.max("fetched_at").alias("t")).first()["t"]


def run_full_load(spark: SparkSession, location: str) -> TableStore:
    """Batch-load the feed onto the stored tables into a fresh store below the shared folder.

    ``fecha_carga`` is set to the time of the latest landing, so the result
    depends only on the input tables.
    """
    feed = _feed(spark, location)
    store = TableStore(spark, scratch_path(spark, "store"))
    load.full_load(spark, feed, read_table(spark, location, "postings"), read_table(spark, location, "providers"),
                   store, version=1, loaded_at=latest_landing(spark, location))
    return store


def full_load(spark: SparkSession, location: str) -> DataFrame:
    """Run the batch load and report the row count of every published table."""
    store = run_full_load(spark, location)
    parts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name in ("postings", "providers", "load_metrics", "quarantine")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def upsert_postings(spark: SparkSession, location: str) -> DataFrame:
    return load.published_postings(run_full_load(spark, location))


def replace_providers(spark: SparkSession, location: str) -> DataFrame:
    return load.published_providers(run_full_load(spark, location))


def load_metrics(spark: SparkSession, location: str) -> DataFrame:
    return run_full_load(spark, location).read("load_metrics")


def record_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return run_full_load(spark, location).read("quarantine").select("run_id", "page", "pos", "status", "record")


def load_runs(spark: SparkSession, location: str) -> DataFrame:
    """Load the crawl runs onto the stored tables one after another, with a version after each, and report each run."""
    store = BucketStore(spark, scratch_path(spark, "run-store"))
    runs.start_store(store, read_table(spark, location, "postings"), read_table(spark, location, "providers"))
    return runs.load_runs(store, _feed(spark, location))


def posting_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every posting, written as a table."""
    winners = stored(runs.run_winners(_feed(spark, location)), "run-winners")
    return stored(history.posting_history(read_table(spark, location, "postings"), winners), "posting-history")
