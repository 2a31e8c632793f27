"""The batch load: landed feed pages onto the stored postings and providers.

Steps, all as Spark jobs:

1. choose one landing per page and explode its records (a page without
   records keeps one marker row, so page counters need no second pass);
2. classify and type every record once, and write that staged table
   (it cuts the lineage: the bodies are parsed once even if a task is retried
   after losing an executor);
3. pick each code's winning occurrence, drop winners outranked by the stored
   row, and write them;
4. build the new postings (upsert) and providers (replace per written code);
5. publish postings, providers, per-page load metrics and the quarantine of
   records that did not load cleanly as one committed version of the store.

Loading the same pages again gives the same tables (``fecha_carga`` aside):
the winner rule depends only on feed order, never on arrival time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators import landing, merge, metrics
from vacanteflow.schemas import POSTING_COLUMNS, PROVIDER_COLUMNS
from vacanteflow.sources.store import TableStore

STAGED_SORT = ["run_id", "page", "pos"]


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to a fresh folder and read it back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_batch(spark: SparkSession, feed: DataFrame, postings: DataFrame, providers: DataFrame,
               work_dir: str, loaded_at=None) -> dict[str, DataFrame]:
    """Compute the new tables for the landings in ``feed`` (not yet published).

    ``work_dir`` is a fresh folder on shared storage for the intermediate tables.
    Returns postings (with ``_seq``), providers, load_metrics, quarantine and
    winners (the codes this load wrote).
    """
    records = landing.records_of_pages(landing.page_choice(feed), keep_pages=True)
    staged = _write_and_read(merge.stage_records(records), f"{work_dir}/staged")
    won = merge.effective_winners(postings, merge.staged_winners(staged))
    won = _write_and_read(won, f"{work_dir}/winners")
    page_metrics = staged.groupBy(*landing.PAGE_KEY).agg(
        (~F.bool_or("usable")).alias("failed"),
        *[F.count_if(F.col("status") == s).alias(s) for s in metrics.STATUSES])
    quarantine = staged.where(F.col("status") != "ok").select(*STAGED_SORT, "status", "reason", "record")
    return {
        "postings": merge.upsert_postings(postings, won, loaded_at, keep_seq=True),
        "providers": merge.replace_providers(providers, won),
        "load_metrics": page_metrics,
        "quarantine": quarantine,
        "winners": won,
    }


def full_load(spark: SparkSession, feed: DataFrame, postings: DataFrame, providers: DataFrame,
              store: TableStore, version: int | None = None, loaded_at=None) -> int:
    """Load every landed page onto the given tables and publish the result as one store version."""
    if version is None:
        latest = store.latest_version()
        version = 1 if latest is None else latest + 1
    if loaded_at is None:
        loaded_at = _dt.datetime.now(_dt.timezone.utc)
    tables = load_batch(spark, feed, postings, providers, store.work_dir(version), loaded_at)
    tables.pop("winners")
    store.publish(version, tables, note="full load",
                  sort_within={"postings": ["codigo_vacante"], "providers": ["codigo_vacante"]})
    return version


def published_postings(store: TableStore, version: int | None = None) -> DataFrame:
    return store.read("postings", version).select(*POSTING_COLUMNS)


def published_providers(store: TableStore, version: int | None = None) -> DataFrame:
    return store.read("providers", version).select(*PROVIDER_COLUMNS)
