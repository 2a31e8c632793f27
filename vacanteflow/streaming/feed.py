"""Loading landed feed pages as a file stream, in micro-batches, resumable after a stop.

The landing folder receives Parquet files of ``feed_pages`` rows (from the
fetcher or any other lander). A streaming query reads new files in
modification-time order and hands each micro-batch to ``process_batch``,
which publishes a new version of a ``TableStore``:

- ``postings`` / ``providers``: the batch merged onto the previous version with
  the same winner rule as the batch load. Stored rows keep the feed order
  (``_seq``), so a page landed late (a backfill) never overwrites a newer record.
- ``page_records``: the records of the landings that became a page's best in this
  version, written once. A record counts as long as the page state names its version,
  so a page whose chosen landing changes retracts the records of the landing it replaces.
- ``page_state``: per page, its best landing so far (usable first, then latest
  ``fetched_at``, then larger body) and that landing's record counts by
  status. Only a better landing replaces an entry, so the final counters equal
  the batch counters whatever the batching, and a replayed landing adds nothing.
- ``page_bodies``: the bodies of the landings that could become a page's best in this
  version, one for each page. The page state names the version, so bodies are written
  once and read again only for a page that lands twice with the same fetch time.

Versions are named after the micro-batch id and skipped once committed, so
the at-least-once replays of ``foreachBatch`` publish each batch once. The
streaming checkpoint records which files were read; restarting with the same
checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacanteflow.operators import landing, merge, metrics
from vacanteflow.plans.dashboard import refresh_store
from vacanteflow.schemas import FEED_PAGES, POSTING_COLUMNS, POSTING_VALUE_COLUMNS, PROVIDER_COLUMNS
from vacanteflow.session import configure
from vacanteflow.sources.store import TableStore

PAGE_STATE_SCHEMA = ("run_id bigint, page int, usable boolean, fetched_at timestamp, body_digest string, "
                     "body_version bigint, ok bigint, partial bigint, rejected bigint, skipped bigint")
SEQ_TYPE = "struct<run_id:bigint,page:int,pos:int,fetched_at:timestamp>"


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_PAGES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def init_store(store: TableStore, postings: DataFrame | None = None, providers: DataFrame | None = None) -> None:
    """Publish version 0: the tables the stream starts from, with empty page and record state."""
    if store.latest_version() is not None:
        return
    spark = store.spark
    tables = {"page_state": spark.createDataFrame([], PAGE_STATE_SCHEMA)}
    if postings is not None:
        tables["postings"] = postings.select(*POSTING_COLUMNS)
        tables["providers"] = providers.select(*PROVIDER_COLUMNS)
        tables["page_records"] = merge.stage_records(spark.createDataFrame(
            [], "run_id bigint, page int, pos int, fetched_at timestamp, rec variant"))
    store.publish(0, tables, note="initial tables")


def best_of_batch(batch: DataFrame) -> DataFrame:
    """``landing.page_choice``, where the landings of a page meet first, so that no task sorts the bodies of a whole file."""
    return landing.page_choice(batch.repartition(*landing.PAGE_KEY))


def new_best_landings(store: TableStore, previous: int, version: int, batch: DataFrame, attempt: str,
                      work: str) -> DataFrame:
    """The batch's landings that are better than their page's best in version ``previous``.

    Landings rank by (usable, fetched_at, body). Two usable landings with one
    fetch time are told apart by their digests, and ordered by their whole
    bodies, read from the version that holds the stored one. The bodies are
    written here, as ``page_bodies`` of ``version``. Ranks are compared first,
    without bodies, so that no task sorts or holds the bodies of many pages.
    """
    known = store.read("page_state", previous).select(
        *landing.PAGE_KEY, F.struct("usable", "fetched_at").alias("_rank"), F.col("body_digest").alias("_digest"),
        F.col("body_version").alias("_version"))
    rank = F.struct("usable", "fetched_at")
    is_better = F.col("_rank").isNull() | (rank > F.col("_rank"))
    is_equal = F.col("usable") & (rank == F.col("_rank"))
    is_tied = is_equal & (F.col("body_digest") != F.col("_digest"))
    ranks = _write_and_read(landing.best_ranks(batch).join(known, landing.PAGE_KEY, "left").where(is_better | is_equal), f"{work}/ranks")
    landed = (landing.ranked_landings(batch, ranks, best_of_batch).withColumn("body_digest", F.sha2("body", 256))
              .join(ranks.select(*landing.PAGE_KEY, "_rank", "_digest", "_version"), landing.PAGE_KEY, "left")
              .where(is_better | is_tied))
    landed = store.write_ahead(version, attempt, "page_bodies", landed)
    better, tied = landed.where(is_better), landed.where(is_tied)
    for (earlier,) in tied.select("_version").distinct().collect():
        stored = store.read("page_bodies", earlier).select(*landing.PAGE_KEY, F.col("body").alias("_body"))
        won = (tied.where(F.col("_version") == earlier).join(stored, landing.PAGE_KEY)
               .where(F.col("body") > F.col("_body")).drop("_body"))
        better = better.unionByName(_write_and_read(won, f"{work}/tied-{earlier}"))
    return better.drop("_rank", "_digest", "_version")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table to a fresh folder and read it back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def process_batch(batch: DataFrame, batch_id: int, store: TableStore, load: bool = True,
                  count_pages: bool = True, loaded_at=None, dashboard_dir: str | None = None) -> None:
    """Publish version ``batch_id + 1`` of ``store`` for one micro-batch (idempotent).

    1. Find the landings that replace their page's best one; the usable ones
       are the changed pages.
    2. Explode and stage the records of the changed pages once, and count
       them by status for the page state.
    3. With ``load``: find the codes whose winner changed, and rewrite them in
       postings and providers (a code left with no record returns to its row
       in version 0; a code whose winner is unchanged keeps its row and load
       time).
    4. With ``dashboard_dir``: refresh the dashboard from the new version
       (also when a replayed batch finds its version already committed).
    """
    spark = batch.sparkSession
    configure(spark)
    version = int(batch_id) + 1
    committed = store.versions()
    if version in committed:
        if dashboard_dir and load:
            _refresh_dashboard(store, version, dashboard_dir)
        return
    previous = committed[-1]
    work, attempt = store.work_dir(version), uuid.uuid4().hex
    best = new_best_landings(store, previous, version, batch, attempt, work)
    changed = best.where("usable")
    staged = merge.stage_records(landing.records_of_pages(changed))
    if load:
        staged = store.write_ahead(version, attempt, "page_records", staged)
    counts = metrics.page_status_counts(staged).select(*landing.PAGE_KEY, *metrics.STATUSES)
    entries = best.drop("body").withColumn("body_version", F.lit(version).cast("bigint")).join(
        counts, landing.PAGE_KEY, "left").fillna(0, metrics.STATUSES)
    state = (store.read("page_state", previous).join(best.select(*landing.PAGE_KEY), landing.PAGE_KEY, "left_anti")
             .unionByName(entries))
    tables = {"page_state": state} if count_pages or load else {}
    if load:
        stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
        tables.update(_merge_records(store, previous, changed.select(*landing.PAGE_KEY), staged, stamp, work))
    store.publish(version, tables, note=f"micro-batch {batch_id}", checked=True, attempt=attempt,
                  written=("page_bodies", "page_records") if load else ("page_bodies",),
                  sort_within={"postings": ["codigo_vacante"], "providers": ["codigo_vacante"]})
    if dashboard_dir and load:
        _refresh_dashboard(store, version, dashboard_dir)


def _refresh_dashboard(store: TableStore, version: int, dashboard_dir: str) -> None:
    refresh_store(store, dashboard_dir, version)


def _earlier_records(store: TableStore, previous: int, codes: DataFrame) -> DataFrame:
    """The loadable records of ``codes`` that count in version ``previous``."""
    version = F.regexp_extract("_metadata.file_path", r"/v=(\d+)/[^/]+/page_records\.parquet/", 1).cast("bigint")
    records = (store.spark.read.parquet(*store.paths("page_records")).withColumn("body_version", version)
               .where(F.col("status").isin("ok", "partial")))
    state = store.read("page_state", previous).select(*landing.PAGE_KEY, "body_version")
    return (records.join(codes, "codigo_vacante", "left_semi")
            .join(state, [*landing.PAGE_KEY, "body_version"], "left_semi").drop("body_version"))


def _merge_records(store: TableStore, previous: int, changed_pages: DataFrame, staged: DataFrame,
                   loaded_at, work: str) -> dict[str, DataFrame]:
    """Postings and providers with the records of the changed pages in place of those that the pages had before.

    A stored row names the record that it came from. As long as that record's page
    has not changed, only the new records can outrank it. Earlier records are read
    again only for codes whose row came from a changed page.
    """
    previous_postings = store.read("postings", previous)
    if merge.SEQ not in previous_postings.columns:
        previous_postings = previous_postings.withColumn(merge.SEQ, F.lit(None).cast(SEQ_TYPE))
    sources = previous_postings.where(F.col(merge.SEQ).isNotNull()).select("codigo_vacante", F.col(merge.SEQ).alias("_stored_seq"))
    retracted = _write_and_read(
        sources.select("codigo_vacante", "_stored_seq.run_id", "_stored_seq.page")
        .join(changed_pages, landing.PAGE_KEY, "left_semi").select("codigo_vacante"), f"{work}/retracted")
    candidates = staged
    if not retracted.isEmpty():
        candidates = staged.unionByName(_earlier_records(store, previous, retracted)
                                        .join(changed_pages, landing.PAGE_KEY, "left_anti"))
    standing = sources.join(retracted, "codigo_vacante", "left_anti")
    changed = _write_and_read(
        merge.staged_winners(candidates).join(standing, "codigo_vacante", "left")
        .where(F.col("_stored_seq").isNull() | (F.col(merge.SEQ) > F.col("_stored_seq"))).drop("_stored_seq"), f"{work}/winners")
    orphaned = retracted.join(changed.select("codigo_vacante"), "codigo_vacante", "left_anti")
    base_postings, base_providers = store.read("postings", 0), store.read("providers", 0)
    reverted = (base_postings.join(orphaned, "codigo_vacante", "left_semi")
                .withColumn(merge.SEQ, F.lit(None).cast(SEQ_TYPE)))
    postings = merge.upsert_postings(previous_postings.join(orphaned, "codigo_vacante", "left_anti"),
                                     changed, loaded_at, keep_seq=True)
    providers = (merge.replace_providers(store.read("providers", previous)
                                         .join(orphaned, "codigo_vacante", "left_anti"), changed)
                 .unionByName(base_providers.join(orphaned, "codigo_vacante", "left_semi")
                              .select(*PROVIDER_COLUMNS)))
    return {"postings": postings.unionByName(reverted.select(*postings.columns)), "providers": providers}


def page_metrics(state: DataFrame) -> DataFrame:
    """Per-page load metrics from the page state (same columns as the batch ``load_metrics``)."""
    return state.select(*landing.PAGE_KEY, (~F.col("usable")).alias("failed"), *metrics.STATUSES)


def start(stream: DataFrame, store: TableStore, checkpoint_dir: str, load: bool = True,
          count_pages: bool = True, loaded_at=None, available_now: bool = True,
          dashboard_dir: str | None = None) -> StreamingQuery:
    """Start the streaming load; with ``available_now`` it reads what has landed and stops."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, store, load, count_pages, loaded_at,
                                                          dashboard_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, **kwargs) -> None:
    """Process every file landed so far, then return (a bounded run, e.g. from a scheduler)."""
    query = start(read_feed_stream(spark, landing_dir, max_files_per_trigger), store, checkpoint_dir, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_totals(store: TableStore) -> DataFrame:
    """Per-run load counters of the newest page state."""
    return metrics.totals_from_metrics(page_metrics(store.read("page_state")))


def current_postings(store: TableStore) -> DataFrame:
    return store.read("postings").select(*POSTING_COLUMNS)


def current_providers(store: TableStore) -> DataFrame:
    return store.read("providers").select(*PROVIDER_COLUMNS)
