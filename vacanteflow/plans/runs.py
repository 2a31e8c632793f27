"""Loading crawl runs one after another, with a published version after each.

Each run's winning records are merged into a ``BucketStore``. Only the buckets
with a new or changed posting, or a changed provider list, are written again. A
version has the id of its run, so a load that was stopped goes on with the next
run, and its report is kept with the version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.operators import landing, merge, reports
from vacanteflow.schemas import POSTING_VALUE_COLUMNS
from vacanteflow.session import stored
from vacanteflow.sources.buckets import BucketStore

BASE_VERSION = -1  # the tables before the first run
REPORT = ("new_postings", "updated", "unchanged", "total_vacantes", "total_plazas")


def start_store(store: BucketStore, postings: DataFrame, providers: DataFrame) -> None:
    """Publish the tables that the runs are loaded onto, unless the store has them."""
    if store.latest_version() is None:
        store.commit(BASE_VERSION, store.write("postings", postings) | store.write("providers", providers), {})


def run_winners(feed: DataFrame) -> DataFrame:
    """The winning record of every code in every run: run_id, and the columns of ``merge.staged_winners``."""
    best = landing.ranked_landings(feed, stored(landing.best_ranks(feed), "best-landings")).where("usable")
    staged = merge.stage_records(landing.records_of_pages(best)).where(F.col("status").isin("ok", "partial"))
    columns = [c for c in staged.columns if c not in ("run_id", "codigo_vacante", "page", "pos")]
    return (staged.groupBy("run_id", "codigo_vacante").agg(F.max(F.struct("page", "pos", *columns)).alias("_w"))
            .select("run_id", "codigo_vacante", "_w.*"))


def load_run(store: BucketStore, run_id: int, won: DataFrame, loaded_at) -> None:
    """Publish version ``run_id``: the latest version with the winners of one run merged in."""
    buckets = store.buckets_of(won)
    postings, providers = (store.read(name, buckets=buckets) for name in ("postings", "providers"))
    changes = stored(merge.posting_changes(postings, won).join(merge.provider_changes(providers, won), "codigo_vacante"), "run-changes")
    counts = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}

    def with_winners(name: str, touched: list[int], fresh: DataFrame) -> DataFrame:
        """The stored rows of the touched buckets, and those of the winners that belong there."""
        old = store.read(name, buckets=touched).select("*", F.lit(True).alias("_listed"), F.lit(False).alias("_fresh"))
        return old.unionByName(fresh.where(store.bucket().isin(touched)).withColumn("_fresh", F.lit(True)))

    touched = store.buckets_of(changes.where(F.col("change") != "unchanged"))
    fresh = won.select("codigo_vacante", *POSTING_VALUE_COLUMNS, merge.timestamp_of(loaded_at).alias("fecha_carga"),
                       F.lit(True).alias("_listed"))
    files = store.write("postings", with_winners("postings", touched, fresh), touched, merge.merged_postings)
    touched = store.buckets_of(changes.where("relisted"))
    fresh = won.select("codigo_vacante", F.inline_outer("providers")).withColumn("_listed", F.col("idx").isNotNull()).drop("idx")
    files |= store.write("providers", with_winners("providers", touched, fresh), touched, merge.merged_providers)
    totals = reports.summary(store.read("postings", files)).first()
    store.commit(run_id, files, {"new_postings": counts.get("new", 0), "updated": counts.get("updated", 0),
                                 "unchanged": counts.get("unchanged", 0), "total_vacantes": totals.total_vacantes,
                                 "total_plazas": totals.total_plazas})


def load_runs(store: BucketStore, feed: DataFrame) -> DataFrame:
    """Load every run of ``feed`` later than the store's latest version, in order, and report all loaded runs.

    Columns: run_id; new_postings, updated and unchanged, the run's winners by what
    they did to the store; total_vacantes and total_plazas of the store after it.
    ``fecha_carga`` of a written posting is the run's last landing.
    """
    waiting = feed.where(F.col("run_id") > store.latest_version())
    runs = waiting.groupBy("run_id").agg(F.max("fetched_at").alias("loaded_at")).orderBy("run_id").collect()
    if runs:
        won = stored(run_winners(waiting), "run-winners", "zstd")
        for run in runs:
            load_run(store, run.run_id, won.where(F.col("run_id") == run.run_id).drop("run_id"), run.loaded_at)
    return store.commits().where(F.col("version") > BASE_VERSION).select(
        F.col("version").alias("run_id"), *[F.col("counts")[c].alias(c) for c in REPORT])
