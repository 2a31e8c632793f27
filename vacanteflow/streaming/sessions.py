"""Following crawls while their pages land, and noticing those that stall.

A stretch of fetching is a session: landings of one run, each less than two
minutes after the one before. Every micro-batch adds a version to a
``TableStore`` with two tables:

- ``landings``: the batch's landings without their bodies. A version holds only
  its own batch, so a batch costs what it brings, and a replayed one adds nothing.
- ``stalled``: the sessions that this version reports as stalled, each once.

Late pages can lengthen or join sessions. ``crawl_sessions`` is computed from all
landings, so it does not depend on their order. A stall is reported only when
event time has passed the session's end by the gap and ``delay``; a session that
holds the end of a reported one has been reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators.landing import with_parsed_body
from vacanteflow.session import configure, stored
from vacanteflow.sources.store import TableStore
from vacanteflow.streaming.feed import read_feed_stream

GAP_SECONDS = 120
LANDINGS = "run_id bigint, page int, fetched_at timestamp, usable boolean"
STALLED = "run_id bigint, inicio timestamp, fin timestamp, ultima_pagina int, pendientes bigint"


def find_sessions(landings: DataFrame) -> DataFrame:
    """One row per session of ``landings`` (run_id, page, fetched_at, usable).

    Columns: run_id, inicio and fin (first and last fetch), landings, pages (distinct),
    ultima_pagina (the run's greatest page so far), pendientes (pages up to the
    greatest of all that the run still lacks at the session's end), and detenida
    (whether the run has not reached that greatest page).

    Session windows are merged in every task before the shuffle, so a run with
    many landings sends only its sessions. What a run had reached by the end of a
    session is summed over its sessions.
    """
    # A session window also takes in a row exactly at its end, which a gap of two minutes must not.
    window = F.session_window("fetched_at", f"{GAP_SECONDS * 1_000_000 - 1} microseconds")
    sessions = stored(landings.groupBy("run_id", window).agg(
        F.min("fetched_at").alias("inicio"), F.max("fetched_at").alias("fin"), F.count(F.lit(1)).alias("landings"),
        F.max("page").alias("_greatest")).drop("session_window"), "sessions")
    pages = landings.groupBy("run_id", "page", "fetched_at").agg(F.bool_or("usable").alias("usable"))
    within = (F.col("fetched_at") >= F.col("inicio")) & (F.col("fetched_at") <= F.col("fin"))
    placed = (pages.join(sessions.select(F.col("run_id").alias("_run"), "inicio", "fin"), (F.col("run_id") == F.col("_run")) & within)
              .groupBy("run_id", "page", "inicio").agg(F.bool_or("usable").alias("usable")))
    distinct = placed.groupBy("run_id", "inicio").agg(F.count(F.lit(1)).alias("pages"))
    done = (placed.where(F.col("usable") & (F.col("page") >= 1)).groupBy("run_id", "page").agg(F.min("inicio").alias("inicio"))
            .groupBy("run_id", "inicio").agg(F.count(F.lit(1)).alias("_done")))
    last_page = landings.agg(F.max("page").alias("_last_page"))
    earlier = "OVER (PARTITION BY run_id ORDER BY inicio ROWS UNBOUNDED PRECEDING)"
    reached = (sessions.join(distinct, ["run_id", "inicio"]).join(done, ["run_id", "inicio"], "left")
               .withColumn("ultima_pagina", F.expr(f"max(_greatest) {earlier}"))
               .withColumn("_done", F.expr(f"coalesce(sum(_done) {earlier}, 0)")))
    return reached.join(F.broadcast(last_page)).select(
        "run_id", "inicio", "fin", "landings", "pages", "ultima_pagina",
        (F.greatest("_last_page", F.lit(0)) - F.col("_done")).alias("pendientes"),
        (F.col("ultima_pagina") < F.col("_last_page")).alias("detenida"))


def _all_versions(store: TableStore, name: str, schema: str) -> DataFrame:
    paths = store.paths(name)
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def crawl_sessions(store: TableStore) -> DataFrame:
    """All sessions of the landings followed so far; columns as in ``find_sessions``."""
    return find_sessions(_all_versions(store, "landings", LANDINGS))


def stalled_sessions(store: TableStore) -> DataFrame:
    """Every stall reported so far, with what the run had reached then."""
    return _all_versions(store, "stalled", STALLED)


def follow_batch(batch: DataFrame, batch_id: int, store: TableStore, delay: int = 600) -> None:
    """Publish version ``batch_id`` of ``store`` with the batch's landings and the newly stalled sessions."""
    if store.is_committed(batch_id):
        return
    arrived = stored(with_parsed_body(batch.select("run_id", "page", "fetched_at", "body"))
                     .select("run_id", "page", "fetched_at", "usable"), "landings")
    landings = _all_versions(store, "landings", LANDINGS).unionByName(arrived)
    now = landings.agg(F.max("fetched_at").alias("_now"))
    reported = stalled_sessions(store).select(F.col("run_id").alias("_run"), F.col("fin").alias("_end"))
    stalled = (find_sessions(landings).where("detenida").join(F.broadcast(now))
               .where(F.col("fin") + F.make_dt_interval(secs=F.lit(GAP_SECONDS + delay)) <= F.col("_now"))
               .join(reported, (F.col("run_id") == F.col("_run")) & F.col("_end").between(F.col("inicio"), F.col("fin")), "left_anti"))
    store.publish(batch_id, {"landings": arrived, "stalled": stalled.select("run_id", "inicio", "fin", "ultima_pagina", "pendientes")},
                  checked=True)


def follow_available(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, delay: int = 600) -> None:
    """Follow everything landed so far, then return. A later call with the same folders goes on from there."""
    query = (read_feed_stream(configure(spark), landing_dir, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: follow_batch(batch, batch_id, store, delay))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
