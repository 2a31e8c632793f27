"""Crawl sessions, followed as a stream, against a plain loop over all landings."""

import datetime as dt
import json
from collections import defaultdict

from tests.conftest import data_dir
from vacanteflow.operators.landing import pending_pages
from vacanteflow.schemas import FEED_PAGES
from vacanteflow.session import scratch_path
from vacanteflow.sources.store import TableStore
from vacanteflow.sources.tables import read_table
from vacanteflow.streaming import sessions

T0 = dt.datetime(2024, 5, 1, 6)


def usable(body):
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return False
    return isinstance(page, dict) and isinstance(page.get("resultados", []), list)


def expected(rows):
    last_page = max(r.page for r in rows)
    runs, out = defaultdict(list), set()
    for r in rows:
        runs[r.run_id].append(r)
    for run, landed in runs.items():
        landed.sort(key=lambda r: r.fetched_at)
        starts = [i for i, r in enumerate(landed) if not i or r.fetched_at - landed[i - 1].fetched_at >= dt.timedelta(seconds=120)]
        for a, b in zip(starts, [*starts[1:], len(landed)]):
            done = {r.page for r in landed[:b] if r.page >= 1 and usable(r.body)}
            top = max(r.page for r in landed[:b])
            out.add((run, landed[a].fetched_at, landed[b - 1].fetched_at, b - a, len({r.page for r in landed[a:b]}), top,
                     last_page - len(done), top < last_page))
    return out


def follow(spark, feed, batches):
    """A store that has followed ``feed`` in ``batches`` runs of the stream, restarted each time; late rows come last."""
    work = scratch_path(spark, "sessions-test")
    store = TableStore(spark, f"{work}/store")
    for i in range(batches):
        feed.where(f"pmod(hash(page), {batches}) = {i}").coalesce(1).write.mode("append").parquet(f"{work}/landing")
        sessions.follow_available(spark, f"{work}/landing", store, f"{work}/checkpoint")
    return store


def test_sessions_do_not_depend_on_arrival(spark):
    feed = read_table(spark, data_dir("odd"), "feed_pages")
    store = follow(spark, feed, 3)
    rows = sessions.crawl_sessions(store).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected(feed.collect())
    last_page = feed.agg({"page": "max"}).first()[0]
    for run in {r.run_id for r in rows}:
        last = max((r for r in rows if r.run_id == run), key=lambda r: r.inicio)
        assert last.pendientes == pending_pages(spark, feed, run, last_page).count()


def landing(run, page, seconds, body="{}"):
    return run, page, body, 1, None, T0 + dt.timedelta(seconds=seconds)


def test_a_gap_of_two_minutes_starts_a_session(spark):
    feed = spark.createDataFrame([landing(1, 1, 0), landing(1, 2, 119.999999), landing(1, 3, 239.999999), landing(1, 3, 240, None)], FEED_PAGES)
    found = sessions.find_sessions(feed.selectExpr("run_id", "page", "fetched_at", "body IS NOT NULL AS usable")).collect()
    assert {tuple(r) for r in found} == expected(feed.collect()) and len(found) == 2


def test_a_stall_is_reported_once(spark):
    store = TableStore(spark, scratch_path(spark, "stalls-test"))
    batches = [
        [landing(1, 1, 0), landing(1, 2, 60), landing(2, 9, 60)],  # run 1 stops at page 2 of 9
        [landing(2, 8, 3000)],                                     # time passes: run 1 has stalled
        [landing(1, 3, 100), landing(2, 7, 6000)],                 # a late page of the same session
        [landing(1, 4, 7000), landing(2, 6, 9000)],                # run 1 went on, and stalled again
    ]
    seen = []
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, FEED_PAGES)
        for _ in range(2):  # the second call is a replay after a restart
            sessions.follow_batch(batch, i, store)
        seen.append(sorted((r.run_id, r.ultima_pagina, r.pendientes) for r in sessions.stalled_sessions(store).collect()))
    assert seen == [[], [(1, 2, 7)], [(1, 2, 7)], [(1, 2, 7), (1, 4, 5)]]
