"""Loading run by run, the history of postings, and finishing a stopped crawl, against plain loops over the same rows."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import feed_oracle as O
from tests.conftest import data_dir
from vacanteflow.operators import landing, merge
from vacanteflow.operators.history import posting_history
from vacanteflow.plans import crawl, load, runs
from vacanteflow.schemas import FEED_PAGES, POSTING_VALUE_COLUMNS, POSTINGS, PROVIDER_COLUMNS, PROVIDERS
from vacanteflow.session import stored
from vacanteflow.sources.buckets import BucketStore
from vacanteflow.sources.store import TableStore
from vacanteflow.sources.tables import read_tables


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("odd"), "feed_pages", "postings", "providers")


@pytest.fixture(scope="module")
def winners(spark, tables):
    return stored(runs.run_winners(tables[0]), "test-winners")


def values(row):
    return tuple(row[c] for c in POSTING_VALUE_COLUMNS)


def provider_rows(df):
    return Counter(tuple(r) for r in df.select(*PROVIDER_COLUMNS).collect())


def test_winners_of_each_run(tables, winners):
    rows = O.load_feed(data_dir("odd"))
    got = {(r.run_id, r.codigo_vacante): (r.run_id, r._seq.page, r._seq.pos) for r in winners.collect()}
    want = {(run, code): w[0] for run in {r["run_id"] for r in rows}
            for code, w in O.winners([r for r in rows if r["run_id"] == run]).items()}
    assert got == want


def test_runs_load_in_order_and_go_on_after_a_stop(spark, tables, winners, tmp_path):
    feed, postings, providers = tables
    now = {r["codigo_vacante"]: values(r) for r in pq.read_table(f"{data_dir('odd')}/postings.parquet").to_pylist()}
    plazas = POSTING_VALUE_COLUMNS.index("cantidad_vacantes")
    want = []
    for run in sorted(r.run_id for r in feed.select("run_id").distinct().collect()):
        won = {r.codigo_vacante: values(r) for r in winners.where(F.col("run_id") == run).collect()}
        kinds = Counter("new" if c not in now else "unchanged" if now[c] == v else "updated" for c, v in won.items())
        now |= won
        want.append((run, kinds["new"], kinds["updated"], kinds["unchanged"], len(now), sum(v[plazas] or 0 for v in now.values())))

    store = BucketStore(spark, str(tmp_path / "store"), buckets=8)
    runs.start_store(store, postings, providers)
    runs.load_runs(store, feed.where(F.col("run_id") == want[0][0]))  # stopped after the first run
    store = BucketStore(spark, str(tmp_path / "store"))
    assert store.buckets == 8
    first = store.files()
    assert sorted(tuple(r) for r in runs.load_runs(store, feed).collect()) == want
    assert store.files(want[0][0]) == first
    assert {r.codigo_vacante: values(r) for r in store.read("postings").collect()} == now
    whole = TableStore(spark, str(tmp_path / "whole"))
    load.full_load(spark, feed, postings, providers, whole)
    assert provider_rows(store.read("providers")) == provider_rows(load.published_providers(whole))

    # The last run once more changes nothing, so no bucket is written again.
    before = store.files()
    runs.load_run(store, 9999, winners.where(F.col("run_id") == want[-1][0]).drop("run_id"), "2030-01-01")
    assert store.files() == before and store.latest_version() == 9999


def test_a_small_run_rewrites_only_its_buckets(spark, tables, winners, tmp_path):
    store = BucketStore(spark, str(tmp_path / "store"), buckets=16)
    runs.start_store(store, *tables[1:])
    before = store.files()
    one = winners.orderBy("codigo_vacante").limit(1).withColumn("cargo", F.lit("changed for the test")).drop("run_id")
    runs.load_run(store, 1, one, "2024-01-01")
    changed = {k for k, path in store.files().items() if before.get(k) != path}
    assert changed and {b for _, b in changed} == set(store.buckets_of(one))
    runs.load_run(store, 2, one.limit(0), "2024-01-01")  # a run without winners
    assert store.commits().where("version = 2").first()["counts"]["new_postings"] == 0


def test_postings_are_compared_without_moving_their_texts(spark):
    flags = dict.fromkeys(("teletrabajo", "discapacidad", "hidrocarburos", "plaza_practica"), 0)
    old = spark.createDataFrame([{"codigo_vacante": "p1", "cargo": "ab", "fecha_carga": dt.datetime(2024, 5, 1), **flags}], POSTINGS)
    for cargo, municipio, want in (("ab", None, "unchanged"), ("ab", "", "updated"), (None, "ab", "updated"), ("a", "b", "updated")):
        new = old.withColumn("cargo", F.lit(cargo).cast("string")).withColumn("municipio", F.lit(municipio).cast("string"))
        assert [r.change for r in merge.posting_changes(old, new).collect()] == [want]
    plan = merge.posting_changes(old, old)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    for side in (plan.left(), plan.right()):
        assert "descripcion_vacante" not in side.output().mkString(" ")


def test_history_holds_every_change(spark, tables, winners):
    states = {r.codigo_vacante: [(None, values(r))] for r in tables[1].collect()}
    for r in sorted(winners.collect(), key=lambda r: r.run_id):
        known = states.setdefault(r.codigo_vacante, [])
        if not known or known[-1][1] != values(r):
            known.append((r.run_id, values(r)))
    want = {(code, i + 1): (start, known[i + 1][0] if i + 1 < len(known) else None, v)
            for code, known in states.items() for i, (start, v) in enumerate(known)}
    got = posting_history(tables[1], winners).collect()
    assert {(r.codigo_vacante, r.version): (r.valid_from, r.valid_to, values(r)) for r in got} == want and len(got) == len(want)


def test_values_that_change_back_are_three_versions(spark, winners):
    row = winners.limit(1).drop("run_id")
    there_and_back = [row.withColumn("cargo", F.lit(c).cast("string")).withColumn("run_id", F.lit(i).cast("bigint"))
                      for i, c in enumerate(["a", None, None, "a"])]
    states = there_and_back[0].unionByName(there_and_back[1]).unionByName(there_and_back[2]).unionByName(there_and_back[3])
    got = posting_history(spark.createDataFrame([], POSTINGS), states).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.cargo) for r in got] == [(1, 0, 1, "a"), (2, 1, 3, None), (3, 3, None, "a")]


def test_a_stopped_crawl_is_finished_and_failed_pages_are_fetched_again(spark, tmp_path):
    # Pages made up for the test.
    body = '{"resultados": [{"CODIGO_VACANTE": "p%d"}, {"CODIGO_VACANTE": ""}]}'
    feed = spark.createDataFrame([(7, 1, body % 1, 1, None, None), (7, 2, None, 3, "x", None)], FEED_PAGES)
    asked = []

    def source(works):
        def fetch(pages):
            asked.append(sorted(r.page for r in pages.collect()))
            text = F.when(F.col("page").isin(works), F.format_string(body, "page"))
            return pages.select("run_id", "page", text.alias("body"), F.lit(3).alias("attempts"),
                                F.when(text.isNull(), "down").alias("error"), F.current_timestamp().alias("fetched_at"))
        return fetch

    store, folder = TableStore(spark, str(tmp_path / "store")), str(tmp_path / "landing")
    none = spark.createDataFrame([], POSTINGS), spark.createDataFrame([], PROVIDERS)
    got = crawl.resume_crawl(feed, *none, source([2, 3]), folder, store, 7, 4)
    assert sorted(tuple(r) for r in got.collect()) == [(7, 2, 3, False, 1, 0, 0, 1), (7, 3, 3, False, 1, 0, 0, 1), (7, 4, 3, True, 0, 0, 0, 0)]
    assert {r.codigo_vacante for r in store.read("postings").collect()} == {"p1", "p2", "p3"}
    assert [r.page for r in crawl.resume_crawl(feed, *none, source([4]), folder, store, 7, 4).collect()] == [4]
    assert crawl.resume_crawl(feed, *none, source([]), folder, store, 7, 4).collect() == []
    assert asked == [[2, 3, 4], [4], []]
    assert crawl.landed_pages(spark, folder).count() == 4
    assert {r.codigo_vacante for r in store.read("postings").collect()} == {"p1", "p2", "p3", "p4"}


def test_text_after_the_json_makes_a_landing_unusable(spark):
    bodies = ['{"resultados":[]}', '{"resultados":[]},0]', '{"resultados":[]},0] junk', '{"resultados":[]} {}', "[]", "{}", "3",
              '{"resultados":null}', '{"resultados":{}}', '{"resultados":[1,2]}', "", None]
    feed = spark.createDataFrame([(1, i, b, 1, None, None) for i, b in enumerate(bodies)], FEED_PAGES)
    got = {r.page: (r.usable, r.records) for r in landing.with_parsed_body(feed).collect()}
    assert {i: v for i, v in got.items() if v[0]} == {0: (True, 0), 5: (True, 0), 9: (True, 2)}
