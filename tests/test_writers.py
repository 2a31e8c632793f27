import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from tests.conftest import data_dir
from vacanteflow.operators import reports
from vacanteflow.plans import dashboard, export
from vacanteflow.sources.tables import read_table


def test_listing_export_is_every_page_in_order(spark):
    postings = read_table(spark, data_dir("odd"), "postings")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "listing")
    written = export.export_listing(postings, out, departamento="Altoandes")
    pages, page = [], 1
    while True:
        rows = [tuple(r) for r in reports.listing_page(postings, page=page, limit=100, departamento="Altoandes").collect()]
        if not rows:
            break
        pages.extend(rows)
        page += 1
    assert Counter(tuple(r) for r in written.collect()) == Counter(pages)
    assert written.count() == reports.listing_count(postings, departamento="Altoandes").first().total
    in_file_order = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        in_file_order.extend(pq.read_table(part).column("codigo_vacante").to_pylist())
    assert in_file_order == [r[0] for r in pages]


def test_dashboard_refresh_writes_every_report(spark):
    loc = data_dir("sf0.01")
    postings, providers = read_table(spark, loc, "postings"), read_table(spark, loc, "providers")
    out = tempfile.mkdtemp(prefix="dashboard-")
    summary = {r.report: (r.rows, r.path) for r in dashboard.refresh(postings, providers, out, as_of="2024-07-01").collect()}
    expected = dashboard.dashboard_reports(postings, providers, as_of="2024-07-01")
    assert summary.keys() == expected.keys()
    for name, df in expected.items():
        rows, path = summary[name]
        assert Counter(tuple(r) for r in spark.read.parquet(path).collect()) == Counter(tuple(r) for r in df.collect())
        assert rows == df.count()


def test_dashboard_refresh_after_each_stream_batch(spark):
    import datetime as dt
    import json as _json
    from vacanteflow.schemas import FEED_PAGES, POSTINGS, PROVIDERS
    from vacanteflow.sources.store import TableStore
    from vacanteflow.streaming import feed as stream
    work = tempfile.mkdtemp(prefix="dash-stream-")
    store = TableStore(spark, os.path.join(work, "store"))
    stream.init_store(store, spark.createDataFrame([], POSTINGS), spark.createDataFrame([], PROVIDERS))
    # Pages made up for the test.
    page = _json.dumps({"resultados": [{"CODIGO_VACANTE": "A", "DEPARTAMENTO": "Norte", "CANTIDAD_VACANTES": 2}]})
    batch = spark.createDataFrame([(1, 1, page, 1, None, dt.datetime(2024, 5, 1))], FEED_PAGES)
    out = os.path.join(work, "dashboard")
    stream.process_batch(batch, 0, store, loaded_at="2024-06-01 00:00:00", dashboard_dir=out)
    stream.process_batch(batch, 0, store, loaded_at="2024-06-01 00:00:00", dashboard_dir=out)
    summary = {r.report: r.path for r in dashboard.refresh_store(store, out, 1).collect()}
    assert [tuple(r) for r in spark.read.parquet(summary["by_department"]).collect()] == [("Norte", 1)]
    assert len(glob.glob(os.path.join(out, "v=1", "*", "summary"))) == 1
