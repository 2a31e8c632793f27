"""End-to-end load of a small hand-built feed: statuses, final tables, counters and a backfill."""

import datetime as dt
import json
import tempfile
from collections import Counter

from vacanteflow.operators import landing, metrics, reports
from vacanteflow.plans import load
from vacanteflow.schemas import FEED_PAGES, POSTINGS, PROVIDERS
from vacanteflow.sources.store import TableStore
from vacanteflow.streaming import feed as stream

T0 = dt.datetime(2024, 5, 1, 6, 0, 0)


def rec(code, openings, tele, sector, published, providers="absent"):
    # Records made up for the test; they mimic the feed's dirty value types.
    r = {"CODIGO_VACANTE": code, "CANTIDAD_VACANTES": openings, "TELETRABAJO": tele, "SECTOR_ECONOMICO": sector,
         "FECHA_PUBLICACION": published, "DEPARTAMENTO": "Altoandes"}
    if providers != "absent":
        r["DETALLES_PRESTADOR"] = providers
    return r


def prov(name):
    return {"NOMBRE_PRESTADOR": name, "URL_DETALLE_VACANTE": f"https://example.invalid/{name}"}


PAGE1 = [
    rec("A", 2, "1", " EducaciÃ³n ", "2024-03-05T23:30:00-05:00", [prov("P1"), prov("P1"), prov("P2")]),
    rec("B", 1, None, "   ", "2024-02-30", [prov("P2")]),
    rec("", 1, 0, None, None, []),
    rec("C", 1, "Si", None, None, [prov("P3")]),
]
PAGE3 = [
    rec("B", None, 2, "DiseÃ±o", "2024-3-5", None),
    rec("A", 9, "1.0", None, None, []),
    rec("D", 5, True, "", None, [prov("P1"), {"NOMBRE_PRESTADOR": None, "URL_DETALLE_VACANTE": None}]),
]


def feed_rows():
    return [
        (1, 1, json.dumps({"resultados": PAGE1}), 1, None, T0),
        (1, 2, None, 3, "HTTPError: 503", T0 + dt.timedelta(seconds=1)),
        (1, 3, json.dumps({"resultados": PAGE3}), 1, None, T0 + dt.timedelta(seconds=2)),
    ]


def test_handbuilt_load(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_PAGES)
    store = TableStore(spark, tempfile.mkdtemp(prefix="handbuilt-"))
    load.full_load(spark, feed, spark.createDataFrame([], POSTINGS), spark.createDataFrame([], PROVIDERS), store,
                   version=1, loaded_at="2024-06-01 00:00:00")
    postings = load.published_postings(store)
    got = {r.codigo_vacante: (r.cantidad_vacantes, r.teletrabajo, r.sector_economico, r.fecha_publicacion)
           for r in postings.collect()}
    assert got == {
        "A": (2, 1, "Educación", dt.date(2024, 3, 5)),
        "B": (None, 2, "DiseÍ±o", dt.date(2024, 3, 5)),
        "D": (5, 1, None, None),
    }
    providers = Counter((r.codigo_vacante, r.nombre_prestador) for r in load.published_providers(store).collect())
    assert providers == Counter({("A", "P1"): 2, ("A", "P2"): 1, ("D", "P1"): 1, ("D", None): 1})

    totals = metrics.load_totals(feed).first()
    assert (totals.insertados, totals.errores) == (4, 4)
    assert [tuple(r) for r in landing.pending_pages(spark, feed, 1, 3).collect()] == [(1, 2)]
    assert tuple(reports.summary(postings).first()) == (3, 7, 2, 0)
    assert reports.inclusion_totals(postings).first().vacantes_teletrabajo == 4
    top = [tuple(r) for r in reports.top_providers(postings, load.published_providers(store)).collect()]
    assert top == [("P1", 2, 7, 1), ("P2", 1, 2, 1)]


def test_backfilled_page_does_not_overwrite_later_record(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_PAGES)
    store = TableStore(spark, tempfile.mkdtemp(prefix="backfill-"))
    stream.init_store(store, spark.createDataFrame([], POSTINGS), spark.createDataFrame([], PROVIDERS))
    stream.process_batch(feed, 0, store, loaded_at="2024-06-01 00:00:00")
    before = {r.codigo_vacante: tuple(r) for r in stream.current_postings(store).collect()}
    late = json.dumps({"resultados": [rec("B", 4, 1, "Salud", "2024-04-01", [prov("P9")])]})
    backfill = spark.createDataFrame([(1, 2, late, 1, None, T0 + dt.timedelta(days=1))], FEED_PAGES)
    stream.process_batch(backfill, 1, store, loaded_at="2024-06-02 00:00:00")
    after = {r.codigo_vacante: tuple(r) for r in stream.current_postings(store).collect()}
    assert after == before
    assert {r.nombre_prestador for r in stream.current_providers(store).collect() if r.codigo_vacante == "B"} == set()
    assert stream.load_totals(store).first().failed_pages == 0


def test_loading_the_same_pages_twice_changes_nothing(spark):
    from tests.conftest import data_dir
    from vacanteflow.sources.tables import read_table
    from vacanteflow.schemas import POSTING_COLUMNS
    loc = data_dir("odd")
    feed = read_table(spark, loc, "feed_pages")
    store = TableStore(spark, tempfile.mkdtemp(prefix="twice-"))
    load.full_load(spark, feed, read_table(spark, loc, "postings"), read_table(spark, loc, "providers"), store,
                   version=1, loaded_at="2024-08-01 00:00:00")
    load.full_load(spark, feed, store.read("postings", 1), store.read("providers", 1), store,
                   version=2, loaded_at="2024-08-02 00:00:00")
    cols = [c for c in POSTING_COLUMNS if c != "fecha_carga"]
    first = Counter(tuple(r) for r in load.published_postings(store, 1).select(*cols).collect())
    second = Counter(tuple(r) for r in load.published_postings(store, 2).select(*cols).collect())
    assert first == second
    assert Counter(tuple(r) for r in load.published_providers(store, 1).collect()) == \
        Counter(tuple(r) for r in load.published_providers(store, 2).collect())
