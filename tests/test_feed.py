import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import feed_oracle as O
from tests.conftest import data_dir
from vacanteflow.operators import landing, merge, metrics, records
from vacanteflow.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    loc = data_dir(request.param)
    feed_rows = O.load_feed(loc)
    feed = read_table(spark, loc, "feed_pages")
    return loc, feed_rows, feed


def _text_equal(got, raw):
    if raw is O._ABSENT or raw is None:
        return got is None
    if isinstance(raw, str):
        return got == raw
    return json.loads(got) == raw


def test_explode_records(case):
    loc, rows, feed = case
    want = {(r, p, i): rec for r, p, i, rec in O.records(rows)}
    got = {(x.run_id, x.page, x.pos): json.loads(x.record) for x in landing.explode_records(feed).collect()}
    assert got.keys() == want.keys()
    for k, rec in want.items():
        assert got[k] == rec, k


def test_classify_and_clean(case):
    loc, rows, feed = case
    recs = landing.raw_records(feed)
    status = {(x.run_id, x.page, x.pos): (x.codigo_vacante, x.status)
              for x in records.classify_records(recs).collect()}
    flags = {(x.run_id, x.page, x.pos): x for x in records.coerce_flags(recs).collect()}
    dates = {(x.run_id, x.page, x.pos): x for x in records.parse_dates(recs).collect()}
    sectors = {(x.run_id, x.page, x.pos): x.sector_economico for x in records.repair_sector(recs).collect()}
    proj = {(x.run_id, x.page, x.pos): x for x in records.project_postings(recs).collect()}
    for run, page, pos, rec in O.records(rows):
        key = (run, page, pos)
        code, st, _ = O.classify(rec)
        assert status[key] == (code, st), (key, rec)
        if not isinstance(rec, dict):
            assert key not in flags
            continue
        for f in O.FLAGS:
            assert getattr(flags[key], f.lower()) == O.flag(O.get(rec, f)), (key, f, O.get(rec, f))
        for d in O.DATES:
            assert getattr(dates[key], d.lower()) == O.date(O.get(rec, d)), (key, d, O.get(rec, d))
        assert sectors[key] == O.sector(O.get(rec, "SECTOR_ECONOMICO")), key
        for c in O.COUNTS:
            assert getattr(proj[key], c.lower()) == O.count(O.get(rec, c)), (key, c)
        for t in O.TEXTS:
            assert _text_equal(getattr(proj[key], t.lower()), O.get(rec, t)), (key, t)


def test_explode_providers(case):
    loc, rows, feed = case
    want = Counter()
    for run, page, pos, rec in O.records(rows):
        code, st, walked = O.classify(rec)
        if st in ("ok", "partial"):
            for idx, (name, url) in enumerate(walked):
                want[(run, page, pos, idx, code, name, url)] += 1
    got = Counter(tuple(x) for x in records.explode_providers(landing.raw_records(feed)).collect())
    assert got == want


def test_latest_per_key_and_upsert(case, spark):
    loc, rows, feed = case
    win = O.winners(rows)
    recs = landing.raw_records(feed)
    got = {x.codigo_vacante: (x.run_id, x.page, x.pos) for x in merge.latest_per_key(recs).collect()}
    assert got == {c: w[0] for c, w in win.items()}

    postings = read_table(spark, loc, "postings")
    providers = read_table(spark, loc, "providers")
    won = merge.winners(recs)
    new = {x.codigo_vacante: x.asDict() for x in merge.upsert_postings(postings, won, "2024-08-01 00:00:00").collect()}
    stored = {r["codigo_vacante"]: r for r in pq.read_table(f"{loc}/postings.parquet").to_pylist()}
    assert len(new) == len(set(stored) | set(win))
    for code, (_, rec, _) in win.items():
        want = O.values(rec)
        for col, value in want.items():
            if col == "codigo_vacante":
                continue
            if col in ("titulo_vacante", "descripcion_vacante", "nivel_estudios", "rango_salarial", "departamento",
                       "municipio", "tipo_contrato", "cargo"):
                assert _text_equal(new[code][col], O.get(rec, col.upper())), (code, col)
            else:
                assert new[code][col] == value, (code, col)
    for code, row in stored.items():
        if code not in win:
            assert new[code]["titulo_vacante"] == row["titulo_vacante"]
            assert new[code]["fecha_carga"] is not None

    want_prov = Counter()
    for r in pq.read_table(f"{loc}/providers.parquet").to_pylist():
        if r["codigo_vacante"] not in win:
            want_prov[(r["codigo_vacante"], r["nombre_prestador"], r["url_detalle_vacante"])] += 1
    for code, (_, _, walked) in win.items():
        for name, url in walked:
            want_prov[(code, name, url)] += 1
    got_prov = Counter(tuple(x) for x in merge.replace_providers(providers, won).collect())
    assert got_prov == want_prov


def test_load_totals(case):
    loc, rows, feed = case
    chosen = O.chosen_pages(rows)
    per_run = {}
    for row in rows:
        per_run.setdefault(row["run_id"], set()).add(row["page"])
    want = {}
    for run, pages in per_run.items():
        c = Counter()
        failed = 0
        for page in pages:
            doc = chosen.get((run, page))
            if doc is None:
                failed += 1
                continue
            for rec in doc.get("resultados", []):
                c[O.classify(rec)[1]] += 1
        want[run] = (len(pages), failed, c["ok"], c["partial"], c["rejected"], c["skipped"],
                     c["ok"] + c["skipped"], c["rejected"] + c["partial"] + failed)
    got = {x.run_id: tuple(x)[1:] for x in metrics.load_totals(feed).collect()}
    assert got == want


def test_load_page_metrics_match_standalone(case, spark):
    import tempfile
    from vacanteflow.plans import load
    loc, rows, feed = case
    out = load.load_batch(spark, feed, read_table(spark, loc, "postings"), read_table(spark, loc, "providers"),
                          tempfile.mkdtemp(prefix="load-metrics-"), "2024-08-01 00:00:00")
    got = sorted(tuple(r) for r in out["load_metrics"].collect())
    want = sorted(tuple(r) for r in metrics.load_metrics(feed).collect())
    assert got == want
    quarantined = {(r.run_id, r.page, r.pos, r.status) for r in out["quarantine"].collect()}
    expected = {(run, page, pos, O.classify(rec)[1]) for run, page, pos, rec in O.records(rows)
                if O.classify(rec)[1] != "ok"}
    assert quarantined == expected


def test_records_per_run(case):
    loc, rows, feed = case
    runs = {r["run_id"] for r in rows}
    chosen = O.chosen_pages(rows)
    want = {}
    for run in runs:
        recs = [rec for (r, _), doc in chosen.items() if r == run for rec in doc.get("resultados", [])]
        codes = Counter(O.text(O.get(rec, "CODIGO_VACANTE")) for rec in recs
                        if isinstance(rec, dict) and not O.falsy(O.get(rec, "CODIGO_VACANTE")))
        want[run] = (sum(1 for (r, _) in chosen if r == run), len(recs),
                     sum(isinstance(rec, dict) for rec in recs), len(codes), sum(1 for n in codes.values() if n > 1))
    got = {r.run_id: tuple(r)[1:] for r in metrics.records_per_run(feed).collect()}
    assert got == want


def test_pending_pages(case, spark):
    loc, rows, feed = case
    run = max(r["run_id"] for r in rows)
    last = max(r["page"] for r in rows) + 2
    usable_pages = {p for (r, p) in O.chosen_pages(rows) if r == run}
    want = [(run, p) for p in range(1, last + 1) if p not in usable_pages]
    got = sorted(tuple(r) for r in landing.pending_pages(spark, feed, run, last).collect())
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landing_checks_match_sql(spark, sf):
    from tests.oracle import assert_same, duck
    from vacanteflow.operators import landing_sql
    from vacanteflow.plans import feed as feed_jobs
    loc = data_dir(sf)
    con = duck(loc)
    assert_same(feed_jobs.duplicate_landings(spark, loc), con, landing_sql.PAGES_LANDED_MORE_THAN_ONCE, ordered=False)
    assert_same(feed_jobs.page_landing_status(spark, loc), con, landing_sql.PAGE_LANDING_STATUS, ordered=False)
    assert_same(feed_jobs.pending_pages_latest_run(spark, loc), con, landing_sql.PENDING_PAGES_OF_LATEST_RUN,
                ordered=False)


def test_posting_version_counts(case):
    loc, rows, feed = case
    seen = {}
    for run, page, pos, rec in O.records(rows):
        if isinstance(rec, dict) and not O.falsy(O.get(rec, "CODIGO_VACANTE")):
            seen.setdefault(O.text(O.get(rec, "CODIGO_VACANTE")), []).append(run)
    want = {c: (len(r), len(set(r)), min(r), max(r)) for c, r in seen.items()}
    got = {x.codigo_vacante: tuple(x)[1:] for x in merge.posting_version_counts(landing.raw_records(feed)).collect()}
    assert got == want


def test_posting_changes(case, spark):
    loc, rows, feed = case
    stored = {r["codigo_vacante"]: r for r in pq.read_table(f"{loc}/postings.parquet").to_pylist()}
    won = merge.winners(landing.raw_records(feed))
    new_values = {r.codigo_vacante: r.asDict() for r in won.collect()}
    from vacanteflow.schemas import POSTING_VALUE_COLUMNS
    want = {}
    for code, row in new_values.items():
        if code not in stored:
            want[code] = "new"
        else:
            same = all(row[c] == stored[code][c] for c in POSTING_VALUE_COLUMNS)
            want[code] = "unchanged" if same else "updated"
    got = {r.codigo_vacante: r.change
           for r in merge.posting_changes(read_table(spark, loc, "postings"), won).collect()}
    assert got == want
    assert set(want) == set(O.winners(rows))
