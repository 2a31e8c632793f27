import json
from collections import Counter, defaultdict

import pytest

from tests import feed_oracle as O
from tests.conftest import data_dir
from tests.oracle import duck
from vacanteflow.operators import approx, landing, profile, reports
from vacanteflow.sources.tables import read_table


def _jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def _objects(rows):
    return [(r, p, i, rec) for r, p, i, rec in O.records(rows) if isinstance(rec, dict)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_case(request, spark):
    loc = data_dir(request.param)
    return O.load_feed(loc), landing.raw_records(read_table(spark, loc, "feed_pages"))


def test_profile_types(feed_case):
    rows, recs = feed_case
    counts, first = Counter(), {}
    for r, p, i, rec in _objects(rows):
        for k, v in rec.items():
            key = (k, _jtype(v))
            counts[key] += 1
            first.setdefault(key, v)
    got = {(x.field, x.json_type): (x.records, x.sample) for x in profile.profile_types(recs).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(counts)
    for key, v in first.items():
        sample = got[key][1]
        if isinstance(v, str):
            assert sample == v[:80]
        elif len(sample) < 80:
            assert json.loads(sample) == v


def test_profile_missing(feed_case):
    rows, recs = feed_case
    objs = _objects(rows)
    missing = Counter()
    for *_, rec in objs:
        for k, v in rec.items():
            if v is None or v == "" or v is False or (O.is_number(v) and v == 0):
                missing[k] += 1
    n = len(objs)
    got = [tuple(x) for x in profile.profile_missing(recs).collect()]
    want = sorted(((k, m, n) for k, m in missing.items()), key=lambda t: (-t[1], t[0]))
    assert [g[:3] for g in got] == want
    for field, m, total, pct in got:
        exact = m * 1000 / total
        assert abs(pct * 10 - exact) <= 0.5 + 1e-9


def test_profile_distinct(feed_case):
    rows, recs = feed_case
    values = defaultdict(set)
    for *_, rec in _objects(rows):
        for f in profile.DEFAULT_DISTINCT_FIELDS:
            v = O.get(rec, f)
            if not O.falsy(v):
                values[f].add(v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
    want = sorted((f, v, len(vs)) for f, vs in values.items() for v in vs)
    got = [tuple(x) for x in profile.profile_distinct(recs).collect()]
    assert sorted(got) == want
    assert got == sorted(got, key=lambda t: (t[0].encode(), t[1].encode()))


def test_sample_nested(feed_case):
    rows, recs = feed_case
    r, p, i, rec = _objects(rows)[0]
    got = profile.sample_nested(recs, 1).collect()
    assert [(x.run_id, x.page, x.pos) for x in got] == [(r, p, i)]
    want = O.get(rec, "DETALLES_PRESTADOR")
    assert (got[0].detalles is None) if want is O._ABSENT else json.loads(got[0].detalles) == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_approx_within_bounds(spark, sf):
    loc = data_dir(sf)
    postings, providers = read_table(spark, loc, "postings"), read_table(spark, loc, "providers")
    con = duck(loc)
    exact = dict(con.execute("SELECT nombre_prestador, count(DISTINCT codigo_vacante) FROM providers "
                             "WHERE nombre_prestador IS NOT NULL GROUP BY 1").fetchall())
    got = {x.nombre_prestador: x.postings_aprox for x in approx.approx_provider_reach(providers).collect()}
    assert got.keys() == exact.keys()
    for name, c in exact.items():
        assert (got[name] == c) if c <= 100 else abs(got[name] - c) <= 0.05 * c

    stats = {x.nombre_prestador: x.total_vacantes for x in reports.provider_stats(postings, providers).collect()}
    counts = sorted(stats.values(), reverse=True)
    top = {x.nombre_prestador: x.total_vacantes_aprox
           for x in approx.approx_top_providers(postings, providers).collect()}
    assert len(top) == min(15, len(stats))
    if counts:
        c15 = counts[min(15, len(counts)) - 1]
        for name, c in stats.items():
            if c > 1.02 * c15:
                assert name in top
            if c < 0.98 * c15:
                assert name not in top
    for name, est in top.items():
        assert abs(est - stats[name]) <= 0.02 * stats[name]

    exact_gap = {x.sector_economico: x for x in reports.sector_gap(postings).collect()}
    gap = {x.sector_economico: x for x in approx.approx_sector_gap(postings).collect()}
    assert gap.keys() == exact_gap.keys()
    for s, e in exact_gap.items():
        a = gap[s]
        assert (a.total_vacantes, a.total_plazas, a.experiencia_promedio) == \
            (e.total_vacantes, e.total_plazas, e.experiencia_promedio)
        for col in ("departamentos", "municipios"):
            assert abs(getattr(a, col) - getattr(e, col)) <= round(0.05 * getattr(e, col))

    months = defaultdict(list)
    for level, m in con.execute("SELECT nivel_estudios, meses_experiencia_cargo FROM postings "
                                "WHERE nivel_estudios IS NOT NULL AND meses_experiencia_cargo IS NOT NULL").fetchall():
        months[level].append(m)
    got_q = {x.nivel_estudios: x for x in approx.approx_experience_quantiles(postings).collect()}
    assert got_q.keys() == months.keys()
    for level, ms in months.items():
        row, n = got_q[level], len(ms)
        assert row.n == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(row, name)
            assert v in ms
            assert sum(1 for m in ms if m <= v) >= (q - 0.01) * n
            assert sum(1 for m in ms if m >= v) >= (1 - q - 0.01) * n


def test_sector_repairs(feed_case):
    rows, recs = feed_case
    want = Counter()
    for *_, rec in _objects(rows):
        v = O.get(rec, "SECTOR_ECONOMICO")
        if isinstance(v, str) and v != "" and O.sector(v) != v:
            want[(v, O.sector(v))] += 1
    got = {(r.original, r.reparado): r.records for r in profile.sector_repairs(recs).collect()}
    assert got == dict(want)
