"""Property tests: random JSON values through the record rules, against the brute-force reading."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import feed_oracle as O
from vacanteflow.operators import landing, records
from vacanteflow.schemas import FEED_PAGES

WS = st.sampled_from([" ", "\t", "\n", " ", "　", ""])
INT_TEXT = st.builds(lambda a, s, d, b: f"{a}{s}{d}{b}", WS, st.sampled_from(["", "+", "-"]),
                     st.integers(min_value=0, max_value=5 * 10**9).map(str), WS)
DATE_TEXT = st.builds(lambda y, m, d, tail: f"{y:04d}-{m}-{d}{tail}", st.integers(0, 2100), st.integers(0, 13),
                      st.integers(0, 32), st.sampled_from(["", "T00:00:00Z", "T1", "-05:00", " x"]))
SCALARS = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-2**40, max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=6), INT_TEXT, DATE_TEXT,
    st.sampled_from(["", "0", "1", " 1 ", "1.0", "Si", "true", "EducaciÃ³n ", "  "]),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.text(max_size=3), SCALARS, max_size=2))
ABSENT = "<absent>"
FIELD_VALUES = st.one_of(st.just(ABSENT), VALUES)
FIELDS = ["TELETRABAJO", "CANTIDAD_VACANTES", "FECHA_PUBLICACION", "SECTOR_ECONOMICO", "TITULO_VACANTE"]


def _record(values):
    # Records made up for the test.
    rec = {"CODIGO_VACANTE": "K"}
    for field, value in zip(FIELDS, values):
        if value != ABSENT:
            rec[field] = value
    return rec


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[FIELD_VALUES] * len(FIELDS)), min_size=40, max_size=80))
def test_rules_match_brute_force(spark, rows):
    recs = [_record(r) for r in rows]
    body = json.dumps({"resultados": recs})
    feed = spark.createDataFrame([(1, 1, body, 1, None, dt.datetime(2024, 5, 1))], FEED_PAGES)
    raw = landing.raw_records(feed)
    flags = {r.pos: r.teletrabajo for r in records.coerce_flags(raw).collect()}
    proj = {r.pos: r for r in records.project_postings(raw).collect()}
    dates = {r.pos: r.fecha_publicacion for r in records.parse_dates(raw).collect()}
    sectors = {r.pos: r.sector_economico for r in records.repair_sector(raw).collect()}
    status = {r.pos: r.status for r in records.classify_records(raw).collect()}
    for pos, rec in enumerate(json.loads(body)["resultados"]):
        get = lambda k: O.get(rec, k)
        assert flags[pos] == O.flag(get("TELETRABAJO")), (rec, flags[pos])
        assert proj[pos].cantidad_vacantes == O.count(get("CANTIDAD_VACANTES")), rec
        assert dates[pos] == O.date(get("FECHA_PUBLICACION")), rec
        assert sectors[pos] == O.sector(get("SECTOR_ECONOMICO")), rec
        assert status[pos] == O.classify(rec)[1], rec
        title = get("TITULO_VACANTE")
        got = proj[pos].titulo_vacante
        if title is O._ABSENT or title is None:
            assert got is None
        elif isinstance(title, str):
            assert got == title
        else:
            assert json.loads(got) == title, (title, got)
