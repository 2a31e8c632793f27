"""Edge cases of the record rules, with expected values written out by hand."""

import datetime as dt
import json

import pytest

from vacanteflow.operators import landing, records
from vacanteflow.schemas import FEED_PAGES

T0 = dt.datetime(2024, 5, 1, 6, 0, 0)


def records_of(spark, recs):
    # Feed records made up for the test.
    body = json.dumps({"resultados": recs})
    feed = spark.createDataFrame([(1, 1, body, 1, None, T0)], FEED_PAGES)
    return landing.raw_records(feed)


def base(**fields):
    out = {"CODIGO_VACANTE": "K"}
    out.update(fields)
    return out


FLAG_CASES = [
    ("absent", 0), (None, 0), ("", 0), (False, 0), ("0", 0), (0, 0), (0.0, 0), ([], 0), ({}, 0),
    (1, 1), ("1", 1), (" 1 ", 1), (True, 1), (1.9, 1), (2, 2), (-1.9, -1), ("+3", 3),
    ("1.0", None), ("Si", None), ("true", None), ([1], None), ({"a": 1}, None), (3e9, None), (" ", None),
]


def test_flags(spark):
    recs = [base(TELETRABAJO=v) if v != "absent" else base() for v, _ in FLAG_CASES]
    got = {r.pos: r.teletrabajo for r in records.coerce_flags(records_of(spark, recs)).collect()}
    assert [got[i] for i in range(len(FLAG_CASES))] == [want for _, want in FLAG_CASES]


DATE_CASES = [
    ("2024-03-05", dt.date(2024, 3, 5)), ("2024-3-5", dt.date(2024, 3, 5)),
    ("2024-03-05T23:30:00-05:00", dt.date(2024, 3, 5)), ("2024-03-05T00:00:00Z", dt.date(2024, 3, 5)),
    ("2024-02-30", None), ("2024-3-5T10:00", None), ("05/03/2024", None), ("2024", None), ("2024-03", None),
    ("24-03-05", None), ("0000-01-01", None), ("", None), (None, None), ("sin fecha", None), (20240305, None),
]


def test_dates(spark):
    recs = [base(FECHA_PUBLICACION=v) for v, _ in DATE_CASES]
    got = {r.pos: r.fecha_publicacion for r in records.parse_dates(records_of(spark, recs)).collect()}
    assert [got[i] for i in range(len(DATE_CASES))] == [want for _, want in DATE_CASES]


SECTOR_CASES = [
    ("tuberÃ­as", "tuberías"), ("CafÃ©", "Café"), ("MINERÃA", "MINERÍA"), (" EducaciÃ³n ", "Educación"),
    ("\t Salud\n", "Salud"), ("   ", ""), (" Agro　", "Agro"), ("", None), (None, None), (0, None),
    ("DiseÃ±o", "DiseÍ±o"),
]


def test_sector(spark):
    recs = [base(SECTOR_ECONOMICO=v) for v, _ in SECTOR_CASES]
    got = {r.pos: r.sector_economico for r in records.repair_sector(records_of(spark, recs)).collect()}
    assert [got[i] for i in range(len(SECTOR_CASES))] == [want for _, want in SECTOR_CASES]


def test_codes_and_statuses(spark):
    recs = [
        {"TITULO_VACANTE": "no code"},           # absent code: skipped
        base(CODIGO_VACANTE=None),               # null: skipped
        base(CODIGO_VACANTE=""),                 # empty: skipped
        base(CODIGO_VACANTE=0),                  # zero: skipped
        base(CODIGO_VACANTE="0"),                # the text "0" is a code
        base(CODIGO_VACANTE=" 12-3 "),           # kept exactly, blanks included
        base(CODIGO_VACANTE=123),                # a number becomes its text
        "not an object",                          # rejected
        base(SECTOR_ECONOMICO=5),                # truthy non-string sector: rejected
        base(SECTOR_ECONOMICO=False),            # falsy sector: fine
        base(CANTIDAD_VACANTES="varias"),        # count not a whole number: rejected
        base(MESES_EXPERIENCIA_CARGO=1.5),       # rejected
        base(MESES_EXPERIENCIA_CARGO=-1),        # fine
        base(DETALLES_PRESTADOR=None),           # partial
        base(DETALLES_PRESTADOR="P1"),           # partial
        base(DETALLES_PRESTADOR=[{"NOMBRE_PRESTADOR": "P1"}, "x", {"NOMBRE_PRESTADOR": "P2"}]),  # partial
        base(DETALLES_PRESTADOR=[]),             # ok
        base(FECHA_PUBLICACION="2024-02-30"),    # bad dates never reject
    ]
    raw = records_of(spark, recs)
    got = {r.pos: (r.codigo_vacante, r.status) for r in records.classify_records(raw).collect()}
    assert [got[i] for i in range(len(recs))] == [
        (None, "skipped"), (None, "skipped"), (None, "skipped"), (None, "skipped"),
        ("0", "ok"), (" 12-3 ", "ok"), ("123", "ok"), (None, "rejected"),
        ("K", "rejected"), ("K", "ok"), ("K", "rejected"), ("K", "rejected"), ("K", "ok"),
        ("K", "partial"), ("K", "partial"), ("K", "partial"), ("K", "ok"), ("K", "ok"),
    ]
    provs = [(r.pos, r.idx, r.nombre_prestador) for r in records.explode_providers(raw).collect()]
    assert provs == [(15, 0, "P1")]


def test_counts(spark):
    cases = [(3, 3), ("3", 3), (" 7 ", 7), (2.0, 2), (2.5, None), ("varias", None), (True, None), (None, None),
             ("absent", None), (-1, -1), (2**31, None)]
    recs = [base(CANTIDAD_VACANTES=v) if v != "absent" else base() for v, _ in cases]
    got = {r.pos: r.cantidad_vacantes for r in records.project_postings(records_of(spark, recs)).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


@pytest.mark.parametrize("body,usable,n", [
    ('{"resultados": []}', True, 0), ('{"pagina": 3}', True, 0), ('{"resultados": null}', False, None),
    ('{"resultados": "x"}', False, None), ('[1, 2]', False, None), ('{"resultados": [', False, None),
    (None, False, None),
])
def test_landing_usability(spark, body, usable, n):
    feed = spark.createDataFrame([(1, 1, body, 1, None, T0)], FEED_PAGES)
    row = landing.page_landing_status(feed).first()
    assert (row.usable, row.records) == (usable, n)


def test_repeated_key_keeps_last_value(spark):
    # Body made up for the test: a record that repeats its code key.
    body = '{"resultados": [{"CODIGO_VACANTE": "A", "TELETRABAJO": 1, "CODIGO_VACANTE": "B"}]}'
    feed = spark.createDataFrame([(1, 1, body, 1, None, T0)], FEED_PAGES)
    got = [(r.codigo_vacante, r.status) for r in records.classify_records(landing.raw_records(feed)).collect()]
    assert got == [("B", "ok")]
