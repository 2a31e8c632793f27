import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from vacanteflow.operators import reports_sql as q
from vacanteflow.plans import reports as jobs

CASES = [
    (jobs.summary, q.POSTINGS_SUMMARY),
    (jobs.by_department, q.POSTINGS_PER_DEPARTMENT),
    (jobs.by_salary, q.POSTINGS_PER_SALARY_BAND),
    (jobs.by_education, q.POSTINGS_PER_EDUCATION_LEVEL),
    (jobs.top_sectors, q.TOP_15_SECTORS),
    (jobs.by_contract, q.POSTINGS_PER_CONTRACT_TYPE),
    (jobs.listing_count_top_department, q.LISTING_COUNT_TOP_DEPARTMENT_AND_EDUCATION),
    (jobs.listing_page_top_department, q.LISTING_PAGE_2_TOP_DEPARTMENT),
    (jobs.daily_trend_latest_landing, q.DAILY_TREND_AS_OF_LATEST_LANDING),
    (jobs.top_municipalities, q.TOP_30_MUNICIPALITIES),
    (jobs.salary_by_department, q.POSTINGS_PER_DEPARTMENT_AND_SALARY_BAND),
    (jobs.experience_by_education, q.POSTINGS_PER_EDUCATION_AND_EXPERIENCE),
    (jobs.inclusion_totals, q.INCLUSION_FLAG_SUMS),
    (jobs.disability_by_department, q.DISABILITY_POSTINGS_TOP_15_DEPARTMENTS),
    (jobs.telework_by_sector, q.TELEWORK_POSTINGS_TOP_10_SECTORS),
    (jobs.disability_by_education, q.DISABILITY_POSTINGS_PER_EDUCATION_LEVEL),
    (jobs.sector_gap, q.TOP_15_SECTOR_GAP),
    (jobs.top_providers, q.TOP_15_PROVIDERS),
    (jobs.provider_stats, q.PROVIDER_REACH),
    (jobs.provider_department_matrix, q.PROVIDER_DEPARTMENT_POSTINGS),
    (jobs.department_dashboard, q.DEPARTMENT_DASHBOARD),
    (jobs.expiry_by_department_latest_landing, q.EXPIRY_BY_DEPARTMENT_AS_OF_LATEST_LANDING),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf, job, sql):
    loc = data_dir(sf)
    assert_same(job(spark, loc), duck(loc), sql, ordered=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unordered_checks_match_sql(spark, sf):
    loc = data_dir(sf)
    con = duck(loc)
    assert_same(jobs.orphan_providers(spark, loc), con, q.ORPHAN_PROVIDER_ROWS, ordered=False)
    assert_same(jobs.validate_postings(spark, loc), con, q.POSTING_RULE_BREAKS, ordered=False)


def _fold(s):
    import unicodedata
    d = unicodedata.normalize("NFD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).casefold()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_by_department_folded(spark, sf):
    loc = data_dir(sf)
    rows = duck(loc).execute("SELECT departamento, count(*) FROM postings WHERE departamento IS NOT NULL "
                             "GROUP BY 1").fetchall()
    groups = {}
    for dep, n in rows:
        g = groups.setdefault(_fold(dep), [None, 0, 0])
        g[0] = dep if g[0] is None or dep.encode() < g[0].encode() else g[0]
        g[1] += 1
        g[2] += n
    want = sorted((tuple(g) for g in groups.values()), key=lambda t: (-t[2], t[0].encode()))
    got = [tuple(x) for x in jobs.by_department_folded(spark, loc).collect()]
    assert got == want
    assert sum(g[2] for g in got) == sum(n for _, n in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_column_null_rates(spark, sf):
    from vacanteflow.operators.quality_sql import POSTINGS_NULL_AND_BLANK_COUNTS
    loc = data_dir(sf)
    assert_same(jobs.column_null_rates(spark, loc), duck(loc), POSTINGS_NULL_AND_BLANK_COUNTS, ordered=False)


def test_column_null_rates_empty(spark):
    from vacanteflow.operators.quality import column_null_rates
    from vacanteflow.schemas import POSTINGS
    rows = column_null_rates(spark.createDataFrame([], POSTINGS)).collect()
    assert len(rows) == 19 and all(r.nulls == 0 and r.blanks == 0 and r.total == 0 for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_inclusion_bundle(spark, sf):
    loc = data_dir(sf)
    got = jobs.inclusion_bundle(spark, loc).collect()
    assert len(got) == 1
    b = got[0]
    assert tuple(b.totales) == tuple(jobs.inclusion_totals(spark, loc).first())
    assert [tuple(x) for x in b.discapacidad_por_departamento] == \
        [tuple(x) for x in jobs.disability_by_department(spark, loc).collect()]
    assert [tuple(x) for x in b.teletrabajo_por_sector] == [tuple(x) for x in jobs.telework_by_sector(spark, loc).collect()]
    assert [tuple(x) for x in b.discapacidad_por_estudios] == \
        [tuple(x) for x in jobs.disability_by_education(spark, loc).collect()]


def test_empty_table_reports(spark):
    from vacanteflow.operators import reports
    from vacanteflow.schemas import POSTINGS
    empty = spark.createDataFrame([], POSTINGS)
    assert tuple(reports.summary(empty).first()) == (0, None, 0, 0)
    assert tuple(reports.inclusion_totals(empty).first()) == (None, None, None, None, 0)
    bundle = reports.inclusion_bundle(empty).first()
    assert bundle.discapacidad_por_departamento == [] and bundle.teletrabajo_por_sector == []


def test_listing_paging_and_envelope(spark):
    from vacanteflow.operators import reports
    from vacanteflow.sources.tables import read_table
    postings = read_table(spark, data_dir("odd"), "postings")
    total = reports.listing_count(postings, departamento="", tipo_contrato=None).first().total
    assert total == postings.count()
    seen = []
    page = 1
    while True:
        rows = [r.codigo_vacante for r in reports.listing_page(postings, page=page, limit=100).collect()]
        if not rows:
            break
        seen.extend(rows)
        page += 1
    assert len(seen) == len(set(seen)) == total
    assert reports.listing_page(postings, page=1, limit=0).count() == 0
    for bad in ({"page": 0}, {"limit": 101}, {"limit": -1}):
        with pytest.raises(ValueError):
            reports.listing_page(postings, **bad)
    env = reports.listing_envelope(postings, page=2, limit=5).first()
    assert env.total == total and env.page == 2 and env.limit == 5
    assert [r.codigo_vacante for r in env.data] == \
        [r.codigo_vacante for r in reports.listing_page(postings, page=2, limit=5).collect()]


def test_daily_trend_window_edges(spark):
    import datetime as dt
    from vacanteflow.operators import reports
    from vacanteflow.schemas import POSTINGS
    as_of = dt.date(2024, 7, 1)
    days = [as_of - dt.timedelta(days=61), as_of - dt.timedelta(days=60), as_of + dt.timedelta(days=1), None]
    rows = [(f"C{i}", None, None, None, None, None, None, None, 2, None, None, 0, 0, 0, 0, None, None, d,
             dt.datetime(2024, 7, 1)) for i, d in enumerate(days)]
    got = [tuple(r) for r in reports.daily_trend(spark.createDataFrame(rows, POSTINGS), as_of=as_of).collect()]
    assert got == [("2024-05-02", 1, 2), ("2024-07-02", 1, 2)]


def test_experience_bucket_edges(spark):
    import datetime as dt
    from vacanteflow.operators import reports
    from vacanteflow.schemas import POSTINGS
    months = [-1, 0, 1, 6, 7, 12, 13, 24, 25, 60, 61, None]
    rows = [(f"C{i}", None, None, "U", None, None, None, None, None, None, None, 0, 0, 0, 0, m, None, None,
             dt.datetime(2024, 7, 1)) for i, m in enumerate(months)]
    got = {r.rango_experiencia: r.total
           for r in reports.experience_by_education(spark.createDataFrame(rows, POSTINGS)).collect()}
    assert got == {"Más de 5 años": 2, "Sin experiencia": 1, "1-6 meses": 2, "7-12 meses": 2,
                   "1-2 años": 2, "2-5 años": 2}


def test_sector_gap_mean_rounds_half_away_from_zero(spark):
    import datetime as dt
    from vacanteflow.operators import reports
    from vacanteflow.schemas import POSTINGS

    def row(i, sector, m):
        return (f"C{i}", None, None, None, None, None, None, None, None, None, sector, 0, 0, 0, 0, m, None, None,
                dt.datetime(2024, 7, 1))
    rows = [row(0, "S", 0), row(1, "S", 0), row(2, "S", 0), row(3, "S", 1), row(4, "T", None), row(5, "N", -1),
            row(6, "N", 0), row(7, "N", 0), row(8, "N", 0)]
    got = {r.sector_economico: r.experiencia_promedio
           for r in reports.sector_gap(spark.createDataFrame(rows, POSTINGS)).collect()}
    assert got == {"S": 0.3, "T": None, "N": -0.3}


def test_collated_grouping_is_opt_in(spark):
    import datetime as dt
    from vacanteflow.operators import reports
    from vacanteflow.schemas import POSTINGS
    deps = ["Bogotá", "BOGOTA", "bogota", "Cali", None]
    rows = [(f"C{i}", None, None, None, None, d, None, None, None, None, None, 0, 0, 0, 0, None, None, None,
             dt.datetime(2024, 7, 1)) for i, d in enumerate(deps)]
    df = spark.createDataFrame(rows, POSTINGS)
    assert len(reports.by_department(df).collect()) == 4
    got = [tuple(r) for r in reports.by_department(df, collation="UNICODE_CI_AI").collect()]
    assert got == [("BOGOTA", 3), ("Cali", 1)]
