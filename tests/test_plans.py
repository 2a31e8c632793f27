"""Physical-plan properties the reports rely on at scale."""

import json

import pytest

from tests.conftest import data_dir
from vacanteflow.operators import reports
from vacanteflow.plans import reports as jobs
from vacanteflow.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_sectors_reads_one_column_with_pushed_filter(spark):
    plan = plan_of(jobs.top_sectors(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<sector_economico:string>" in plan
    assert "PushedFilters: [IsNotNull(sector_economico)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_listing_page_is_a_bounded_top_k_with_pushed_filter(spark):
    postings = read_table(spark, data_dir("sf0.01"), "postings")
    plan = plan_of(reports.listing_page(postings, page=3, limit=20, departamento="Altoandes"))
    assert "TakeOrderedAndProject" in plan and "EqualTo(departamento,Altoandes)" in plan
    assert "descripcion_vacante" not in plan


def test_daily_trend_pushes_the_date_bound(spark):
    postings = read_table(spark, data_dir("sf0.01"), "postings")
    plan = plan_of(reports.daily_trend(postings, as_of="2024-07-01"))
    assert "GreaterThanOrEqual(fecha_publicacion,2024-05-02)" in plan


@pytest.mark.parametrize("job", [jobs.summary, jobs.by_department, jobs.sector_gap, jobs.top_providers,
                                 jobs.department_dashboard, jobs.inclusion_bundle])
def test_reports_run_without_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregations_are_two_phase(spark):
    plan = plan_of(jobs.by_department(spark, data_dir("sf0.01")))
    assert "partial_count" in plan


def test_report_json_keeps_nulls(spark):
    bundle = reports.inclusion_bundle(read_table(spark, data_dir("odd"), "postings"))
    doc = json.loads(reports.report_json(bundle).first().json)
    assert set(doc) == {"totales", "discapacidad_por_departamento", "teletrabajo_por_sector",
                        "discapacidad_por_estudios"}
    assert any(item["departamento"] is None for item in doc["discapacidad_por_departamento"]) or \
        all("departamento" in item for item in doc["discapacidad_por_departamento"])


def test_winner_and_landing_choices_combine_map_side(spark):
    from vacanteflow.operators import landing, merge
    feed = read_table(spark, data_dir("sf0.01"), "feed_pages")
    assert "partial_max" in plan_of(merge.latest_per_key(landing.raw_records(feed)))
    assert "partial_max" in plan_of(landing.page_choice(feed))


def test_record_staging_runs_without_python(spark):
    from vacanteflow.operators import landing, merge
    feed = read_table(spark, data_dir("sf0.01"), "feed_pages")
    staged = merge.stage_records(landing.records_of_pages(landing.page_choice(feed), keep_pages=True))
    plan = plan_of(staged)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
