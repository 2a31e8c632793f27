"""Dashboard refresh: every report recomputed from one read of the stored tables, then written.

The columns the reports need are read once and persisted (memory, spilling
to disk), so the eighteen reports share one scan instead of eighteen. Each
report's rows are written to their own folder for serving, and a summary of
what was written is returned.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.operators import reports
from vacanteflow.schemas import POSTING_COLUMNS, PROVIDER_COLUMNS
from vacanteflow.session import scratch_path
from vacanteflow.sources.store import TableStore
from vacanteflow.sources.tables import read_table

# Posting columns any report reads; the long description is not among them.
REPORT_COLUMNS = [
    "codigo_vacante", "titulo_vacante", "cargo", "nivel_estudios", "rango_salarial", "departamento", "municipio",
    "tipo_contrato", "cantidad_vacantes", "sector_economico", "teletrabajo", "discapacidad", "hidrocarburos",
    "plaza_practica", "meses_experiencia_cargo", "fecha_vencimiento", "fecha_publicacion",
]


def dashboard_reports(postings: DataFrame, providers: DataFrame, as_of=None) -> dict[str, DataFrame]:
    return {
        "summary": reports.summary(postings),
        "by_department": reports.by_department(postings),
        "by_salary": reports.by_salary(postings),
        "by_education": reports.by_education(postings),
        "top_sectors": reports.top_sectors(postings),
        "by_contract": reports.by_contract(postings),
        "listing_count": reports.listing_count(postings),
        "listing_page": reports.listing_page(postings),
        "daily_trend": reports.daily_trend(postings, as_of=as_of),
        "top_municipalities": reports.top_municipalities(postings),
        "salary_by_department": reports.salary_by_department(postings),
        "experience_by_education": reports.experience_by_education(postings),
        "inclusion_totals": reports.inclusion_totals(postings),
        "disability_by_department": reports.disability_by_department(postings),
        "telework_by_sector": reports.telework_by_sector(postings),
        "disability_by_education": reports.disability_by_education(postings),
        "sector_gap": reports.sector_gap(postings),
        "top_providers": reports.top_providers(postings, providers),
    }


def refresh(postings: DataFrame, providers: DataFrame, out_dir: str, as_of=None, parallel_jobs: int = 4) -> DataFrame:
    """Write every report into new folders below ``out_dir``; return (report, rows, path) per report.

    The reports are small jobs over one persisted read, so up to
    ``parallel_jobs`` of them are submitted at once and share the cluster.
    """
    spark = postings.sparkSession
    shared = postings.select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = providers.select("nombre_prestador", "codigo_vacante").persist(StorageLevel.MEMORY_AND_DISK)

    def write(item):
        name, report = item
        path = f"{out_dir.rstrip('/')}/{name}"
        report.coalesce(1).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            written = list(pool.map(write, dashboard_reports(shared, pairs, as_of).items()))
    finally:
        shared.unpersist()
        pairs.unpersist()
    return spark.createDataFrame(written, "report string, rows bigint, path string")


def refresh_store(store: TableStore, out_root: str, version: int | None = None, as_of=None) -> DataFrame:
    """Refresh the dashboard from one committed store version into ``out_root/v=<version>``.

    Call it after each load (the streaming load can do so after every
    micro-batch). Serving reads the newest complete ``v=`` folder; a version
    already refreshed is not written again.
    """
    version = store.latest_version() if version is None else int(version)
    target = f"{out_root.rstrip('/')}/v={version}"
    spark = store.spark
    try:
        done = spark.read.json(f"{target}/_summary")
        return done.select("report", "rows", "path")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    attempt = uuid.uuid4().hex
    out = refresh(store.read("postings", version).select(*POSTING_COLUMNS),
                  store.read("providers", version).select(*PROVIDER_COLUMNS),
                  f"{target}/{attempt}", as_of=as_of)
    out.coalesce(1).write.mode("errorifexists").json(f"{target}/_summary")
    return out


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Refresh the dashboard from the stored tables below ``location`` into the shared folder."""
    postings = read_table(spark, location, "postings")
    providers = read_table(spark, location, "providers")
    feed = read_table(spark, location, "feed_pages")
    row = feed.agg(F.max(F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int")))
                   .alias("d")).first()
    return refresh(postings, providers, scratch_path(spark, "dashboard"), as_of=row["d"] if row else None)
