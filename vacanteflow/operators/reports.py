"""Dashboard reports over the stored postings and providers.

Each report is one lazy DataFrame. Grouping keys are compared exactly as stored
(binary order, so case, accents and white space matter). Ties are broken by the
group keys ascending with NULL first, so top-k cuts and row order are
deterministic. Aggregations are two-phase (partial per task, final after the
shuffle), so a department or provider that holds a large share of all rows is
combined map-side before it reaches a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.schemas import LISTING_COLUMNS


def _count_rows() -> Column:
    return F.count(F.lit(1))


def _sum_long(col: str) -> Column:
    return F.sum(F.col(col).cast("bigint"))


def count_by(df: DataFrame, key: str, top: int | None = None, keep_null: bool = False,
             collation: str | None = None) -> DataFrame:
    """Postings per value of ``key``, largest first, ties by key ascending (NULL first).

    Values group by their bytes. With ``collation`` (for example
    ``"UNICODE_CI_AI"``, case- and accent-insensitive) values equal under that
    collation form one group, labelled with its smallest spelling in binary
    order. Collated grouping cannot use filter pushdown on the key, so it is
    opt-in.
    """
    source = df if keep_null else df.where(F.col(key).isNotNull())
    if collation:
        grouped = (source.groupBy(F.collate(F.col(key), collation).alias("_group"))
                   .agg(F.min(key).alias(key), _count_rows().alias("total")).select(key, "total"))
    else:
        grouped = source.groupBy(key).agg(_count_rows().alias("total"))
    out = grouped.orderBy(F.desc("total"), F.col(key).asc_nulls_first())
    return out.limit(top) if top is not None else out


def summary(postings: DataFrame) -> DataFrame:
    """Headline figures in one pass: postings, openings, remote-work and disability postings.

    Flags count only the value 1 (a flag of 2 is not counted). A global
    aggregate always yields one row, also on an empty table.
    """
    return postings.agg(
        _count_rows().alias("total_vacantes"),
        _sum_long("cantidad_vacantes").alias("total_plazas"),
        F.count_if(F.col("teletrabajo") == 1).alias("con_teletrabajo"),
        F.count_if(F.col("discapacidad") == 1).alias("para_discapacidad"),
    )


def by_department(postings: DataFrame, collation: str | None = None) -> DataFrame:
    return count_by(postings, "departamento", collation=collation)


def by_salary(postings: DataFrame, collation: str | None = None) -> DataFrame:
    """Postings per salary band; the negotiable band is a band like any other."""
    return count_by(postings, "rango_salarial", collation=collation)


def by_education(postings: DataFrame, collation: str | None = None) -> DataFrame:
    return count_by(postings, "nivel_estudios", collation=collation)


def top_sectors(postings: DataFrame, top: int = 15, collation: str | None = None) -> DataFrame:
    return count_by(postings, "sector_economico", top=top, collation=collation)


def by_contract(postings: DataFrame, collation: str | None = None) -> DataFrame:
    return count_by(postings, "tipo_contrato", collation=collation)


LISTING_FILTERS = ("departamento", "nivel_estudios", "tipo_contrato", "rango_salarial")


def filter_listing(postings: DataFrame, departamento: str | None = None, nivel_estudios: str | None = None,
                   tipo_contrato: str | None = None, rango_salarial: str | None = None) -> DataFrame:
    """AND of exact equality filters; a NULL or empty filter value is no filter.

    Each given filter is a literal comparison, so it is pushed to the Parquet scan.
    """
    given = {"departamento": departamento, "nivel_estudios": nivel_estudios,
             "tipo_contrato": tipo_contrato, "rango_salarial": rango_salarial}
    out = postings
    for col, value in given.items():
        if value is not None and value != "":
            out = out.where(F.col(col) == F.lit(value))
    return out


def listing_count(postings: DataFrame, **filters) -> DataFrame:
    """Number of postings matching the listing filters (one row, 0 when none match)."""
    return filter_listing(postings, **filters).agg(_count_rows().alias("total"))


def listing_order() -> list[Column]:
    """Newest publication first, NULL dates last, then code ascending."""
    return [F.col("fecha_publicacion").desc_nulls_last(), F.col("codigo_vacante").asc()]


def listing_page(postings: DataFrame, page: int = 1, limit: int = 20, **filters) -> DataFrame:
    """One page of the filtered listing with offset paging.

    Planned as a bounded top-k (``offset + limit`` rows per task), not a full
    sort; use ``listing_export`` to take every match.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError("page must be an integer of at least 1")
    if not isinstance(limit, int) or not 0 <= limit <= 100:
        raise ValueError("limit must be an integer from 0 to 100")
    matches = filter_listing(postings, **filters).select(*LISTING_COLUMNS)
    return matches.orderBy(*listing_order()).offset((page - 1) * limit).limit(limit)


def _listing_cmp(x: Column, y: Column) -> Column:
    """Array comparator matching ``listing_order``."""
    fx, fy = x["fecha_publicacion"], y["fecha_publicacion"]
    return (F.when(fx.isNull() & fy.isNotNull(), 1).when(fx.isNotNull() & fy.isNull(), -1)
            .when(fx > fy, -1).when(fx < fy, 1)
            .when(x["codigo_vacante"] < y["codigo_vacante"], -1)
            .when(x["codigo_vacante"] > y["codigo_vacante"], 1).otherwise(0))


def listing_envelope(postings: DataFrame, page: int = 1, limit: int = 20, **filters) -> DataFrame:
    """The listing screen as one row: total matches, page, limit and the page's rows in order.

    The page holds at most 100 rows (the limit's bound) before it is folded
    into an array.
    """
    rows = listing_page(postings, page=page, limit=limit, **filters)
    data = rows.agg(F.array_sort(F.collect_list(F.struct(*LISTING_COLUMNS)), _listing_cmp).alias("data"))
    total = listing_count(postings, **filters)
    return (total.withColumn("_one", F.lit(1))
            .join(data.withColumn("_one", F.lit(1)), "_one")
            .select("total", F.lit(page).alias("page"), F.lit(limit).alias("limit"), "data"))


def _as_date(value) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)))


def daily_trend(postings: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Postings and openings per publication day from ``as_of - days`` onward (no upper bound)."""
    since = F.date_sub(_as_date(as_of), days)
    return (postings
            .where(F.col("fecha_publicacion").isNotNull() & (F.col("fecha_publicacion") >= since))
            .groupBy("fecha_publicacion")
            .agg(_count_rows().alias("total"), _sum_long("cantidad_vacantes").alias("plazas"))
            .orderBy("fecha_publicacion")
            .select(F.date_format("fecha_publicacion", "yyyy-MM-dd").alias("fecha"), "total", "plazas"))


def expiry_by_department(postings: DataFrame, as_of=None) -> DataFrame:
    """Per department (NULL included): postings, and how many are expired, current or undated on ``as_of``.

    Postings are never deleted, so every other report counts expired ones
    too; this shows how many of them there are, and where.
    """
    day = _as_date(as_of)
    expiry = F.col("fecha_vencimiento")
    return (postings.groupBy("departamento")
            .agg(_count_rows().alias("total"),
                 F.count_if(expiry < day).alias("vencidas"),
                 F.count_if(expiry >= day).alias("vigentes"),
                 F.count_if(expiry.isNull()).alias("sin_vencimiento"))
            .orderBy(F.desc("total"), F.col("departamento").asc_nulls_first()))


def top_municipalities(postings: DataFrame, top: int = 30) -> DataFrame:
    """Top (municipality, department) pairs; namesakes in other departments stay apart."""
    return (postings.where(F.col("municipio").isNotNull())
            .groupBy("municipio", "departamento")
            .agg(_count_rows().alias("total"), _sum_long("cantidad_vacantes").alias("plazas"))
            .orderBy(F.desc("total"), F.col("municipio").asc_nulls_first(),
                     F.col("departamento").asc_nulls_first())
            .limit(top))


NEGOTIABLE = "A Convenir"  # salary label meaning "negotiable"


def salary_by_department(postings: DataFrame) -> DataFrame:
    """Department by salary band in long form, without negotiable or missing bands."""
    return (postings
            .where(F.col("departamento").isNotNull() & F.col("rango_salarial").isNotNull()
                   & (F.col("rango_salarial") != F.lit(NEGOTIABLE)))
            .groupBy("departamento", "rango_salarial").agg(_count_rows().alias("total"))
            .orderBy("departamento", F.desc("total"), "rango_salarial"))


# Experience buckets: (label, lowest month, highest month), both ends included.
EXPERIENCE_BUCKETS = [
    ("Sin experiencia", 0, 0),
    ("1-6 meses", 1, 6),
    ("7-12 meses", 7, 12),
    ("1-2 años", 13, 24),
    ("2-5 años", 25, 60),
]
EXPERIENCE_OTHER = "Más de 5 años"  # everything else, negative values included


def experience_bucket(months: Column) -> Column:
    expr = None
    for label, low, high in EXPERIENCE_BUCKETS:
        cond = months.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(EXPERIENCE_OTHER))


def experience_by_education(postings: DataFrame) -> DataFrame:
    return (postings
            .where(F.col("nivel_estudios").isNotNull() & F.col("meses_experiencia_cargo").isNotNull())
            .groupBy("nivel_estudios",
                     experience_bucket(F.col("meses_experiencia_cargo")).alias("rango_experiencia"))
            .agg(_count_rows().alias("total"))
            .orderBy("nivel_estudios", F.desc("total"), "rango_experiencia"))


def inclusion_totals(postings: DataFrame) -> DataFrame:
    """Sums of the four flags (a flag of 2 adds 2) and the number of postings."""
    return postings.agg(
        _sum_long("discapacidad").alias("vacantes_discapacidad"),
        _sum_long("teletrabajo").alias("vacantes_teletrabajo"),
        _sum_long("hidrocarburos").alias("vacantes_hidrocarburos"),
        _sum_long("plaza_practica").alias("plazas_practica"),
        _count_rows().alias("total"),
    )


def disability_by_department(postings: DataFrame, top: int = 15) -> DataFrame:
    """Top departments among disability-friendly postings; the missing department is a group."""
    return count_by(postings.where(F.col("discapacidad") == 1), "departamento", top=top, keep_null=True)


def telework_by_sector(postings: DataFrame, top: int = 10) -> DataFrame:
    return count_by(postings.where(F.col("teletrabajo") == 1), "sector_economico", top=top)


def disability_by_education(postings: DataFrame) -> DataFrame:
    return count_by(postings.where(F.col("discapacidad") == 1), "nivel_estudios")


def round_half_away(total: Column, count: Column, digits: int = 1) -> Column:
    """``total / count`` rounded to ``digits`` decimals, halves away from zero, computed exactly.

    Integer arithmetic avoids binary floating point deciding a tie.
    """
    scale = 10 ** digits
    magnitude = F.floor((F.abs(total) * (2 * scale) + count) / (count * 2))
    return F.when(count > 0, F.signum(total) * magnitude / F.lit(float(scale)))


def sector_gap(postings: DataFrame, top: int = 15) -> DataFrame:
    """For the largest sectors: openings, departments, municipality names and mean experience.

    Municipalities are counted by name alone, so namesakes count once.
    """
    months = F.col("meses_experiencia_cargo").cast("bigint")
    stats = (postings.where(F.col("sector_economico").isNotNull())
             .groupBy("sector_economico")
             .agg(_count_rows().alias("total_vacantes"),
                  _sum_long("cantidad_vacantes").alias("total_plazas"),
                  F.count_distinct("departamento").alias("departamentos"),
                  F.count_distinct("municipio").alias("municipios"),
                  F.sum(months).alias("_months"), F.count(months).alias("_n")))
    return (stats.orderBy(F.desc("total_vacantes"), F.col("sector_economico").asc())
            .limit(top)
            .select("sector_economico", "total_vacantes", "total_plazas", "departamentos", "municipios",
                    round_half_away(F.col("_months"), F.col("_n")).alias("experiencia_promedio")))


def provider_postings(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct (provider, posting) pairs with a name, joined to their posting; orphans dropped.

    The pairs are deduplicated before the join, so a provider listing a posting
    twice counts it once. The distinct runs on (name, code), which spreads even
    a provider that lists a large share of all postings over many tasks.
    """
    pairs = (providers.where(F.col("nombre_prestador").isNotNull())
             .select("nombre_prestador", "codigo_vacante").distinct())
    return pairs.join(postings.select("codigo_vacante", "cantidad_vacantes", "departamento"),
                      "codigo_vacante", "inner")


def provider_stats(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """Every provider with at least one stored posting: postings, openings, departments covered."""
    return (provider_postings(postings, providers)
            .groupBy("nombre_prestador")
            .agg(_count_rows().alias("total_vacantes"),
                 _sum_long("cantidad_vacantes").alias("total_plazas"),
                 F.count_distinct("departamento").alias("departamentos_cubiertos"))
            .orderBy(F.desc("total_vacantes"), F.col("nombre_prestador").asc()))


def top_providers(postings: DataFrame, providers: DataFrame, top: int = 15) -> DataFrame:
    return provider_stats(postings, providers).limit(top)


def provider_department_matrix(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """Postings and openings per provider and department, long form; NULL department is a group."""
    return (provider_postings(postings, providers)
            .groupBy("nombre_prestador", "departamento")
            .agg(_count_rows().alias("postings"), _sum_long("cantidad_vacantes").alias("plazas"))
            .orderBy("nombre_prestador", F.col("departamento").asc_nulls_first()))


def department_dashboard(postings: DataFrame) -> DataFrame:
    """One row per department (NULL included): postings, openings, remote, disability, municipalities."""
    return (postings.groupBy("departamento")
            .agg(_count_rows().alias("total"),
                 _sum_long("cantidad_vacantes").alias("plazas"),
                 F.count_if(F.col("teletrabajo") == 1).alias("con_teletrabajo"),
                 F.count_if(F.col("discapacidad") == 1).alias("para_discapacidad"),
                 F.count_distinct("municipio").alias("municipios"))
            .orderBy(F.desc("total"), F.col("departamento").asc_nulls_first()))


def _by_total_then_key(key: str):
    """Array comparator for report rows: total descending, then key ascending with NULL first."""
    def cmp(x: Column, y: Column) -> Column:
        return (F.when(x["total"] > y["total"], -1).when(x["total"] < y["total"], 1)
                .when(x[key].isNull() & y[key].isNull(), 0)
                .when(x[key].isNull(), -1).when(y[key].isNull(), 1)
                .when(x[key] < y[key], -1).when(x[key] > y[key], 1).otherwise(0))
    return cmp


def _report_array(report: DataFrame, key: str, name: str) -> DataFrame:
    """Fold a small report (a top-k, or one row per category) into one ordered array."""
    items = F.collect_list(F.struct(F.col(key), F.col("total")))
    return report.agg(F.array_sort(items, _by_total_then_key(key)).alias(name)).withColumn("_one", F.lit(1))


def inclusion_bundle(postings: DataFrame) -> DataFrame:
    """The inclusion screen as one row: flag totals plus three breakdowns as ordered arrays.

    Each breakdown is already aggregated and small (a top 15, a top 10, or one
    row per education level) before it is folded into an array; the four
    one-row results are joined on a constant key.
    """
    totals = inclusion_totals(postings).select(F.struct("*").alias("totales"), F.lit(1).alias("_one"))
    dep = _report_array(disability_by_department(postings), "departamento", "discapacidad_por_departamento")
    tel = _report_array(telework_by_sector(postings), "sector_economico", "teletrabajo_por_sector")
    edu = _report_array(disability_by_education(postings), "nivel_estudios", "discapacidad_por_estudios")
    return totals.join(dep, "_one").join(tel, "_one").join(edu, "_one").drop("_one")


def report_json(report: DataFrame) -> DataFrame:
    """Each row of a report as one JSON document (``json``), NULL fields written out as null.

    Used to serve the one-row documents (``inclusion_bundle``,
    ``listing_envelope``) or any report row by row.
    """
    return report.select(F.to_json(F.struct(*[F.col(c) for c in report.columns]),
                                   {"ignoreNullFields": "false"}).alias("json"))
