"""Approximate reports for very large tables, built on mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), whose partial
sketches merge across tasks, so a provider or sector holding a large share of
all rows never needs its distinct values gathered in one place. At small
cardinalities the sketch keeps individual hashes and its estimate is exact.
Quantiles use ``percentile_approx`` with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.operators.reports import round_half_away

# log2 of HLL buckets: relative standard error about 1.04 / sqrt(2**k).
REACH_LG_K = 14    # ~0.8 %: within 5 % with a wide margin
RANKING_LG_K = 16  # ~0.4 %: within 2 % with a wide margin
QUANTILE_ACCURACY = 10_000  # rank error 1/10000 of the group size


def approx_distinct(col: str, lg_k: int = REACH_LG_K) -> Column:
    # The sketch passes over empty strings, so the text gets a fixed prefix.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k))


def approx_provider_reach(providers: DataFrame) -> DataFrame:
    """Estimated distinct postings per provider name (orphans included, duplicates once)."""
    return (providers.where(F.col("nombre_prestador").isNotNull())
            .groupBy("nombre_prestador")
            .agg(approx_distinct("codigo_vacante").alias("postings_aprox"))
            .orderBy(F.desc("postings_aprox"), "nombre_prestador"))


def approx_top_providers(postings: DataFrame, providers: DataFrame, top: int = 15) -> DataFrame:
    """The providers with the most distinct stored postings, by sketch estimates.

    Orphan rows are removed with a semi-join on the posting code; duplicates
    need no removal since the sketch counts each code once.
    """
    listed = (providers.where(F.col("nombre_prestador").isNotNull())
              .select("nombre_prestador", "codigo_vacante")
              .join(postings.select("codigo_vacante"), "codigo_vacante", "left_semi"))
    return (listed.groupBy("nombre_prestador")
            .agg(approx_distinct("codigo_vacante", RANKING_LG_K).alias("total_vacantes_aprox"))
            .orderBy(F.desc("total_vacantes_aprox"), "nombre_prestador").limit(top))


def approx_sector_gap(postings: DataFrame, top: int = 15) -> DataFrame:
    """Sector gap with sketch-based department and municipality counts; the rest is exact."""
    months = F.col("meses_experiencia_cargo").cast("bigint")
    stats = (postings.where(F.col("sector_economico").isNotNull())
             .groupBy("sector_economico")
             .agg(F.count(F.lit(1)).alias("total_vacantes"),
                  F.sum(F.col("cantidad_vacantes").cast("bigint")).alias("total_plazas"),
                  approx_distinct("departamento").alias("departamentos"),
                  approx_distinct("municipio").alias("municipios"),
                  F.sum(months).alias("_months"), F.count(months).alias("_n")))
    return (stats.orderBy(F.desc("total_vacantes"), "sector_economico").limit(top)
            .select("sector_economico", "total_vacantes", "total_plazas", "departamentos", "municipios",
                    round_half_away(F.col("_months"), F.col("_n")).alias("experiencia_promedio")))


def approx_experience_quantiles(postings: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of required months per education level."""
    months = F.col("meses_experiencia_cargo")
    q = F.percentile_approx(months, [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (postings.where(F.col("nivel_estudios").isNotNull() & months.isNotNull())
            .groupBy("nivel_estudios")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("nivel_estudios", "n", *[F.col("_q")[i].cast("int").alias(name)
                                             for i, name in enumerate(["p25", "p50", "p75", "p90"])])
            .orderBy("nivel_estudios"))
