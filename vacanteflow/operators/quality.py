"""Data-quality checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacanteflow.functions.text import fold_key, is_blank
from vacanteflow.schemas import FLAG_COLUMNS


def column_null_rates(postings: DataFrame) -> DataFrame:
    """NULL and blank counts for every column, from a single scan.

    One global aggregate computes all counts at once; the wide row is then
    unpivoted to one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for field in postings.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        blanks = F.count_if(is_blank(c)) if isinstance(field.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs.append(blanks.alias(f"b__{field.name}"))
    wide = postings.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("columna"), F.col(f"n__{f.name}").alias("nulls"),
                              F.col(f"b__{f.name}").alias("blanks"))
                     for f in postings.schema.fields])
    return (wide.select(F.inline(rows), F.col("__total").alias("total"))
            .select("columna", "nulls", "blanks", "total"))


# Rule names of validate_postings.
RULE_FLAG = "flag_fuera_de_rango"
RULE_MONTHS = "meses_negativos"
RULE_DATES = "vence_antes_de_publicar"


def validate_postings(postings: DataFrame) -> DataFrame:
    """One row per (posting, broken rule); NULL values break no rule. A single narrow pass."""
    flag_out = None
    for flag in FLAG_COLUMNS:
        cond = F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1)
        flag_out = cond if flag_out is None else (flag_out | cond)
    rules = F.array(
        F.when(flag_out, F.lit(RULE_FLAG)),
        F.when(F.col("meses_experiencia_cargo") < 0, F.lit(RULE_MONTHS)),
        F.when(F.col("fecha_vencimiento") < F.col("fecha_publicacion"), F.lit(RULE_DATES)),
    )
    return (postings.select("codigo_vacante", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("regla")))


def orphan_providers(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """Provider rows whose posting code is not stored; duplicates kept (a multiset)."""
    return providers.join(postings.select("codigo_vacante"), "codigo_vacante", "left_anti") \
        .select("codigo_vacante", "nombre_prestador", "url_detalle_vacante")


def by_department_folded(postings: DataFrame) -> DataFrame:
    """Postings per department when spellings differing only in case or accents are one department.

    Counts are first taken per exact spelling (a map-side combined aggregate),
    so the folding function runs once per distinct spelling, not per posting.
    The group is labelled with its smallest member spelling in binary order.
    """
    spellings = (postings.where(F.col("departamento").isNotNull())
                 .groupBy("departamento").agg(F.count(F.lit(1)).alias("n")))
    return (spellings.withColumn("_fold", fold_key(F.col("departamento")))
            .groupBy("_fold")
            .agg(F.min("departamento").alias("departamento"), F.count(F.lit(1)).alias("variantes"),
                 F.sum("n").alias("total"))
            .select("departamento", "variantes", "total")
            .orderBy(F.desc("total"), F.col("departamento").asc()))
