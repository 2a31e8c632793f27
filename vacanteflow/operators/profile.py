"""Profiles of raw feed records, taken before cleaning.

They read object records as a map of field to Variant value, so every field
present in any record is profiled, including keys the loader ignores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.functions import json as J
from vacanteflow.functions.text import repair_latin1, strip_ws

RECORD_ORDER = ["run_id", "page", "pos"]
# Categorical fields profiled by default.
DEFAULT_DISTINCT_FIELDS = [
    "NIVEL_ESTUDIOS", "TIPO_CONTRATO", "DEPARTAMENTO", "SECTOR_ECONOMICO",
    "TELETRABAJO", "DISCAPACIDAD", "RANGO_SALARIAL", "HIDROCARBUROS",
]


def object_records(records: DataFrame) -> DataFrame:
    return records.where(J.is_object(F.col("rec")))


def field_values(records: DataFrame) -> DataFrame:
    """One row per (object record, top-level field): run_id, page, pos, field, value (Variant)."""
    as_map = F.try_variant_get("rec", "$", "map<string,variant>")
    return (object_records(records).select(*RECORD_ORDER, F.explode(as_map).alias("field", "value")))


def _text(value: Column) -> Column:
    """A string as it is, any other value as compact JSON text."""
    return F.when(J.json_type(value) == "string", F.try_variant_get(value, "$", "string")) \
        .otherwise(J.json_text(value, J.json_type(value)))


def profile_types(records: DataFrame) -> DataFrame:
    """Per (field, JSON type): how many records carry it, and the earliest record's value (80 chars)."""
    typed = field_values(records).select(
        "field", J.json_type(F.col("value")).alias("json_type"),
        F.struct(*RECORD_ORDER).alias("_at"), F.substring(_text(F.col("value")), 1, 80).alias("_sample"))
    return (typed.groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min_by("_sample", "_at").alias("sample"))
            .orderBy("field", "json_type"))


def round_half_even_tenths(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` to one decimal, exact halves to even, in integer arithmetic."""
    scaled = numerator * 10
    q = F.floor(scaled / denominator)
    r = scaled - q * denominator
    up = (2 * r > denominator) | ((2 * r == denominator) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)) / F.lit(10.0)


def profile_missing(records: DataFrame) -> DataFrame:
    """Per field with missing values: missing (null, "", 0 or false), records, and percentage.

    An absent key counts only in the record total; "0", blank strings and
    empty arrays are not missing.
    """
    objects = object_records(records)
    n = objects.agg(F.count(F.lit(1)).alias("records")).withColumn("_one", F.lit(1))
    value = F.col("value")
    t = J.json_type(value)
    missing = ((t == "null") | ((t == "string") & (F.try_variant_get(value, "$", "string") == ""))
               | (t.isin("integer", "decimal") & (F.try_variant_get(value, "$", "double") == 0))
               | ((t == "boolean") & ~F.try_variant_get(value, "$", "boolean")))
    per_field = (field_values(records).where(missing).groupBy("field")
                 .agg(F.count(F.lit(1)).alias("missing")).withColumn("_one", F.lit(1)))
    return (per_field.join(n, "_one").drop("_one")
            .select("field", "missing", "records",
                    round_half_even_tenths(F.col("missing") * 100, F.col("records")).alias("pct"))
            .orderBy(F.desc("missing"), "field"))


def profile_distinct(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Sorted distinct truthy values of each categorical field and how many there are.

    Distinct values are counted per field by an aggregate and joined back, so
    no field's values are gathered into one task.
    """
    fields = list(fields or DEFAULT_DISTINCT_FIELDS)
    values = (field_values(records).where(F.col("field").isin(*fields))
              .where(~J.is_falsy(F.col("value")))
              .select("field", _text(F.col("value")).alias("value")).distinct())
    counts = values.groupBy("field").agg(F.count(F.lit(1)).alias("n_values"))
    return values.join(F.broadcast(counts), "field").orderBy("field", "value")


def sample_nested(records: DataFrame, n: int = 1, field: str = "DETALLES_PRESTADOR") -> DataFrame:
    """The nested ``field`` of the ``n`` earliest object records as JSON text (NULL when absent)."""
    detail = J.get(F.col("rec"), field)
    return (object_records(records).orderBy(*RECORD_ORDER).limit(n)
            .select(*RECORD_ORDER, F.to_json(detail).alias("detalles")))


def sector_repairs(records: DataFrame) -> DataFrame:
    """Audit of the sector repair: each raw sector text that the repair changes, its result and count.

    Covers text decoded as Latin-1 instead of UTF-8 and text with surrounding
    white space, over the raw object records of the chosen landings.
    """
    raw = J.get(F.col("rec"), "SECTOR_ECONOMICO")
    text = F.when(J.json_type(raw) == "string", F.try_variant_get(raw, "$", "string"))
    pairs = (object_records(records).select(text.alias("original")).where(F.col("original") != "")
             .select("original", strip_ws(repair_latin1(F.col("original"))).alias("reparado"))
             .where(F.col("original") != F.col("reparado")))
    return (pairs.groupBy("original", "reparado").agg(F.count(F.lit(1)).alias("records"))
            .orderBy(F.desc("records"), "original"))
