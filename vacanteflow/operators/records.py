"""Cleaning and classifying raw feed records.

All steps are column expressions over the exploded records, so cleaning is a
single narrow stage. Each raw field is first extracted once into its own
Variant column with its JSON type beside it; the rules then read those
columns, so no field is extracted or typed twice per record.

A record that fails a rule gets a status instead of failing its page:

- ``rejected``: not a JSON object; a flag that is not an integer; a sector that
  is a truthy non-string; or openings / months present but not whole numbers.
- ``skipped``: its posting code is falsy (absent, null, "", 0, false, [] or {}).
- ``partial``: the provider list is null, not an array, or holds a non-object;
  the posting loads, and only the providers before the first bad element do.
- ``ok``: everything else, including an absent or empty provider list.

Bad dates never reject a record; they become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.functions import json as J
from vacanteflow.functions.text import repair_latin1, strip_ws
from vacanteflow.schemas import (COUNT_COLUMNS, DATE_COLUMNS, FLAG_COLUMNS, POSTING_VALUE_COLUMNS,
                                 PROVIDER_LIST_KEY, TEXT_COLUMNS)

RECORD_KEY = ["run_id", "page", "pos"]
LOADABLE = ("ok", "partial")
_FIELDS = TEXT_COLUMNS + COUNT_COLUMNS + FLAG_COLUMNS + DATE_COLUMNS + ["sector_economico", "providers"]


def _feed_key(field: str) -> str:
    return PROVIDER_LIST_KEY if field == "providers" else field.upper()


def v(field: str) -> Column:
    """Raw value of ``field`` (Variant; SQL NULL when absent) after ``with_fields``."""
    return F.col(f"v_{field}")


def t(field: str) -> Column:
    """JSON type of ``field`` after ``with_fields`` (every field but the provider list)."""
    return F.col(f"t_{field}")


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``is_object`` plus one Variant column and one JSON-type column per feed field."""
    rec = F.col("rec")
    values = records.select("*", J.is_object(rec).alias("is_object"),
                            *[J.get(rec, _feed_key(f)).alias(f"v_{f}") for f in _FIELDS])
    # The provider list needs no type: it is tested as an array directly.
    return values.select("*", *[J.json_type(v(f)).alias(f"t_{f}") for f in _FIELDS if f != "providers"])


def sector_text() -> Column:
    """Repair Latin-1-decoded UTF-8, then strip white space; only non-empty strings give text."""
    text = F.when(t("sector_economico") == "string", F.try_variant_get(v("sector_economico"), "$", "string"))
    return F.when(text != "", strip_ws(repair_latin1(text)))


def _code() -> Column:
    return F.when(F.col("is_object") & ~J.is_falsy(v("codigo_vacante"), t("codigo_vacante")),
                  J.as_text(v("codigo_vacante"), t("codigo_vacante")))


def _provider_array() -> tuple[Column, Column]:
    """(list as array<variant> or NULL, 1-based index of its first non-object element or 0)."""
    arr = J.as_array(v("providers"))
    first_bad = F.array_position(F.transform(arr, lambda e: J.is_object(e)), False)
    return arr, first_bad


def walked_providers_column() -> Column:
    """Provider elements up to the first non-object one, as array<struct<idx, nombre, url>>."""
    arr, first_bad = _provider_array()
    kept = F.when(first_bad > 0, F.slice(arr, 1, first_bad - 1)).otherwise(arr)
    return F.transform(kept, lambda e, i: F.struct(
        i.cast("int").alias("idx"),
        J.as_text(J.get(e, "NOMBRE_PRESTADOR")).alias("nombre_prestador"),
        J.as_text(J.get(e, "URL_DETALLE_VACANTE")).alias("url_detalle_vacante")))


def _count_is_bad(field: str) -> Column:
    present = v(field).isNotNull() & (t(field) != "null")
    return present & J.as_count(v(field), t(field)).isNull()


def classify(records: DataFrame) -> DataFrame:
    """Add field columns, ``codigo_vacante``, ``status`` and ``reason`` to raw records."""
    fields = with_fields(records)
    bad_flags = None
    for flag in FLAG_COLUMNS:
        cond = J.as_flag(v(flag), t(flag)).isNull()
        bad_flags = cond if bad_flags is None else (bad_flags | cond)
    sector = v("sector_economico")
    bad_sector = sector.isNotNull() & (t("sector_economico") != "string") & \
        ~J.is_falsy(sector, t("sector_economico"))
    bad_count = _count_is_bad("cantidad_vacantes") | _count_is_bad("meses_experiencia_cargo")
    arr, first_bad = _provider_array()
    bad_list = v("providers").isNotNull() & (arr.isNull() | (first_bad > 0))
    code_falsy = J.is_falsy(v("codigo_vacante"), t("codigo_vacante"))
    obj = F.col("is_object")
    checks = fields.select("*", code_falsy.alias("_code_falsy"), bad_flags.alias("_bad_flags"),
                           bad_sector.alias("_bad_sector"), bad_count.alias("_bad_count"),
                           bad_list.alias("_bad_list"))
    status = (F.when(~obj, "rejected").when(F.col("_code_falsy"), "skipped")
              .when(F.col("_bad_flags") | F.col("_bad_sector") | F.col("_bad_count"), "rejected")
              .when(F.col("_bad_list"), "partial").otherwise("ok"))
    reason = (F.when(~obj, "record is not a JSON object")
              .when(F.col("_code_falsy"), "posting code is falsy")
              .when(F.col("_bad_flags"), "flag is not an integer")
              .when(F.col("_bad_sector"), "sector is not text")
              .when(F.col("_bad_count"), "openings or months are not whole numbers")
              .when(F.col("_bad_list"), "provider list is not a list of objects"))
    return checks.select("*", _code().alias("codigo_vacante"), status.alias("status"), reason.alias("reason"))


def classify_records(records: DataFrame) -> DataFrame:
    return classify(records).select(*RECORD_KEY, "codigo_vacante", "status", "reason")


def _objects(records: DataFrame) -> DataFrame:
    return with_fields(records).where(F.col("is_object"))


def project_postings(records: DataFrame) -> DataFrame:
    """Text and count columns of every object record; absent keys give NULL, unknown keys are dropped."""
    order = ["codigo_vacante", "titulo_vacante", "descripcion_vacante", "nivel_estudios", "rango_salarial",
             "departamento", "municipio", "tipo_contrato", "cantidad_vacantes", "cargo",
             "meses_experiencia_cargo"]
    typed = {c: J.as_text(v(c), t(c)) for c in TEXT_COLUMNS}
    typed.update({c: J.as_count(v(c), t(c)) for c in COUNT_COLUMNS})
    return _objects(records).select(*RECORD_KEY, *[typed[c].alias(c) for c in order])


def drop_keyless(records: DataFrame) -> DataFrame:
    """Object records whose posting code is not falsy, with the code as text."""
    return (_objects(records).select(*RECORD_KEY, _code().alias("codigo_vacante"))
            .where(F.col("codigo_vacante").isNotNull()))


def parse_dates(records: DataFrame) -> DataFrame:
    return _objects(records).select(*RECORD_KEY, *[J.as_date(v(c), t(c)).alias(c) for c in DATE_COLUMNS])


def repair_sector(records: DataFrame) -> DataFrame:
    return _objects(records).select(*RECORD_KEY, sector_text().alias("sector_economico"))


def coerce_flags(records: DataFrame) -> DataFrame:
    return _objects(records).select(*RECORD_KEY, *[J.as_flag(v(c), t(c)).alias(c) for c in FLAG_COLUMNS])


def posting_values() -> list[Column]:
    """The 17 typed posting columns (key excluded) in table order, after ``with_fields``."""
    typed = {c: J.as_text(v(c), t(c)) for c in TEXT_COLUMNS if c != "codigo_vacante"}
    typed.update({c: J.as_count(v(c), t(c)) for c in COUNT_COLUMNS})
    typed.update({c: J.as_flag(v(c), t(c)) for c in FLAG_COLUMNS})
    typed.update({c: J.as_date(v(c), t(c)) for c in DATE_COLUMNS})
    typed["sector_economico"] = sector_text()
    return [typed[c].alias(c) for c in POSTING_VALUE_COLUMNS]


def explode_providers(records: DataFrame) -> DataFrame:
    """One row per walked provider element of every loadable record (duplicates and NULL names kept)."""
    classified = classify(records).where(F.col("status").isin(*LOADABLE))
    return (classified.select(*RECORD_KEY, "codigo_vacante", F.inline(walked_providers_column()))
            .select(*RECORD_KEY, "idx", "codigo_vacante", "nombre_prestador", "url_detalle_vacante"))


def record_quarantine(records: DataFrame) -> DataFrame:
    """Every record that did not load cleanly (partial, rejected, skipped) with its raw JSON."""
    return (classify(records).where(F.col("status") != "ok")
            .select(*RECORD_KEY, "status", F.to_json("rec").alias("record")))
