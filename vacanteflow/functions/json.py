"""Column expressions over raw feed values held as Variant.

The feed's JSON types are not reliable: a flag may be ``1``, ``"1"``, ``" 1 "``,
``true`` or ``1.9``; a key may be absent or hold ``null``. Keeping each raw value
as a Variant preserves the difference between absent (SQL NULL) and JSON null,
and between integers, decimals, strings and booleans, so the cleaning rules can
be written as plain column expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacanteflow.functions.text import WHITESPACE

_INTEGER_SCHEMAS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A whole number beyond 64 bits is held as a decimal without fraction.
_LARGE_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"
_WS_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "]"
# Text that reads as a whole number: optional white space, optional sign, ASCII digits.
INTEGER_TEXT = f"^{_WS_CLASS}*[+-]?[0-9]+{_WS_CLASS}*$"


def get(value: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON object as Variant; SQL NULL when absent."""
    return F.variant_get(value, f"$['{key}']", "variant")


def json_type(value: Column) -> Column:
    """string, integer, decimal, boolean, null, array or object; SQL NULL when absent.

    integer means a number written without fraction or exponent; decimal is any other number.
    """
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.isin(*_INTEGER_SCHEMAS) | schema.rlike(_LARGE_INTEGER), "integer")
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "decimal")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .otherwise("other"))


def parse_document(body: Column) -> Column:
    """``[document, hash of the body]`` as Variant; NULL if ``body`` does not start with JSON.

    The parser stops at the end of the array, wherever it is: see ``is_document``.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def is_document(parsed: Column, body: Column) -> Column:
    """Whether ``body`` is one JSON value and no more. A body that closes the array itself does not know its own hash."""
    return F.coalesce((F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(body))
                      & F.try_variant_get(parsed, "$[2]", "variant").isNull(), F.lit(False))


def json_text(value: Column, t: Column) -> Column:
    """Compact JSON text; a number written with a fraction keeps one, as in ``17.0``."""
    text = F.to_json(value)
    return F.when((t == "decimal") & ~text.rlike("[.eE]"), F.concat(text, F.lit(".0"))).otherwise(text)


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_array(value: Column) -> Column:
    """The value as ``array<variant>``; NULL unless it is a JSON array."""
    return F.try_variant_get(value, "$", "array<variant>")


def _string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_falsy(value: Column, t: Column | None = None) -> Column:
    """Absent, null, false, a number equal to 0, "", [] or {} (never NULL itself).

    ``t`` is the value's ``json_type`` when it is already a column.
    """
    t = json_type(value) if t is None else t
    return (value.isNull()
            | (t == "null")
            | ((t == "boolean") & ~F.try_variant_get(value, "$", "boolean"))
            | (t.isin("integer", "decimal") & (F.try_variant_get(value, "$", "double") == 0))
            | ((t == "string") & (_string(value) == ""))
            | ((t == "array") & (F.size(as_array(value)) == 0))
            | ((t == "object") & (F.schema_of_variant(value) == "OBJECT<>")))


def as_text(value: Column, t: Column | None = None) -> Column:
    """A JSON string as it is; absent or null as NULL; any other value as compact JSON text."""
    t = json_type(value) if t is None else t
    return (F.when(t == "string", _string(value))
            .when(value.isNull() | (t == "null"), F.lit(None).cast("string"))
            .otherwise(json_text(value, t)))


def int_from_text(text: Column) -> Column:
    """Whole-number text (see ``INTEGER_TEXT``) as INT; NULL otherwise or outside 32 bits."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(text.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


def as_count(value: Column, t: Column | None = None) -> Column:
    """Counts and months: an integer, a number with zero fraction, or whole-number text.

    Anything else (booleans, fractions, other text, arrays, objects) or a value
    outside the 32-bit range gives NULL.
    """
    t = json_type(value) if t is None else t
    number = F.try_variant_get(value, "$", "double")
    return (F.when(t == "integer", F.try_variant_get(value, "$", "int"))
            .when((t == "decimal") & (number == F.floor(number)), F.try_variant_get(value, "$", "int"))
            .when(t == "string", int_from_text(_string(value))))


def as_flag(value: Column, t: Column | None = None) -> Column:
    """Yes/no flags: falsy gives 0, true gives 1, numbers are cut toward zero, whole-number text
    gives its number; never clamped. Anything else gives NULL, which marks the record bad."""
    t = json_type(value) if t is None else t
    return (F.when(is_falsy(value, t), F.lit(0))
            .when(t == "boolean", F.lit(1))
            .when(t.isin("integer", "decimal"), F.try_variant_get(value, "$", "int"))
            .when(t == "string", int_from_text(_string(value))))


def as_date(value: Column, t: Column | None = None) -> Column:
    """Calendar day from the first 10 characters of a non-empty JSON string.

    They must read year-month-day with a four-digit year of at least 1 and a
    one- or two-digit month and day that exist; time and offset after the
    tenth character are cut off, not converted. Anything else gives NULL.
    """
    t = json_type(value) if t is None else t
    text = F.when(t == "string", _string(value))
    head = F.substring(text, 1, 10)
    shaped = head.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & (F.substring(head, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(head, "yyyy-M-d"))
