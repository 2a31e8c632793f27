"""Text repair, white space and folding as column expressions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every character that Python's ``str.isspace`` treats as white space (tab,
# newline, no-break space, the Unicode space separators and so on), built
# from the rule rather than listed by hand.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for a non-NULL string that is empty or white space only."""
    return col.isNotNull() & (strip_ws(col) == F.lit(""))


# Repairs for UTF-8 text that was decoded as Latin-1, applied in this order.
# The pairs are the two-character forms of ó, í, é, ú and á; the last rule turns
# any remaining "Ã" into "Í" (lossy: a damaged ñ becomes "Í±"). Written as
# escapes because one of them holds an invisible soft hyphen.
MOJIBAKE_REPAIRS = [
    ("\u00c3\u00b3", "\u00f3"),  # Ã³ -> ó
    ("\u00c3\u00ad", "\u00ed"),  # Ã + soft hyphen -> í
    ("\u00c3\u00a9", "\u00e9"),  # Ã© -> é
    ("\u00c3\u00ba", "\u00fa"),  # Ãº -> ú
    ("\u00c3\u00a1", "\u00e1"),  # Ã¡ -> á
    ("\u00c3", "\u00cd"),         # any other Ã -> Í
]


def repair_latin1(col: Column) -> Column:
    out = col
    for bad, good in MOJIBAKE_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def fold_text(value: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then Unicode case folding."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Vectorised ``fold_text``; meant for distinct values after an aggregation."""
    return values.map(fold_text, na_action="ignore")


# Tasks run code from this module; ship it with each task by value so executors
# do not need the package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
