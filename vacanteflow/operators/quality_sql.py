"""Reference SQL (DuckDB dialect) for the data-quality checks over view ``postings``."""

from vacanteflow.functions.text import WHITESPACE
from vacanteflow.schemas import POSTINGS
from pyspark.sql import types as T


def _null_rates() -> str:
    ws = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE)
    parts = []
    for f in POSTINGS.fields:
        blanks = (f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND trim({f.name}, chars) = '')"
                  if isinstance(f.dataType, T.StringType) else "0")
        parts.append(f"SELECT '{f.name}' AS columna, count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
                     f"CAST({blanks} AS BIGINT) AS blanks, count(*) AS total FROM postings, ws")
    return (f"WITH ws AS (SELECT CAST(json('\"{ws}\"') ->> '$' AS VARCHAR) AS chars)\n"
            + "\nUNION ALL\n".join(parts))


# NULL and blank counts per column (blank: empty or white space only).
POSTINGS_NULL_AND_BLANK_COUNTS = _null_rates()
