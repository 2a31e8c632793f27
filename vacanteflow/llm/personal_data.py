"""Personal data in texts: fixed formats, and identifiers found by the labels in front of them.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own. Other identifiers are found by bootstrapping: values in known formats
are seeds; a label such as ``phone:`` or ``token =`` is scored by the share of
its distinct values that are already believed; values under trusted labels are
believed in turn, and lend trust to other labels they stand under, until no more
labels are trusted. Labels and values meet in one small table, grouped anew in
each round. A labelled value that is a seed is reported under any label.

Everything is built-in column expressions and joins; no Python runs on the
executors. Places count code points from 0, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.llm.prefilter import split_by_keys
from vacanteflow.llm.quality_rules import bound
from vacanteflow.session import stored

# Each pattern finds what the plain greedy pattern in its comment finds, in linear time.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+\.[0-9]+\.[0-9]+\.[0-9]+
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A value that a label may stand before: a run with a digit, and groups of digits that follow it.
_VALUE = (r"(?:\G|(?<![A-Za-z0-9+/_.@%-]))(?=[A-Za-z+/_.@%-]*+[0-9])[A-Za-z0-9+/_.@%-]++"
          r"(?:[\x20(]{1,2}[0-9][0-9()-]*+)*+")
_LABEL = r"([\p{L}_]{2,30})\s{0,2}([:=#])\s{0,2}[\"'(<]?$"
_SECRET = r"^[0-9A-Fa-f]{32,}$"   # the format of hashes, keys and access tokens
LABEL_SCORE, LABEL_VALUES = 0.8, 3
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
_RUN = 256


def running_totals(values: Column) -> Column:
    """Sums of the array up to and including each element; runs are summed apart, so long arrays stay cheap."""
    def totals(run: Column) -> Column:
        return F.aggregate(run, F.array().cast("array<int>"), lambda a, x: F.concat(
            a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)) + x)))

    def joined(runs: Column) -> Column:
        ends = F.transform(runs, lambda r: F.get(r, F.size(r) - 1))
        return bound(totals(ends), lambda before: F.flatten(F.transform(runs, lambda r, i: F.transform(
            r, lambda x: x + F.when(i == 0, F.lit(0)).otherwise(F.get(before, i - 1))))))

    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _RUN).cast("int"))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(
        bound(F.transform(starts, lambda i: totals(F.slice(values, i * _RUN + 1, F.lit(_RUN)))), joined))


def _matches(text: Column, pattern: str, before: bool = False) -> Column:
    """Structs (start, end, value[, before]) of all matches; before is the end of the text in front of the match."""
    def placed(found: Column) -> Column:
        def spans(gaps: Column) -> Column:
            lengths = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
            return bound(running_totals(lengths), lambda ends: F.transform(found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
                *([F.substring(F.get(gaps, i), -40, 40).alias("before")] if before else []))))
        return F.when(F.size(found) > 0, bound(F.split(text, pattern, -1), spans))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def known_formats(text: Column) -> Column:
    """Spans (start, rank, end, kind) of the fixed formats in ``text``, by start and then in the order of FORMATS."""
    def spans(rank: int, kind: str, pattern: str) -> Column:
        valid = F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"]))
        return F.coalesce(F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))),
            F.array()).cast(_SPAN)

    kinds = [spans(rank, kind, pattern) for rank, (kind, pattern) in enumerate(FORMATS.items())]
    # A text without digits or @ has none of the formats.
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*kinds))).otherwise(F.array().cast(_SPAN))


def trusted_labels(values: DataFrame) -> DataFrame:
    """Labels whose values are identifiers, from (label, value, seed); columns label and kind.

    Trusted labels only become more, so the rounds end when none is added.
    """
    edges = stored(values.groupBy("label", "value").agg(F.max("seed").alias("seed")), "labelled-values")
    believed, before = edges.where("seed is not null").select("value").distinct(), 0
    while True:
        labels = stored(edges.join(believed.withColumn("believed", F.lit(1)), "value", "left").groupBy("label").agg(
            F.count("believed").alias("n"), F.count(F.lit(1)).alias("values"), F.mode("seed", deterministic=True).alias("kind"))
            .where((F.col("n") / F.col("values") >= LABEL_SCORE) & (F.col("n") >= LABEL_VALUES)), "labels")
        count = labels.count()
        if count == before:
            return labels.select("label", F.coalesce("kind", F.lit("identifier")).alias("kind"))
        before = count
        believed = (edges.join(labels.select("label", F.lit(True).alias("trusted")), "label", "left")
                    .where("seed is not null or trusted").select("value").distinct())


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (fixed formats) and ``spans`` (these and the labelled identifiers).

    Both are arrays of (start, rank, end, kind), by start and rank. A labelled
    identifier that overlaps a fixed format is left out. NULL and empty texts have
    none. Repeated rows get the same spans. Input columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.drop("base_spans", "spans")
    labelled = F.filter(_matches(text, _VALUE, before=True), lambda m: m["before"].rlike(_LABEL) & (F.length(m["value"]) >= 6))
    key = F.xxhash64(text)
    found = stored(docs.where(text.rlike("[0-9@]")).select(
        key.alias("_text"), F.length(text).alias("_length"), known_formats(text).alias("base"),
        F.when(text.rlike(r"[:=#]\s{0,2}[\"'(<]?[A-Za-z+/_.@%-]{0,80}[0-9]"), labelled).alias("labelled"))
        .where((F.size("base") > 0) | (F.coalesce(F.size("labelled"), F.lit(0)) > 0)).dropDuplicates(["_text", "_length"]), "found-spans")

    seed = F.coalesce(F.get(F.filter("base", lambda b: (b["start"] < F.col("m.end")) & (b["end"] > F.col("m.start"))), F.lit(0))["kind"],
                      F.when(F.col("m.value").rlike(_SECRET), "secret"))
    values = found.select("_text", "_length", "base", F.explode("labelled").alias("m")).select(
        "_text", "_length", "m.start", "m.end", "m.value", seed.alias("seed"), F.exists(
            "base", lambda b: (b["start"] < F.col("m.end")) & (b["end"] > F.col("m.start"))).alias("known"),
        F.lower(F.concat(F.regexp_extract("m.before", _LABEL, 1), F.regexp_extract("m.before", _LABEL, 2))).alias("label"))
    new = (values.where(~F.col("known")).join(trusted_labels(values.select("label", "value", "seed")), "label", "left")
           .withColumn("kind", F.coalesce("seed", "kind")).where("kind is not null")
           .groupBy("_text", "_length").agg(F.collect_list(F.struct(
               "start", F.lit(len(FORMATS)).alias("rank"), "end", "kind")).alias("new")))
    spans = stored(found.select("_text", "_length", "base").join(new, ["_text", "_length"], "left").select(
        "_text", "_length", F.col("base").alias("base_spans"), F.sort_array(F.concat("base", F.coalesce(
            "new", F.array().cast(_SPAN)))).alias("spans")), "spans")
    empty = F.array().cast(_SPAN)
    holding, others = split_by_keys(docs, key, spans, F.col("_text"))
    return (holding.select(F.struct("*").alias("_row"), key.alias("_text"), F.length(text).alias("_length"))
            .join(spans, ["_text", "_length"], "left")
            .select("_row.*", F.coalesce("base_spans", empty).alias("base_spans"), F.coalesce("spans", empty).alias("spans"))
            .unionByName(others.withColumns({"base_spans": empty, "spans": empty})))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are replaced together."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    cut = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when(s["start"] < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
            text.substr(a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("["), s["kind"], F.lit("]"))))).alias("parts"),
        F.greatest(a["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) == 0, text).otherwise(bound(cut, lambda a: F.concat(
        F.array_join(a["parts"], ""), text.substr(a["at"] + 1, F.length(text)))))
