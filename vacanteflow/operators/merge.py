"""Merging feed records into the stored postings and providers.

The stored tables keep only the current state. A feed record wins for its
posting code when it is the last loadable occurrence (status ok or partial)
by (run_id, page, pos), never by arrival time, so a page landed late cannot
overwrite a later page or run, and a rejected record never displaces an
earlier good one. Stored rows are older than every feed record.

Winners are found with one aggregation keyed by code: ``max`` over a struct
led by (run_id, page, pos) picks the whole winning row, including its
provider list, in a single pass with map-side combining, so a code that
recurs in many pages is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.operators.records import (RECORD_KEY, classify, drop_keyless, posting_values,
                                           walked_providers_column)
from vacanteflow.schemas import POSTING_COLUMNS, POSTING_VALUE_COLUMNS, PROVIDER_COLUMNS


SEQ = "_seq"


def seq_of(run_id: Column, page: Column, pos: Column, fetched_at: Column) -> Column:
    """Feed order of an occurrence: run, page, position, then landing time."""
    return F.struct(run_id.alias("run_id"), page.alias("page"), pos.alias("pos"), fetched_at.alias("fetched_at"))


def staged_winners(staged: DataFrame, with_providers: bool = True) -> DataFrame:
    """Winning occurrence per code from staged records (see ``stage_records``).

    Output: codigo_vacante, _seq, status, the 17 values and (unless
    ``with_providers`` is false) the walked providers.
    """
    loadable = staged.where(F.col("status").isin("ok", "partial"))
    extra = [F.col("providers")] if with_providers else []
    payload = F.struct(F.col(SEQ), F.col("status"), *[F.col(c) for c in POSTING_VALUE_COLUMNS], *extra)
    best = loadable.groupBy("codigo_vacante").agg(F.max(payload).alias("_w"))
    return best.select("codigo_vacante", "_w.*")


def stage_records(records: DataFrame) -> DataFrame:
    """Classify and type raw records once: key, _seq, code, status, reason, record JSON, values, providers.

    Providers are NULL for records that do not load, and the raw record JSON
    is kept only for records that did not load cleanly. The result feeds the
    winner choice, the page counters and the quarantine alike, so it is
    written once and read by each.
    """
    classified = classify(records)
    loads = F.col("status").isin("ok", "partial")
    # Page marker rows (no record, see records_of_pages(keep_pages=True)) get no status.
    marker = F.col("pos").isNull()
    not_clean = ~loads | (F.col("status") == "partial")
    extra = [c for c in ("usable",) if c in records.columns]
    return classified.select(
        *RECORD_KEY, *extra,
        seq_of(F.col("run_id"), F.col("page"), F.col("pos"), F.col("fetched_at")).alias(SEQ),
        "codigo_vacante",
        F.when(~marker, F.col("status")).alias("status"),
        F.when(~marker, F.col("reason")).alias("reason"),
        F.when(not_clean, F.to_json("rec")).alias("record"),
        *posting_values(),
        F.when(loads, walked_providers_column()).alias("providers"))


def winners(records: DataFrame, with_providers: bool = True) -> DataFrame:
    """Winning occurrence per code of raw records (see ``staged_winners``)."""
    return staged_winners(stage_records(records), with_providers)


def latest_per_key(records: DataFrame) -> DataFrame:
    """For each code with a loadable occurrence, the (run_id, page, pos) of the winning one."""
    loadable = classify(records).where(F.col("status").isin("ok", "partial"))
    best = loadable.groupBy("codigo_vacante").agg(F.max(F.struct(*RECORD_KEY)).alias("_w"))
    return best.select("codigo_vacante", "_w.*")


def timestamp_of(value) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, _dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def effective_winners(stored: DataFrame, won: DataFrame) -> DataFrame:
    """Winners not outranked by the stored row of their code.

    Rows of a stored table written by an earlier load carry the ``_seq`` of
    the record that wrote them; rows without it (imported or older) lose to
    every feed record. The losers are found with an inner join driven by the
    batch's winners, which adaptive execution can broadcast when the batch is
    small, so the stored table is not shuffled.
    """
    if SEQ not in stored.columns:
        return won
    stored_seq = stored.where(F.col(SEQ).isNotNull()).select("codigo_vacante", F.col(SEQ).alias("_stored_seq"))
    losers = (won.select("codigo_vacante", SEQ).join(stored_seq, "codigo_vacante", "inner")
              .where(F.col("_stored_seq") > F.col(SEQ)).select("codigo_vacante"))
    return won.join(losers, "codigo_vacante", "left_anti")


def upsert_postings(postings: DataFrame, won: DataFrame, loaded_at=None, keep_seq: bool = False) -> DataFrame:
    """Stored postings with every winning code inserted or wholly replaced.

    ``won`` are effective winners. A NULL in the winner overwrites a stored
    value; codes not in the feed keep their stored row; nothing is deleted.
    The anti-join on winner keys lets adaptive execution broadcast the keys of
    a small incremental batch, so the stored table is scanned, not shuffled.
    With ``keep_seq`` the result keeps the ``_seq`` column for later loads.
    """
    out_cols = POSTING_COLUMNS + ([SEQ] if keep_seq else [])
    seq_type = "struct<run_id:bigint,page:int,pos:int,fetched_at:timestamp>"
    fresh = won.select("codigo_vacante", *POSTING_VALUE_COLUMNS, timestamp_of(loaded_at).alias("fecha_carga"), SEQ)
    kept = postings.join(won.select("codigo_vacante"), "codigo_vacante", "left_anti")
    if SEQ not in kept.columns:
        kept = kept.withColumn(SEQ, F.lit(None).cast(seq_type))
    return kept.select(*out_cols).unionByName(fresh.select(*out_cols))


def replace_providers(providers: DataFrame, won: DataFrame) -> DataFrame:
    """Providers of codes the load did not write, plus the walked provider list of each winner.

    The anti-join uses the winners' keys, not their providers, so a winner
    with an empty or missing list removes all old providers of its code.
    """
    kept = providers.join(won.select("codigo_vacante"), "codigo_vacante", "left_anti")
    fresh = won.select("codigo_vacante", F.inline("providers")).select(*PROVIDER_COLUMNS)
    return kept.select(*PROVIDER_COLUMNS).unionByName(fresh)


def _exact_text(column: str | Column) -> Column:
    """The value led by its length in bytes, so that joined values can be told apart; NULL differs from an empty text."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.concat(F.coalesce(F.octet_length(text).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(text, F.lit("")))


def values_digest() -> Column:
    """Digest of all values of a posting; equal for rows that differ at most in ``fecha_carga``."""
    return F.unhex(F.sha2(F.concat(*[_exact_text(c) for c in POSTING_VALUE_COLUMNS]), 256))


def list_digest(providers: Column) -> Column:
    """Digest of a provider list whatever its order; a missing list equals an empty one."""
    texts = F.transform(F.coalesce(providers, F.array()), lambda p: F.concat(*[_exact_text(p[c]) for c in PROVIDER_COLUMNS[1:]]))
    return F.unhex(F.sha2(F.array_join(F.sort_array(texts), ""), 256))


def provider_changes(providers: DataFrame, won: DataFrame) -> DataFrame:
    """For every code the load writes, whether its provider list differs from the stored one (``relisted``)."""
    lists = (providers.groupBy("codigo_vacante").agg(F.collect_list(F.struct(*PROVIDER_COLUMNS[1:])).alias("_list"))
             .select("codigo_vacante", list_digest(F.col("_list")).alias("_old")))
    empty = list_digest(F.lit(None).cast("array<struct<nombre_prestador:string,url_detalle_vacante:string>>"))
    return (won.select("codigo_vacante", list_digest(F.col("providers")).alias("_new")).join(lists, "codigo_vacante", "left")
            .select("codigo_vacante", (F.col("_new") != F.coalesce("_old", empty)).alias("relisted")))


def merged_postings(rows: DataFrame, key: list[str]) -> DataFrame:
    """``upsert_postings`` for stored and new rows in one table, told apart by ``_fresh``; equal rows keep the stored one.

    ``key`` are the columns that bring the rows of a code together.
    """
    code = Window.partitionBy(*key)
    differs = F.min("_fresh").over(code) | (F.min("_values").over(code) != F.max("_values").over(code))
    return (rows.withColumn("_values", values_digest()).withColumn("_replaced", F.max("_fresh").over(code) & differs)
            .where(F.col("_fresh") == F.col("_replaced")))


def merged_providers(rows: DataFrame, key: list[str]) -> DataFrame:
    """``replace_providers`` for stored and new rows in one table; an empty new list is one row without ``_listed``."""
    return (rows.withColumn("_replaced", F.max("_fresh").over(Window.partitionBy(*key)))
            .where((F.col("_fresh") == F.col("_replaced")) & F.col("_listed")))


def posting_changes(postings: DataFrame, won: DataFrame) -> DataFrame:
    """'new', 'updated' or 'unchanged' for every code the load writes (NULL equals NULL).

    Digests stand in for the values, so that no text is moved to compare it.
    """
    stored = postings.select("codigo_vacante", values_digest().alias("_old"))
    joined = won.select("codigo_vacante", values_digest().alias("_new")).join(stored, "codigo_vacante", "left")
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_old") == F.col("_new"), "unchanged").otherwise("updated")
    return joined.select("codigo_vacante", change.alias("change"))


def posting_version_counts(records: DataFrame) -> DataFrame:
    """Per code with a usable code: occurrences over all runs, runs, first and last run."""
    keyed = drop_keyless(records)
    return (keyed.groupBy("codigo_vacante")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("run_id").alias("runs"),
                 F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")))
