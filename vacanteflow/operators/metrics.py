"""Load counters per page and per crawl run, and a summary of each run's raw content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.operators.landing import PAGE_KEY, page_choice, records_of_pages
from vacanteflow.operators.records import classify, drop_keyless

STATUSES = ("ok", "partial", "rejected", "skipped")


def page_status_counts(classified: DataFrame) -> DataFrame:
    """Per page: how many records of the chosen landing had each status."""
    return classified.groupBy(*PAGE_KEY).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])


def page_records(feed: DataFrame) -> DataFrame:
    """Records of every landed page's chosen landing, plus one marker row (NULL ``pos``) for a
    page without records, each with the page's ``usable`` flag: one pass over the bodies."""
    return records_of_pages(page_choice(feed), keep_pages=True)


def load_metrics(feed: DataFrame) -> DataFrame:
    """One row per landed page: failed (no usable landing) and record counts by status.

    Every element of the chosen landing counts, so a key repeated on a page counts each time.
    """
    classified = classify(page_records(feed))
    is_record = F.col("pos").isNotNull()
    return (classified.groupBy(*PAGE_KEY)
            .agg((~F.bool_or("usable")).alias("failed"),
                 *[F.count_if(is_record & (F.col("status") == s)).alias(s) for s in STATUSES]))


def totals_from_metrics(metrics: DataFrame) -> DataFrame:
    """Per run: pages, failed pages, records by status, and the inserted / error counters.

    ``insertados = ok + skipped`` (keyless records count as inserted although
    nothing is stored) and ``errores = rejected + partial + failed_pages``.
    """
    out = metrics.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("failed").alias("failed_pages"),
        *[F.sum(s).cast("bigint").alias(s) for s in STATUSES])
    return out.select("run_id", "pages", "failed_pages", *STATUSES,
                      (F.col("ok") + F.col("skipped")).alias("insertados"),
                      (F.col("rejected") + F.col("partial") + F.col("failed_pages")).alias("errores"))


def load_totals(feed: DataFrame) -> DataFrame:
    return totals_from_metrics(load_metrics(feed))


def records_per_run(feed: DataFrame) -> DataFrame:
    """Per run: usable pages, records, object records, distinct codes and codes seen more than once."""
    recs = page_records(feed)
    is_record = F.col("pos").isNotNull()
    pages = recs.groupBy(*PAGE_KEY).agg(F.bool_or("usable").alias("usable")) \
        .groupBy("run_id").agg(F.count_if("usable").alias("pages"))
    counts = recs.groupBy("run_id").agg(
        F.count_if(is_record).alias("records"),
        F.count_if(is_record & F.try_variant_get("rec", "$", "struct<>").isNotNull()).alias("object_records"))
    per_code = drop_keyless(recs.where(is_record)).groupBy("run_id", "codigo_vacante") \
        .agg(F.count(F.lit(1)).alias("n"))
    codes = per_code.groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_codes"),
                                           F.count_if(F.col("n") > 1).alias("repeated_codes"))
    out = pages.join(counts, "run_id", "left").join(codes, "run_id", "left")
    return out.select("run_id", "pages", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("records", "object_records", "distinct_codes",
                                                     "repeated_codes")])
