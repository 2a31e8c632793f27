"""Landed feed pages: usability, the chosen landing per page, and raw records.

A page of a crawl run may land several times (retries, replays, backfills).
A landing is usable when its body parses as a JSON object whose ``resultados``
key is absent or an array. Of the usable landings of a page, the chosen one is
the latest by ``fetched_at``, ties going to the larger body text in binary
order, so repeated landings never repeat records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.functions import json as J
from vacanteflow.session import configure

PAGE_KEY = ["run_id", "page"]


def with_parsed_body(feed: DataFrame) -> DataFrame:
    """Add ``usable`` and ``records`` (length of ``resultados``; NULL unless usable).

    The body is parsed once into a column and every test reads that column;
    a filter condition would otherwise parse it once per reference.
    """
    configure(feed.sparkSession)
    parsed = feed.select("*", J.parse_document(F.col("body")).alias("_parsed"))
    found = parsed.select("*", _records("_parsed").alias("_found"))
    is_object = F.try_variant_get("_parsed", "$[0]", "struct<>").isNotNull()
    absent = F.try_variant_get("_parsed", "$[0].resultados", "variant").isNull()
    usable = J.is_document(F.col("_parsed"), F.col("body")) & (F.col("_found").isNotNull() | is_object & absent)
    return (found.select("*", usable.alias("usable"))
            .select(*feed.columns, "usable",
                    F.when(F.col("usable"), F.coalesce(F.size("_found"), F.lit(0)).cast("bigint")).alias("records")))


def _records(parsed: str) -> Column:
    """``resultados`` of a body from ``parse_document``, read in place; NULL unless it is an array."""
    return F.try_variant_get(parsed, "$[0].resultados", "array<variant>")


def page_choice(feed: DataFrame) -> DataFrame:
    """Best landing of every landed page: (run_id, page, usable, fetched_at, body).

    One aggregation keyed by page over (usable, fetched_at, body): the maximum
    is a usable landing whenever the page has one. ``max`` keeps a single
    candidate per page in each task before the shuffle, so replayed landings
    are combined map-side and each body crosses the network once. Testing
    usability after the aggregate keeps the body parse in one projection
    (a pushed-down filter would parse it once per reference).
    """
    facts = with_parsed_body(feed.select(*PAGE_KEY, "fetched_at", "body"))
    best = (facts.groupBy(*PAGE_KEY)
            .agg(F.max(F.struct("usable", "fetched_at", "body")).alias("_best")))
    return best.select(*PAGE_KEY, "_best.usable", "_best.fetched_at", "_best.body")


def best_ranks(feed: DataFrame) -> DataFrame:
    """The rank of every page's best landing, without its body: (run_id, page, usable, fetched_at, landings).

    ``landings`` counts the page's landings with that fetch time; above one, only their bodies tell which is best.
    """
    facts = with_parsed_body(feed.select(*PAGE_KEY, "fetched_at", "body"))
    return (facts.groupBy(*PAGE_KEY, "fetched_at").agg(F.bool_or("usable").alias("usable"), F.count(F.lit(1)).alias("landings"))
            .groupBy(*PAGE_KEY).agg(F.max(F.struct("usable", "fetched_at", "landings")).alias("_best"))
            .select(*PAGE_KEY, "_best.*"))


def ranked_landings(feed: DataFrame, ranks: DataFrame, choose=page_choice) -> DataFrame:
    """The rows of ``page_choice`` for the pages of ``ranks``, rows of ``best_ranks`` that are stored as a table.

    Spark knows the size of a stored table, so it brings the ranks to the bodies
    and neither moves nor sorts these. Only landings that share page and fetch
    time are compared by their bodies, with ``choose``.
    """
    rank = ranks.select(*[F.col(c).alias(f"_{c}") for c in (*PAGE_KEY, "usable", "fetched_at", "landings")])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*PAGE_KEY, "fetched_at")]
    landings = feed.select(*PAGE_KEY, "fetched_at", "body")
    alone = landings.join(rank.where(F.col("_landings") == 1), same)
    shared = landings.join(rank.where(F.col("_landings") > 1), same, "left_semi")
    return alone.select(*PAGE_KEY, F.col("_usable").alias("usable"), "fetched_at", "body").unionByName(choose(shared))


def chosen_landings(feed: DataFrame) -> DataFrame:
    """The chosen landing of every page that has a usable one: (run_id, page, fetched_at, body)."""
    return page_choice(feed).where(F.col("usable")).drop("usable")


def records_of_pages(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Explode the ``resultados`` of chosen pages: run_id, page, pos, fetched_at, rec (Variant).

    With ``keep_pages`` every page of ``pages`` (from ``page_choice``) also
    yields one row with NULL ``pos`` and ``rec`` when it has no records or no
    usable landing, and its ``usable`` flag is kept, so page-level counts can
    be taken from the records alone.
    """
    configure(pages.sparkSession)
    extra = ["usable"] if keep_pages else []
    parsed = pages.select(*PAGE_KEY, *extra, "fetched_at", "body", J.parse_document(F.col("body")).alias("_parsed"))
    arr = F.when(J.is_document(F.col("_parsed"), F.col("body")), _records("_parsed"))
    explode = F.posexplode_outer(arr) if keep_pages else F.posexplode(arr)
    return (parsed.select(*PAGE_KEY, *extra, "fetched_at", explode.alias("pos", "rec"))
            .select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"), *extra, "fetched_at", "rec"))


def raw_records(feed: DataFrame) -> DataFrame:
    """One row per element of the chosen landing's ``resultados``: run_id, page, pos, fetched_at, rec."""
    return records_of_pages(chosen_landings(feed))


def explode_records(feed: DataFrame) -> DataFrame:
    """Raw records with the element as compact JSON text (``record``)."""
    return raw_records(feed).select(*PAGE_KEY, "pos", F.to_json("rec").alias("record"))


def page_landing_status(feed: DataFrame) -> DataFrame:
    """One row per landed page: landings, attempts, usable, records of the chosen landing, last landing."""
    facts = with_parsed_body(feed.select(*PAGE_KEY, "attempts", "fetched_at", "body"))
    rank = F.struct(F.col("usable"), F.col("fetched_at"), F.col("body"), F.col("records"))
    return (facts.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.sum(F.col("attempts").cast("bigint")).alias("attempts"),
                 F.bool_or("usable").alias("usable"),
                 F.max(rank).alias("_best"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .select(*PAGE_KEY, "landings", "attempts", "usable",
                    F.when(F.col("usable"), F.col("_best.records")).alias("records"), "last_fetched_at"))


def duplicate_landings(feed: DataFrame) -> DataFrame:
    """Pages landed more than once in a run, and whether the landings are copies or new fetches.

    Rows are compared over all six columns with NULL equal to NULL; bodies byte
    for byte. Hashes stand in for the row and body in the distinct counts, so
    the shuffle carries fixed-width keys; a 128-bit digest makes collisions
    negligible.
    """
    exact = [F.unix_micros(F.col(c)).alias(c) if c == "fetched_at" else F.col(c) for c in feed.columns]
    row_digest = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
    body_digest = F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256))
    return (feed.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("landings"),
                 F.count_distinct(row_digest).alias("distinct_rows"),
                 F.count_distinct(body_digest).alias("distinct_bodies"),
                 F.count_if(F.col("body").isNull()).alias("failed_landings"))
            .where(F.col("landings") > 1))


def pending_pages(spark, feed: DataFrame, run_id: int, last_page: int) -> DataFrame:
    """Pages 1..last_page of one run with no usable landing (never landed, or only failed)."""
    landed = feed.where((F.col("run_id") == F.lit(run_id)) & F.col("page").between(1, last_page))
    done = page_choice(landed).where(F.col("usable")).select("page")
    wanted = spark.range(1, last_page + 1).select(F.col("id").cast("int").alias("page"))
    return (wanted.join(done, "page", "left_anti")
            .select(F.lit(run_id).cast("bigint").alias("run_id"), "page"))
