"""Tables computed ahead for screens: filter counts, listing positions, open postings by day, a word index, and the words of each sector."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.functions.text import fold_text
from vacanteflow.operators.reports import listing_order
from vacanteflow.session import stored

FILTERS = ("departamento", "nivel_estudios", "tipo_contrato", "rango_salarial")
INDEXED = ("titulo_vacante", "cargo", "descripcion_vacante")


def filter_cube(postings: DataFrame) -> DataFrame:
    """Postings (total) and openings (plazas) for every combination of filter values that a posting matches.

    NULL means that a filter is not set. NULL and empty values are no filter
    values: such a posting counts only where that filter is not set. Postings are
    counted by their four values first, so the combinations are made from the
    distinct ones. The row without filters is always there.
    """
    values = (postings.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FILTERS], "cantidad_vacantes")
              .groupBy(*FILTERS).agg(F.count(F.lit(1)).alias("total"), F.sum("cantidad_vacantes").alias("plazas")))
    sums = F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.sum("plazas").alias("plazas")
    cube = values.cube(*FILTERS).agg(*sums, F.grouping_id().alias("_unset"), *[F.grouping(c).alias(f"_{c}") for c in FILTERS])
    set_values = cube.where(F.col("_unset") < (1 << len(FILTERS)) - 1)
    for c in FILTERS:
        set_values = set_values.where((F.col(f"_{c}") == 1) | F.col(c).isNotNull())
    no_filter = values.agg(*sums).select(*[F.lit(None).cast("string").alias(c) for c in FILTERS], "total", "plazas")
    return set_values.select(*FILTERS, "total", "plazas").unionByName(no_filter)


def listing_positions(postings: DataFrame, range_rows: int = 1 << 18) -> DataFrame:
    """The place (posicion, from 1) of each posting in every filtered listing that it belongs to, in listing order.

    NULL means that a filter is not set; as in ``filter_cube``, NULL and empty
    values are no filter values. The postings are sorted once, into ranges of about
    ``range_rows``. A place is the number of the listing's postings in earlier
    ranges, from a sum over counts, plus the place within the range, so no task
    holds a whole listing.
    """
    values = postings.select("codigo_vacante", "fecha_publicacion", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in FILTERS])
    ranges = values.count() // range_rows + 1
    ordered = stored(values.repartitionByRange(ranges, *listing_order()).withColumn("_range", F.spark_partition_id()), "listing-order")
    listed = ordered
    for c in FILTERS:
        choices = F.when(F.col(c).isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array(F.lit(None), F.col(c)))
        listed = listed.withColumn(c, F.explode(choices))
    listing = F.struct(*FILTERS)
    counts = listed.groupBy(listing.alias("_listing"), "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_listing").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_listing", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_listing", "_range").orderBy(*listing_order()))
    return (listed.withColumn("_listing", listing).withColumn("_place", place).join(before, ["_listing", "_range"])
            .select(*FILTERS, (F.col("_before") + F.col("_place")).alias("posicion"), "codigo_vacante"))


def positions_of_page(positions: DataFrame, page: int = 1, limit: int = 20, **filters: str | None) -> DataFrame:
    """The rows of one page of a listing, in order: a range of places, whatever the page.

    A filter that is missing, NULL or empty is not set. All conditions reach the scan, so
    a table sorted by filters and place is read only where the page lies.
    """
    if unknown := set(filters) - set(FILTERS):
        raise TypeError(f"unknown filters: {sorted(unknown)}")
    for c in FILTERS:
        positions = positions.where(F.col(c) == F.lit(filters[c]) if filters.get(c) else F.col(c).isNull())
    return positions.where(F.col("posicion").between((page - 1) * limit + 1, page * limit)).orderBy("posicion")


def vacancy_stock(postings: DataFrame) -> DataFrame:
    """Open postings (abiertas) and their openings (plazas) of each department, on every day on which they change.

    A posting is open from its publication to its expiry, both included. It adds
    itself on the first day and takes itself away on the day after the last. The
    changes are summed by day before they are summed up in order, so a department
    has no more rows there than the calendar has days, however many postings.
    Postings without a department or a date, or that expire before they are
    published, are left out.
    """
    openings = F.coalesce(F.col("cantidad_vacantes"), F.lit(0)).cast("bigint")
    dated = postings.where(F.col("departamento").isNotNull() & (F.col("fecha_vencimiento") >= F.col("fecha_publicacion")))
    changes = dated.select("departamento", F.inline(F.array(
        F.struct(F.col("fecha_publicacion").alias("fecha"), F.lit(1).alias("opened"), openings.alias("added")),
        F.struct(F.date_add("fecha_vencimiento", 1).alias("fecha"), F.lit(-1).alias("opened"), (-openings).alias("added")))))
    days = changes.groupBy("departamento", "fecha").agg(F.sum("opened").alias("opened"), F.sum("added").alias("added"))
    so_far = Window.partitionBy("departamento").orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("departamento", "fecha", F.sum("opened").over(so_far).alias("abiertas"), F.sum("added").over(so_far).alias("plazas"))


def posting_words(postings: DataFrame) -> DataFrame:
    """(palabra, codigo_vacante, veces): the folded words of each posting's title, role and description."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = regex.compile(r"[\p{L}\p{Nd}]+")
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                columns: tuple[list, list, list] = ([], [], [])
                for code, *texts in zip(*(c.to_pylist() for c in part.columns)):
                    found = Counter(words.findall("\n".join(fold_text(t) for t in texts if t)))
                    for column, values in zip(columns, (found.keys(), [code] * len(found), found.values())):
                        column.extend(values)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                      ["palabra", "codigo_vacante", "veces"])

    return postings.select("codigo_vacante", *INDEXED).mapInArrow(run, "palabra string, codigo_vacante string, veces bigint")


def search_index(postings: DataFrame, range_rows: int = 1 << 20) -> DataFrame:
    """One row per word and posting that has it: palabra, codigo_vacante, veces, and postings, how many have the word.

    Words are runs of letters and digits, without accents and case. The postings of
    a word are counted with a partial count in every task, and the counts joined to
    the stored words; a word that most postings have is split over several tasks by
    the join, or needs no shuffle where the counts are small. The rows come sorted
    by word and posting, in ranges of about ``range_rows``, so a task sorts no more
    of a larger index.
    """
    words = stored(posting_words(postings), "posting-words")
    counts = stored(words.groupBy("palabra").agg(F.count(F.lit(1)).alias("postings")), "word-counts")
    key = ["palabra", "codigo_vacante"]
    return (words.join(counts, "palabra").select(*key, "veces", "postings")
            .repartitionByRange(words.count() // range_rows + 1, *key).sortWithinPartitions(*key))


def sector_words(postings: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` words of each sector that set its postings apart from all others.

    proporcion is the share of the sector's postings that have the word, and ventaja
    how much higher it is than in all other sectors together (rounded to 6
    decimals). Ties go to the smallest word. Words without an advantage are left
    out, as are postings whose sector is NULL. Words are counted by sector before
    the counts are compared, so no task holds a sector's postings.
    """
    known = postings.where(F.col("sector_economico").isNotNull())
    sizes = known.groupBy("sector_economico").agg(F.count(F.lit(1)).alias("_size"))
    by_sector = posting_words(known.withColumn("codigo_vacante", F.col("sector_economico"))).withColumnRenamed("codigo_vacante", "sector_economico")
    counts = by_sector.groupBy("sector_economico", "palabra").agg(F.count(F.lit(1)).alias("postings"))
    elsewhere = F.sum("postings").over(Window.partitionBy("palabra")) - F.col("postings")
    others = F.lit(known.count()) - F.col("_size")
    share = F.col("postings") / F.col("_size")
    place = F.row_number().over(Window.partitionBy("sector_economico").orderBy(F.desc("ventaja"), "palabra"))
    return (counts.withColumn("_elsewhere", elsewhere).join(sizes, "sector_economico")
            .withColumn("proporcion", share)
            .withColumn("ventaja", F.round(share - F.when(others > 0, F.col("_elsewhere") / others).otherwise(0.0), 6))
            .where("ventaja > 0").withColumn("puesto", place).where(F.col("puesto") <= top)
            .select("sector_economico", "puesto", "palabra", "postings", "proporcion", "ventaja"))
