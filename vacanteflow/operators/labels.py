"""Groups of spellings and misspellings of one label.

Two folded labels at most two edits apart share at least one of three pieces:
cut one of them into three, and two edits leave a piece whole. In the other
label that piece stands at most two characters from its place. So an index of the
pieces finds every such pair, and only labels that share a piece are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacanteflow.functions.text import WHITESPACE, fold_key, is_blank, strip_ws
from vacanteflow.operators.components import connected_components
from vacanteflow.session import stored

POSTING_LABELS = ("departamento", "municipio", "cargo", "sector_economico")
PROVIDER_LABELS = ("nombre_prestador",)
EDITS = 2
LEAST_LENGTH = 10  # shorter labels are linked only if their folded texts are equal


def _label_counts(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(campo, etiqueta, filas): the rows of each distinct label."""
    labels = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("campo"), F.col(c).alias("etiqueta")) for c in columns])))
    return (labels.where(F.col("etiqueta").isNotNull()).groupBy("campo", "etiqueta").agg(F.count(F.lit(1)).alias("filas"))
            .where(~is_blank(F.col("etiqueta"))))


def _piece(text: Column, length: Column, i: int, shift: int = 0) -> Column:
    """Piece ``i`` of three of a text with ``length`` characters, read ``shift`` characters further on."""
    start, end = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
    return F.substring(text, (start + 1 + shift).cast("int"), (end - start).cast("int"))


def close_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (campo, a, b) of different texts of one ``campo`` that are one or two edits apart, from distinct rows (campo, text).

    Texts of fewer than ten characters have no pairs.
    """
    long = texts.select("campo", "text", F.length("text").alias("n")).where(F.col("n") >= LEAST_LENGTH)
    pieces = long.select("campo", "n", F.col("text").alias("a"), F.posexplode(
        F.array(*[_piece(F.col("text"), F.col("n"), i) for i in range(EDITS + 1)])).alias("i", "piece"))
    # Looked up in labels of the same length or up to two shorter, so a pair is met from its longer side.
    lengths = long.select("campo", F.col("text").alias("b"), F.explode(F.sequence(F.col("n") - EDITS, F.col("n"))).alias("n"))
    sought = lengths.select("campo", "n", "b", F.inline(F.array_distinct(F.array(*[
        F.struct(F.lit(i).alias("i"), _piece(F.col("b"), F.col("n"), i, shift).alias("piece"))
        for i in range(EDITS + 1) for shift in range(-EDITS if i else 0, EDITS + 1)]))))
    met = stored(pieces, "label-pieces").join(stored(sought, "sought-pieces"), ["campo", "n", "i", "piece"])
    return (met.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", EDITS) >= 0))
            .select("campo", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def label_variants(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per label that has variants: campo, etiqueta, filas, preferida, variantes.

    Labels of one column belong together if they differ only in case, accents or
    white space, or, from ten characters on, by at most two edits; such links
    chain. ``preferida`` is the label of the group that most rows (filas) have, the
    smallest on ties, and ``variantes`` the number of its labels. NULL and blank
    labels are left out.
    """
    counts = _label_counts(postings, POSTING_LABELS).unionByName(_label_counts(providers, PROVIDER_LABELS))
    folded = strip_ws(F.regexp_replace(fold_key("etiqueta"), f"[{re.escape(WHITESPACE)}]+", " "))
    labels = stored(counts.withColumn("text", folded), "labels")
    node = F.struct("campo", "text")
    pairs = close_pairs(labels.select("campo", "text").distinct())
    classes = connected_components(pairs.select(F.struct("campo", F.col("a").alias("text")).alias("a"),
                                                F.struct("campo", F.col("b").alias("text")).alias("b")))
    grouped = stored(labels.withColumn("node", node).join(classes, "node", "left")
                     .select("campo", "etiqueta", "filas", F.coalesce("component", "node").alias("_group")), "grouped-labels")
    groups = (grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("variantes"),
                                            F.min_by("etiqueta", F.struct(-F.col("filas"), "etiqueta")).alias("preferida"))
              .where("variantes > 1"))
    return grouped.join(groups, "_group").select("campo", "etiqueta", "filas", "preferida", "variantes")
