"""From raw documents to packed training sequences, in stages.

Each stage takes all documents that the one before it kept and returns documents
with the same columns; the last returns the pieces of packed sequences. ``run``
writes every stage's result as Parquet below the shared folder and reads it back,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.llm import jaccard_join, line_dedup, packing, personal_data, quality_rules
from vacanteflow.llm.jobs import documents
from vacanteflow.llm.prefilter import split_by_keys
from vacanteflow.session import stored

MIN_WORDS = 50  # of a document, as in the quality rules


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, and only the columns of documents."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labelled = "lang" if "lang" in docs.columns else None
    return quality_rules.quality_rules(docs, lang_col=labelled).where("quality.kept").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds.

    A document that is left with fewer words than the quality rules ask for goes: it was a
    copy, or nearly one, and only scraps of it remain.
    """
    found = line_dedup.drop_repeated_passages(docs)
    words_left = F.size(F.split(F.trim("text"), quality_rules.SPACES))
    return _with_text(found.where((F.size("removed_words") == 0) | (words_left >= MIN_WORDS)), F.col("text"), docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id."""
    copies = stored(jaccard_join.jaccard_classes(docs).where("component_id < doc_id").select("doc_id"), "copies")
    maybe, others = split_by_keys(docs, F.xxhash64("doc_id"), copies, F.xxhash64("doc_id"))
    return maybe.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(others)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = personal_data.find_personal_data(docs)
    return _with_text(found, personal_data.redacted(F.col("text"), F.col("spans")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the documents into sequences of 1024."""
    return packing.pack_texts(docs, capacity=1024)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
