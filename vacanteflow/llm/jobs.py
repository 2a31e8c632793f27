"""Jobs of (spark, location): each applies one operation to its whole table and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacanteflow.llm import (embedding_dedup, fill_in_middle, jaccard_join, language_id, line_dedup, packing, personal_data,
                             piece_tokens, quality_rules, sharding, token_files, tokens)
from vacanteflow.session import configure, scratch_path
from vacanteflow.sources.tables import table_path


def documents(spark: SparkSession, location: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(location, "documents"))


def shingle_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classes of documents whose sets of four-word runs have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.jaccard_classes(documents(spark, location), k=4, percent=85)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return (quality_rules.quality_rules(documents(spark, location).select("doc_id", "text", "lang"), lang_col="lang")
            .select("doc_id", "quality.counts.*", "quality.base_failed", "quality.failed_rules", "quality.kept"))


def token_round_trips(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tokens.round_trips(documents(spark, location))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: one row per piece."""
    pieces = packing.pack_texts(documents(spark, location), capacity=1024)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes; equal texts share a shard."""
    return sharding.shard_texts(documents(spark, location), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's token ids to binary files in key order and read them back through the files' index."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, location), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that an earlier place holds, and which words went."""
    return line_dedup.drop_repeated_passages(documents(spark, location)).select("doc_id", "text", "removed_words")


def embedding_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classes of embeddings linked at a cosine of 0.9 or more."""
    return embedding_dedup.embedding_classes(spark.read.parquet(table_path(location, "embeddings")))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned without the held-out fold."""
    docs = documents(spark, location)
    held_out = language_id.is_held_out(F.col("doc_id"))
    return (language_id.identify_languages(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the fixed formats, and all spans."""
    found = personal_data.find_personal_data(documents(spark, location).select("doc_id", "text"))
    counts = [personal_data.count_of(F.col("base_spans"), kind).alias(f"n_{kind}") for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def fill_in_middle_examples(spark: SparkSession, location: str) -> DataFrame:
    """One fill-in-the-middle example per document: its form and cuts, and digests of it and of the text restored from it."""
    made = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(documents(spark, location)))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[
        F.sha2(F.col(c).cast("binary"), 256).alias(name) for c, name in (("output", "output_sha256"), ("text", "restored_sha256"))])


def piece_token_round_trips(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids in the multilingual vocabulary and of the bytes decoded from them."""
    made = piece_tokens.decode_pieces(piece_tokens.encode_pieces(documents(spark, location)))
    return made.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
