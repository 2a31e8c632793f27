"""Re-publication clusters: postings linked through shared provider detail URLs.

Each posting of a URL is linked to the URL's smallest posting code, so a URL with
n postings gives n - 1 links instead of all pairs, and the clusters are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.operators.components import connected_components
from vacanteflow.session import stored


def posting_links(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """(a, b): each stored posting and the smallest posting code that shares a URL with it."""
    pairs = stored(providers.where(F.col("url_detalle_vacante").isNotNull())
                   .select("codigo_vacante", F.col("url_detalle_vacante").alias("url"))
                   .join(postings.select("codigo_vacante"), "codigo_vacante", "left_semi")
                   .distinct(), "url-postings")
    first = stored(pairs.groupBy("url").agg(F.min("codigo_vacante").alias("b"), F.max("codigo_vacante").alias("_last"))
                   .where(F.col("b") < F.col("_last")).drop("_last"), "url-first")
    return pairs.join(first, "url").select(F.col("codigo_vacante").alias("a"), "b")


def repost_clusters(postings: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per posting in a component of two or more: code, cluster (smallest code), size."""
    labels = connected_components(posting_links(postings, providers))
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "cluster-sizes")
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("codigo_vacante"), F.col("component").alias("cluster"), "size"))
