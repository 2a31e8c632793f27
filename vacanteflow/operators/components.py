"""Connected components of a graph given as an edge table of any size.

Every node carries a label, at first the smallest of itself and its neighbours.
Each round it takes the smallest label among its neighbours and then that
label's own label (a pointer jump), so long chains settle in about log(length)
rounds. Only ``min`` aggregates are grouped, which combine before the shuffle;
the joins are against stored tables, so adaptive execution can split a hub that
holds a large share of all edges. Rounds stop when no label moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest reachable node.

    Edges with a NULL end are ignored; an edge from a node to itself only makes the node appear.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        offered = (links.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        lowered = labels.join(offered, "node").select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        jumped = labels.select(F.col("node").alias("_new"), F.col("component").alias("_jump"))
        moved = stored(lowered.join(jumped, "_new")
                       .select("node", F.least("_new", "_jump").alias("component"), "_old"), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("component") < F.col("_old")).isEmpty():
            return labels
