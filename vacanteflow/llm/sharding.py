"""Shards of near-equal size that keep equal texts together.

Texts are ordered by a hash, so equal texts are neighbours, and summed into a
fixed number of units that are never split. The least shard capacity for which
the ordered units fit into the shards is found by binary search; each guess is
checked by filling shards greedily. The cuts keep to that capacity and, where it
leaves a choice, even out the shards, which matters beside one huge text group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.session import stored

UNITS_PER_SHARD = 512
CELLS_PER_UNIT = 64   # rows of one unit are numbered in so many parts


def _ends(total: np.ndarray, capacity: int) -> np.ndarray:
    """For each unit (and the end) the first unit that no longer fits into a shard starting there."""
    return np.searchsorted(total, total + capacity, "right") - 1


def contiguous_cuts(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """(capacity, first unit of each shard): the least possible largest shard over ordered sizes."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n = len(sizes)

    def fits(capacity: int) -> bool:
        ends, at = _ends(total, capacity), 0
        for _ in range(shards):
            at = ends[at]
        return at == n

    low, high = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    needed = np.zeros(n + 1, np.int64)  # shards that the units from here on need at least
    ends = _ends(total, low)
    for at in range(n - 1, -1, -1):
        needed[at] = 1 + needed[ends[at]]
    cuts, at = [0], 0
    for left in range(shards - 1, 0, -1):
        aim = total[at] + (total[-1] - total[at]) / (left + 1)
        close = int(np.searchsorted(total, aim))
        close -= int(close > at and aim - total[close - 1] < total[close] - aim)
        first = int(np.argmax(needed <= left))  # an earlier cut would leave too much for the others
        at = int(min(max(close, first, at), ends[at]))
        cuts.append(at)
    return low, np.array(cuts)


def shard_texts(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a NULL text counts as empty and
    goes where empty texts go. Equal texts share a shard. ``slot`` numbers a
    shard's rows from 0 without gaps. Repeated rows get a slot each.
    """
    spark, units = docs.sparkSession, UNITS_PER_SHARD * shards
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(1)), F.lit(CELLS_PER_UNIT)).cast("int").alias("cell")), "sized-texts")

    # At most units * CELLS_PER_UNIT rows, whatever the number of texts.
    cells = (rows.groupBy("unit", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))
             .toPandas().sort_values(["unit", "cell"], ignore_index=True))
    sizes = np.bincount(cells["unit"], cells["bytes"], minlength=units).astype(np.int64)
    _, cuts = contiguous_cuts(sizes, shards)
    cells["shard"] = np.searchsorted(cuts, cells["unit"], "right") - 1
    cells["before"] = cells.groupby("shard")["n"].cumsum() - cells["n"]
    places = spark.createDataFrame(
        cells[["unit", "cell", "shard", "before"]].astype({"shard": int, "before": int}) if len(cells) else [],
        "unit int, cell int, shard int, before long")

    number = F.row_number().over(Window.partitionBy("unit", "cell").orderBy("id"))
    return (rows.withColumn("_number", number).join(F.broadcast(places), ["unit", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("_number") - 1).alias("slot")))
