"""A test that keeps rows without a partner out of the shuffle of a join.

Joining a few results back to a table of long texts would move every text. Here
the keys of the small side are marked in bitmaps, which are broadcast; only rows
whose mark is set need the join. A set mark may be another key's, so the join
still decides; a clear one is certain. The bitmaps take 4 MB whatever the number
of keys: with over a hundred million keys most marks are set and the test saves
little, but results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAPS = 1024
BITS = 1 << 15  # of one bitmap, as bitmap_construct_agg makes them


def _place(key_hash: Column) -> tuple[Column, Column]:
    """Bitmap and bit of a key's 64-bit hash."""
    return (F.pmod(key_hash, F.lit(BITMAPS)).cast("int"),
            F.pmod(F.shiftrightunsigned(key_hash, 32), F.lit(BITS)).cast("int"))


def split_by_keys(df: DataFrame, row_hash: Column, keys: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """(rows of ``df`` whose key may be in ``keys``, rows whose key is not in it), by 64-bit hashes of the keys.

    Both hashes must be taken over columns of the same types. A row with a NULL
    hash is not in ``keys``.
    """
    bitmap, bit = _place(key_hash)
    # 64 marks to a long: a row's test then copies no bitmap
    longs = F.transform(F.sequence(F.lit(0), F.lit(BITS // 64 - 1)),
                        lambda i: F.conv(F.hex(F.substring("_bytes", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    marks = F.broadcast(keys.select(bitmap.alias("_bitmap"), bit.alias("_bit")).distinct().repartition("_bitmap")
                        .groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bytes")).select("_bitmap", longs.alias("_marks")))
    bitmap, bit = _place(row_hash)
    in_long = (F.col("_at") % 64).bitwiseXOR(F.lit(56))  # the first byte is the highest
    marked = (df.select(F.struct("*").alias("_row"), bitmap.alias("_bitmap"), bit.alias("_at")).join(marks, "_bitmap", "left")
              .withColumn("_maybe", F.coalesce(F.getbit(F.get("_marks", F.shiftright("_at", 6)), in_long) == 1, F.lit(False))))
    return tuple(marked.where(side).select("_row.*") for side in (F.col("_maybe"), ~F.col("_maybe")))
