from pyspark.sql import functions as F

from vacanteflow.llm.prefilter import split_by_keys


def test_no_row_with_a_partner_passes_by(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("x").alias("_at"), F.lit("y").alias("_bitmap"))
    keys = spark.range(0, 20_000, 7).withColumnRenamed("id", "key").where("key > 0")
    maybe, others = split_by_keys(rows, F.xxhash64("id"), keys.union(keys), F.xxhash64("key"))
    assert maybe.where("_at != 'x' or _bitmap != 'y'").isEmpty()
    assert maybe.columns == rows.columns and maybe.count() + others.count() == 20_000
    assert others.join(keys, others.id == keys.key).isEmpty()
    assert maybe.count() < 1.01 * keys.count() + 5
    assert split_by_keys(rows, F.xxhash64("id"), keys.limit(0), F.xxhash64("key"))[0].isEmpty()
