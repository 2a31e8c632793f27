"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation of the principal components is learned so that the signs of the
rotated vectors are balanced bits that keep angles. The code is split into
short keys, one for each table; vectors that share a key in any table are
compared by their original values in double precision. The number of tables
follows from the chance that two vectors at the threshold share a key, measured
on the sample as keys see it, without the mean. So recall stays the same while
keys grow longer with the number of vectors, also where all vectors lean one way.

Equal vectors are one, with a weight. A crowded key is split into cells, each of
bounded size, in which every two of its vectors still meet once. A pair that
meets in several tables counts in the first, so neighbours are counted without
listing pairs; only the links that hold a component together are sent on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.operators.components import connected_components
from vacanteflow.session import stored

TRAINING_VECTORS = 20_000  # most vectors on which the rotations are learned
KEY_VECTORS = 64           # wanted vectors for each key
CELL_VECTORS = 1024        # most vectors on each side of a cell
MISSED = 0.005             # share of pairs at the threshold that may share no key


def learn_rotation(vectors: np.ndarray, bits: int, seed: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(mean, matrix) such that the signs of ``(v - mean) @ matrix`` are the code of v."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, _, components = np.linalg.svd(centred.T @ centred)
    basis = components[:bits].T
    projected = centred @ basis
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return mean, basis @ rotation


def pair_angles(vectors: np.ndarray, threshold: float, mean: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Angles, where keys are made, of pairs whose cosine is ``threshold``: each vector and one made to differ from it.

    Without their mean, vectors that share a common direction lie further apart.
    The made vectors differ in the directions in which the sample does.
    """
    away = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
    away -= (away * vectors).sum(axis=1, keepdims=True) * vectors
    size = np.linalg.norm(away, axis=1, keepdims=True)
    use = size[:, 0] > 1e-6
    t = min(1.0, threshold)
    partners = t * vectors[use] + math.sqrt(1 - t * t) * away[use] / size[use]
    a, b = (vectors[use] - mean) @ matrix, (partners - mean) @ matrix
    norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    cosines = (a * b).sum(axis=1)[norms > 0] / norms[norms > 0]
    return np.arccos(np.clip(cosines, -1, 1)) if len(cosines) else np.array([math.acos(t)])


def tables_needed(angles: np.ndarray, bits: int) -> int:
    """The least number of tables with which at most the share MISSED of pairs at these angles has no common key."""
    apart = np.log1p(-np.clip(1 - angles / math.pi, 1e-3, 1 - 1e-9) ** bits)
    low, high = 0, 1
    while np.exp(high * apart).mean() > MISSED:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if np.exp(middle * apart).mean() > MISSED else (low, middle)
    return high


def plan_tables(vectors: np.ndarray, count: int, threshold: float) -> tuple[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Bits of a key, and the rotations whose codes give enough keys.

    Keys are shorter where long ones would need so many tables that comparing
    more vectors for each key is less work.
    """
    most = min(vectors.shape[1], 24, max(6, math.ceil(math.log2(max(1, count / KEY_VECTORS)))))
    angles = pair_angles(vectors, threshold, *learn_rotation(vectors, vectors.shape[1] // most * most, 0, rounds=0))
    needed = {bits: tables_needed(angles, bits) for bits in range(1, most + 1)}
    bits = min(needed, key=lambda b: needed[b] * (KEY_VECTORS + count / 2 ** b))
    per_code = vectors.shape[1] // bits
    return bits, [learn_rotation(vectors, per_code * bits, seed) for seed in range(-(-needed[bits] // per_code))]


def _keys(vectors: np.ndarray, bits: int, rotations: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of table keys for each vector."""
    codes = [((vectors - mean) @ matrix >= 0).reshape(len(vectors), -1, bits) for mean, matrix in rotations]
    return np.concatenate(codes, axis=1) @ (1 << np.arange(bits, dtype=np.int32))


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a list column of equal lengths as rows of length 1, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps very large and small values finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _index(model, with_vectors: bool) -> Callable:
    """(table, key[, id, weight, keys, vector]) of each vector and table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, rotations = model.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                unit = _unit(batch.column(2))
                keys = _keys(unit, bits, rotations).astype("<i4")
                n, tables = keys.shape
                columns = {"table": np.tile(np.arange(tables, dtype=np.int32), n), "key": keys.ravel()}
                if with_vectors:
                    row = pa.array(np.repeat(np.arange(n), tables))
                    columns |= {"id": batch.column(0).take(row), "weight": batch.column(1).take(row),
                                "keys": pa.array([k.tobytes() for k in keys]).take(row),
                                "vector": pa.array([v.tobytes() for v in unit]).take(row)}
                yield pa.record_batch(columns)
    return run


def _trees(near: np.ndarray) -> np.ndarray:
    """For each vector the first one of its component under the symmetric matrix ``near``."""
    first = np.full(len(near), -1)
    for start in range(len(near)):
        if first[start] < 0:
            front = np.array([start])
            while len(front):
                first[front] = start
                front = np.flatnonzero(near[front].any(axis=0) & (first < 0))
    return first


def _compare(threshold: float) -> Callable:
    """(id, tree, links) of the vectors of one cell that have a link there."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        table, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
        unit = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float64).reshape(rows.num_rows, -1)
        near = unit @ unit.T >= threshold
        np.fill_diagonal(near, False)
        if low != high:  # pairs of one block meet in that block's own cell
            block = rows["block"].to_numpy()
            near &= block[:, None] != block
        if near.any() and table:
            keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<i4").reshape(rows.num_rows, -1)
            for earlier in range(table):
                near &= keys[:, earlier, None] != keys[:, earlier]
        linked = near.any(axis=1)
        near, some = near[linked][:, linked], rows.filter(pa.array(linked))
        return pa.table({"id": some["id"], "tree": some["id"].combine_chunks().take(pa.array(_trees(near))),
                         "links": pa.array((near @ some["weight"].to_numpy()).astype(np.int64))})
    return run


def embedding_classes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      threshold: float = 0.9) -> DataFrame:
    """(id, n_links, component_id, kept) for each row: its class of vectors linked at cosine ``threshold`` or more.

    component_id is the smallest id of the class, and ``kept`` marks that row.
    Vectors that are NULL, empty, zero, hold a NULL or non-finite component, or
    differ in length from most of the training sample link with nothing. Rows
    repeated under one id count as vectors of their own.
    """
    spark, value = vectors.sparkSession, F.col(vector_col)
    valid = (F.coalesce(F.size(value), F.lit(0)) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    rows = stored(vectors.select(F.col(id_col).alias("id"), value.alias("vector"),
                                 F.when(F.coalesce(valid, F.lit(False)), F.xxhash64(value)).alias("copies")), "vectors")
    distinct = stored(rows.where("copies is not null").groupBy("copies")
                      .agg(F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector")), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("copies")).limit(TRAINING_VECTORS).select("vector").toPandas()["vector"]
    lengths = sample.map(len).mode()
    length = int(lengths.iloc[0]) if len(lengths) else 0
    distinct = distinct.where(F.size("vector") == length)
    if length:
        training = _unit(pa.array([v for v in sample if len(v) == length]))
        model = spark.sparkContext.broadcast(plan_tables(training, distinct.count(), threshold))
        edges, links = _links(distinct, model, threshold)
    else:
        edges = links = None
    own = rows.join(distinct.select("copies", "weight"), "copies", "left")
    if edges is not None:
        own = (own.join(connected_components(edges).withColumnRenamed("node", "copies"), "copies", "left")
               .join(links, "copies", "left"))
    else:
        own = own.withColumns({"component": F.lit(None).cast("long"), "links": F.lit(None).cast("long")})
    own = own.withColumn("_class", F.coalesce("component", F.when(F.col("weight").isNotNull(), F.col("copies"))))
    first = stored(own.where("_class is not null").groupBy("_class").agg(F.min("id").alias("_first")), "class-ids")
    component = F.coalesce("_first", "id")
    return own.join(first, "_class", "left").select(
        F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _links(distinct: DataFrame, model, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(edges, links): edges that hold the components together, and the number of links of each distinct vector."""
    source = distinct.select("copies", "weight", "vector")
    blocks = stored(source.mapInArrow(_index(model, False), "table int, key int")
                    .groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select("table", "key", F.ceil(F.col("n") / CELL_VECTORS).cast("int").alias("blocks")), "crowded-keys")
    indexed = source.mapInArrow(_index(model, True), "table int, key int, id long, weight long, keys binary, vector binary")
    cells = (indexed.join(blocks, ["table", "key"])
             .withColumn("block", F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks"))
    found = stored(cells.groupBy("table", "key", "low", "high").applyInArrow(_compare(threshold), "id long, tree long, links long"),
                   "vector-links")
    return (found.select(F.col("id").alias("a"), F.col("tree").alias("b")).where("a != b").distinct(),
            found.groupBy(F.col("id").alias("copies")).agg(F.sum("links").alias("links")))
