"""Exact Jaccard self-join of texts as sets of word n-grams.

Two sets with Jaccard similarity t or more share one of their first
``n - ceil(t n) + 1`` elements in any common order of all elements. The join
indexes only these prefixes and skips work by the relations between sets:

1. Equal sets are one set; its documents share every answer.
2. The element order puts elements that many sets hold last. Their counts come
   from all documents, in blocks; a count that is too low costs time only, as
   any common order is right.
3. The index list of an element is sorted by set size. An entry at position p
   bounds the size of a similar partner, so the list falls into blocks that
   cannot match each other, and blocks of one entry are skipped whole.
4. Each block names a pivot. The sets met with one pivot are compared in cells
   of bounded size. Only sets that may have a partner in the cell are sent there
   whole: bitmaps of the parity of their elements differ in no more bits than the
   sets do in elements, so bitmaps too far apart rule a pair out for certain.
5. In a cell, the answers of one set are found from its index lists. Those of the
   sets that link with it are derived from them: each overlap changes only by the
   elements that one of the two sets has and the other lacks.

The result is whole: every link lies inside a class and is counted once, in the
first of the cells where its two sets meet, and no pair below the threshold joins
two classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.llm.prefilter import split_by_keys
from vacanteflow.llm.shingles import mix, shingle_sets
from vacanteflow.operators.components import connected_components
from vacanteflow.session import configure, stored

COUNT_BLOCK = 4 << 20      # n-grams counted together in a task before their counts are sent on
FREQUENT_ELEMENTS = 1 << 18  # most elements in the broadcast table of frequent ones (4 MB)
CELL_SETS = 1024           # most sets on each side of a cell
CELL_ELEMENTS = 1 << 20    # most elements on each side of a cell, but for one larger set
PARITY_BITS = 1024         # a set's bitmap; longer ones rule out more pairs of large sets


def _set_key(s: np.ndarray) -> int:
    """64-bit fingerprint of a set; two of n different sets share one with probability n^2 / 2^65."""
    return int(mix(np.atleast_1d(mix(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(s))))[0].view(np.int64))


def parity_bitmap(s: np.ndarray) -> bytes:
    """A bit for each residue of the elements, set where an odd number of them has it."""
    odd = np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sets_and_counts(k: int) -> Callable:
    """Rows (id, set_key, n, false, bitmap) for each document and (NULL, element, count, true, NULL) for elements seen twice in a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, np.ndarray] = {}
        size = 0

        def counts() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate([np.empty(0, np.uint64), *waiting.values()]), return_counts=True)
            values, n = values[n > 1], n[n > 1]
            return pa.record_batch({"id": pa.nulls(len(n), pa.string()), "key": values.view(np.int64),
                                    "n": n.astype(np.int64), "counted": np.ones(len(n), bool),
                                    "bitmap": pa.nulls(len(n), pa.binary())})

        for batch in batches:
            keys, sizes, bitmaps = [], [], []
            for s in shingle_sets(batch.column(1), k):
                keys.append(_set_key(s))
                sizes.append(len(s))
                bitmaps.append(parity_bitmap(s))
                if keys[-1] not in waiting:
                    waiting[keys[-1]] = s
                    size += len(s)
                if size >= COUNT_BLOCK:
                    yield counts()
                    waiting, size = {}, 0
            yield pa.record_batch({"id": batch.column(0), "key": pa.array(keys, pa.int64()),
                                   "n": pa.array(sizes, pa.int64()), "counted": np.zeros(len(keys), bool),
                                   "bitmap": pa.array(bitmaps, pa.binary())})
        yield counts()
    return run


def _prefixes(k: int, percent: int, frequent) -> Callable:
    """The index entries (element, set_key, n, reach) of each document; reach is the largest size of a partner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        elements, ranks = frequent.value
        done: set[int] = set()
        for batch in batches:
            out = []
            for s in shingle_sets(batch.column(0), k):
                key, n = _set_key(s), len(s)
                if not n or key in done:
                    continue
                if len(done) < 1 << 17:  # copies met again in this task add nothing
                    done.add(key)
                if len(elements):
                    at = np.minimum(np.searchsorted(elements, s), len(elements) - 1)
                    s = s[np.argsort(np.where(elements[at] == s, ranks[at], 0), kind="stable")]
                prefix = s[:n - -(-percent * n // 100) + 1]
                left = n - np.arange(len(prefix), dtype=np.int64)
                out.append((prefix, np.full(len(prefix), key), np.full(len(prefix), n), left * (100 + percent) // percent - n))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*out)],
                                      ["element", "set_key", "n", "reach"])
    return run


def _members(k: int) -> Callable:
    """One row (cell, set_key, copies, cells, elements) for each cell in which a document's set is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["cell", "set_key", "copies", "cells", "elements"]
        for batch in batches:
            rows, size = [], 0
            for s, wanted, copies, cells in zip(shingle_sets(batch["text"], k), *(batch[c].to_pylist() for c in ("set_key", "copies", "cells"))):
                if _set_key(s) != wanted:
                    continue
                elements, all_cells = s.tobytes(), np.array(cells, np.int64).tobytes()
                for cell in cells:
                    rows.append((cell, wanted, copies, all_cells, elements))
                    size += len(elements) + len(all_cells)
                    if size > 8 << 20:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
    return run


def may_link(sizes: np.ndarray, bitmaps: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set may link with another one, by sizes and rows of bitmap words; never false for a set that does."""
    found = np.zeros(len(sizes), bool)
    step = max(1, (4 << 20) // bitmaps.size)
    for start in range(0, len(sizes), step):
        rows = slice(start, start + step)
        differ = np.bitwise_count(bitmaps[rows, None] ^ bitmaps).sum(axis=2, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (sizes[rows, None] + sizes)
        near[np.arange(len(near)), start + np.arange(len(near))] = False
        found[rows] = near.any(axis=1)
    return found


def _near_in_cell(percent: int) -> Callable:
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bitmaps = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        near = may_link(table["n"].to_numpy(), bitmaps, percent)
        return table.select(["set_key", "cell"]).filter(pa.array(near))
    return run


class IndexLists:
    """For each element that two or more of ``sets`` hold, the sets that hold it; such elements are numbered from 0."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = len(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held > 1
        keep = shared[element]
        element, owner = (np.cumsum(shared) - 1)[element[keep]], owner[keep]
        self.of_set = np.split(element, np.searchsorted(owner, np.arange(1, len(sets))))
        self.holders = owner[np.argsort(element, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(held[shared])])

    def overlaps(self, elements: np.ndarray) -> np.ndarray:
        """How many of ``elements`` each set holds."""
        lengths = self.starts[elements + 1] - self.starts[elements]
        skipped = np.repeat(self.starts[elements] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.holders[skipped + np.arange(len(skipped))], minlength=self.sets)


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of a set, numbers of the sets that link with it at ``percent`` or more), once for each of different sets."""
    sizes = np.array([len(s) for s in sets], np.int64)
    index = IndexLists(sets)
    in_base, in_other = np.zeros((2, len(index.starts)), bool)
    waiting = np.ones(len(sets), bool)

    def partners(x: int, common: np.ndarray) -> np.ndarray:
        near = 100 * common >= percent * (sizes + sizes[x] - common)
        near[x] = False
        return np.flatnonzero(near)

    for base in range(len(sets)):
        if not waiting[base]:
            continue
        elements = index.of_set[base]
        common = index.overlaps(elements)
        similar = partners(base, common)
        waiting[base] = False
        yield base, similar
        in_base[elements] = True
        for x in similar[waiting[similar]].tolist():
            others = index.of_set[x]
            in_other[others] = True
            gained, lost = others[~in_base[others]], elements[~in_other[elements]]
            in_other[others] = False
            waiting[x] = False
            yield x, partners(x, common + index.overlaps(gained) - index.overlaps(lost))
        in_base[elements] = False


def _link_cell(percent: int) -> Callable:
    """(a, b, links) for each set of a cell with partners: b is the smallest key linked in the cell, directly or not.

    ``links`` counts the documents of its partners, but not of those that it has met in a cell with a smaller number.
    """
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, rows = np.unique(table["set_key"].to_numpy(), return_index=True)
        table = table.take(pa.array(rows))
        cells = [np.frombuffer(c, np.int64) for c in table["cells"].to_pylist()]
        earlier = IndexLists([c[c < key[0].as_py()] for c in cells])
        copies = table["copies"].to_numpy()
        links = np.zeros(len(keys), np.int64)
        smallest = np.arange(len(keys))  # keys are sorted
        partnered = np.zeros(len(keys), bool)
        for x, near in linked_sets([np.frombuffer(s, np.uint64) for s in table["elements"].to_pylist()], percent):
            if len(near):
                partnered[x] = True
                links[x] = copies[near[earlier.overlaps(earlier.of_set[x])[near] == 0]].sum()
                joined = np.unique(smallest[np.append(near, x)])
                if len(joined) > 1:
                    smallest[np.isin(smallest, joined)] = joined[0]
        return pa.table({"a": keys[partnered], "b": keys[smallest[partnered]], "links": links[partnered]})
    return run


def _frequent_elements(counts: DataFrame):
    """The most frequent elements and their ranks, sorted by element; at most FREQUENT_ELEMENTS rows."""
    top = (counts.groupBy("key").agg(F.sum("n").alias("n")).where("n > 8")
           .orderBy(F.desc("n"), "key").limit(FREQUENT_ELEMENTS).toPandas())
    elements = top["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(elements)
    return elements[order], np.arange(len(top), 0, -1, dtype=np.int32)[order]


def _compared(entries: DataFrame) -> DataFrame:
    """Distinct (set_key, n, pivot) of all index-list blocks that hold two or more sets, pivots included."""
    by_size = Window.partitionBy("element").orderBy("n", "set_key")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (entries.withColumn("_reached", F.max("reach").over(before))
              .withColumn("_starts", F.col("_reached").isNull() | (F.col("_reached") < F.col("n")))
              .withColumn("pivot", F.last(F.when(F.col("_starts"), F.struct("set_key", "n")), ignorenulls=True).over(
                  by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .where(F.col("pivot.set_key") != F.col("set_key")))
    pairs = _kept(blocks.select("set_key", "n", "pivot").distinct(), "compared-sets")
    pivots = pairs.select("pivot.*", F.col("pivot.set_key").alias("pivot")).distinct()
    return pairs.select("set_key", "n", F.col("pivot.set_key").alias("pivot")).unionByName(pivots)


def _cells(compared: DataFrame) -> DataFrame:
    """(set_key, cell): every two sets of a pivot meet in a cell."""
    totals = _kept(compared.groupBy("pivot").agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("elements"))
                   .select("pivot", F.ceil(F.greatest(F.col("sets") / CELL_SETS, F.col("elements") / CELL_ELEMENTS))
                           .cast("int").alias("blocks")), "pivots")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda i: F.xxhash64("pivot", F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
    return compared.join(totals, "pivot").withColumn("own", own).select("set_key", F.explode(met).alias("cell"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``stored``, after which executors delete the shuffle files behind ``df``.

    Spark removes them when its driver collects garbage, which a driver with little
    to do may not do before the whole join is over.
    """
    table = stored(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, n_links) for each row of ``docs``: the class of texts linked at ``percent`` or more.

    Texts are sets of ``k``-word runs, with A-Z lower-cased; a shorter text is one
    run of all its words. component_id is the smallest id in the class, n_links the
    number of other rows whose texts link with the row's own, copies included. A
    NULL or wordless text has no shingles and no links and is a class of its own, also
    beside equal ones. Repeated rows are kept, linked, and share a class. Rows with a
    NULL id have shingles too, but a class of texts takes its smallest id that is not
    NULL, and a text that only such rows have links with its copies alone. Other
    columns are ignored.
    """
    configure(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType
    found = stored(texts.select(F.col("id").cast("string"), "text")
                   .mapInArrow(_sets_and_counts(k), "id string, key long, n long, counted boolean, bitmap binary"), "sets")
    documents = found.where(~F.col("counted")).select(F.col("id").cast(id_type), F.col("key").alias("set_key"), "n", "bitmap")
    sets = _kept(documents.groupBy("set_key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                  F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "distinct-sets")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_elements(found.where("counted")))

    entries = texts.select("text").mapInArrow(_prefixes(k, percent, frequent),
                                              "element long, set_key long, n long, reach long")
    cells = (_cells(_compared(entries)).join(sets, "set_key").select("set_key", "cell", "n", "bitmap")
             .groupBy("cell").applyInArrow(_near_in_cell(percent), "set_key long, cell long")
             .groupBy("set_key").agg(F.collect_set("cell").alias("cells")))
    source = _kept(sets.select("set_key", "id", "copies").join(cells, "set_key"), "set-cells")
    compared, _ = split_by_keys(texts, F.xxhash64("id"), source, F.xxhash64("id"))
    links = _kept(compared.join(source.hint("shuffle_hash"), "id").select("text", "set_key", "copies", "cells")
                  .mapInArrow(_members(k), "cell long, set_key long, copies long, cells binary, elements binary")
                  .groupBy("cell").applyInArrow(_link_cell(percent), "a long, b long, links long"), "cell-links")

    classes = connected_components(links.where("a <> b"))
    partners = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    classed = (sets.join(classes, F.col("set_key") == F.col("node"), "left").join(partners, "set_key", "left")
               .select("set_key", "id", F.coalesce("component", "set_key").alias("_class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    first = classed.groupBy("_class").agg(F.min("id").alias("_first"))
    answers = _kept(classed.join(first, "_class").select("set_key", "_first", "n_links"), "set-answers")
    has_words = F.col("n") > 0
    return documents.join(answers, "set_key").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(has_words, F.col("_first")).otherwise(F.col("id")).alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"))
