"""Removal of passages that an earlier place of the corpus already holds.

Every run of words of a fixed length is hashed, and the least of neighbouring hashes
is a fingerprint (winnowing): any two equal passages of ``min_words`` words share
one. Each fingerprint is joined with its earliest place. Runs that touch form a
stretch, and those close enough to its edges to reach beyond them are extended word
by word. The passage is then removed from the later place.

Passages may start and end inside lines. Every removed word stands at an earlier
place with the same words around it, so one copy always stays. No row holds more
than one text, or places and words of one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacanteflow.llm.prefilter import split_by_keys
from vacanteflow.llm.shingles import IS_SPACE, slices, windows, word_hashes
from vacanteflow.session import configure, stored

MIN_WORDS = 50
_RUNS = "array<struct<first:int,last:int>>"


def window_sizes(min_words: int) -> tuple[int, int]:
    """(words in a hashed run, neighbouring runs that share a fingerprint); together they span ``min_words`` words."""
    span = max(1, 2 * min_words // 5)
    return min_words - span + 1, span


def _least(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` neighbouring hashes the place of the least; the last one on ties."""
    best, least, covered = np.arange(len(hashes)), hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        left, right = least[:-step], least[step:]
        best = np.where(right <= left, best[step:], best[:-step])
        least = np.minimum(left, right)
        covered += step
    return best


def _distinct(places: np.ndarray) -> np.ndarray:
    """``places``, which never go back, once each."""
    return places[np.append(True, places[1:] != places[:-1])] if len(places) else places


def fingerprints(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places of the least of every ``span`` neighbouring hashes; the last one on ties."""
    return _distinct(_least(hashes, span))


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text, in row order."""
    for _, data, offsets in slices(column):
        words, first = word_hashes(data, offsets, lower=False)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield words[a:b]


def _prints(min_words: int) -> Callable:
    """(id, text_key, at, print): the fingerprints of each text and the words at which they start."""
    size, span = window_sizes(min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(2)):
                words, first = word_hashes(data, offsets, lower=False)
                if len(words) < min_words:
                    continue
                hashes = windows(words, size)
                inside = np.repeat(first[1:] - min_words, np.diff(first))[:len(words) - min_words + 1]
                at = _distinct(_least(hashes, span)[np.arange(len(inside)) <= inside])  # no passage runs on into the next text
                text = np.searchsorted(first, at, "right") - 1
                rows = pa.array(row + text)
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array((at - first[text]).astype(np.int32)),
                                       pa.array(hashes[at].view(np.int64))], ["id", "text_key", "at", "print"])
    return run


def _surroundings(reach: int) -> Callable:
    """(source_id, source_key, place, back, words): up to ``reach`` words before (``back``) or from each place, nearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, backs, around = [], [], [], []
            for row, (words, wanted) in enumerate(zip(_texts(batch.column(2)), batch.column(3).to_pylist())):
                words = words.view(np.int64)
                for place, back in ((w["place"], w["back"]) for w in wanted):
                    rows.append(row)
                    places.append(place)
                    backs.append(back)
                    around.append(words[max(0, place - reach):place][::-1] if back else words[place:place + reach])
            rows = pa.array(rows, pa.int64())
            yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(places, pa.int32()),
                                   pa.array(backs, pa.bool_()), pa.array(around, pa.list_(pa.int64()))],
                                  ["source_id", "source_key", "place", "back", "words"])
    return run


def _equal(words: np.ndarray, others: np.ndarray) -> int:
    """How many words are equal from the start."""
    n = min(len(words), len(others))
    differ = words[:n] != others[:n]
    return int(differ.argmax()) if differ.any() else n


def repeated_passages(words: np.ndarray, matches: list[dict], min_words: int) -> list[tuple[int, int]]:
    """(first word, last word) of each repeated passage: matches extended both ways and joined where they touch."""
    runs: list[tuple[int, int]] = []
    for first, end in sorted((m["first"] - _equal(words[:m["first"]][::-1], m["before"]),
                              m["end"] + _equal(words[m["end"]:], m["after"])) for m in matches):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((first, end))
    return [(first, end - 1) for first, end in runs if end - first >= min_words]


def without_passages(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the runs of words; lines on both sides of a run stay apart."""
    data = text.encode()
    edges = np.flatnonzero(np.diff(IS_SPACE[np.frombuffer(data, np.uint8)], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    kept, done = [], 0
    for first, last in runs:
        start, end = starts[first], ends[last]
        at_line_start = first == 0 or b"\n" in data[ends[first - 1]:start]
        if not first:
            start = 0
        elif not at_line_start or last + 1 == len(starts):
            start = ends[first - 1]
        if at_line_start or last + 1 == len(starts):
            end = starts[last + 1] if last + 1 < len(starts) else len(data)
        kept.append(data[done:max(start, done)])
        done = end
    return (b"".join(kept) + data[done:]).decode()


def _match_lists(column: pa.Array) -> Iterator[list[dict]]:
    """The matches of each text; the words around them stay in Arrow's memory."""
    flat = column.flatten()
    first, end = (flat.field(c).to_numpy().tolist() for c in ("first", "end"))
    before, after = ([c.values.to_numpy()[a:b] for a, b in zip(at[:-1], at[1:])]
                     for c in map(flat.field, ("before", "after")) for at in [c.offsets.to_numpy().tolist()])
    matches = [{"first": f, "end": e, "before": b, "after": a} for f, e, b, a in zip(first, end, before, after)]
    done = 0
    for n in column.value_lengths().fill_null(0).to_pylist():
        yield matches[done:done + n]
        done += n


def _cut(min_words: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(f"text string, removed {_RUNS}")
    def cut(texts: pa.Array, matches: pa.Array) -> pa.Array:
        left, removed = [], []
        for text, words, found in zip(texts.to_pylist(), _texts(texts), _match_lists(matches)):
            runs = repeated_passages(words.view(np.int64), found, min_words) if found else []
            left.append(without_passages(text, runs) if runs else text)
            removed.append([{"first": a, "last": b} for a, b in runs])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, kind)], ["text", "removed"])
    return cut.asNondeterministic()  # so that a filter on the result does not cut every text twice


def _matches(prints: DataFrame, size: int, reach: int) -> DataFrame:
    """(id, text_key, first, end, source_id, source_key, place, back): repeated words, and where the source goes on beyond them.

    Runs of ``size`` words that stand at an earlier place and touch form a stretch. Each run from
    which ``reach`` more words may lead out of its stretch gives a row: the part of the stretch on
    its inner side, and the place in its source that lies before it (``back``) or after it. The
    last run of a stretch always does, so that every stretch is covered.
    """
    shared = stored(prints.groupBy("print").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("print"), "shared-prints")
    places = stored(split_by_keys(prints, F.col("print"), shared, F.col("print"))[0], "shared-places")
    earliest = stored(places.groupBy("print").agg(F.min(F.struct("id", "text_key", "at")).alias("source")), "earliest-places")
    later = (F.col("id") > F.col("source.id")) | ((F.col("id") == F.col("source.id")) & (F.col("text_key") == F.col("source.text_key"))
                                                  & (F.col("at") > F.col("source.at")))
    found = places.join(earliest, "print").where(later).select(
        "id", "text_key", "at", F.col("source.id").alias("source_id"), F.col("source.text_key").alias("source_key"),
        F.col("source.at").alias("source_at"))
    in_order = Window.partitionBy("id", "text_key").orderBy("at")
    stretch = Window.partitionBy("id", "text_key", "stretch")
    runs = (found.withColumn("gap", F.col("at") - F.lag("at").over(in_order))
            .withColumn("stretch", F.sum(F.when(F.col("gap") <= size, 0).otherwise(1)).over(in_order))
            .where("gap IS NULL OR gap > 0")  # rows repeated whole have each run several times
            .withColumn("first", F.min("at").over(stretch)).withColumn("end", F.max("at").over(stretch) + size))
    run_end = F.col("at") + size
    before = F.struct(F.col("at").alias("first"), "end", F.col("source_at").alias("place"), F.lit(True).alias("back"))
    after = F.struct("first", run_end.alias("end"), (F.col("source_at") + size).alias("place"), F.lit(False).alias("back"))
    ways = F.array(F.when((F.col("first") > 0) & (F.col("at") - F.col("first") < reach), before),
                   F.when(F.col("end") - run_end < reach, after))
    return (runs.select("id", "text_key", "source_id", "source_key", F.explode(ways).alias("way")).where("way IS NOT NULL")
            .select("id", "text_key", "way.first", "way.end", "source_id", "source_key", "way.place", "way.back"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of the text, and ``removed_words``: the passages by word number from 0.

    A passage is a run of ``min_words`` words or more. Earlier means a smaller id,
    or a place further up in the same text. Words are divided by ASCII white space,
    whatever its kind, and compare with their case. Passages of over 3/5 of that
    length that touch and together reach it count as one. A text that loses nothing is
    unchanged and has an empty list, as have NULL and empty texts. Rows with a
    NULL id are left alone, and rows repeated whole do not count as repeats of
    each other. An input column named ``removed_words`` is replaced.
    """
    configure(docs.sparkSession)
    size, span = window_sizes(min_words)
    text = F.col(text_col).cast("string")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    prints = stored(texts.mapInArrow(_prints(min_words), f"id {id_type}, text_key long, at int, print long"), "prints")
    matches = stored(_matches(prints, size, span), "matches")

    source = ["source_id", "source_key"]
    wanted = matches.groupBy(*source).agg(F.collect_set(F.struct("place", "back")).alias("places"))
    sources, _ = split_by_keys(texts, F.xxhash64("id", "text_key"), matches, F.xxhash64(*source))
    around = stored(sources.toDF(*source, "text").join(wanted, source).select(*source, "text", "places")
                    .mapInArrow(_surroundings(span), f"source_id {id_type}, source_key long, place int, back boolean, words array<long>")
                    .dropDuplicates([*source, "place", "back"]), "surroundings")
    none = F.array().cast("array<long>")
    match = F.struct("first", "end", F.when(F.col("back"), F.col("words")).otherwise(none).alias("before"),
                     F.when(F.col("back"), none).otherwise(F.col("words")).alias("after"))
    by_text = stored(matches.join(around, [*source, "place", "back"])
                     .groupBy("id", "text_key").agg(F.collect_list(match).alias("matches")), "matches-by-text")

    changed, unchanged = split_by_keys(docs.drop("removed_words"), F.xxhash64(F.col(id_col)), by_text, F.xxhash64("id"))
    row_text = F.col("row")[text_col]
    left = F.when(F.size("cut.removed") > 0, F.col("cut.text")).otherwise(row_text)
    return (changed.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"))
            .join(by_text, ["id", "text_key"], "left")
            .select("row", _cut(min_words)(row_text.cast("string"), F.col("matches")).alias("cut"))
            .select(*[(left if c == text_col else F.col("row")[c]).alias(c) for c in changed.columns], F.col("cut.removed").alias("removed_words"))
            .unionByName(unchanged.withColumn("removed_words", F.array().cast(_RUNS))))
