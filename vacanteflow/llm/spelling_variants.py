"""Spelling variants: words of a corpus that one edit turns into a much more frequent word.

Words are counted over whole texts and compared as a sorted list. Neighbours in
the list share long prefixes, and with them the first rows of their edit matrices
against another word, of which only the three cells around the diagonal can stay
within one edit. So each row is worked out once per shared prefix, and where a
row exceeds one edit, all words with that prefix are passed over.

To spread the list over tasks, the place of the edit is split into four parts of
a word. Two words with their edit in one part agree before and after it, so each
word is sent to one small list per part, keyed by the rest of its letters. A pair
counts only in the list of the part that its edit lies in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacanteflow.llm.shingles import slices
from vacanteflow.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"
PARTS = 4
COUNTED_WORDS = 1 << 17  # counts that a task holds before it passes them on


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6) -> DataFrame:
    """(word, n): how often each word of ``min_length`` letters or more occurs; A-Z count as a-z. NULL texts have no words."""
    words = re.compile(f"{LETTERS}{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    counts.update(words.findall(data[a:b].tobytes().lower().decode()))  # bytes know only A-Z
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _shared(a: str, b: str) -> int:
    """Length of the common prefix of two different words."""
    i = 0
    for x, y in zip(a, b):
        if x != y:
            break
        i += 1
    return i


def near_pairs(words: list[str], first: int, last: int, length: int) -> Iterator[tuple[int, int]]:
    """Places i < j of the pairs of a sorted list that are one edit apart.

    Only pairs whose first difference is at ``first`` or later and before ``last``,
    and whose shorter word has ``length`` letters.
    """
    shared = [0, *map(_shared, words, words[1:])]
    for i, word in enumerate(words):
        own, padded = len(word), word + "\0\0"
        # Row d: edits from d letters of the other word to d - 1, d and d + 1 letters of this one.
        rows = [(2, 0, 1), *[(1, 0, 1)] * (own + 1)]
        common = known = own
        j = i + 1
        while j < len(words):
            other = words[j]
            common, known = min(common, shared[j]), min(known, shared[j])
            if common < first:
                break
            if common >= last or min(own, len(other)) != length or abs(own - len(other)) > 1:
                j += 1
                continue
            left, middle, right = rows[known]
            for d in range(known, len(other)):
                x = other[d]
                left = min(middle + 1, left + (x != padded[d - 1]))
                middle = min(right + 1, left + 1, middle + (x != padded[d]))
                right = min(middle + 1, right + (x != padded[d + 1]))
                if left > 1 and middle > 1 and right > 1:
                    known = d
                    j += 1
                    while j < len(words) and shared[j] > d:
                        j += 1
                    break
                rows[d + 1] = left, middle, right
            else:
                known = len(other)
                if (left, middle, right)[own - known + 1] == 1:
                    yield i, j
                j += 1


def _lists(counts: DataFrame, min_length: int) -> DataFrame:
    """(length, part, rest, word, n): the lists that each word is in, sorted."""
    length, part = F.col("length"), F.col("part")
    first, last = (F.floor((part + i) * (length + 1) / PARTS).cast("int") for i in (0, 1))
    rest = F.xxhash64(F.substring("word", F.lit(1), first), F.right("word", F.greatest(length - last, F.lit(0))))
    places = counts.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")).where(
        length >= min_length)
    return (places.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
            .select("length", "part", rest.alias("rest"), "word", "n")
            .repartition("length", "part", "rest").sortWithinPartitions("length", "part", "rest", "word"))


def near_words(counts: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n_near, best_n, best): for each word with words one edit away their number and the most frequent one.

    ``counts`` has distinct words of ``min_length`` letters or more; ties go to the smallest word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                rows = pa.concat_batches([*rest, batch])
                starts = list_starts(rows)
                yield compared(rows, starts)
                rest = [rows.slice(starts[-1])]  # the last list may go on in the next batch
        for rows in rest:
            yield compared(rows, np.append(list_starts(rows), len(rows)))

    def list_starts(rows: pa.RecordBatch) -> np.ndarray:
        changed = np.zeros(len(rows) - 1, bool)
        for c in range(3):
            key = rows.column(c).to_numpy()
            changed |= key[1:] != key[:-1]
        return np.append(0, np.flatnonzero(changed) + 1)

    def compared(rows: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        found: list[tuple[str, int, str]] = []
        long = np.flatnonzero(np.diff(bounds) > 1)
        for start, end in zip(bounds[long].tolist(), bounds[long + 1].tolist()):
            length, part = rows.column(0)[start].as_py(), rows.column(1)[start].as_py()
            words, counts = (rows.column(c).slice(start, end - start).to_pylist() for c in (3, 4))
            for i, j in near_pairs(words, part * (length + 1) // PARTS, (part + 1) * (length + 1) // PARTS, length):
                found += (words[i], counts[j], words[j]), (words[j], counts[i], words[i])
        word, n, other = zip(*found) if found else ((), (), ())
        return pa.record_batch([pa.array(word, pa.string()), pa.array(n, pa.int64()), pa.array(other, pa.string())],
                               ["word", "n", "other"])

    best = F.min(F.struct((-F.col("n")).alias("n"), "other"))
    return (_lists(counts, min_length).mapInArrow(run, "word string, n long, other string")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
            .select("word", "n_near", (-F.col("_best.n")).alias("best_n"), F.col("_best.other").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms that starts at each word of ``forms`` (word, form); chains have no rings."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                 F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = jumped.select("word", "root")
        if jumped.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      factor: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every word of ``min_length`` letters that occurs ``min_count`` times.

    ``form`` is the most frequent word one edit away (a letter more, less or
    replaced), if it is at least ``factor`` times as frequent; ties go to the
    smallest word. ``root`` follows the forms to the last one, and is the word
    itself where there is none. Repeated rows count each time; other columns of
    ``docs`` do not matter.
    """
    counts = stored(word_counts(docs, text_col, min_length).where(F.col("n") >= min_count), "words")
    near = counts.join(near_words(counts, min_length), "word", "left")
    clear = F.col("best_n") >= factor * F.col("n")
    near = stored(near.select("word", F.when(clear, F.col("best")).alias("form"), "n",
                              F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best_n")).alias("form_n")), "variants")
    roots = last_forms(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
