"""Language identification by cross-parsing against labelled text of each language.

A suffix automaton of a language's training text knows every string in it. A
text is cut from left to right into the longest phrases that the automaton
knows; the fewer phrases for each character, the closer the language. Phrases
end with words, so a word is parsed once for all its occurrences in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_CHARS = 60_000   # most characters of training text for each language
DOCUMENT_CHARS = 3_000     # most characters that one training document gives
REMEMBERED_WORDS = 1 << 20  # words after which a task starts to remember anew
REMEMBERED_COUNTS = 1 << 24  # the same for words times languages
UNKNOWN = "und"
TEXTS_TOGETHER = 1000
# A run of letters; a very long one, as in scripts without spaces, counts as several.
_WORD = re.compile(r"[^\W\d_]{1,32}")


def words_of(text: str) -> list[str]:
    """The lower-case words of ``text``; runs of number signs such as superscripts and fractions are none."""
    return [w for w in _WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


class SuffixAutomaton:
    """The least automaton that accepts every substring of ``text``."""

    def __init__(self, text: str):
        following: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            state, at = len(following), last
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and c not in following[at]:
                following[at][c] = state
                at = link[at]
            if at >= 0:
                target = following[at][c]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(following)
                    following.append(dict(following[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and following[at].get(c) == target:
                        following[at][c] = copy
                        at = link[at]
                    link[target] = link[state] = copy
            last = state

        self.edges = sorted((state << 21 | ord(c), target) for state, edges in enumerate(following)
                            for c, target in edges.items())
        self.edges = np.array(self.edges, np.int64).reshape(-1, 2).T.copy()

    def _step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The state after each char; 0 where the automaton knows no such continuation."""
        keys, targets = self.edges
        if not len(keys):
            return np.zeros_like(states)
        wanted = states << 21 | chars
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, targets[at], 0)

    def phrases(self, chars: np.ndarray) -> np.ndarray:
        """How many longest known phrases each row of characters falls into, up to its first 0.

        An unknown character is a phrase of its own.
        """
        states, count = np.zeros(len(chars), np.int64), np.zeros(len(chars), np.int64)
        for column in chars.T:
            following = self._step(states, column)
            broken = np.flatnonzero((column > 0) & ((following == 0) | (states == 0)))
            following[broken] = self._step(np.zeros(len(broken), np.int64), column[broken])
            count[broken] += 1
            states = following
        return count


def _normal(text: str) -> str:
    """Lower-case words with one space around each."""
    return f" {' '.join(words_of(text))} "


def _characters(words: list[str]) -> np.ndarray:
    """Code points of the words with a space on both sides, one row each, filled up with 0."""
    padded = np.array([f" {w} " for w in words], dtype=np.str_)
    return padded.view(np.uint32).reshape(len(words), -1).astype(np.int64)


class CrossParser:
    """Counts the phrases of texts under each language's automaton, and remembers words."""

    def __init__(self, texts: tuple[str, ...]):
        self.automata = [SuffixAutomaton(t) for t in texts]
        self.places: dict[str, int] = {}
        self.counts = np.zeros((0, len(texts)), np.int32)

    def phrases(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, given as words, its phrases under each language."""
        if len(self.places) > min(REMEMBERED_WORDS, REMEMBERED_COUNTS // max(1, len(self.automata))):
            self.places, self.counts = {}, self.counts[:0]
        new = sorted(set().union(*texts).difference(self.places), key=len)
        parts = [self.counts]
        for start in range(0, len(new), 50_000):
            chars = _characters(new[start:start + 50_000])
            parts.append(np.stack([a.phrases(chars) for a in self.automata], axis=1).astype(np.int32))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.counts = np.concatenate(parts)
        return [self.counts[[self.places[w] for w in words]].sum(axis=0, dtype=np.int64) for words in texts]


@lru_cache(maxsize=2)
def _parser(texts: tuple[str, ...]) -> CrossParser:
    return CrossParser(texts)


def _joined(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The training text of one label from its drawn excerpts, in the order of their hashes."""
    found, length = [], 0
    for excerpt in rows.sort_by("hash")["text"].to_pylist():
        if length >= TRAINING_CHARS:
            break
        found.append(_normal(excerpt))
        length += len(found[-1])
    return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "text": pa.array(["".join(found)[:TRAINING_CHARS]], pa.string())})


def training_texts(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, str]:
    """Label -> training text, for every label: excerpts of its distinct texts, drawn by hash up to the bounds above.

    An excerpt starts at a hashed place, so that shared openings do not fill the
    training text. Labels with little text give all of it.
    """
    text = F.col(text_col).cast("string")
    rows = docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(
        F.col(lang_col).cast("string").alias("lang"), text.alias("text"), F.xxhash64(text).alias("hash"))
    sizes = (rows.groupBy("lang", "hash").agg(F.max(F.least(F.length("text"), F.lit(DOCUMENT_CHARS))).alias("chars"))
             .groupBy("lang").agg((F.lit(4.0 * TRAINING_CHARS) / F.sum("chars")).alias("share")))
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - DOCUMENT_CHARS, F.lit(0)) + 1).cast("int") + 1
    drawn = (rows.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(1 << 20)) < F.col("share") * (1 << 20))
             .select("lang", "hash", F.col("text").substr(start, F.lit(DOCUMENT_CHARS)).alias("text"))
             .dropDuplicates(["lang", "hash"]))
    found = drawn.groupBy("lang").applyInArrow(_joined, "lang string, text string").collect()
    return {r.lang: r.text for r in sorted(found) if r.text.strip()}


def identify_languages(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """(id, lang_pred, score) for each row of ``docs``, learned from the labelled rows of ``training``.

    Only the text decides. ``und`` with score 0 is given to a text that is NULL or
    has no letters, and to every text if ``training`` has no labelled text. The
    score is the share of phrases that the second-best language has of both: 0.5
    for a tie, which the first label in alphabetical order wins, and 1 for the
    only language. Every label is learned, from a bounded sample of its texts; prediction reads whole texts.
    """
    learned = training_texts(training, text_col, lang_col)
    known = docs.sparkSession.sparkContext.broadcast(learned)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = list(known.value)
        parser = _parser(tuple(known.value.values()))

        def judge(total: np.ndarray) -> tuple[str, float]:
            best = int(total.argmin())
            if not total[best]:
                return UNKNOWN, 0.0
            if len(labels) == 1:
                return labels[0], 1.0
            second = int(np.delete(total, best).min())
            return labels[best], second / (second + int(total[best]))

        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_TOGETHER):
                batch = whole.slice(start, TEXTS_TOGETHER)
                words = [words_of(t or "") for t in batch.column(1).to_pylist()]
                found = [judge(x) for x in parser.phrases(words)] if labels else [(UNKNOWN, 0.0)] * len(words)
                yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                       pa.array([x[1] for x in found], pa.float64())], ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
                           ).withColumnRenamed("id", id_col)


def is_held_out(id_column: Column, remainder: int = 2, folds: int = 4) -> Column:
    """True for the fold of documents that training must not see, by a checksum of the id."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds == remainder
