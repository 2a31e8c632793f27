"""Document quality rules: one table of thresholds compiled into one Spark projection.

Each rule bounds the ratio of two counted measures of a text. All measures are
built-in column expressions over the text's words and lines, so the whole
verdict is one projection without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

# Frequent function words of the languages named below.
STOP_WORD_LANGUAGES = ("en", "es", "fr", "de")
STOP_WORDS = (
    "the of and to in is it that for on as with be by at this are or from an not have was but "
    "de la que el en los las del se por con una su para es al lo como más "
    "le les des et un une du dans est pour qui sur pas au par il elle plus ce avec "
    "der die und den von zu das mit sich ist im dem nicht ein eine auf für als auch sie"
).split()


class Rule(NamedTuple):
    """``low <= measure / per <= high``; a text whose ``per`` is zero passes."""

    name: str
    measure: str
    per: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.10),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "dup_line_chars", "word_chars", 0.0, 0.30),  # by length: one short line may repeat
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text.

    Sorting plain numbers made of a short hash and the position leaves the few
    windows whose short hash repeats; only these are compared by their words.
    """
    def window(at: Column) -> Column:
        return F.slice(words, at + 1, F.lit(3))

    def covered(ordered: Column) -> Column:
        repeats = F.sort_array(F.transform(F.filter(ordered, lambda x, i: (
            (x["w"] == F.get(ordered, i - 1)["w"]) | (x["w"] == F.get(ordered, i + 1)["w"]))), lambda x: x["at"]))
        return F.aggregate(repeats, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")), lambda a: a["n"])

    def count(packed: Column) -> Column:
        def alike(x: Column, neighbour: Column) -> Column:
            return x.bitwiseXOR(neighbour).between(0, 0xFFFFFFFF)

        maybe = F.filter(packed, lambda x, i: alike(x, F.get(packed, i - 1)) | alike(x, F.get(packed, i + 1)))
        positions = F.transform(maybe, lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))
        return bound(F.sort_array(F.transform(positions, lambda at: F.struct(window(at).alias("w"), at.alias("at")))),
                     covered)

    def look(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(h.cast("long"), 32).bitwiseOR(i.cast("long")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(F.sort_array(packed), count))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bound(F.transform(
        F.slice(words, F.lit(1), F.size(words) - 2),
        lambda w, i: F.hash(w, F.get(words, i + 1), F.get(words, i + 2))), look))


def _repeated_chars(lines: Column) -> Column:
    """Characters, without white space, of the lines that equal an earlier line of the text."""
    def chars(some: Column) -> Column:
        return F.length(F.translate(F.array_join(some, ""), " \t\n\x0b\f\r", ""))

    return bound(F.array_distinct(lines), lambda once: F.when(F.size(once) == F.size(lines), F.lit(0)).otherwise(
        chars(lines) - chars(once)))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules compare; a NULL text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "dup_line_chars": bound(lines, _repeated_chars),
            "n_repeat_words": _repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_lines": F.size(lines),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])

    return bound(F.array_remove(F.split(text, SPACES), ""), counts)


def quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                  repeat_percent: int = 50, lang_col: str | None = None) -> DataFrame:
    """``docs`` with one struct column ``quality``: the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base test with fewer than ``min_words`` words, or with more
    than ``repeat_percent`` of them in repeated three-word windows. It is kept if
    it passes the base test and every rule. NULL and empty texts have no words
    and so are not kept. Stop words are known for a few languages; texts that
    ``lang_col`` gives another language are not judged by them. An input column
    named ``quality`` is replaced.
    """
    covered = F.coalesce(F.col(lang_col).isin(*STOP_WORD_LANGUAGES), F.lit(True)) if lang_col else F.lit(True)

    def judged(m: Column) -> Column:
        base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > repeat_percent * m["n_words"])
        failed = F.array_compact(F.array(*[
            F.when((m[r.per] > 0) & ~(m[r.measure] / F.nullif(m[r.per], F.lit(0))).between(r.low, r.high)
                   & (covered if r.measure == "n_stop_words" else F.lit(True)), r.name)
            for r in rules]))
        return F.struct(m.alias("counts"), base_failed.alias("base_failed"), failed.alias("failed_rules"),
                        (~base_failed & (F.size(failed) == 0)).alias("kept"))

    return docs.withColumn("quality", bound(measures(F.col(text_col)), judged))
