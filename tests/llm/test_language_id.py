import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vacanteflow.llm.language_id import SuffixAutomaton, identify_languages, is_held_out, training_texts


def test_phrases_are_the_longest_known_ones():
    known = "abcabdabe"
    automaton = SuffixAutomaton(known)
    for text in ["a", "abcabd", "abdabc", "xabcx", "eabcabdabea", "zz"]:
        count, rest = 0, text
        while rest:
            n = next((k for k in range(len(rest), 0, -1) if rest[:k] in known), 1)
            count, rest = count + 1, rest[n:]
        assert automaton.phrases(np.array([[*map(ord, text), 0, 0]])).tolist() == [count], text


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = is_held_out(F.col("doc_id"))
    got = identify_languages(docs.where(held_out), docs.where(~held_out)).join(docs, "doc_id").where(
        (F.col("n_chars") > 100) & F.col("lang").isNotNull()).select("lang", "lang_pred").collect()
    assert len(got) > 150 and sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)


def test_odd_texts(spark):
    training = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "xx"), ("123", "yy"),
                                      ("abc", None)], "text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 + _ !"), (4, "THE DOG"), (5, "le chien"), (6, "le chien"), (7, "ж"), (8, "²"), (9, "½ ①"), (None, "the " * 50_000)]
    docs = spark.createDataFrame([(i, t, "de", 0.3) for i, t in rows], "doc_id int, text string, lang_pred string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, training).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr", 6: "fr", 7: "en", 8: "und", 9: "und", None: "en"}
    assert got[1].score == 0 and got[7].score == 0.5 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, training.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), training).collect() == []


def test_every_label_is_learned_from_distinct_whole_texts(spark):
    def word(i):  # made-up words that no two labels share
        return "".join(chr(0x4E00 + 20 * i + k) for k in range(5))

    rows = [(word(i), f"x{i:03d}") for i in range(250) for _ in range(1 if i == 249 else 2)]
    opening = "opening " * 500
    rows += [(opening + " ".join(["copied"] * 2000), "long")] * 40 + [(f"{opening} {chr(97 + i) * 9} " + "rest " * 4000, "long") for i in range(20)]
    training = spark.createDataFrame(rows, "text string, lang string")
    learned = training_texts(training, "text", "lang")
    assert len(learned) == 251
    assert learned["long"].count("copied") <= 500 and learned["long"].count("rest") > 5000
    docs = spark.createDataFrame([(1, word(249)), (2, word(3))], "doc_id int, text string")
    few = training.where("lang != 'long'")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, few).collect()} == {1: "x249", 2: "x003"}
