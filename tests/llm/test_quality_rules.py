import random
import re

from vacanteflow.llm.quality_rules import quality_rules


def brute_force(text):
    text = text or ""
    words = [w for w in re.split("[ \t\n\v\f\r]+", text) if w]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search("[^ \t\n\v\f\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a a", "a a a a", "é 𝒳 b\x0bc", "#*$%&|<> | |", "x\n x\nx\n\nx", "a b\r\na b\r\n"]
    for _ in range(200):
        texts.append("".join(rng.choice(["a", "b", "cé", "#"]) + rng.choice([" ", "  ", "\n", "\t"])
                             for _ in range(rng.randrange(120))))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, quality int")
    for r in quality_rules(docs).collect():
        c = r.quality.counts
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words,
                r.quality.base_failed) == brute_force(texts[r.doc_id]), repr(texts[r.doc_id])
        assert not (r.quality.base_failed and r.quality.kept)


def test_rules_reject_by_ratio(spark):
    prose = " ".join(f"the part{i} of item{i} is here." for i in range(30))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace("is", "| $$ |")), (3, " ".join(f"word{i}" for i in range(90))),
                                  (4, "\n".join(["the same line of it"] * 3 + prose.split(". ")[:2]))], "doc_id int, text string")
    got = {r.doc_id: r.quality for r in quality_rules(docs, repeat_percent=100, min_words=1).collect()}
    assert got[1].kept and got[1].failed_rules == []
    assert "symbols" in got[2].failed_rules and got[3].failed_rules == ["stop_words"]
    assert got[4].failed_rules == ["repeated_lines"] and not got[4].kept
    assert quality_rules(docs.limit(0)).collect() == []


def test_one_short_repeated_line_is_no_reason_to_reject(spark):
    short = "all of this is for you"
    prose = " ".join(f"the part{i} of item{i} is here." for i in range(15))
    docs = spark.createDataFrame([(1, f"{short}\n{prose}\n{short}"), (2, f"{prose}\n{short}\n{prose}")], "doc_id int, text string")
    got = {r.doc_id: r.quality for r in quality_rules(docs, repeat_percent=100).collect()}
    assert got[1].kept and got[1].counts.n_dup_lines == 1 and got[1].counts.dup_line_chars == 17
    assert got[2].failed_rules == ["repeated_lines"]


def test_capitals_and_other_languages_pass_the_stop_word_rule(spark):
    prose = " ".join(f"the part{i} of item{i} is here." for i in range(30))
    docs = spark.createDataFrame([(1, prose.upper(), "en"), (2, " ".join(f"sana{i}" for i in range(90)), "fi"),
                                  (3, " ".join(f"word{i}" for i in range(90)), None)], "doc_id int, text string, lang string")
    got = {r.doc_id: r.quality.kept for r in quality_rules(docs, lang_col="lang").collect()}
    assert got == {1: True, 2: True, 3: False}
