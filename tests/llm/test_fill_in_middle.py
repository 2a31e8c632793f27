import hashlib
import random
import re

from vacanteflow.llm import jobs
from vacanteflow.llm.fill_in_middle import fill_in_middle, restore_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text, seed=42):
    """The same example, joined from slices of the text."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(11)
    parts = ["word", "é", "語", "😀", " ", "  ", "\n", "\t", "\x0b", " ", "<P", ">", "<M>", "\0"]
    yield from (None, "", " ", "\n\n", "one", " one ", "<P>", "x" * 100_000, "aé 語" * 60_000)
    for _ in range(600):
        yield "".join(rng.choice(parts[:rng.choice([6, 12, 14])]) for _ in range(rng.randrange(30)))


def test_examples_equal_joined_slices_and_restore(spark):
    texts = list(odd_texts())
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(None, "a b c d", "x"), (7, "a b c d", "x"), (7, "a b c d", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, output string")
    made = restore_texts(fill_in_middle(docs)).collect()
    assert sorted(map(repr, ((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made))) == sorted(
        repr((key, *plain_example(key, text))) for key, text, _ in rows)
    assert {r.form for r in made} == {"plain", "spm", "psm"}
    assert {r.doc_id: r.text for r in made if r.doc_id not in (7, None)} == {
        i: t or "" for i, t in enumerate(texts) if i != 7}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_digests_of_a_table(spark, tmp_path):
    texts = list(odd_texts())[:200]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.fill_in_middle_examples(spark, str(tmp_path)).collect():
        *counts, output = plain_example(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == counts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
