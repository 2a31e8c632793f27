"""All names, numbers and secrets here are made up for the tests."""
import random
import re

from pyspark.sql import functions as F

from vacanteflow.llm.personal_data import find_personal_data, listed, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(x[2] for x in sorted(found))


def test_fixed_formats_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "25", "255", "256", "007", " ", "é", "😀", "(", ")", "4111 1111 1111 1111",
             "+1 (275) 555-5927", "10.0.0.1", "x@y.zz", "_", "%"]
    texts = [None, "", "x" * 50_000, "1 " * 30_000, "a@b." + "c." * 20_000, "1." * 20_000, "x@y.z " * 1000,
             *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    for r in find_personal_data(docs).select("doc_id", listed(F.col("base_spans")).alias("found")).collect():
        assert r.found == brute_force(texts[r.doc_id]), ascii(texts[r.doc_id])[:300]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_trusted_labels_find_unseen_identifiers(spark):
    rows = [f"please use phone: +1 (275) 555-59{i:02d} today" for i in range(10)]
    rows += [f'key = "{i:040x}" end' for i in range(10, 20)]
    rows += ["my phone: 555-0199-22 ok", 'key = "short-77-token" x', "order: 12345678", "order: 22345678", "the 1234567890123456 is"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows + rows[20:21])], "doc_id int, text string")
    got = {r.doc_id: (r.found, r.clean) for r in find_personal_data(docs).select(
        "doc_id", listed(F.col("spans")).alias("found"), redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert got[0][1] == "please use phone: [phone] today" and got[10][1] == 'key = "[secret]" end'
    assert got[20] == got[25] == ("phone:10:21", "my phone: [phone] ok")
    assert got[21][1] == 'key = "[secret]" x'
    assert [got[i][0] for i in (22, 23, 24)] == ["", "", ""]


def test_secrets_under_rare_labels_and_long_chains_of_labels(spark):
    rows = [f"client_secret = {'7c' * 20} end"]
    values = [f"{i:040x}" if i < 16 else f"ref-{i}-zz" for i in range(60)]
    names = ["first", "second", "third", "fourth", "fifth", "sixth", "seventh", "eighth"]
    for i, name in enumerate(names):  # 16 of the 20 values of a label stand under the one before, too
        rows += [f"{name}: {v} end" for v in values[4 * i:4 * i + 20]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    got = {r.text: r.clean for r in find_personal_data(docs).select("text", redacted(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert got[rows[0]] == "client_secret = [secret] end"
    assert got["eighth: ref-47-zz end"] == "eighth: [identifier] end"
