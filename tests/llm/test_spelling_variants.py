import random

from vacanteflow.llm.spelling_variants import PARTS, last_forms, near_pairs, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_every_pair_is_found_in_one_list():
    rng = random.Random(1)
    for _ in range(1500):
        words = sorted({"".join(rng.choices("abc", k=rng.randrange(3, 7))) for _ in range(rng.randrange(1, 50))})
        found = [pair for length in range(2, 8) for part in range(PARTS) for pair in near_pairs(
            words, part * (length + 1) // PARTS, (part + 1) * (length + 1) // PARTS, length)]
        assert sorted(found) == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abñÉ", k=rng.randrange(5, 10))) for _ in range(400)]
    texts = [" ".join(rng.choices(words[:rng.choice([5, 60, 400])], k=150)) + "." for _ in range(250)]
    n = {}
    for word in " ".join(texts).replace(".", " ").split():
        n[word] = n.get(word, 0) + 1
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 5 * n[w]}
    docs = spark.createDataFrame([(t, 1, "x") for t in [None, "", "1 2", *texts]], "text string, n int, word string")
    rows = spelling_variants(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == {
        w: (n[w], len(near[w]), form.get(w), n.get(form.get(w))) for w in n}
    assert len(rows) == len(n) and len(form) > 5
    for r in rows:
        root = r.word
        while root in form:
            root = form[root]
        assert r.root == root
    assert spelling_variants(docs.limit(0)).collect() == []


def test_chains_of_forms_end_at_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(9)] + [("a", "w4")]
    assert {r.root for r in last_forms(spark.createDataFrame(chain, "word string, form string")).collect()} == {"w9"}
