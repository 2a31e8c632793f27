import random
import re

import numpy as np
import pytest

from vacanteflow.llm import jaccard_join
from vacanteflow.llm.jaccard_join import jaccard_classes, linked_sets, may_link, parity_bitmap


def words(text):
    return [w for w in re.split("[ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def brute_force(rows, k, percent):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    root = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
                links[a] += 1
                links[b] += 1
    return {(i, len(sets[i]), find(i), links[i]) for i in sets}


@pytest.mark.parametrize("k,percent,cell_sets", [(4, 85, 1024), (5, 80, 1024), (1, 50, 1024), (5, 80, 16)])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, k, percent, cell_sets):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", cell_sets)  # small cells split a group over many
    rng = random.Random(k)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE "), (6, "one two"), (7, "Éa b"), (8, "éa b")]
    base = rng.choices(vocabulary, k=120)
    for _ in range(150):  # near copies of one text, at similarities around the threshold
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        rows.append((len(rows) + 1, " ".join(copy[:rng.randrange(90, 121)])))
    for _ in range(100):
        rows.append((len(rows) + 1, " ".join(rng.choices(vocabulary[:12], k=rng.randrange(1, 12)))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string")
    got = {tuple(r) for r in jaccard_classes(docs.repartition(5), k=k, percent=percent).collect()}
    assert got == brute_force(rows, k, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c d e"), (2, "a b c d e"), (1, "A b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_classes(docs).collect()), key=str) == [(1, 1, 1, 3), (2, 1, 1, 3), (2, 1, 1, 3), (None, 1, 1, 3)]
    assert jaccard_classes(docs.limit(0)).collect() == []


def test_bitmaps_rule_out_no_linked_pair():
    rng = np.random.default_rng(3)
    ruled_out = 0
    for size in (1, 5, 40, 400, 1500, 6000):
        for changed in np.linspace(0, 0.4, 25):
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            b = np.concatenate([a[int(changed * size):], rng.integers(0, 1 << 63, rng.integers(0, size // 9 + 1), dtype=np.uint64)])
            common, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
            bitmaps = np.frombuffer(parity_bitmap(a) + parity_bitmap(b), np.uint64).reshape(2, -1)
            near = may_link(np.array([len(a), len(b)]), bitmaps, 80)
            assert near.all() or 100 * common < 80 * union
            ruled_out += not near.any()
    assert ruled_out > 20


def test_derived_answers_equal_direct_ones():
    rng = np.random.default_rng(4)
    bases = [rng.integers(0, 1 << 40, 200, dtype=np.uint64) for _ in range(4)]
    sets = []
    for i in range(120):
        kept = rng.random(200) < rng.choice([0.8, 0.95, 0.99])
        sets.append(np.unique(np.concatenate([bases[i % 4][kept], rng.integers(0, 1 << 40, rng.integers(0, 20), dtype=np.uint64)])))
    found = {x: near.tolist() for x, near in linked_sets(sets, 80)}
    assert found == {i: [j for j, b in enumerate(sets) if j != i and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
                     for i, a in enumerate(sets)}
    assert any(found.values())
