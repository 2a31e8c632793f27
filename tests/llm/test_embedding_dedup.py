import numpy as np
import pytest

import vacanteflow.llm.embedding_dedup as dedup


def brute_force(rows, threshold):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
            and len(v) == 24}
    ids = list(good)
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = unit @ unit.T >= threshold
    links = {i: int(near[k].sum()) - 1 for k, i in enumerate(ids)}
    first = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(ids):
            low = min(first[ids[j]] for j in np.flatnonzero(near[k]))
            if low < first[i]:
                first[i], changed = low, True
    return {i: (links.get(i, 0), first[i]) for i, _ in rows}


@pytest.mark.parametrize("cell", [1024, 16])
def test_classes_and_links_against_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(dedup, "CELL_VECTORS", cell)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = [c + rng.normal(size=24) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.3)]
    vectors += [centres[0] + rng.normal(size=24) * 0.15 for _ in range(200)]
    vectors += [vectors[3] * 1e30, vectors[4] * 1e-30]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [1.0, None] * 12), (9005, [float("nan")] * 24),
             (9006, [float("inf")] * 24), (9007, [1.0] * 3), (9008, [1.0] * 3)]
    data = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, weight int")
    got = {r.vec_id: r for r in dedup.embedding_classes(data).collect()}
    want = brute_force(rows, 0.9)
    assert len(got) == len(rows)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[i].n_links <= n for i, (n, _) in want.items())  # no link below the threshold
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert sum(got[i].component_id == c for i, (_, c) in want.items()) >= 0.98 * len(want)
    assert all((r.n_links, r.component_id) == (0, r.vec_id) for i, r in got.items() if i > 9000)
    assert dedup.embedding_classes(data.limit(0)).collect() == []


@pytest.mark.parametrize("common", [0.0, 1.0])
@pytest.mark.parametrize("count", [2_000, 10_000_000])
def test_pairs_at_the_threshold_share_a_key(common, count):
    rng = np.random.default_rng(4)

    def unit(v):
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    vectors = unit(rng.normal(size=(6000, 64)) / 8 + common * np.eye(64)[0])  # mean cosine 0 or 0.5
    a, away = vectors[:2000], rng.normal(size=(2000, 64))
    b = 0.9 * a + np.sqrt(1 - 0.81) * unit(away - (away * a).sum(axis=1, keepdims=True) * a)
    bits, rotations = dedup.plan_tables(vectors[2000:], count, 0.9)
    shared = (dedup._keys(a, bits, rotations) == dedup._keys(b, bits, rotations)).any(axis=1)
    assert shared.mean() >= 0.98
