from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vacanteflow.plans import models as jobs


def _postings(loc):
    return pq.read_table(f"{loc}/postings.parquet").to_pylist()


def _components(loc):
    """Brute-force connected components by union-find over shared URLs."""
    postings = {r["codigo_vacante"] for r in _postings(loc)}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_url = defaultdict(set)
    for r in pq.read_table(f"{loc}/providers.parquet").to_pylist():
        if r["url_detalle_vacante"] is not None and r["codigo_vacante"] in postings:
            by_url[r["url_detalle_vacante"]].add(r["codigo_vacante"])
    for codes in by_url.values():
        codes = sorted(codes)
        for c in codes[1:]:
            parent[find(c)] = find(codes[0])
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            smallest = min(members, key=lambda s: s.encode())
            for m in members:
                out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_repost_clusters(spark, sf):
    loc = data_dir(sf)
    got = {r.codigo_vacante: (r.cluster, r.size) for r in jobs.repost_clusters(spark, loc).collect()}
    assert got == _components(loc)


def _check_accuracy(rows, preds, label, is_labelled, factor):
    truth = {r["codigo_vacante"]: r[label] for r in rows}
    check = {c for c, v in truth.items() if is_labelled(v) and c[-1:] in ("0", "5")}
    targets = check | {c for c, v in truth.items() if not is_labelled(v)}
    assert set(preds) == targets
    train = [v for c, v in truth.items() if is_labelled(v) and c not in check]
    assert set(preds.values()) <= set(train)
    top = max(set(train), key=train.count)
    acc = sum(preds[c] == truth[c] for c in check) / len(check)
    base = sum(truth[c] == top for c in check) / len(check)
    assert acc >= factor * base, (acc, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_salary_band_model(spark, sf):
    loc = data_dir(sf)
    preds = {r.codigo_vacante: r.prediccion for r in jobs.salary_band_model(spark, loc).collect()}
    _check_accuracy(_postings(loc), preds, "rango_salarial", lambda v: v is not None and v != "A Convenir", 1.5)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sector_classifier(spark, sf):
    loc = data_dir(sf)
    preds = {r.codigo_vacante: r.prediccion for r in jobs.sector_classifier(spark, loc).collect()}
    _check_accuracy(_postings(loc), preds, "sector_economico", lambda v: v is not None and v.strip() != "", 3.0)


def test_long_chain_needs_many_rounds(spark):
    import datetime as dt
    from vacanteflow.operators import clusters
    from vacanteflow.schemas import POSTINGS, PROVIDERS
    codes = [f"C{i:02d}" for i in range(12)]
    # Made-up postings linked in a chain: C00-C01 share u0, C01-C02 share u1, and so on.
    postings = spark.createDataFrame(
        [(c, None, None, None, None, None, None, None, None, None, None, 0, 0, 0, 0, None, None, None,
          dt.datetime(2024, 7, 1)) for c in codes + ["LONE"]], POSTINGS)
    links = [(codes[i], "P", f"u{i}") for i in range(11)] + [(codes[i + 1], "P", f"u{i}") for i in range(11)]
    links += [("ORPHAN", "P", "u3"), ("LONE", "P", "solo"), ("C05", "P", None)]
    providers = spark.createDataFrame(links, PROVIDERS)
    got = {r.codigo_vacante: (r.cluster, r.size) for r in clusters.repost_clusters(postings, providers).collect()}
    assert got == {c: ("C00", 12) for c in codes}
