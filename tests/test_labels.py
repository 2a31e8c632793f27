"""Label variants against a comparison of all pairs."""

import random
import unicodedata
from collections import Counter

from tests.conftest import data_dir
from vacanteflow.operators import labels
from vacanteflow.schemas import POSTINGS, PROVIDERS
from vacanteflow.sources.tables import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()
    return " ".join(plain.split())


def linked(a, b):
    return a == b or min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2


def variants(counts):
    """{(campo, etiqueta): (filas, preferida, variantes)} by comparing every label with every other."""
    out = {}
    for campo in {c for c, _ in counts}:
        left = {label for c, label in counts if c == campo}
        while left:
            group, queue = set(), [left.pop()]
            while queue:
                label = queue.pop()
                group.add(label)
                near = {other for other in left if linked(fold(label), fold(other))}
                left -= near
                queue += near
            best = min(group, key=lambda x: (-counts[campo, x], x.encode()))
            if len(group) > 1:
                out |= {(campo, x): (counts[campo, x], best, len(group)) for x in group}
    return out


def check(postings, providers):
    counts = Counter((c, r[c]) for r in postings.collect() for c in labels.POSTING_LABELS if r[c] and r[c].strip())
    counts.update(("nombre_prestador", r[1]) for r in providers.collect() if r[1] and r[1].strip())
    rows = labels.label_variants(postings, providers).collect()
    found = {(r.campo, r.etiqueta): (r.filas, r.preferida, r.variantes) for r in rows}
    assert len(rows) == len(found) and found == variants(counts)
    return found


def test_variants_of_the_stored_labels(spark):
    assert check(read_table(spark, data_dir("odd"), "postings"), read_table(spark, data_dir("odd"), "providers"))


def test_no_pair_within_two_edits_is_lost(spark):
    # Labels made up for the test: names with up to three random edits each.
    rng = random.Random(5)
    names = ["auxiliar de bodega", "auxiliar bodega", "Técnico  en redes", "abababababab", "enfermería", "chef", "CHEF", "chéf", " ", None]
    for name in names[:5] * 12:
        text = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "ñ", " "])
        names.append("".join(text))
    providers = spark.createDataFrame([(str(i), n, None) for i, n in enumerate(names)], PROVIDERS)
    found = check(spark.createDataFrame([], POSTINGS), providers)
    assert ("nombre_prestador", "chéf") in found


def test_no_labels(spark):
    assert labels.label_variants(spark.createDataFrame([], POSTINGS), spark.createDataFrame([], PROVIDERS)).collect() == []
