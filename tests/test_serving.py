"""Tables for screens, against plain loops over the same postings."""

import datetime as dt
import itertools
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vacanteflow.operators import reports, serving
from vacanteflow.schemas import POSTINGS
from vacanteflow.sources.tables import read_table


@pytest.fixture(scope="module")
def postings(spark):
    return read_table(spark, data_dir("odd"), "postings").persist()


def test_filter_cube_counts_every_combination(spark, postings):
    want = defaultdict(lambda: [0, None])
    for r in postings.collect():
        for chosen in itertools.product((False, True), repeat=4):
            if all(r[c] for c, on in zip(serving.FILTERS, chosen) if on):
                entry = want[tuple(r[c] if on else None for c, on in zip(serving.FILTERS, chosen))]
                entry[0] += 1
                if r.cantidad_vacantes is not None:
                    entry[1] = (entry[1] or 0) + r.cantidad_vacantes
    rows = [tuple(r) for r in serving.filter_cube(postings).collect()]
    assert len(rows) == len(want) and {r[:4]: list(r[4:]) for r in rows} == dict(want)
    some = max((r for r in rows if r[0] and r[2] and not r[1] and not r[3]), key=lambda r: r[4])
    assert reports.listing_count(postings, departamento=some[0], tipo_contrato=some[2]).first()[0] == some[4]
    assert [tuple(r) for r in serving.filter_cube(spark.createDataFrame([], POSTINGS)).collect()] == [(None,) * 4 + (0, None)]


def test_vacancy_stock_counts_open_postings(postings):
    changes = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in postings.collect():
        a, b = r.fecha_publicacion, r.fecha_vencimiento
        if r.departamento is not None and a and b and a <= b:
            for day, sign in ((a, 1), (b + dt.timedelta(1), -1)):
                changes[r.departamento][day][0] += sign
                changes[r.departamento][day][1] += sign * (r.cantidad_vacantes or 0)
    want = set()
    for department, days in changes.items():
        open_now = openings = 0
        for day in sorted(days):
            open_now, openings = open_now + days[day][0], openings + days[day][1]
            want.add((department, day, open_now, openings))
        assert (open_now, openings) == (0, 0)
    rows = serving.vacancy_stock(postings).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def folded_words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).casefold()
    return [w for w in re.split(r"[\W_]+", plain) if w]


def test_search_index_has_every_word_of_every_posting(spark, postings):
    want = Counter((w, r.codigo_vacante) for r in postings.collect()
                   for text in (r.titulo_vacante, r.cargo, r.descripcion_vacante) if text for w in folded_words(text))
    holders = Counter(w for w, _ in want)
    rows = serving.search_index(postings).collect()
    assert len(rows) == len(want)
    assert {(r.palabra, r.codigo_vacante): (r.veces, r.postings) for r in rows} == {k: (n, holders[k[0]]) for k, n in want.items()}
    assert holders.most_common(1)[0][1] > 0.4 * postings.count()  # a word that many postings share
    assert serving.search_index(spark.createDataFrame([], POSTINGS)).collect() == []


def test_sector_words_set_sectors_apart(spark, postings):
    having, sizes = defaultdict(Counter), Counter()
    for r in postings.where("sector_economico IS NOT NULL").collect():
        sizes[r.sector_economico] += 1
        having[r.sector_economico].update({w for text in (r.titulo_vacante, r.cargo, r.descripcion_vacante) if text for w in folded_words(text)})
    everywhere = sum(having.values(), Counter())
    want = {}
    for sector, words in having.items():
        others = sizes.total() - sizes[sector]
        ranked = []
        for word, n in words.items():
            lead = n / sizes[sector] - ((everywhere[word] - n) / others if others else 0)
            lead = float(Decimal(repr(lead)).quantize(Decimal("1e-6"), ROUND_HALF_UP))
            if lead > 0:
                ranked.append((-lead, word.encode(), word, n))
        for place, (lead, _, word, n) in enumerate(sorted(ranked)[:20], 1):
            want[sector, place] = (word, n, n / sizes[sector], -lead)
    rows = serving.sector_words(postings).collect()
    assert len(rows) == len(want) > 20
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == want
    one = postings.where(postings.sector_economico == max(sizes, key=sizes.get))
    assert serving.sector_words(one).agg({"ventaja": "max"}).first()[0] > 0  # no other sectors to compare with
    assert serving.sector_words(spark.createDataFrame([], POSTINGS)).collect() == []


def test_listing_positions_number_every_listing(spark, postings):
    want = defaultdict(list)
    rows = sorted(postings.collect(), key=lambda r: (-(r.fecha_publicacion or dt.date.min).toordinal(), r.codigo_vacante.encode()))
    for r in rows:
        for chosen in itertools.product((False, True), repeat=4):
            if all(r[c] for c, on in zip(serving.FILTERS, chosen) if on):
                want[tuple(r[c] if on else None for c, on in zip(serving.FILTERS, chosen))].append(r.codigo_vacante)
    places = serving.listing_positions(postings, range_rows=7).persist()  # many ranges
    found = places.collect()
    assert len(found) == sum(map(len, want.values()))
    assert {(*r[:4], r.posicion): r.codigo_vacante for r in found} == {
        (*listing, i): code for listing, codes in want.items() for i, code in enumerate(codes, 1)}
    department = max((k for k in want if k[0] and not any(k[1:])), key=lambda k: len(want[k]))[0]
    for filters in ({}, {"departamento": department}):
        page = serving.positions_of_page(places, 3, 5, **filters).collect()
        assert [r.codigo_vacante for r in page] == [r[0] for r in reports.listing_page(postings, 3, 5, **filters).collect()]
    assert serving.listing_positions(spark.createDataFrame([], POSTINGS)).collect() == []


def test_search_index_comes_in_ranges_of_bounded_size(spark):
    postings = spark.range(400).selectExpr("cast(id as string) codigo_vacante", "'uno dos' titulo_vacante",
                                           "'tres' cargo", "cast(id as string) descripcion_vacante")
    index = serving.search_index(postings, range_rows=200)
    sizes = [r["count"] for r in index.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1600 and max(sizes) <= 400
