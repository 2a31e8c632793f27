import json
import os
import tempfile

from vacanteflow.sources import feed, jdbc
from vacanteflow.sources.store import TableStore


def test_fetch_pages_retries_and_lands_failures(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # Page bodies made up for the test; page 3 is missing and page 4 is broken JSON.
    for page in (1, 2):
        with open(os.path.join(folder, f"page-{page}.json"), "w") as f:
            json.dump({"resultados": [{"CODIGO_VACANTE": f"X{page}"}]}, f)
    with open(os.path.join(folder, "page-4.json"), "w") as f:
        f.write('{"resultados": [')
    rows = {r.page: r for r in feed.fetch_pages(spark, f"file://{folder}/page-{{page}}.json", 7, "1-4",
                                                partitions=2, backoff_seconds=0).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert json.loads(rows[1].body)["resultados"][0]["CODIGO_VACANTE"] == "X1"
    assert rows[1].attempts == 1 and rows[1].error is None and rows[1].run_id == 7
    for page in (3, 4):
        assert rows[page].body is None and rows[page].attempts == 3 and rows[page].error


def test_fetched_pages_leave_the_task_in_small_batches():
    folder = tempfile.mkdtemp(prefix="pages-")
    for page in range(1, 8):  # page bodies made up for the test
        with open(os.path.join(folder, f"page-{page}.json"), "w") as f:
            json.dump({"nota": "x" * (feed.BATCH_CHARS // 2)}, f)
    reader = feed.FeedPagesReader({"url": f"file://{folder}/page-{{page}}.json", "run_id": "7", "pages": "1-7", "partitions": "1"})
    batches = list(reader.read(reader.partitions()[0]))
    assert [b.num_rows for b in batches] == [2, 2, 2, 1]
    assert [p for b in batches for p in b.column("page").to_pylist()] == list(range(1, 8))


def test_parse_pages():
    assert feed.parse_pages("2-5") == [2, 3, 4, 5]
    assert feed.parse_pages("3,9,10") == [3, 9, 10]


def test_bucket_predicates_cover_every_bucket():
    preds = jdbc.bucket_predicates("codigo_vacante", 4)
    assert preds == [f"MOD(CRC32(codigo_vacante), 4) = {b}" for b in range(4)]


def test_store_publishes_once_and_reads_latest(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.latest_version() is None
    store.publish(1, {"t": spark.range(3)})
    store.publish(1, {"t": spark.range(10)})
    assert store.read("t").count() == 3
    store.publish(2, {"t": spark.range(5)})
    assert store.latest_version() == 2 and store.read("t").count() == 5
    assert store.read("t", 1).count() == 3
