"""Packing, sharding and token files over one small table of odd rows."""
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from vacanteflow.llm.packing import pack_texts, piece_lengths
from vacanteflow.llm.sharding import contiguous_cuts, shard_texts
from vacanteflow.llm.token_files import PerfectHash, TokenFile, read_token_files, write_token_files
from vacanteflow.llm.tokens import load, vocabulary_path
from vacanteflow.session import scratch_path


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [None, "", "a", "x" * 90_000, *[" ".join(rng.choices(["the", "é", "word", "42"], k=rng.randrange(1, 3000)))
                                            for _ in range(120)]]
    texts += ["same text"] * 60
    return [(3 * i - 50, t, "f") for i, t in enumerate(texts)] + [(None, "no key", "f"), (8, "twice", "f"), (8, "twice", "f")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(4)


def encoded(text):
    return np.append(load(vocabulary_path()).encode(text or ""), 0).astype("<u4")


@pytest.mark.parametrize("capacity", [1, 2, 7, 1024])
def test_piece_lengths_add_up(capacity):
    for n in range(1, 3 * capacity + 2):
        pieces = piece_lengths(n, capacity, capacity // 64)
        assert sum(pieces) == n and 0 < min(pieces) and max(pieces) <= capacity


def test_every_id_is_packed_once_with_little_padding(docs, rows):
    pieces = pack_texts(docs).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append(p)
        by_doc[p.doc_id].append(p)
    for s in by_sequence.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024
    for key, text, _ in rows:
        ids = encoded(text)
        parts = sorted(by_doc[key], key=lambda p: p.start)
        copies = sum(r[0] == key for r in rows)
        assert b"".join(p.ids for p in parts[::copies]) == ids.tobytes() and parts[0].doc_tokens == len(ids)
    assert sum(p.length for p in pieces) > 0.97 * 1024 * (len(by_sequence) - 4)
    assert pack_texts(docs.limit(0)).collect() == []


def test_cuts_have_the_least_largest_shard():
    rng = random.Random(4)
    for _ in range(300):
        sizes = np.array([rng.choice([0, 1, 5, rng.randrange(60)]) for _ in range(rng.randrange(1, 9))])
        shards = rng.randrange(1, 5)
        best = {(0, 0): 0}  # (units placed, shards used) -> least largest shard
        for k in range(1, shards + 1):
            for n in range(len(sizes) + 1):
                best[n, k] = min(max(best[m, k - 1], int(sizes[m:n].sum())) for m in range(n + 1) if (m, k - 1) in best)
        capacity, cuts = contiguous_cuts(sizes, shards)
        parts = [int(p.sum()) for p in np.split(sizes, cuts[1:])]
        assert capacity == max(parts) == best[len(sizes), shards], (sizes, shards, cuts)


def test_shards_keep_equal_texts_and_number_rows(docs, rows):
    got = shard_texts(docs, 4).collect()
    assert len(got) == len(rows)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = dict((k, t) for k, t, _ in rows)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert shard_texts(docs.limit(0)).collect() == []


def test_perfect_hash_is_minimal_and_knows_absent_keys():
    keys = np.random.default_rng(1).integers(-1 << 60, 1 << 60, 5000)
    assert sorted(PerfectHash.build(keys).lookup(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).lookup(keys[:2]).tolist() == [-1, -1]


def test_token_files_give_back_every_document(spark, docs, rows):
    folder = scratch_path(spark, "token-files")
    files = write_token_files(docs, folder).collect()
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert [r.doc_id for r in got] == [r[0] for r in ordered]
    start = 0
    for r, (key, text, _) in zip(got, ordered):
        if text != "same text":
            assert r.ids == encoded(text).tobytes()
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    key, text = next((k, t) for k, t, _ in rows if t and len(t) > 5000)
    found = [TokenFile(f"{folder}/{f.file}").get(key) for f in files]
    assert [x.tolist() for x in found if x is not None] == [encoded(text).tolist()]
    empty = scratch_path(spark, "token-files")
    write_token_files(docs.limit(0), empty)
    assert read_token_files(spark, empty).collect() == []
