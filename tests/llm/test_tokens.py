import hashlib
import random

import pytest
from tokenizers import Tokenizer

from vacanteflow.llm.tokens import decode_ids, encode_texts, load, round_trips, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def odd_texts(seed, count, size):
    rng = random.Random(seed)
    parts = ["a", "lo", "ngword", " ", "  ", "\n", "\t", "'", "'s", "'ll", "7", "42", "!", "é", "語", "😀", " ", "　",
             "<|endoftext|>", "<|endof", "text|>", "the", "and"]
    for i in range(count):
        some = rng.sample(parts, rng.choice([1, 2, 4, len(parts)]))
        yield "".join(rng.choice(some) for _ in range(rng.randrange(size)))


def test_every_character_encodes_as_the_library_does(tokenizer):
    codec = load(vocabulary_path())
    chars = [chr(c) for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b1{c} {c}{c}! \n{c}'s" for c in chars]
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text).tolist() == want.ids, ascii(text)


def test_joined_pieces_equal_the_whole(tokenizer):
    codec = load(vocabulary_path())
    for text in odd_texts(3, 1500, 700):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        for leaf in (5, 70, 300):
            assert codec.encode(text, leaf).tolist() == want, (leaf, ascii(text))


def test_round_trip_of_tables(spark, tokenizer):
    texts = [None, "", " ", "x" * 200_000, "aé語 " * 50_000, *odd_texts(5, 60, 60)]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id int, text string, ids array<int>")
    ids = encode_texts(docs)
    assert {r.doc_id: r.ids for r in ids.collect()} == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in decode_ids(ids).collect()} == {i: t or "" for i, t in enumerate(texts)}
    for r in round_trips(docs).collect():
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert encode_texts(docs.limit(0)).collect() == []
