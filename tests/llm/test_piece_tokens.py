import hashlib
import unicodedata

import numpy as np
import pytest
import tiktoken

from tests.llm.test_tokens import odd_texts
from vacanteflow.llm import jobs
from vacanteflow.llm.piece_tokens import RANK_FILE, decode_pieces, encode_pieces, load, read_ranks
from vacanteflow.llm.tokens import PATTERN, vocabulary_path


@pytest.fixture(scope="module")
def reference():
    ranks = {token: i for i, token in enumerate(read_ranks(vocabulary_path(RANK_FILE)))}
    return tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_another_encoder(reference):
    codec = load(vocabulary_path(RANK_FILE))
    letters = [f"a{c} 1{c}{c}!{c} {c}'s" for c in map(chr, range(0, 0x20000, 5)) if unicodedata.category(c) not in ("Cn", "Cs")]
    for text in [*letters, *odd_texts(17, 800, 300), "▁ a ▁", "\0 \0", "ab" * 60_000, " " * 5000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), ascii(text[:80])
        assert codec.decode(ids) == text.encode()


def test_round_trip_of_tables(spark, reference, tmp_path):
    texts = [None, "", " ", "<|endoftext|>", "aé語 " * 50_000, *odd_texts(19, 60, 60)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.piece_token_round_trips(spark, str(tmp_path)).collect():
        want = reference.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    same = decode_pieces(encode_pieces(docs.select("doc_id", "text").union(docs.select("doc_id", "text")))).collect()
    assert len(same) == 2 * len(texts) and all(r.decoded == (texts[r.doc_id] or "").encode() for r in same)
    assert encode_pieces(docs.limit(0)).collect() == []
