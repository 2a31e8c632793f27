"""Byte-level BPE encoding and decoding of texts of any length.

A vocabulary file of the ``tokenizers`` library gives the merge ranks; encoding
by ranks gives the ids that library gives, several times faster. The tests
compare both over every Unicode character and random texts.

A long text is encoded as a tree: its pieces are encoded apart, by parallel
threads, and joined in pairs. A cut may fall inside a unit that merges belong to,
so a window around it is encoded again, and grows until it begins with the tokens
that the left side had there and ends with those of the right side. Neighbouring
tokens of an encoding depend on each other only in pairs, so the joined ids are
then those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_CHARS = 1 << 16
WINDOW_BYTES = 64   # longer than any special token
AGREED_TOKENS = 2
# Splits text into the units that merges never cross.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, as letter -> byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.bytes_of = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes_of[i] = len(token)

    def _leaf(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Token ids of ``text``; special tokens that it spells out count as such."""
        if len(text) <= leaf_chars:
            return self._leaf(text)
        texts = [text[i:i + leaf_chars] for i in range(0, len(text), leaf_chars)]
        with ThreadPoolExecutor(2) as pool:
            parts = list(zip(pool.map(self._leaf, texts), [t.encode() for t in texts]))
        while len(parts) > 1:
            joined = [self._join(*parts[i], *parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[2 * len(joined):]
        return parts[0][0]

    def _join(self, left: np.ndarray, before: bytes, right: np.ndarray, after: bytes) -> tuple[np.ndarray, bytes]:
        """Ids and bytes of two neighbouring texts together."""
        data, cut = before + after, len(before)
        starts = cut - np.cumsum(self.bytes_of[left[::-1]])  # of left's tokens, the last first
        ends = cut + np.cumsum(self.bytes_of[right])
        window = WINDOW_BYTES
        while True:
            i = self._whole(data, starts, int(np.searchsorted(-starts, window - cut)))
            j = self._whole(data, ends, int(np.searchsorted(ends, window + cut)))
            if i is None or j is None:
                return self._leaf(data.decode()), data
            middle = self._leaf(data[starts[i]:ends[j]].decode())
            if (np.array_equal(middle[:AGREED_TOKENS], left[len(left) - 1 - i:][:AGREED_TOKENS])
                    and np.array_equal(middle[-AGREED_TOKENS:], right[:j + 1][-AGREED_TOKENS:])):
                return np.concatenate([left[:len(left) - 1 - i], middle, right[j + 1:]]), data
            window *= 2

    @staticmethod
    def _whole(data: bytes, places: np.ndarray, at: int) -> int | None:
        """The first of ``places`` from ``at`` on that splits no character; None if there is none."""
        while at < len(places):
            if places[at] in (0, len(data)) or data[places[at]] & 0xC0 != 0x80:
                return at
            at += 1
        return None

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=4)
def load(path: str) -> Codec:
    """The codec of a vocabulary file, kept for the life of the worker."""
    return Codec(path)


def encoded(batches: Iterator[pa.RecordBatch], path: str, column: int = 1,
            rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of up to ``rows`` rows with the ids of each row's text; NULL counts as empty."""
    codec = load(path)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [codec.encode(t or "") for t in part.column(column).to_pylist()]


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """(id, ids): the token ids of each row's whole text, as an array. NULL and empty texts have no ids."""
    path = path or vocabulary_path()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids in encoded(batches, path):
            yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded_docs: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", path: str | None = None) -> DataFrame:
    """(id, text): the text that each row's token ids spell; NULL ids give an empty text."""
    path = path or vocabulary_path()
    rows = encoded_docs.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(path)
        for batch in batches:
            texts = [codec.decode(np.asarray(x or [], np.uint32)) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)


def round_trips(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the text decoded from them."""
    path = path or vocabulary_path()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(path)
        decimal = [str(i) for i in range(len(codec.bytes_of))]
        for part, ids in encoded(batches, path):
            yield pa.record_batch([
                part.column(0), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(",".join([decimal[i] for i in x.tolist()]).encode()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
                                 "decoded_sha256 string").withColumnRenamed("id", id_col)
