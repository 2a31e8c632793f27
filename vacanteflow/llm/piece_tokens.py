"""Byte-level BPE with the merge engine of ``sentencepiece``.

A rank file lists the tokens of a byte-level vocabulary in the order in which
they were merged. Written as a sentencepiece BPE model, with a letter in place of
each byte, minus the rank as score and no normalisation, that library merges in
just this order. A text is first split into the units that merges never cross;
each unit is encoded on its own, and frequent units only once per task. Only code
points that Unicode has not assigned may be split differently than other encoders do.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from vacanteflow.llm.shingles import slices
from vacanteflow.llm.tokens import PATTERN, vocabulary_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KNOWN_UNITS = 1 << 18  # units kept with their ids; beyond this the memory starts afresh
KNOWN_LENGTH = 64      # longer units are rare and encoded each time
# Byte b is written as the letter 0x100 + b, so that no piece holds a character of special meaning.
_LETTERS = {b: 0x100 + b for b in range(256)}
_BYTES = {0x100 + b: b for b in range(256)}


def _spelt(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def model_of_ranks(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which token i has id i; one id more stands for the unknown."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _spelt(t).encode()) + _field(2, -float(i)) + _field(3, normal) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # add, remove and escape no spaces
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, as_it_is)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


class PieceCodec:
    """Encodes and decodes whole texts with one rank file; ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str, pattern: str = PATTERN):
        tokens = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_of_ranks(tokens))
        self.bytes_of = [self.model.id_to_piece(i).translate(_BYTES).encode("latin-1") for i in range(len(tokens))]
        self.whole = {token: i for i, token in enumerate(tokens)}
        self.units = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> dict[str, bytes]:
        """The ids of each unit. A unit that is a token itself is that token, whether or not merges lead to it."""
        data = [u.encode() for u in units]
        merged = self.model.encode([_spelt(d) for d in data], num_threads=1)
        whole = [self.whole.get(d) for d in data]
        return {u: struct.pack("<I", i) if i is not None else struct.pack(f"<{len(ids)}I", *ids)
                for u, i, ids in zip(units, whole, merged)}

    def encode(self, text: str) -> bytes:
        units = self.units.findall(text)
        new = {u for u in units if u not in self.known}
        if not new:
            return b"".join(map(self.known.__getitem__, units))
        ids = self._learn(list(new))
        encoded = b"".join([self.known.get(u) or ids[u] for u in units])
        if len(self.known) + len(ids) > KNOWN_UNITS:
            self.known.clear()
        self.known |= {u: x for u, x in ids.items() if len(u) <= KNOWN_LENGTH}
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> PieceCodec:
    """The codec of a rank file, kept for the life of the worker."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """(id, ids): the token ids of each row's whole text, as little-endian unsigned 32-bit numbers.

    NULL and empty texts have no ids (an empty binary). Repeated rows are encoded each on their own.
    """
    path = path or vocabulary_path(RANK_FILE)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(path)
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                ids = [codec.encode(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch([batch.column(0).slice(row, len(ids)), pa.array(ids, pa.binary())], ["id", "ids"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids binary").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (from ``encode_pieces``) with ``decoded``: the bytes that each row's ids spell."""
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType())])
    path = path or vocabulary_path(RANK_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [codec.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)
