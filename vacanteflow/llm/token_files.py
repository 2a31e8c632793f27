"""Token ids of documents as raw binary shard files with constant-time access by document key.

A file holds, one after the other, the ids of its documents, then the documents'
keys and starts, then an index, then the place of each part. The index is a
minimal perfect hash: in each level a key that is alone in its bit sets it, keys
that collide go to the next level, and the number of set bits before a key's own
is its entry. The entry holds a fingerprint, which tells an absent key, and the
key's first document. Documents lie in ascending key order across files.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacanteflow.llm import tokens
from vacanteflow.llm.shingles import mix

MAGIC = b"TOKFILE1"
_FILES = "part int, file string, first_key long, last_key long, n_docs long, n_tokens long"


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.view(np.uint64) * np.uint64(2 * level + 3) + np.uint64(level))


class PerfectHash:
    """Maps n distinct 64-bit keys to 0 .. n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(np.bitwise_count(x).sum()) for x in levels)])
        self.ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(x), dtype=np.int64)]) for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            width = 64 * (len(keys) // 32 + 1)
            at = (_hash(keys, len(levels)) % np.uint64(width)).astype(np.int64)
            alone = np.bincount(at, minlength=width) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key; -1, or another key's entry, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            at = _hash(keys[left], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[level] + self.ranks[level][word] + below)[hit]
            left = left[~hit]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class TokenFile:
    """One shard file, opened for reading; ``get`` reads one document, ``documents`` reads all in order."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        length, magic = struct.unpack("<q8s", self.file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.meta = json.loads(self.file.read_at(length, size - 16 - length))
        self.keys, self.starts = self._part("keys"), self._part("starts")
        self.fingerprints, self.first = self._part("fingerprints"), self._part("first")
        self.index = PerfectHash([self._part(f"level{i}") for i in range(self.meta["levels"])])

    def _part(self, name: str) -> np.ndarray:
        at, length, kind = self.meta["parts"][name]
        return np.frombuffer(self.file.read_at(length, at), kind)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, -1 where the file has none."""
        entries = self.index.lookup(keys)
        if not len(self.first):
            return entries
        known = (entries >= 0) & (self.fingerprints[entries] == _fingerprints(keys))
        known[known] &= self.keys[self.first[entries[known]]] == keys[known]
        return np.where(known, self.first[entries], -1)

    def ids(self, doc: int) -> np.ndarray:
        """Ids of one document, read from its place in the file."""
        width = np.dtype(self.meta["ids"]).itemsize
        a, b = int(self.starts[doc]), int(self.starts[doc + 1])
        return np.frombuffer(self.file.read_at((b - a) * width, a * width), self.meta["ids"])

    def get(self, key: int) -> np.ndarray | None:
        doc = int(self.find(np.array([key], np.int64))[0])
        return None if doc < 0 else self.ids(doc)


def _write_file(path: str, rows: Iterator[tuple[list, list[np.ndarray]]], kind: str, end_id: int) -> tuple | None:
    """Write one shard file; rows come in key order. NULL keys come first and are not indexed."""
    system, name = fs.FileSystem.from_uri(path)
    keys, starts, nulls = [], [0], 0
    with system.open_output_stream(name) as out:
        for some, ids in rows:
            out.write(b"".join(np.append(x, end_id).astype(kind).tobytes() for x in ids))
            nulls += sum(k is None for k in some)
            keys += [k or 0 for k in some]
            starts += (starts[-1] + np.cumsum([len(x) + 1 for x in ids])).tolist()
        keys = np.array(keys, np.int64)
        distinct, first = np.unique(keys[nulls:], return_index=True)
        index = PerfectHash.build(distinct)
        slot = index.lookup(distinct)
        prints, docs = np.zeros(len(slot), "<u4"), np.zeros(len(slot), np.int64)
        prints[slot], docs[slot] = _fingerprints(distinct), first + nulls
        parts, at = {}, starts[-1] * np.dtype(kind).itemsize
        arrays = {"keys": keys, "starts": np.array(starts, np.int64), "fingerprints": prints, "first": docs}
        for label, values in [*arrays.items(), *((f"level{i}", x) for i, x in enumerate(index.levels))]:
            parts[label] = [at, values.nbytes, values.dtype.str]
            out.write(values.tobytes())
            at += values.nbytes
        meta = json.dumps({"ids": kind, "nulls": nulls, "levels": len(index.levels), "parts": parts}).encode()
        out.write(meta + struct.pack("<q8s", len(meta), MAGIC))
    known = keys[nulls:]
    return (int(known[0]) if len(known) else None, int(known[-1]) if len(known) else None, len(keys), starts[-1])


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, path: str | None = None) -> DataFrame:
    """Write the ids of each text and ``end_id`` to shard files in ``folder``; returns the table of files.

    ``folder`` must be new and reachable from every executor. Keys are integers;
    rows with a NULL key are kept, before all others. Repeated keys are kept side
    by side. The table of files, ``folder/files``, names only files of tasks that
    succeeded, so a retried task leaves nothing that a reader would see.
    """
    path = path or tokens.vocabulary_path()
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        kind = "<u2" if len(tokens.load(path).bytes_of) <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"

        def groups() -> Iterator[tuple[list, list[np.ndarray]]]:
            for source in ([first], batches):
                for some, ids in tokens.encoded(iter(source), path):
                    yield some.column(0).to_pylist(), ids

        row = (part, name, *_write_file(f"{folder}/{name}", groups(), kind, end_id))
        yield pa.record_batch([pa.array([x], t) for x, t in zip(row, (
            pa.int32(), pa.string(), *[pa.int64()] * 4))], ["part", "file", "first_key", "last_key", "n_docs", "n_tokens"])

    _make_folder(folder)
    rows.mapInArrow(run, _FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


def _make_folder(folder: str) -> None:
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name, recursive=True)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it.

    Each document is found by its key through its file's index. ``ids`` holds
    little-endian unsigned 32-bit numbers. Files are read in parallel.
    """
    files = spark.read.schema(_FILES).parquet(f"{folder}/files")
    # One row per file: the running total needs no more than that.
    placed = (files.withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens"))
              .select("part", "file", "start").repartition(max(1, files.count()), "part"))  # a given number is not coalesced

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                file = TokenFile(f"{folder}/{name}")
                nulls, n = file.meta["nulls"], len(file.keys)
                found = np.concatenate([np.arange(nulls), file.find(file.keys[nulls:])])
                repeats = np.arange(n) - np.concatenate([np.arange(nulls), nulls + np.searchsorted(
                    file.keys[nulls:], file.keys[nulls:])])  # of a repeated key, the documents after its first
                for at in range(0, n, 512):
                    docs = (found + repeats)[at:at + 512]
                    ids = [file.ids(int(d)).astype("<u4") for d in docs]
                    keys = [None if at + i < nulls else k for i, k in enumerate(file.keys[at:at + 512].tolist())]
                    yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(before + file.starts[docs]),
                                           pa.array([len(x) for x in ids], pa.int64()),
                                           pa.array([x.tobytes() for x in ids], pa.binary())],
                                          ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
