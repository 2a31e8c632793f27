"""Fill-in-the-middle examples: texts whose middle part is moved to the end.

A text is cut at two places between words, chosen by a hash of its id, so every
run makes the same examples. The text is copied once into a byte array together
with a sentinel before each part; the parts then change places there. Two
neighbouring blocks are exchanged by three reversals: each block by itself, then
both together. Turning the blocks back and taking the sentinels out gives the
exact text again, from the example and its form alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vacanteflow.llm.shingles import IS_SPACE, slices

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)  # all sentinels have one length


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a text's bytes end: words with the white space before them, and white space at the end."""
    space = IS_SPACE[text]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Let data[start:cut] and data[cut:end] change places, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def draws(key: object, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend only on the seed and the id; a NULL id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def to_example(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text``, cut at two byte places, in the order of ``form``: psm (prefix, suffix, middle) or spm."""
    data = bytearray().join((PREFIX, text[:first], MIDDLE, text[first:second], SUFFIX, text[second:]))
    exchange(data, first + MARK if form == "psm" else 0, second + 2 * MARK, len(data))
    return data


def to_text(example: bytes, form: str) -> bytes:
    """The text that an example was made from."""
    if form == "plain":
        return example
    data = bytearray(example)
    start, cut = (data.index(SUFFIX), data.index(MIDDLE)) if form == "psm" else (0, data.index(PREFIX))
    exchange(data, start, cut, len(data))
    for mark in (data.index(SUFFIX), data.index(MIDDLE), 0):  # the last first, so that the others stay in place
        del data[mark:mark + MARK]
    return bytes(data)


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """(id, n, form, prefix_chars, middle_chars, output): one example per row.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of them with
    the suffix in front (form ``spm``, else ``psm``). ``n`` is the number of units
    that a text can be cut between. Form ``plain`` leaves the text as it is, with
    NULL lengths: texts not drawn, empty and NULL texts (output empty), and texts
    that spell out a sentinel. Rows with one id are cut by the same draws.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def example(key: object, text: np.ndarray) -> tuple:
        ends, raw = unit_ends(text), text.tobytes()
        n = len(ends)
        h1, h2, h3, h4 = draws(key, seed)
        if not raw or h3 % 100 >= percent or any(mark in raw for mark in SENTINELS):
            return n, "plain", None, None, raw
        form = "spm" if h4 % 100 < suffix_first_percent else "psm"
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        return n, form, _chars(text[:first]), _chars(text[first:second]), bytes(to_example(raw, first, second, form))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                keys = batch.column(0).slice(row, len(offsets) - 1)
                n, form, prefix, middle, output = zip(*(
                    example(key, data[a:b]) for key, a, b in zip(keys.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())))
                yield pa.record_batch([keys, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                                       pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                                      ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, "
                                 "middle_chars long, output string").withColumnRenamed("id", id_col)


def restore_texts(examples: DataFrame) -> DataFrame:
    """``examples`` (from ``fill_in_middle``) with the ``text`` that each was made from."""
    schema = StructType([*examples.schema, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist()
            for row, data, offsets in slices(batch.column("output")):
                texts = [to_text(data[a:b].tobytes(), form) for form, a, b in zip(forms[row:], offsets[:-1], offsets[1:])]
                yield pa.record_batch([*batch.slice(row, len(texts)).columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                      schema.names)

    return examples.mapInArrow(run, schema)
