"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Hashes are 64-bit and depend only on the bytes
of the words, so equal shingles hash alike on every worker. Texts are worked on
in slices of bounded size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CODES = np.random.default_rng(20240517).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _power(kind: str, factor: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2^64, kept between calls."""
    if len(_powers[kind]) < n:
        values = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        values[0] = 1
        _powers[kind] = np.cumprod(values, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows of about ``limit`` bytes; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in text order, and for each text the index of its first word (one more at the end)."""
    space = IS_SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = space[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[_LOWER[data] if lower else data] * _power("base", _BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("inverse", _INVERSE, len(data) + 1)[starts]
                 + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; a shorter, non-empty sequence counts as one run."""
    k = min(k, len(words))
    if not k:
        return words
    out, covered = words, 1
    for bit in bin(k)[3:]:  # a run of twice the length from two runs, then one more word where k has the bit
        out, covered = out[:-covered] * _FACTOR ** np.uint64(covered) + out[covered:], 2 * covered
        if bit == "1":
            out, covered = out[:-1] * _FACTOR + words[covered:], covered + 1
    return mix(out + np.uint64(k))


def shingle_sets(column: pa.Array, k: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of ``column``, in row order."""
    for _, data, offsets in slices(column):
        words, first = word_hashes(data, offsets, lower)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(windows(words[a:b], k))
