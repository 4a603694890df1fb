"""Texts of an Arrow batch as flat byte arrays, with hashes of any span.

A column of texts is one buffer of UTF-8 bytes plus row offsets, so words,
windows and their hashes come from a few passes over arrays instead of a loop
over words.  A span's hash is a polynomial over its bytes, taken from prefix
sums modulo 2**64 and then mixed; equal spans have equal hashes wherever they
stand, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which keeps their
#: arrays in the processor's cache; a longer text is a slice of its own.
SLICE_BYTES = 250_000
#: For work that has a fixed cost for each slice.
WIDE_SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    key = int(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


class SpanHash:
    """Hashes of spans ``[start, end)`` over a sequence of values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _power(_BASE, n), out=self.sums[1:])
        self.shift = _power(_INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of each span of a fixed length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; a null is an empty row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that each part holds about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Row index of each element, from row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


class Words:
    """Words between ASCII white space: byte spans, rows and hashes.

    ``first`` holds the index of each row's first word, with the total last.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        letter = np.ones(len(data) + 2, bool)
        letter[0] = letter[-1] = False
        letter[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        begins = letter[1:-1] & ~letter[:-2]
        ends = letter[1:-1] & ~letter[2:]
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[inner] = letter[1:-1][inner]
        ends[inner - 1] = letter[1:-1][inner - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = rows_of(self.first)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word, over other bytes of equal layout if given."""
        return SpanHash(_BYTE_VALUES[self.data if data is None else data]).of(self.start, self.end)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, by start."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def valid_starts(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which starts leave a span of ``length`` elements inside their row."""
    ends = np.repeat(first[1:], np.diff(first))
    n = max(0, total - length + 1)
    return np.arange(n) + length <= ends[:n]


def runs(keys: np.ndarray, row: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal keys in a row, over valid elements only."""
    at = np.flatnonzero(valid)
    if not len(at):
        return at, at
    k, r = keys[at], row[at]
    new = np.ones(len(at), bool)
    new[1:] = (k[1:] != k[:-1]) | (r[1:] != r[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    return at[begin], at[np.append(begin[1:], len(at)) - 1] + 1


def _folding() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    for b in range(0x80):
        if not chr(b).isalnum() and b != 0x5F:
            table[b] = 0x20
    return table


_FOLD = _folding()


def folded(data: np.ndarray) -> np.ndarray:
    """The same text in lower case with ASCII punctuation as spaces.

    Lengths stay equal, so offsets hold.  Letters beyond Latin-1 keep their
    case.
    """
    out = _FOLD[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    out[capital] += 0x20
    return out
