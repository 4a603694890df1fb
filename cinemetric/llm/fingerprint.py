"""Document fingerprints by winnowing.

A rolling hash gives every run of 20 bytes a value; of each window of 81
neighbouring values the smallest is kept, the rightmost where several are
equal.  So two texts that share a string of 100 bytes always share a kept
value, wherever the string stands, and its places are known in both.

A fingerprint is text: for every kept value the distance from the one before in
two hexadecimal digits and 32 bits of the value in eight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.llm import arrays

GRAM = 20
WINDOW = 81
_ITEM = 5  # bytes of a kept value: one for the distance, four for the hash
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def winnow(data: np.ndarray, offsets: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, byte position and 32-bit hash of every kept value of some texts.

    ``offsets`` bound the rows in ``data``.  Every byte begins a run; those at
    the end of a text are cut short, as are the windows at both ends.
    """
    sizes = np.diff(offsets)
    # Between rows lies so much of nothing that no run and no window reaches
    # from one into the next.
    gap = max(gram, window)
    begin = gap + offsets[:-1] + gap * np.arange(len(sizes))
    total = gap + len(data) + gap * len(sizes)
    at = np.arange(len(data)) + np.repeat(begin - offsets[:-1], sizes)
    values = np.zeros(total + gram, np.uint64)
    values[at] = arrays.byte_values(data)
    hashes = arrays.SpanHash(values).every(gram)[:total]
    position = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    # Equal hashes differ in the low half, which falls with the position.
    keys = np.full(total, _NONE)
    keys[at] = (hashes[at] & ~_LOW) | (_LOW - position.astype(np.uint64))
    least = arrays.sliding_min(keys, window)
    new = np.flatnonzero((least != np.append(_NONE, least[:-1])) & (least != _NONE))
    kept = least[new]
    row = np.searchsorted(begin + sizes, new, "right")
    return row, (_LOW - (kept & _LOW)).astype(np.int64), (kept >> np.uint64(32)).astype(np.uint32)


def _written(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.utf8(texts)
    row, position, value = winnow(data, offsets)
    items = np.empty((len(row), _ITEM), np.uint8)
    first = np.append(True, row[1:] != row[:-1])[: len(row)]
    items[:, 0] = np.where(first, position, np.diff(position, prepend=0))
    items[:, 1:] = value.astype(">u4").view(np.uint8).reshape(-1, 4)
    ends = np.searchsorted(row, np.arange(len(offsets))) * (2 * _ITEM)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(items.tobytes().hex().encode())).cast(pa.string())


def _values(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every kept value, as one number with its occurrences."""
    data, offsets = arrays.utf8(fingerprints)
    items = np.frombuffer(bytes.fromhex(data.tobytes().decode()), np.uint8).reshape(-1, _ITEM)
    value = np.ascontiguousarray(items[:, 1:]).view(">u4").ravel().astype(np.int64)
    return np.unique(arrays.rows_of(offsets // (2 * _ITEM)) << 32 | value, return_counts=True)


def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    (keys_a, n_a), (keys_b, n_b) = _values(a), _values(b)
    common, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)

    def per_row(keys, n):
        return np.bincount(keys >> 32, n, len(a))

    both = per_row(keys_a, n_a) + per_row(keys_b, n_b)
    shared = 2 * per_row(common, np.minimum(n_a[i], n_b[j]))
    return pa.array(np.where(both > 0, shared / np.maximum(both, 1), 1.0))


def _sliced(function, *columns: pa.Array) -> pa.Array:
    """Apply ``function`` to slices that fit the processor's cache."""
    batch = pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], [str(i) for i in range(len(columns))])
    parts = [function(*part.columns) for part in arrays.slices(batch, "0")]
    return pa.concat_arrays(parts) if parts else function(*columns)


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text; null and empty texts have an empty one.

    Equal texts have equal fingerprints.
    """
    return F.arrow_udf(lambda t: _sliced(_written, t), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the kept values of two fingerprints that they have in common, from 0 to 1.

    A value that occurs several times counts as often as it does in both.  Two
    empty fingerprints are alike.
    """
    return F.arrow_udf(lambda x, y: _sliced(_alike, x, y), "double")(a, b)
