"""Packing of tokenized documents into sequences of a fixed length.

Each document is cut into full sequences and one rest.  Only the histogram of
piece lengths reaches the driver, whose size does not depend on the corpus.
Shortest-pack-first packing places lengths from long to short, each time into
the emptiest packs that have room, many equal packs at once; the result is a
short list of patterns with the number of packs that follow each.  Pieces find
their place by their position in the order of length.
"""

from __future__ import annotations

import os
import zlib
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.staging import Scratch
from cinemetric.operators.relational import positions

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    For vocabularies that drop white space and never join words across it.
    Holds at most ``limit`` words.
    """

    #: Stands between words that are encoded together; it is a word of its own.
    MARK = "\x01"

    def __init__(self, path: str, limit: int = 3_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        (self.mark,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self._reset()

    def _reset(self) -> None:
        """Forget all words: their sorted hashes, numbers by hash, and ids by number."""
        self.hashes = np.zeros(0, np.uint64)
        self.number = np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        odd = {i: w for i, w in enumerate(words) if self.MARK in w or "<|" in w}
        plain = [w for i, w in enumerate(words) if i not in odd]
        groups = [f" {self.MARK} ".join([*plain[i : i + 200], ""]) for i in range(0, len(plain), 200)]
        encoded = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        marks = np.flatnonzero(ids == self.mark)
        sizes = np.diff(np.append(-1, marks)) - 1
        ids = ids[ids != self.mark]
        if odd:
            # Words that hold the mark or look like special tokens go one by one.
            each = iter(np.split(ids, np.cumsum(sizes)[:-1]))
            lists = [
                np.array(self.tokenizer.encode(odd[i], add_special_tokens=False).ids, np.uint32) if i in odd else next(each)
                for i in range(len(words))
            ]
            return np.concatenate(lists), np.array([len(x) for x in lists])
        return ids, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's first position, with the total last."""
        data, offsets = arrays.utf8(texts)
        words = arrays.Words(data, offsets)
        if not len(words.start):
            return self.ids[:0], words.first
        distinct, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.limit:
            self._reset()
        near = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = near < len(self.hashes)
        new[inside] = self.hashes[near[inside]] != distinct[inside]
        if new.any():
            raw, at = data.tobytes(), first[new]
            ids, sizes = self._encode([raw[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
            numbers = len(self.begin) - 1 + np.arange(len(at))
            self.ids = np.append(self.ids, ids)
            self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(sizes))
            self.number = np.insert(self.number, near[new], numbers)
            self.hashes = np.insert(self.hashes, near[new], distinct[new])
        number = self.number[np.searchsorted(self.hashes, distinct)][inverse]
        sizes = self.begin[number + 1] - self.begin[number]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begin[number] - ends + sizes, sizes) + np.arange(ends[-1])
        return self.ids[at], np.append(0, ends)[words.first]


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(tokenizer: str, size: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(tokenizer)
        for batch in batches:
            for part in arrays.slices(batch, "text", arrays.WIDE_SLICE_BYTES):
                ids, bounds = _tokenizers[tokenizer].encode(part.column("text"))
                rows, starts, lengths, sums, totals = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for at in range(0, len(own), size):
                        piece = own[at : at + size]
                        rows.append(row)
                        starts.append(at)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                columns = [part.column("doc_id").take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each summing to at most ``size``, with their number of packs."""
    room: dict[int, list[list]] = {}
    open_rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_rooms and open_rooms[-1] >= length:
                space = open_rooms[-1]
                pack = room[space][-1]
                n = min(left, pack[1])
                pattern = pack[0]
                pack[1] -= n
                if not pack[1]:
                    room[space].pop()
                if not room[space]:
                    del room[space]
                    open_rooms.pop()
            else:
                space, n, pattern = size, left, ()
            left -= n
            rest = space - length
            if rest not in room:
                room[rest] = []
                insort(open_rooms, rest)
            room[rest].append([(*pattern, length), n])
    return [(pattern, n) for packs in room.values() for pattern, n in packs]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of places in length order: first position, sequence of that position, offset in it."""
    places, base = [], 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            places.append((length, base, offset, n))
            offset += length
        base += n
    places.sort()
    n = np.array([p[3] for p in places])
    return np.column_stack([np.cumsum(n) - n, [p[1] for p in places], [p[2] for p in places]])


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all into sequences of ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose words end at white
    space, readable on every executor.  Returns one row per piece of a
    document: ``doc_id``, ``start`` (tokens before it in the document),
    ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence.  A null or empty text is its end token alone.  Rows without an
    id, or that share one, are packed like any other.
    """
    scratch = Scratch(docs.sparkSession)
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = scratch.write(given.mapInArrow(_pieces(tokenizer, size, end_id), _PIECES), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    slots = docs.sparkSession.sparkContext.broadcast(_slots(pack_histogram(counts, size)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = slots.value.T
        for batch in batches:
            at = batch.column("pos").to_numpy() - 1
            slot = np.searchsorted(first, at, "right") - 1
            columns = batch.columns[:-1] + [pa.array(sequence[slot] + at - first[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    ordered = positions(pieces, ["length", "doc_id", "start"])
    return ordered.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")
