"""Segments of texts that may repeat elsewhere, found through shared anchors.

Every window of a fixed length is named by the least hash among the shorter
spans it holds, its anchor.  Equal windows have equal anchors, and neighbours
mostly share theirs, so a text becomes a few segments: runs of windows with
one anchor.  Only segments whose anchor occurs again can hold a repeated
window.  Counting anchors instead of windows makes the shuffle several times
smaller and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.llm import arrays

SCHEMA = "key long, content long, id long, at long, size int, copies int"


def _self_repeats(spans: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Anchors that stand more than once among neighbouring windows."""
    if not len(least):
        return least
    edge = np.zeros(width - 1, np.uint64)
    highest = ~arrays.sliding_min(~np.concatenate([edge, least, edge]), width)
    anchor = spans[: len(highest)][highest == spans[: len(highest)]]
    return np.unique(anchor[1:][anchor[1:] == anchor[:-1]])


def _byte_segments(data, offsets, length: int, core: int):
    spans = arrays.SpanHash(arrays.byte_values(data))
    cores = spans.every(core)
    least = arrays.sliding_min(cores, length - core + 1)
    row = arrays.rows_of(offsets)[: len(least)]
    start, end = arrays.runs(least, row, arrays.valid_starts(offsets, length, len(data)))
    content = spans.of(start, end + length - 1)
    again = np.isin(least[start], _self_repeats(cores, least, length - core + 1))
    return least[start], content, row[start], start - offsets[row[start]], end + length - 1 - start, 1 + again


def _word_segments(data, offsets, length: int, core: int):
    words = arrays.Words(data, offsets)
    spans = arrays.SpanHash(words.hashes())
    least = arrays.sliding_min(spans.every(core), length - core + 1)
    row = words.row[: len(least)]
    start, end = arrays.runs(least, row, arrays.valid_starts(words.first, length, len(words.start)))
    last = end + length - 2
    content = spans.of(start, last + 1)
    at = words.start[start]
    return least[start], content, row[start], at - offsets[row[start]], words.end[last] - at, np.ones(len(start), int)


def segments(docs: DataFrame, doc_id: str, text: str, length: int, core: int, unit: str) -> DataFrame:
    """Segments of every text for windows of ``length`` bytes or words.

    ``core`` is the length of the spans that anchors come from.  Returns the
    anchor ``key``, a hash of the segment's ``content``, the document ``id``,
    the segment's first byte ``at``, its ``size`` in bytes, and in ``copies``
    2 if the anchor repeats inside the segment.
    """
    find = {"bytes": _byte_segments, "words": _word_segments}[unit]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                data, offsets = arrays.utf8(part.column("text"))
                if len(data) < length:
                    continue
                key, content, row, at, size, copies = find(data, offsets, length, core)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        part.column("id").take(pa.array(row)),
                        pa.array(at.astype(np.int64)),
                        pa.array(size.astype(np.int32)),
                        pa.array(copies.astype(np.int32)),
                    ],
                    ["key", "content", "id", "at", "size", "copies"],
                )

    given = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    return given.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(cut, SCHEMA)


def pieces(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """Add to each row of ``wanted`` (with ``id``, ``at``, ``size``) its bytes as ``piece``."""
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("data"))
    cut = F.substring(F.col("data"), F.col("at").cast("int") + 1, F.col("size"))
    return wanted.join(texts, "id").withColumn("piece", cut).drop("data")


def with_spans(docs: DataFrame, doc_id: str, text: str, spans: DataFrame) -> DataFrame:
    """Every document as ``row, text, begins, ends``, the arrays holding its byte spans.

    ``spans`` has ``id, at, end``.  A document's spans are bounded by its own
    length, so they fit one row.  ``row`` holds the document's other columns.
    """
    lists = spans.groupBy("id").agg(F.collect_list(F.struct("at", "end")).alias("spans"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), others.alias("row"), F.col(text).alias("text"))
    return texts.join(lists, "id", "left").select(
        "row", "text", F.col("spans.at").alias("begins"), F.col("spans.end").alias("ends")
    )


def row_type(docs: DataFrame, text: str) -> str:
    """Type of the column ``row`` of :func:`with_spans`."""
    return T.StructType([f for f in docs.schema.fields if f.name != text]).simpleString()


def covered(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Which bytes of a batch of :func:`with_spans` lie in a span of their row."""
    change = np.zeros(offsets[-1] + 1, np.int32)
    for name, by in (("begins", 1), ("ends", -1)):
        lists = batch.column(name)
        counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        places = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(offsets[:-1], counts)
        np.add.at(change, places.astype(np.int64), by)
    return np.cumsum(change[:-1]) > 0


def rows_from(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A string or binary column of the kept bytes of each row."""
    total = np.concatenate([[0], np.cumsum(keep)])
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(total[offsets].astype(np.int32)), pa.py_buffer(data[keep].tobytes())]
    )
