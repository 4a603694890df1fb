"""Removal of byte strings that occur more than once, by a distributed suffix sort.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else goes, wherever the other copy stands.  Shared anchors
(:mod:`cinemetric.llm.anchors`) settle most text: a segment that occurs twice
as a whole goes whole.  Segments that only share an anchor are cut again by
longer anchors, which leaves little more than the ends of repeated passages.
Those are sorted suffix by suffix:

1. each task sorts its suffixes into runs.  A run is front-coded: a suffix
   holds the length of the prefix it shares with the one before and only the
   bytes after it;
2. runs are cut at common boundaries and exchanged, so that a task gets one
   range of the sorted order from every run;
3. a loser tree merges the pieces.  It keeps for each run the prefix shared
   with the last suffix put out, decides by these numbers where they differ,
   and otherwise compares only the bytes behind the known prefix.

Neighbours that share ``length`` bytes are repeats.  Equal suffixes of one run
are reduced to one before the exchange, so a string with any number of copies
costs each range one entry per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.anchors import covered, pieces, row_type, rows_from, segments, with_spans
from cinemetric.llm.staging import Scratch

#: Suffixes in a sorted run, and in a range that one task merges.
RUN_SUFFIXES = 50_000
RANGE_SUFFIXES = 200_000

_RUN = "part int, id long, at long, shared binary, rest binary, ids binary, starts binary, known binary"


def sorted_run(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long suffixes (rows of bytes), and each one's prefix shared with the one before."""
    length = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{length}").ravel(), kind="stable")
    ranked = suffixes[order]
    differs = ranked[1:] != ranked[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), length)
    return order, np.append(0, shared)


def _runs(length: int, bounds: list[bytes]):
    """Sorted, front-coded runs of a task's suffixes, cut at ``bounds``."""
    edges = np.array(bounds, f"S{length}")

    def flush(held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        suffixes, ids, starts, known = (np.concatenate(x) for x in zip(*held))
        order, shared = sorted_run(suffixes)
        suffixes, ids, starts, known = suffixes[order], ids[order], starts[order], known[order]
        head = shared < length
        group = np.cumsum(head) - 1
        several = np.bincount(group) > 1
        # Repeats inside the run are settled here; one of each goes on as known.
        settled = several[group] & ~known
        yield _batch([(-1, i, s, None, None, None, None, None) for i, s in zip(ids[settled].tolist(), starts[settled].tolist())])
        at = np.flatnonzero(head)
        known = np.maximum.reduceat(known, at) | several
        suffixes, ids, starts, shared = suffixes[at], ids[at], starts[at], shared[at]
        part = np.searchsorted(edges, np.ascontiguousarray(suffixes).view(f"S{length}").ravel(), "right")
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        shared[first] = 0
        rest = np.arange(length) >= shared[:, None]
        out = []
        for a, b in zip(first, np.append(first[1:], len(part))):
            columns = (shared[a:b].astype(np.uint16), suffixes[a:b][rest[a:b]], ids[a:b], starts[a:b], known[a:b])
            out.append((int(part[a]), None, None, *(c.tobytes() for c in columns)))
        yield _batch(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            names = ("id", "at", "size", "known", "piece")
            for doc, at, n, known, piece in zip(*(batch.column(c).to_pylist() for c in names)):
                views = np.lib.stride_tricks.sliding_window_view(np.frombuffer(piece, np.uint8), length)
                for a in range(0, n - length + 1, RUN_SUFFIXES):
                    some = views[a : a + RUN_SUFFIXES]
                    starts = at + a + np.arange(len(some))
                    held.append((some, np.full(len(some), doc), starts, np.full(len(some), known)))
                    size += len(some)
                    if size >= RUN_SUFFIXES:
                        yield from flush(held)
                        held, size = [], 0
        if held:
            yield from flush(held)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _RUN.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 5
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def decoded(shared: np.ndarray, rest: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Suffixes of a front-coded run, each with the prefix it shares with the one before."""
    last, at = b"", 0
    for n in shared.tolist():
        end = at + length - n
        last = last[:n] + rest[at:end]
        at = end
        yield n, last


def merged(runs: list[Iterator[tuple[int, bytes]]], length: int) -> Iterator[tuple[int, int]]:
    """Merge sorted runs; yields each suffix's run and the prefix it shares with the one put out before.

    A node of the tree holds the loser of its match.  Every entry knows the
    prefix it shares with the last winner on its path; the longer one is the
    smaller string, and only a draw reads bytes, from that prefix on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    end = (-1, None)
    heads = [next(r, end) for r in runs] + [end] * (size - len(runs))
    known = [n for n, _ in heads]
    text = [s for _, s in heads]
    tree = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; a run that has ended, with prefix -1, always loses."""
        ka, kb = known[a], known[b]
        if ka != kb:
            return (a, b) if ka > kb else (b, a)
        if ka < 0 or ka == length:
            return a, b
        x, y = text[a], text[b]
        differ = int.from_bytes(x[ka:], "big") ^ int.from_bytes(y[ka:], "big")
        prefix = length - (differ.bit_length() + 7) // 8
        if prefix == length or x[prefix] < y[prefix]:
            known[b] = prefix
            return a, b
        known[a] = prefix
        return b, a

    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        played = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        winners = [w for w, _ in played]
        tree[level : 2 * level] = [x for _, x in played]
    best = winners[0]
    while known[best] >= 0:
        yield best, known[best]
        known[best], text[best] = next(runs[best], end)
        node = (best + size) // 2
        while node:
            other = tree[node]
            if known[other] > known[best]:
                tree[node], best = best, other
            elif known[other] == known[best]:
                best, tree[node] = play(best, other)
            node //= 2


def _merge_range(length: int):
    """Places of suffixes that occur in more than one run, or whose copies one run has settled."""

    def merge(group: pa.Table) -> pa.Table:
        rows = group.select(["shared", "rest", "ids", "starts", "known"]).to_pylist()
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows])
        starts = np.concatenate([np.frombuffer(r["starts"], np.int64) for r in rows])
        known = np.concatenate([np.frombuffer(r["known"], bool) for r in rows])
        lengths = [len(r["known"]) for r in rows]
        at = np.cumsum([0, *lengths]).tolist()
        order, prefix = [], []
        for run, shared in merged([decoded(np.frombuffer(r["shared"], np.uint16), r["rest"], length) for r in rows], length):
            order.append(at[run])
            prefix.append(shared)
            at[run] += 1
        same = np.append(np.array(prefix) == length, False)
        same[0] = False
        repeated = np.array(order)[same[:-1] | same[1:]]
        repeated = repeated[~known[repeated]]
        return pa.table({"id": ids[repeated], "at": starts[repeated]})

    return merge


def _settled(docs: DataFrame, doc_id: str, text: str, length: int, core: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Spans ``(id, at, end)`` of segments that repeat whole, and the segments left open.

    Open segments come once for each content, with their bytes as ``piece``;
    those that repeat whole are among them, as ``known``, where an open one
    shares their anchor.
    """
    found = segments(docs, doc_id, text, length, core, "bytes")
    shared = scratch.write(
        found.groupBy("key").agg(F.sum("copies").alias("n")).where("n > 1").select("key"), "shared-anchors"
    )
    kept = scratch.write(found.drop("copies").join(shared, "key"), "shared-segments")
    distinct = scratch.write(
        kept.groupBy("key", "content")
        .agg(F.min(F.struct("id", "at", "size")).alias("first"), (F.count("*") > 1).alias("known"))
        .select("key", "content", "first.*", "known"),
        "distinct-segments",
    )
    open_keys = scratch.write(distinct.where("not known").select("key").distinct(), "open-anchors")
    parts = scratch.write(pieces(docs, doc_id, text, distinct.join(open_keys, "key")), "open-segments")
    repeated = scratch.write(
        kept.join(distinct.where("known").select("key", "content"), ["key", "content"]).select(
            "id", "at", (F.col("at") + F.col("size")).alias("end")
        ),
        "repeated-segments",
    )
    scratch.drop(shared, kept, distinct, open_keys)
    return repeated, parts


def _sorted_repeats(parts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """Spans ``(id, at, end)`` of strings in open segments that occur again, by merging sorted runs."""
    # Range bounds only spread the work, so a few thousand suffixes tell them.
    total = parts.agg(F.sum(F.col("size") - length + 1).alias("n"), F.count("*").alias("segments")).first()
    ranges = max(1, (total["n"] or 0) // RANGE_SUFFIXES)
    every = max(1, total["segments"] // (50 * ranges))
    seen = parts.where(F.pmod(F.xxhash64("content", "id"), F.lit(every)) == 0).select(F.substring("piece", 1, length).alias("s"))
    seen = sorted(bytes(r["s"]) for r in seen.toLocalIterator()) if ranges > 1 else []
    bounds = sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}) if seen else []

    runs = scratch.write(parts.select("id", "at", "size", "known", "piece").mapInArrow(_runs(length, bounds), _RUN), "suffix-runs")
    merged_places = runs.where("part >= 0").groupBy("part").applyInArrow(_merge_range(length), "id long, at long")
    places = merged_places.union(runs.where("part < 0").select("id", "at"))
    return places.select("id", "at", (F.col("at") + length).alias("end"))


def repeated_strings(
    docs: DataFrame, doc_id: str, text: str, length: int, core: int, second_core: int, scratch: Scratch
) -> DataFrame:
    """Byte spans ``(id, at, end)`` of strings of ``length`` bytes that start elsewhere too."""
    whole, parts = _settled(docs, doc_id, text, length, core, scratch)
    # Open segments are texts of their own, named by their content.
    inner, rest = _settled(parts.select("content", "piece"), "content", "piece", length, second_core, scratch)
    inside = inner.union(_sorted_repeats(rest, length, scratch)).withColumnRenamed("id", "content")
    placed = inside.join(parts.select("content", "id", F.col("at").alias("base")), "content")
    spans = scratch.write(
        whole.union(placed.select("id", F.col("at") + F.col("base"), F.col("end") + F.col("base"))), "repeated-strings"
    )
    scratch.drop(whole, parts, inner, rest)
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.slices(batch, "text"):
            data, offsets = arrays.utf8(part.column("text"))
            gone = covered(part, offsets)
            row = arrays.rows_of(offsets)
            before = np.append(False, gone[:-1])
            before[offsets[:-1][offsets[:-1] < len(data)]] = False
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    rows_from(data, ~gone, offsets, pa.binary()),
                    pa.array(np.diff(offsets)),
                    pa.array(np.bincount(row[gone], minlength=part.num_rows)),
                    pa.array(np.bincount(row[gone & ~before], minlength=part.num_rows)),
                ],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )


def remove_repeated_strings(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, core: int = 136, second_core: int = 190
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that occurs again.

    Anchors are hashes of ``core`` bytes, then of ``second_core``; the lengths
    change the work, not the result.
    Texts count as UTF-8 bytes and matches stay inside one document.  Copies
    within a document and overlapping ones count; strings are judged on the
    texts as given, so no copy is spared.  Returns one row per input row: its
    other columns as the struct ``row``, the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``, the number
    of maximal removed runs.  A cut may split a character, hence bytes.  A
    null text counts as empty.  Rows without an id come back unchanged.
    """
    scratch = Scratch(docs.sparkSession)
    spans = repeated_strings(docs, doc_id, text, length, core, second_core, scratch)
    schema = f"row {row_type(docs, text)}, kept binary, n_bytes long, n_removed long, n_spans long"
    return with_spans(docs, doc_id, text, spans).mapInArrow(_cut, schema)
