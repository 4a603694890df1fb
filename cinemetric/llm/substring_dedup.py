"""Removal of word passages that an earlier document already holds.

A word goes if some window of ``length`` words around it also stands in a
document with a smaller id.  Shared anchors (:mod:`cinemetric.llm.anchors`)
first leave only segments that may repeat.  Among those,

* a segment equal to one of an earlier document goes whole;
* segments that share an anchor but differ are matched by suffix automata:
  the distinct segments of a shard of anchors are its reference text, each
  automaton state knows the earliest document its strings occur in, and the
  segments stream past for their matching statistics.

The reference is the corpus itself, which has no size bound.  So an automaton
is not broadcast to every task but built in the task that receives all
segments of its anchors, each distinct segment once.  An anchor with very many
distinct segments, such as a common line in ever new surroundings, would make
an automaton without bound; its windows are looked up one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.anchors import covered, pieces, row_type, rows_from, segments, with_spans
from cinemetric.llm.staging import Scratch

#: Distinct segments that one automaton serves on average, and the most with one anchor.
SHARD_SEGMENTS = 2_000
ANCHOR_SEGMENTS = 4_000

_SEEN = "key long, content long, seen array<struct<from:long,to:long>>"


class SuffixAutomaton:
    """All substrings of several word sequences, with the least document of each."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.least = [float("inf")]

    def _state(self, length: int, step: dict, link: int, least: float) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        self.least.append(least)
        return len(self.length) - 1

    def _split(self, p: int, word, q: int) -> int:
        """Give the strings of ``q`` that end a step from ``p`` a state of their own."""
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q], self.least[q])
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        self.link[q] = clone
        return clone

    def add(self, words: list, document: int) -> None:
        last = 0
        for word in words:
            q = self.next[last].get(word)
            if q is not None:
                last = q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
                self.least[last] = min(self.least[last], document)
                continue
            new = self._state(self.length[last] + 1, {}, 0, document)
            p = last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                q = self.next[p][word]
                self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
            last = new

    def finish(self) -> None:
        """Let each state know the documents of all longer strings that end like its own."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.least[up] = min(self.least[up], self.least[state])

    def earliest(self, words: list, length: int) -> Iterator[tuple[int, float]]:
        """For each match of ``length`` words: its end and the least document that holds it."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= length:
                while self.length[self.link[state]] >= length:
                    state = self.link[state]
                    matched = self.length[state]
                yield i + 1, self.least[state]


def _match_shard(length: int):
    def match(group: pa.Table) -> pa.Table:
        rows = group.select(["key", "content", "id", "piece"]).to_pylist()
        texts = [r["piece"].split() for r in rows]
        automaton = SuffixAutomaton()
        for r, words in zip(rows, texts):
            automaton.add(words, r["id"])
        automaton.finish()
        out = []
        for r, words in zip(rows, texts):
            ends = [end for end, least in automaton.earliest(words, length) if least < r["id"]]
            if not ends:
                continue
            word = arrays.Words(np.frombuffer(r["piece"], np.uint8), np.array([0, len(r["piece"])]))
            spans = [{"from": int(word.start[e - length]), "to": int(word.end[e - 1])} for e in ends]
            out.append({"key": r["key"], "content": r["content"], "seen": spans})
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        return pa.Table.from_pylist(out, pa.schema([("key", pa.int64()), ("content", pa.int64()), ("seen", kind)]))

    return match


def _single_windows(length: int):
    """Every window of the segments with its hash and byte span."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "piece"):
                data, offsets = arrays.utf8(part.column("piece"))
                words = arrays.Words(data, offsets)
                windows = arrays.SpanHash(words.hashes()).every(length)
                at = np.flatnonzero(arrays.valid_starts(words.first, length, len(words.start)))
                row = words.row[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(windows[at].view(np.int64)),
                        *(part.column(c).take(pa.array(row)) for c in ("key", "content", "id")),
                        pa.array(words.start[at] - offsets[row]),
                        pa.array(words.end[at + length - 1] - offsets[row]),
                    ],
                    ["window", "key", "content", "id", "from", "to"],
                )

    return cut


def _match_windows(parts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """What :func:`_match_shard` finds, by the least document of every window."""
    schema = "window long, key long, content long, id long, from long, to long"
    windows = parts.select("key", "content", "id", "piece").mapInArrow(_single_windows(length), schema)
    windows = scratch.write(windows, "single-windows")
    least = scratch.write(
        windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last").drop("last"),
        "window-documents",
    )
    earlier = windows.join(least, "window").where("least < id")
    return earlier.groupBy("key", "content").agg(F.collect_list(F.struct("from", "to")).alias("seen"))


def repeated_passages(docs: DataFrame, doc_id: str, text: str, length: int, core: int, scratch: Scratch) -> DataFrame:
    """Byte spans ``(id, at, end)`` of windows that an earlier document holds."""
    found = segments(docs, doc_id, text, length, core, "words").drop("copies")
    shared = scratch.write(
        found.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key"),
        "shared-anchors",
    )
    kept = scratch.write(found.join(shared, "key"), "shared-segments")
    distinct = scratch.write(
        kept.groupBy("key", "content").agg(F.min(F.struct("id", "at", "size")).alias("first")).select("key", "content", "first.*"),
        "distinct-segments",
    )
    varied = scratch.write(distinct.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "varied-anchors")
    reference = scratch.write(pieces(docs, doc_id, text, distinct.join(varied, "key")), "reference-segments")
    narrow = reference.where(F.col("n") <= ANCHOR_SEGMENTS)
    shards = max(1, narrow.count() // SHARD_SEGMENTS)
    by_automaton = narrow.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(_match_shard(length), _SEEN)
    by_window = _match_windows(reference.where(F.col("n") > ANCHOR_SEGMENTS), length, scratch)
    matched = scratch.write(by_automaton.union(by_window), "matched-segments")
    decided = scratch.write(
        distinct.select("key", "content", F.col("id").alias("first")).join(matched, ["key", "content"], "left"), "decided-segments"
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to")))
    spans = scratch.write(
        kept.join(decided, ["key", "content"])
        .select("id", "at", F.explode(F.when(F.col("id") > F.col("first"), whole).otherwise(F.col("seen"))).alias("s"))
        .select("id", (F.col("at") + F.col("s.from")).alias("at"), (F.col("at") + F.col("s.to")).alias("end")),
        "repeated-passages",
    )
    scratch.drop(shared, kept, distinct, varied, reference, matched, decided)
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in arrays.slices(batch, "text"):
            data, offsets = arrays.utf8(part.column("text"))
            words = arrays.Words(data, offsets)
            gone = covered(part, offsets)[words.start]
            # A removed word takes the white space behind it along.
            until = np.append(words.start[1:], len(data))
            until = np.minimum(until, offsets[1:][words.row])
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, words.start[gone], 1)
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change[:-1]) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    pc.if_else(part.column("text").is_null(), None, rows_from(data, keep, offsets, pa.string())),
                    pa.array(np.diff(words.first)),
                    pa.array(np.bincount(words.row[gone], minlength=part.num_rows)),
                ],
                ["row", "text", "n_words", "n_removed"],
            )


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 13, core: int = 5
) -> DataFrame:
    """Cut every word that a repeated window of ``length`` words covers.

    Words are what stands between ASCII white space, compared unchanged.
    Windows are judged on the texts as given, and the document with the
    smallest id keeps its copy.  Returns one row per input row: its other
    columns as the struct ``row``, the remaining ``text`` with its own white
    space, ``n_words`` and ``n_removed``.  A null text has no words and stays null.  Rows
    without an id come back uncut; rows that share an id count as one
    document.
    """
    scratch = Scratch(docs.sparkSession)
    spans = repeated_passages(docs, doc_id, text, length, core, scratch)
    schema = f"row {row_type(docs, text)}, text string, n_words long, n_removed long"
    return with_spans(docs, doc_id, text, spans).mapInArrow(_cut, schema)
