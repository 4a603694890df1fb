"""Benchmark questions in a corpus, also with other names and numbers.

Texts are turned into templates: numbers, names (capitalised words) and units
after numbers become typed placeholders, a name of several words a single one.
Windows of the template are matched by hash, so a question whose names or
figures were exchanged still matches.  The words behind the placeholders then
have to be consistent: windows in which a name or number of the question stands
for another one than elsewhere are left out.  Windows of the words themselves are matched as well,
in any case, as a copy in small letters shows no names.  Words may be put in or
left out between the windows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.staging import Scratch

#: Units of measure and currency that follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s min h ms hz khz mhz kb mb gb tb w kw v a c f k "
    "metres meters kilometres kilometers miles feet inches grams kilograms pounds tons litres liters "
    "seconds minutes hours days weeks months years percent dollars euros cents degrees"
).split()

#: Benchmark windows whose hashes are sent to every task at a time (32 MB).
BLOCK_WINDOWS = 4_000_000

#: Forms in which windows are matched: names as one placeholder each, or one for each of their words.
#: A form above these is a window of so many plain words.
_NAMES, _NAME_WORDS = 0, -1

_NUMBER, _NAME, _UNIT = (arrays.mix(np.array([i], np.uint64))[0] for i in (101, 102, 103))


def _unit_hashes() -> np.ndarray:
    data, offsets = arrays.utf8(pa.array(UNITS))
    return np.sort(arrays.Words(data, offsets).hashes())


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[arrays.Words, np.ndarray]:
    """Folded words, and which bytes are digits."""
    folded = arrays.folded(data)
    digit = (data >= 0x30) & (data <= 0x39)
    # Points and commas inside a number belong to it.
    inside = np.zeros(len(data), bool)
    inside[1:-1] = ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C)) & digit[:-2] & digit[2:]
    folded[inside] = data[inside]
    return arrays.Words(folded, offsets), digit


def _lower(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same rows in lower case in every script; bytes that are no text stay."""
    whole = data.tobytes()
    rows = [whole[a:b].decode("utf-8", "surrogateescape").lower().encode("utf-8", "surrogateescape") for a, b in zip(offsets[:-1], offsets[1:])]
    return arrays.utf8(pa.array(rows, pa.large_binary()))


class Template:
    """Words of a column with placeholders for numbers, names and units."""

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.utf8(texts)
        words, digit = _words(data, offsets)
        self.words, folded = words, words.data
        self.hashes = self.plain = words.hashes()
        # Folding leaves capitals beyond Latin-1, whose first bytes start here.
        if (data >= 0xC4).any():
            self.plain = _words(*_lower(data, offsets))[0].hashes()
        number = digit[words.start]
        second = np.minimum(words.start + 1, max(0, len(data) - 1))
        name = (data[words.start] != folded[words.start]) | ((data[words.start] == 0xC3) & (data[second] != folded[second]))
        same_row = words.row[1:] == words.row[:-1]
        after = np.zeros(len(number), bool)
        after[1:] = number[:-1] & same_row
        unit = after & ~number & np.isin(self.hashes, _unit_hashes())
        name &= ~number & ~unit
        self.symbols = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, self.hashes)))
        self.slot = number | name | unit
        #: Hashes for slots: even for names, odd for numbers and units.
        self.values = np.where(name, self.hashes & ~np.uint64(1), self.hashes | np.uint64(1))
        begins = np.ones(len(number), bool)
        begins[1:] = ~(name[1:] & name[:-1] & same_row)
        #: First word of each symbol once the words of a name are one.
        self.merged = np.flatnonzero(begins)

    def form(self, form: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a form and the first word of each."""
        if form == _NAMES:
            return self.symbols[self.merged], self.merged
        return self.plain if form > _NAMES else self.symbols, np.arange(len(self.symbols))


_WINDOWS = "id long, form int, place int, size int, total int, window long, slots array<long>, spots array<int>"


def _windows(length: int, listed=None):
    """Windows of texts with the words in their slots; only listed ones if sorted lists by form are given.

    ``place`` and ``size`` count words, as do ``spots``, the places of the
    slots; ``total`` is how many windows of plain words the text has.  A name
    is known by its last word, as its first may only open a sentence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                made = Template(part.column("text"))
                words = made.words
                n_words = np.diff(words.first)
                for form in range(_NAME_WORDS, length + 1) if listed is None else listed.value:
                    symbols, begin = made.form(form)
                    first = np.searchsorted(begin, words.first)
                    size = form if form > _NAMES else length
                    windows = arrays.SpanHash(symbols).every(size)
                    inside = arrays.valid_starts(first, size, len(symbols))
                    if listed is not None:
                        known = listed.value[form]
                        near = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                        inside &= known[near] == windows
                    elif form == _NAME_WORDS:
                        # Only for texts that are too short once names are one placeholder.
                        few = np.diff(np.searchsorted(made.merged, words.first)) < length
                        inside &= few[words.row[: len(inside)]]
                    elif _NAMES < form < length:
                        # A text below the window length is one window as a whole.
                        inside &= (n_words == form)[words.row[: len(inside)]]
                    at = np.flatnonzero(inside)
                    row = words.row[begin[at]]
                    ends = np.append(begin[1:], len(words.row))
                    last = ends[at[:, None] + np.arange(size)] - 1
                    slot = made.slot[last] & (form <= _NAMES)
                    bounds = pa.array(np.concatenate([[0], np.cumsum(slot.sum(axis=1))]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array(row)),
                            pa.array(np.full(len(at), form, np.int32)),
                            pa.array((begin[at] - words.first[row]).astype(np.int32)),
                            pa.array((last[:, -1] + 1 - begin[at]).astype(np.int32)),
                            pa.array(np.maximum(1, n_words[row] - length + 1).astype(np.int32)),
                            pa.array(windows[at].view(np.int64)),
                            pa.ListArray.from_arrays(bounds, pa.array(made.values[last[slot]].view(np.int64))),
                            pa.ListArray.from_arrays(bounds, pa.array((last - words.first[row][:, None])[slot].astype(np.int32))),
                        ],
                        ["id", "form", "place", "size", "total", "window", "slots", "spots"],
                    )

    return cut


def _count(hits: list[dict], shift: int, length: int) -> tuple[int, bool]:
    """Windows of an item that hits around a shift find, and whether all are verbatim.

    Verbatim windows always count.  Others count if their slots agree with
    what each name or number mostly stands for.  A name that stands for several
    others alike tells of a different question: its windows count against it.
    """
    plain: set[int] = set()
    nearest: dict[int, dict] = {}
    for hit in sorted(hits, key=lambda h: abs(h["at"] - h["place"] - shift)):
        for place in range(hit["place"], hit["place"] + max(1, hit["size"] - length + 1)):
            if hit["form"] > _NAMES:
                plain.add(place)
            else:
                nearest.setdefault(place, hit)
    uses: dict[int, Counter] = defaultdict(Counter)
    for _, ours, theirs in {x for h in nearest.values() for x in zip(h["spots"], h["ours"], h["theirs"])}:
        uses[ours][theirs] += 1
    stands_for, torn = {}, set()
    for ours, found in uses.items():
        most = max(found, key=lambda theirs: (found[theirs], theirs == ours, theirs))
        stands_for[ours] = most
        if not ours & 1 and most != ours and list(found.values()).count(found[most]) > 1:
            torn.add(ours)
    n, verbatim = len(plain), True
    for place in nearest.keys() - plain:
        hit = nearest[place]
        verbatim &= hit["ours"] == hit["theirs"]
        if not torn.isdisjoint(hit["ours"]):
            n -= 1
        elif all(stands_for[ours] == theirs for ours, theirs in zip(hit["ours"], hit["theirs"])):
            n += 1
    return n, verbatim


def _best_alignment(hits: list[dict], total: int, length: int) -> tuple[int, bool]:
    """Most windows found in one place of a document.

    Words put in or left out move the windows behind them, so windows count
    together if their shifts differ by no more than the item's length.  Nearer
    ones are also tried alone, as another version of the item may follow.
    """
    hits = sorted(hits, key=lambda h: h["at"] - h["place"])
    shifts = [h["at"] - h["place"] for h in hits]
    best = (0, False)
    for shift in sorted(set(shifts)):
        for reach in (length, total + length - 1):
            near = hits[bisect_left(shifts, shift - reach) : bisect_right(shifts, shift + reach)]
            best = max(best, _count(near, shift, length))
            if best == (total, True):
                return best
    return best


def _align(length: int):
    """Best alignment of each pair of a document and an item."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch.column("total").to_pylist()
            best = [_best_alignment(h.as_py(), n, length) for h, n in zip(batch.column("hits"), totals)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("item_id"),
                    pa.array([n / total for (n, _), total in zip(best, totals)], pa.float64()),
                    pa.array([verbatim for _, verbatim in best], pa.bool_()),
                ],
                ["doc_id", "item_id", "share", "verbatim"],
            )

    return align


def _telling_windows(asked: DataFrame, length: int, share: float) -> DataFrame:
    """Windows ``(item_id, form, window)`` of which every match of an item holds one.

    A match covers at least ``share`` of the item's places, so it can't miss
    all of any larger rest.  The places whose windows the fewest items hold are
    taken, as a prompt that many items share tells nothing of the item.
    """
    held = asked.groupBy("form", "window").agg(F.count("*").alias("n"))
    last = F.col("place") + F.greatest(F.lit(0), F.col("size") - length)
    places = asked.join(held, ["form", "window"]).select(
        F.col("id").alias("item_id"), "form", "window", "n", "total", F.explode(F.sequence("place", last)).alias("at")
    )
    item = Window.partitionBy("item_id")
    ranked = (
        places.groupBy("item_id", "at")
        .agg(F.sum("n").alias("n"), F.max("total").alias("total"))
        .withColumn("total", F.max("total").over(item))
        .withColumn("rank", F.row_number().over(item.orderBy("n", "at")))
    )
    needed = F.greatest(F.lit(1), F.ceil(share * F.col("total") - 1e-9))
    return places.join(ranked.where(F.col("rank") <= F.col("total") - needed + 1).select("item_id", "at"), ["item_id", "at"]).select(
        "item_id", "form", "window"
    ).distinct()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 8,
    share: float = 0.5,
) -> DataFrame:
    """Pairs of documents and benchmark items whose template they hold.

    An item counts as found where at least ``share`` of its windows of
    ``length`` words stand in one place of the document, as they are or with
    consistent slots.  Returns ``doc_id``, ``item_id``, ``share`` and
    ``verbatim`` (no slot was changed), one row per pair.  Items of
    fewer than ``length`` words have to stand in the document whole and
    verbatim.  Null texts match nothing; rows without an id are left out.  Without matches, or with an empty table, the result is empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    texts = texts.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull())
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    asked = scratch.write(items.mapInArrow(_windows(length), _WINDOWS), "benchmark-windows")

    found = None
    blocks = max(1, -(-asked.count() // BLOCK_WINDOWS))
    for i in range(blocks):
        block = asked.where(F.pmod("window", F.lit(blocks)) == i).select("form", "window").distinct().toArrow()
        forms, hashes = (block.column(c).to_numpy() for c in ("form", "window"))
        listed = {int(f): np.sort(hashes[forms == f].view(np.uint64)) for f in np.unique(forms)}
        if listed:
            hits = texts.mapInArrow(_windows(length, spark.sparkContext.broadcast(listed)), _WINDOWS)
            found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, share double, verbatim boolean")

    theirs = found.select(F.col("id").alias("doc_id"), F.col("place").alias("at"), "form", "window", F.col("slots").alias("theirs"))
    theirs = scratch.write(theirs, "document-windows")
    telling = scratch.write(_telling_windows(asked, length, share), "telling-windows")
    candidates = theirs.select("doc_id", "form", "window").join(telling, ["form", "window"]).select("doc_id", "item_id").distinct()
    ours = asked.withColumnsRenamed({"id": "item_id", "slots": "ours"})
    covered = F.greatest(F.lit(1), F.col("size") - length + 1)
    pairs = (
        candidates.join(ours, "item_id")
        .join(theirs, ["doc_id", "form", "window"])
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("total").alias("total"),
            F.sum(covered).alias("most"),
            F.collect_list(F.struct("at", "place", "size", "form", "ours", "theirs", "spots")).alias("hits"),
        )
        .where(F.col("most") >= share * F.col("total"))
    )
    aligned = pairs.select("doc_id", "item_id", "total", "hits").mapInArrow(
        _align(length), "doc_id long, item_id long, share double, verbatim boolean"
    )
    return aligned.where((F.col("share") >= share) & (F.col("share") > 0))
