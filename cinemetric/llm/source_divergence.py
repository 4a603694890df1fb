"""Which sources of a language use words differently, and which words.

Every source of a language gets a smoothed share of each common term.  The
vocabulary is reordered so that terms with equal counts stand together; then a
source's shares are a short column of runs.  Two sources are compared by the
union of their run boundaries, each difference counted run length times.

The vocabulary is cut into blocks, so a task holds one run column per source
for a few thousand terms, and only sums per pair of sources leave it.  Shares
are whole numbers of billionths and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.llm.staging import Scratch

PARTS = 1_000_000_000
#: Bits of a term's place within its block of the vocabulary.
BLOCK_BITS = 12
#: Bytes of a text that are split into terms at a time.
PIECE = 1 << 20
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 500_000

# Small letters and all bytes of characters beyond ASCII stay, capitals become
# small, and everything else separates terms.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text, a bounded piece at a time."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source of a task."""
    uses: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for group, terms in uses.items():
            # One row without a term tells that the group occurs.
            names = [None, *(t.decode() for t in terms)]
            columns = [[group[0]] * len(names), [group[1]] * len(names), names]
            numbers = [[0, *terms.values()], [0, *(docs[group][t] for t in terms)]]
            arrays = [pa.array(c, pa.string()) for c in columns] + [pa.array(n, pa.int64()) for n in numbers]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        columns = (batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"))
        for lang, source, text in zip(*columns):
            group = (lang, source)
            seen = set()
            count = uses.setdefault(group, Counter())
            for terms in _pieces(text.as_py()):
                count.update(terms)
                seen.update(terms)
            docs.setdefault(group, Counter()).update(seen)
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column, prior: int) -> Column:
    """1 + floor(PARTS * (n + prior) / (total + prior * terms)), exact for any count."""
    wide = (n + F.lit(prior)).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.when(terms > 0, F.lit(1) + F.call_function("div", wide, (total + terms * F.lit(prior)).cast("decimal(20,0)")))


def _run_column(at: np.ndarray, share: np.ndarray, rest: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends and values of the runs of one source's shares over a block."""
    column = np.full(max(length, 1), rest, np.int64)
    column[at] = share
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, length)
    return ends, column[ends - 1]


def _difference(a: tuple, b: tuple) -> int:
    """Sum of the absolute differences of two run columns."""
    ends = np.union1d(a[0], b[0])
    gap = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int(gap @ np.diff(ends, prepend=0))


def _compare_sources(columns: pa.Table) -> pa.Table:
    """Differences over one block of terms between all its sources."""
    length = columns.column("length")[0].as_py()
    names = columns.column("source").to_pylist()
    runs = []
    for cells, rest in zip(columns.column("cells"), columns.column("rest").to_pylist()):
        values = cells.values.flatten() if cells.is_valid and len(cells) else [np.zeros(0, np.int64)] * 2
        runs.append(_run_column(*map(np.asarray, values), rest, length))
    found = [(names[i], names[j], _difference(runs[i], runs[j])) for i in range(len(runs)) for j in range(i)]
    a, b, value = ([row[c] for row in found] for c in range(3))
    lang = [columns.column("lang")[0].as_py()] * (2 * len(found))
    return pa.table({"lang": pa.array(lang, pa.string()), "source": pa.array(a + b, pa.string()),
                     "item": pa.array(b + a, pa.string()), "value": pa.array(value * 2, pa.int64())})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item").asc())
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    least_docs: int = 30,
    prior: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compare the sources of each language with each other and with the language.

    Terms are runs of letters and of characters beyond ASCII, with A to Z in
    small letters.  A language keeps the terms that at least ``least_docs`` of
    its documents hold.  A share is the term's count plus ``prior``, in
    billionths of the group's total, plus one.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``,
    ``item`` is another source of the language and ``value`` the sum of all
    differences in share; in part ``term`` it is a term that the source uses
    more than the language does, and by how much, the first ``top_terms`` only.
    Ranks follow value, then item.  A null text, language or source is an empty
    one; a language without kept terms has differences of 0.
    """
    scratch = Scratch(docs.sparkSession)
    given = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"))]
    texts = docs.select(*given, F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = scratch.write(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    # Terms with the same sources and counts stand next to each other.
    uses = F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses")
    terms = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), uses)
    ordered = terms.where(F.col("docs") >= least_docs).drop("docs").orderBy("lang", "uses", "term")
    place = F.monotonically_increasing_id()
    vocabulary = scratch.write(ordered.select("*", place.alias("place"), F.shiftright(place, BLOCK_BITS).alias("block")), "vocabulary")

    blocks = vocabulary.groupBy("lang", "block").agg(F.min("place").alias("begin"), F.count("*").alias("length"))
    blocks = scratch.write(blocks.withColumn("length", F.col("length").cast("int")), "vocabulary-blocks")
    cells = vocabulary.join(blocks.drop("length"), ["lang", "block"]).select(
        "lang", "block", "term", "total", (F.col("place") - F.col("begin")).cast("int").alias("at"), F.inline("uses")
    )
    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    groups = counts.select("lang", "source").distinct().join(cells.groupBy("lang", "source").agg(F.sum("n").alias("sum")), ["lang", "source"], "left")
    groups = groups.join(languages, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sum", "terms", "lang_total")]
    )
    rest = F.coalesce(_share(F.lit(0), F.col("sum"), F.col("terms"), prior), F.lit(0))
    groups = scratch.write(groups.withColumn("rest", rest), "source-totals")

    shares = cells.join(groups, ["lang", "source"])
    shares = shares.withColumn("share", _share(F.col("n"), F.col("sum"), F.col("terms"), prior))
    sparse = shares.groupBy("lang", "block", "source").agg(F.collect_list(F.struct("at", "share")).alias("cells"))
    # A language without terms has one empty block.
    everywhere = groups.select("lang", "source", "rest").join(blocks.drop("begin"), "lang", "left")
    everywhere = everywhere.fillna({"block": -1, "length": 0})
    columns = everywhere.join(sparse, ["lang", "block", "source"], "left")
    partial = columns.groupBy("lang", "block").applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    excess = F.col("share") - _share(F.col("total"), F.col("lang_total"), F.col("terms"), prior)
    notable = shares.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    return _ranked(pairs, "pair").unionByName(_ranked(notable, "term").where(F.col("rank") <= top_terms))
