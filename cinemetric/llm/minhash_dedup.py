"""Near-duplicate documents by consistent weighted sampling.

A document is a bag of word shingles weighted by TF-IDF.  Improved consistent
weighted sampling draws, per sample, one shingle with a chance in proportion
to its weight, so two documents draw the same one with a chance equal to
their weighted Jaccard similarity.  Bands of samples find candidates; the
candidates' full texts decide.

Steps over the whole corpus:

1. count documents per hashed shingle feature (a table of fixed size);
2. draw each document's samples; identical texts become one class;
3. tie classes that share a band into neighbourhoods, and take large ones that
   are mere chains apart into their bands;
4. compare the texts of each group that share a band, large groups in blocks,
   and keep a spanning forest of the links found instead of every pair;
5. connect the links: the smallest id of each group stays.

Document frequencies are counted over ``2**18`` hashed features, so their
table can be broadcast whatever the corpus holds; the more distinct shingles
there are, the more evenly they weigh.  The weight of a shingle is
``tf * (1 + idf / (2 * max idf))``: the damping keeps a large group of near copies
from pushing its own shingles below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.components import connected_components, in_blocks, least_work, neighbourhoods
from cinemetric.llm.staging import Scratch

FEATURES = 1 << 18
#: Text bytes of a neighbourhood that one task compares with as many others.
BLOCK_BYTES = 8_000_000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: ``(hash, count, row)``, by row.

    Words are compared in lower case without punctuation.  A text of fewer
    than ``size`` words is a single shingle; one without words has none.
    """
    data, offsets = arrays.utf8(texts)
    data = arrays.folded(data)
    words = arrays.Words(data, offsets)
    spans = arrays.SpanHash(words.hashes())
    start = np.arange(len(words.start))
    last = words.first[1:][words.row]
    full = start + size <= last
    short = (start == words.first[:-1][words.row]) & ~full
    start = start[full | short]
    row = words.row[start]
    grams = spans.of(start, np.minimum(start + size, last[start]))
    order = np.argsort(grams, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return grams[at], np.diff(np.append(at, len(grams))), row[at]


def _features(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) % FEATURES


def feature_weights(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """``1 + idf / (2 * max idf)`` of every hashed shingle feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for part in arrays.slices(batch, text):
                grams, _, _ = shingles(part.column(text), size)
                seen[:FEATURES] += np.bincount(_features(grams), minlength=FEATURES)
                seen[FEATURES] += part.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["feature", "n"])

    rows = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    n = np.zeros(FEATURES + 1)
    n[table.column("feature").to_numpy()] = table.column("n").to_numpy()
    total = max(1.0, n[FEATURES])
    idf = np.log((1 + total) / (1 + np.minimum(n[:FEATURES], total)))
    return (1 + idf / (2 * np.log(1 + total))).astype(np.float32)


def _gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """Quantiles of Gamma(2, 1) at the middles of ``n`` equal parts."""
    p = (np.arange(n) + 0.5) / n
    x = np.where(p < 0.5, np.sqrt(2 * p), 1 - np.log1p(-p))
    for _ in range(60):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)), x / 4)
    return x


_R = _gamma_quantiles()
_RATE, _INVERSE, _LOG_C = _R.astype(np.float32), (1 / _R).astype(np.float32), np.log(_R).astype(np.float32)


def samples(grams: np.ndarray, weights: np.ndarray, row: np.ndarray, rows: int, n: int) -> np.ndarray:
    """``n`` consistent weighted samples per row; rows without shingles get 0.

    For a shingle of weight S and its own random r, c ~ Gamma(2, 1) and
    b ~ U(0, 1), the sample is the shingle with the least
    ``ln c - r (t - b + 1)`` where ``t = floor(ln S / r + b)``.
    """
    out = np.zeros((rows, n), np.uint64)
    if not len(grams):
        return out
    begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    filled = row[begin]
    level = np.log(weights).astype(np.float32)
    rank = np.empty(len(grams), np.float32)
    step = np.empty(len(grams), np.float32)
    counts = np.diff(np.append(begin, len(grams)))
    for j in range(n):
        seed = np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for a in range(0, len(grams), 16384):
            part = slice(a, a + 16384)
            x = (grams[part] ^ seed) * np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
            x *= np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
            u = x.view(np.uint16).reshape(-1, 4)
            b = u[:, 2].astype(np.float32) * np.float32(1 / 65536)
            t = np.floor(level[part] * _INVERSE[u[:, 0]] + b)
            step[part] = t
            rank[part] = _LOG_C[u[:, 1]] - _RATE[u[:, 0]] * (t - b + 1)
        least = np.minimum.reduceat(rank, begin)
        hit = np.flatnonzero(rank == np.repeat(least, counts))
        hit = hit[np.append(True, row[hit][1:] != row[hit][:-1])]
        out[filled, j] = arrays.mix(grams[hit] + step[hit].astype(np.int64).astype(np.uint64) * seed)
    return out


def _signatures(docs: DataFrame, doc_id: str, text: str, weights, size: int, bands: int, depth: int) -> DataFrame:
    """One row per document with words: id, bytes, a digest of the text and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, text):
                grams, tf, row = shingles(part.column(text), size)
                drawn = samples(grams, tf * weights.value[_features(grams)], row, part.num_rows, bands * depth)
                keys = arrays.SpanHash(drawn.ravel()).of(
                    np.arange(0, drawn.size, depth), np.arange(depth, drawn.size + 1, depth)
                )
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, len(keys) + 1, bands), pa.int32()), pa.array(keys.view(np.int64))
                )
                table = pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("size"), part.column("h1"), part.column("h2"), lists],
                    ["id", "size", "h1", "h2", "keys"],
                )
                yield table.filter(pa.array(np.bincount(row, minlength=part.num_rows) > 0))

    given = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit(1), text).alias("h2"),
        text,
    )
    return given.mapInArrow(sign, "id long, size long, h1 long, h2 long, keys array<long>")


def _links_of_block(weights, size: int, threshold: float):
    """Compare the texts of a group that share a band and return links that join all similar ones."""

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, side = group.column("id").to_numpy(), group.column("part").to_numpy()
        keys = pc.list_flatten(group.column("keys")).to_numpy().reshape(len(ids), -1)
        low, high = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        grams, tf, row = shingles(group.column("text"), size)
        unit = weights.value[_features(grams)].astype(np.float64)
        total = np.bincount(row, tf * unit, len(ids))
        order = np.argsort(grams, kind="stable")
        new = np.append(True, grams[order][1:] != grams[order][:-1])
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(order)))
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        holder, held = row[order], tf[order]
        first = np.searchsorted(row, np.arange(len(ids) + 1))
        root = np.arange(len(ids))
        for i in range(len(ids)):
            if side[i] != low:
                continue
            own = np.arange(first[i], first[i + 1])
            own = own[count[entry[own]] > 1]
            n = count[entry[own]]
            at = np.repeat(begin[entry[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(
                holder[at], np.minimum(held[at], np.repeat(tf[own], n)) * np.repeat(unit[own], n), len(ids)
            )
            alike = common >= threshold * (total[i] + total - common) - 1e-9
            alike &= (side == high) & (common > 0)
            found = np.flatnonzero(alike)
            alike[found] = (keys[found] == keys[i]).any(axis=1)
            alike[i] = True
            joined = np.unique(root[alike])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        out = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"u": ids[out], "v": ids[root[out]]})

    return link


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 5,
    threshold: float = 0.8,
    bands: int = 12,
    depth: int = 4,
) -> DataFrame:
    """Group documents whose weighted Jaccard similarity reaches ``threshold``.

    Returns one row per id: ``doc_id``, ``component_id`` (the least id that
    links reach) and ``kept`` (whether it is that id).  Null, empty and
    wordless texts resemble nothing and stay.  Rows that share an id count as
    one document; rows without an id are left out.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    weights = spark.sparkContext.broadcast(feature_weights(docs, text, size))
    signed = scratch.write(_signatures(docs, doc_id, text, weights, size, bands, depth), "signatures")
    classes = scratch.write(
        signed.groupBy("h1", "h2").agg(F.min("id").alias("head"), F.first("size").alias("size"), F.first("keys").alias("keys")),
        "text-classes",
    )
    banded = classes.select("head", F.posexplode("keys").alias("band", "key"))
    near = scratch.write(neighbourhoods(banded, "head", ["band", "key"], scratch), "neighbourhoods")

    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("h1"), F.col(text).alias("text")).where("text is not null")
    drawn = near.join(classes.select(F.col("head").alias("id"), "h1", "size", "keys"), "id")
    wanted = scratch.write(texts.join(drawn.select("id", "h1", "keys"), ["id", "h1"]).drop("h1").dropDuplicates(["id"]), "compared-texts")
    sizes = scratch.write(drawn.select("id", "component", "size"), "text-sizes")
    groups = least_work(sizes, banded.withColumnRenamed("head", "id"), ["band", "key"], BLOCK_BYTES, scratch)
    placed = scratch.write(in_blocks(groups, BLOCK_BYTES, scratch), "blocks")
    found = (
        placed.join(wanted, "id")
        .groupBy("component", "a", "b")
        .applyInArrow(_links_of_block(weights, size, threshold), "u long, v long")
    )
    linked = connected_components(scratch.write(found, "similar"), scratch)

    ids = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id")).distinct()
    heads = classes.select("h1", "h2", "head")
    grouped = (
        signed.select("id", "h1", "h2")
        .join(heads, ["h1", "h2"])
        .join(linked.select(F.col("id").alias("head"), "component"), "head", "left")
        .groupBy("id")
        .agg(F.min(F.coalesce("component", "head")).alias("component_id"))
    )
    scratch.drop(wanted, placed, near)
    return ids.join(grouped, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
