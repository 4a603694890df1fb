"""Toxic passages as maximum-scoring segments of word log-odds.

From labelled documents every word, and every beginning of a word, gets its
log-odds of occurring in toxic rather than clean documents, under a Dirichlet
prior proportional to its overall frequency; what counts is the lower end of
the estimate, so rare words score only with enough evidence.  All other words
cost a little.  One linear scan then finds all maximal segments of positive
total.  By extreme-value theory the best segment of a clean text of n words
exceeds s with chance 1 - exp(-K n exp(-lambda s)); the scan's best segment is
read on that scale and turned into a probability on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.labelled import fit_logistic, sample_of

FEATURES = 1 << 21
#: Bytes of a word's beginning that count as evidence of their own.
BEGINNINGS = (4, 5)


@dataclass
class ToxicityModel:
    """Evidence per hashed word feature, cost of other words, and calibration."""

    evidence: np.ndarray
    gap: float
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of the number of such segments expected in a clean text."""
        return np.clip(self.rate * best - np.log(self.scale * np.maximum(words, 1)), -20, 20)

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = np.clip(self.slope * self.surprise(best, words) + self.offset, -30, 30)
        return 1 / (1 + np.exp(-x))


def _features(texts: pa.Array) -> tuple[arrays.Words, np.ndarray]:
    """Words of a column and, per word, the features of it and its beginnings."""
    data, offsets = arrays.utf8(texts)
    words = arrays.Words(arrays.folded(data), offsets)
    spans = arrays.SpanHash(arrays.byte_values(words.data))
    ends = [words.end] + [np.minimum(words.end, words.start + n) for n in BEGINNINGS]
    hashes = [spans.of(words.start, e) * np.uint64(2 * i + 1) for i, e in enumerate(ends)]
    return words, np.stack([(arrays.mix(h) >> np.uint64(43)).astype(np.int64) for h in hashes])


def maximal_segments(at: np.ndarray, score: np.ndarray, gap: float) -> list[tuple[int, int, float]]:
    """All maximal segments ``(first, last, total)`` of a text's scored words.

    ``at`` holds the places of words with a positive ``score``; every word
    between costs ``gap``.  A candidate joins earlier ones while that raises
    the total.  Each keeps a link to the last one before it that starts from a
    lower total, so no candidate is passed over twice and the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for i, s in zip(at.tolist(), score.tolist()):
        total -= gap * (i - last - 1)
        first, low = i, total
        total += s
        last = i
        high = total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, i, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _scan(model: ToxicityModel, texts: pa.Array) -> tuple[arrays.Words, np.ndarray, list[list[tuple[int, int, float]]]]:
    words, features = _features(texts)
    score = model.evidence[features].max(0)
    hit = np.flatnonzero(score > 0)
    bounds = np.searchsorted(hit, words.first)
    segments = [
        maximal_segments(hit[a:b] - words.first[i], score[hit[a:b]], model.gap) if b > a else []
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
    ]
    return words, np.array([max((s for _, _, s in x), default=0.0) for x in segments]), segments


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    limit: int = 40_000,
    prior: float = 0.1,
    errors: float = 1.0,
    least: float = 1.5,
    gap: float = 0.03,
) -> ToxicityModel:
    """Fit the model on at most ``limit`` labelled documents.

    ``prior`` is the weight of the Dirichlet prior as a share of the sample,
    ``errors`` how many standard errors are taken off each log-odds, and
    ``least`` the log-odds that a word must exceed even then, as words of long
    texts are a little likelier in either kind.

    Without any toxic or any clean example every text gets the same score.
    """
    sample = sample_of(docs.select(doc_id, text), labels, doc_id, label, limit).where(F.col(text).isNotNull())
    # Words learn from three documents of four, the calibration from the fourth.
    last = F.pmod(F.xxhash64(text), F.lit(4)) == 0
    rest, sample = sample.where(last).select(text, "y"), sample.where(~last).select(text, "y")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for part in arrays.slices(batch, text, arrays.WIDE_SLICE_BYTES):
                words, features = _features(part.column(text))
                pairs = np.unique((words.row * np.int64(FEATURES) + features).ravel())
                toxic = part.column("y").to_numpy()[pairs // FEATURES] > 0
                for y in (0, 1):
                    seen[y] += np.bincount(pairs[toxic == bool(y)] % FEATURES, minlength=FEATURES)
        used = np.flatnonzero(seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1][used]), pa.array(seen[0][used])], ["feature", "toxic", "clean"])
        # Features of clean documents alone matter only where another task saw them in a toxic one.
        rest = np.flatnonzero((seen[0] > 0) & (seen[1] == 0))
        yield pa.RecordBatch.from_arrays([pa.array(rest), pa.array(seen[1][rest]), pa.array(seen[0][rest])], ["feature", "toxic", "clean"])

    totals = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic_docs, clean_docs = totals.get(1.0, 0), totals.get(0.0, 0)
    model = ToxicityModel(np.zeros(FEATURES, np.float32), gap)
    if not toxic_docs or not clean_docs:
        return model
    counted = (
        sample.mapInArrow(count, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 1")
        .toArrow()
    )
    toxic, clean = (counted.column(c).to_numpy().astype(float) for c in ("toxic", "clean"))
    pseudo = prior * (toxic + clean)
    odds = np.log((toxic + pseudo) / (toxic_docs + 1 - toxic)) - np.log((clean + pseudo) / (clean_docs + 1 - clean))
    error = np.sqrt(1 / (toxic + pseudo) + 1 / (clean + pseudo))
    model.evidence[counted.column("feature").to_numpy()] = np.maximum(0, odds - errors * error - least)

    given = sample.sparkSession.sparkContext.broadcast(model)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, text):
                words, top, _ = _scan(given.value, part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column("y"), pa.array(top), pa.array(np.diff(words.first))], ["y", "best", "words"]
                )

    rows = rest.mapInArrow(best, "y double, best double, words long").toArrow()
    y, top, n = (rows.column(c).to_numpy() for c in ("y", "best", "words"))
    quiet = y == 0
    if not quiet.any():
        return model
    # Moments of the extreme-value distribution of clean texts.
    spread = max(0.5, float(np.std(top[quiet])))
    model.rate = float(np.pi / np.sqrt(6) / spread)
    model.scale = float(np.exp(model.rate * np.mean(top[quiet]) - np.euler_gamma) / np.mean(np.maximum(n[quiet], 1)))
    model.slope, model.offset = (float(w) for w in fit_logistic(model.surprise(top, n)[:, None], y))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text and list its toxic passages.

    Returns per row ``doc_id``, ``score`` (0 to 1) and ``passages``: for each
    maximal segment its first and last word, counted from 0, and its total.
    Null and empty texts have no passage and get the score of a clean text.
    """
    given = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("total", pa.float64())]))
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                words, top, segments = _scan(given.value, part.column("text"))
                passages = [[{"first": a, "last": b, "total": s} for a, b, s in x] for x in segments]
                p = given.value.probability(top, np.diff(words.first))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    schema = "doc_id long, score double, passages array<struct<first:long,last:long,total:double>>"
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, schema)
