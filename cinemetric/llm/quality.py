"""Document quality from text evidence and the record of its site.

A logistic classifier reads a few measures of each text.  Its evidence is
then weighed with what is known of the place the text comes from: every host
has a posterior quality rate, and so has every path below it.  Rates follow
from grouped sums over all documents and are shrunk in two steps, hosts toward
the global rate and paths toward their host, the more the fewer documents
they have.  How strongly is estimated from the spread of the observed rates
(empirical Bayes).  A document is weighed with the rate of the others on its
site, so that its own evidence counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.labelled import fit_logistic, sample_of
from cinemetric.llm.staging import Scratch


def measures(texts: pa.Array) -> np.ndarray:
    """Per text: size and shares of symbols, capitals, digits, bare symbols and repeated words."""
    data, offsets = arrays.utf8(texts)
    row = arrays.rows_of(offsets)
    rows = len(offsets) - 1
    words = arrays.Words(data, offsets)
    bytes_in = np.maximum(np.bincount(row, minlength=rows), 1)
    words_in = np.maximum(np.diff(words.first), 1)

    def share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(row[mask], minlength=rows) / bytes_in

    folded = arrays.folded(data)
    symbol = (folded == 0x20) & (data > 0x20)
    plain = (data == 0x2E) | (data == 0x2C)
    capital = (data >= 0x41) & (data <= 0x5A)
    digit = (data >= 0x30) & (data <= 0x39)
    bare = (words.end - words.start == 1) & symbol[words.start]
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    last = symbol[words.end - 1] & ~plain[words.end - 1]

    def word_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.row[mask], minlength=rows) / words_in

    return np.column_stack(
        [
            np.log1p(np.diff(words.first)) / 10,
            np.sqrt(share(symbol & ~plain)),
            np.sqrt(share(capital)),
            np.sqrt(share(digit)),
            np.sqrt(word_share(bare)),
            np.sqrt(word_share(again)),
            np.sqrt(word_share(last & ~bare)),
            (np.diff(words.first) == 0).astype(float),
        ]
    )


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _posterior(good: Column | str, n: Column | str, prior: Column, strength: float) -> Column:
    """Rate of ``good`` among ``n``, shrunk toward ``prior`` by as many documents as ``strength``."""
    good, n = (F.col(c) if isinstance(c, str) else c for c in (good, n))
    return (good + strength * prior) / (n + strength)


def _strength(groups: DataFrame) -> float:
    """Documents' worth of prior for groups with sums ``n`` and ``good`` around rate ``prior``.

    The variance of group rates beyond what their sizes explain tells how far
    groups truly differ; the less they do, the stronger the prior.
    """
    rate = F.col("good") / F.col("n")
    expected = F.col("prior") * (1 - F.col("prior"))
    r = groups.where("n >= 2").agg(
        F.sum(F.col("n") * (rate - F.col("prior")) ** 2).alias("seen"),
        F.sum(expected).alias("chance"),
        F.sum(F.col("n") * expected).alias("scale"),
    ).first()
    if not r["scale"]:
        return 10.0
    share = ((r["seen"] or 0.0) - r["chance"]) / r["scale"]
    return float(min(1000.0, max(2.0, 1 / max(share, 1e-3) - 1)))


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, limit: int) -> np.ndarray:
    """Weights of the text classifier, from at most ``limit`` labelled documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, text):
                x = measures(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column("y"), pa.array(x.tolist(), pa.list_(pa.float64()))], ["y", "x"])

    sample = sample_of(docs.select(doc_id, text), labels, doc_id, label, limit).select(text, "y")
    rows = sample.mapInArrow(measure, "y double, x array<double>").toArrow()
    if not rows.num_rows:
        return np.zeros(measures(pa.array([""])).shape[1] + 1)
    return fit_logistic(np.array(rows.column("x").to_pylist()), rows.column("y").to_numpy(), penalty=0.1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    path: str = "lang",
    label: str = "quality",
    limit: int = 20_000,
) -> DataFrame:
    """Judge every document by its text and its site.

    ``host`` and ``path`` name the columns that place a document; a null is a
    place of its own.  Returns one row per input row: ``doc_id``,
    ``text_score`` (the classifier's probability), ``host_rate`` and
    ``path_rate`` (the shrunken posteriors), ``score`` and ``keep``
    (``score >= 0.5``).  Null and empty texts are judged like any other, on
    having no words.  Without labels every text scores one half and stays.
    """
    scratch = Scratch(docs.sparkSession)
    weights = train_quality(docs, labels, doc_id, text, label, limit)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                z = measures(part.column("text")) @ weights[:-1] + weights[-1]
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(p)], ["doc_id", "host", "path", "p"])

    placed = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.col(text).alias("text"),
    )
    judged = scratch.write(placed.mapInArrow(classify, "doc_id long, host string, path string, p double"), "text-scores")

    paths = scratch.write(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "path-sums")
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else float(overall)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(overall))
    of_host = _strength(hosts)
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"), _posterior("good", "n", F.lit(overall), of_host).alias("host_rate"))
    below = scratch.write(paths.join(hosts, "host").withColumn("prior", F.col("host_rate")), "host-rates")
    of_path = _strength(below)
    rates = scratch.write(below.withColumn("path_rate", _posterior("good", "n", F.col("host_rate"), of_path)).drop("prior"), "site-rates")
    host_of_others = _posterior(F.col("host_good") - F.col("p"), F.col("host_n") - 1, F.lit(overall), of_host)
    others = _posterior(F.col("good") - F.col("p"), F.col("n") - 1, host_of_others, of_path)
    # The classifier's own prior is the global rate; the site's takes its place.
    z = _logit(F.col("p")) + _logit(others) - _logit(F.lit(overall))
    scored = judged.join(rates, ["host", "path"]).withColumn("score", 1 / (1 + F.exp(-z)))
    scratch.drop(paths, below)
    return scored.select(
        "doc_id", F.col("p").alias("text_score"), "host_rate", "path_rate", "score", (F.round("score", 9) >= 0.5).alias("keep")
    )
