"""Bounded training samples of labelled documents, and a small logistic fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def sample_of(docs: DataFrame, labels: DataFrame, doc_id: str, label: str, limit: int) -> DataFrame:
    """Texts of at most ``limit`` labelled documents, chosen by a hash of their ids.

    The chosen ids are sent to every task, so texts are not shuffled.  Adds
    ``y``, the label as 0 or 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).cast("double").alias("y"))
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit)
    return docs.join(F.broadcast(chosen), docs[doc_id] == F.col("labelled_id")).drop("labelled_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w
