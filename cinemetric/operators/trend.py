"""Local quadratic (LOESS) trend through aggregated series.

Each series is a set of (x, y) points such as (week, mean rating); a series
has at most one point per week of the calendar, so it is small and bounded
however many ratings stand behind it.  Series are distributed over tasks
with ``applyInPandas``; many series (one per genre combination, say) are
smoothed at once.

For each x0 the ``floor(span * n)`` points nearest x0 define the bandwidth
h (their largest distance); tricube weights ``(1 - |u|^3)^3`` with
``u = (x - x0) / h`` give a weighted degree-2 fit evaluated at x0:

    Sk = sum w u^k,  Tk = sum w u^k y
    A = S2 S4 - S3^2,  B = S2 S3 - S1 S4,  C = S1 S3 - S2^2
    trend = (A T0 + B T1 + C T2) / (A S0 + B S1 + C S2)

The trend is null when fewer than three points have positive weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loess_values(x: np.ndarray, y: np.ndarray, span: float = 0.75, block: int = 256) -> np.ndarray:
    """Trend at every x of one series (numpy, O(n^2) for n points).

    Target points are taken ``block`` at a time against all n points, so
    memory stays at a few ``block x n`` arrays.
    """
    n = len(x)
    out = np.full(n, np.nan)
    q = int(np.floor(span * n))
    if n == 0 or q < 1:
        return out
    x = x.astype(float)
    y = y.astype(float)
    for lo in range(0, n, block):
        diff = x[None, :] - x[lo : lo + block, None]
        h = np.partition(np.abs(diff), q - 1, axis=1)[:, q - 1]
        usable = h > 0
        u = diff / np.where(usable, h, 1.0)[:, None]
        au = np.abs(u)
        w = np.where(au < 1, (1 - au**3) ** 3, 0.0)
        # Moments sum w u^k (k < 5) and sum w u^k y (k < 3), one power at a time.
        s, t, wk = [], [], w
        for k in range(5):
            s.append(wk.sum(axis=1))
            if k < 3:
                t.append(wk @ y)
            if k < 4:
                wk = wk * u
        A = s[2] * s[4] - s[3] ** 2
        B = s[2] * s[3] - s[1] * s[4]
        C = s[1] * s[3] - s[2] ** 2
        den = A * s[0] + B * s[1] + C * s[2]
        ok = usable & (np.count_nonzero(w > 0, axis=1) >= 3) & (den != 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            val = (A * t[0] + B * t[1] + C * t[2]) / den
        out[lo : lo + block] = np.where(ok, val, np.nan)
    return out


def smooth_series(points: DataFrame, series: list[str], x: str, y: str, span: float = 0.75) -> DataFrame:
    """Add ``trend`` to every point; one task call per series.

    ``points`` holds one row per (series..., x).  A null series key is one
    series of its own.
    """
    schema = points.select(*series, x, y).schema.add("trend", "double")
    cols = [*series, x, y]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x).reset_index(drop=True)
        trend = loess_values(pdf[x].to_numpy(), pdf[y].to_numpy(), span)
        out = pdf[cols].copy()
        out["trend"] = pd.Series(trend).astype(object).where(~np.isnan(trend), None)
        return out

    sel = points.select(*cols)
    if not series:
        sel = sel.withColumn("_one", F.lit(1))
        grouped = sel.groupBy("_one")
        return grouped.applyInPandas(lambda p: fit(p.drop(columns=["_one"])), schema)
    # The points are few but the fits cost Python time, so spread the series
    # over the configured number of shuffle partitions instead of letting
    # adaptive execution pack them into a few tasks; the grouping below
    # reuses this partitioning.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sel.repartition(parts, *series).groupBy(*series).applyInPandas(fit, schema)
