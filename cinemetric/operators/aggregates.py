"""Aggregations: means, counts, exact summaries and histograms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_mean(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.avg(col).alias("mean_rating"), F.count(F.lit(1)).alias("n"))


def distinct_count(col: str):
    """Exact distinct values, counting a null as one more value when present."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def group_count(df: DataFrame, key: str, name: str = "n_ratings") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.avg(value).alias("mean_rating"), F.count(value).alias("n_ratings"))


def column_summary(df: DataFrame, columns: list[str], exact_integers: bool = True) -> DataFrame:
    """Per column: nulls, min, interpolated quartiles, max and mean.

    Quartiles interpolate between the order statistics at positions p(n-1).
    Integer columns find those order statistics with the bounded
    prefix-count search of :mod:`cinemetric.operators.order_stats`, so no
    task or buffer holds all distinct values; other columns use Spark's
    exact ``percentile``, which keeps one count per distinct value.
    """
    from cinemetric.operators.order_stats import order_statistics, sortable_long_hex

    integral = {"bigint", "int", "smallint", "tinyint"}
    types = dict(df.dtypes)
    exact_int = [c for c in columns if exact_integers and types[c] in integral]
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            (F.count(F.lit(1)) - F.count(c)).alias(f"{c}__nnull"),
            F.count(c).alias(f"{c}__n"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
        ]
        if c in exact_int:
            aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
        else:
            aggs.append(F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"))
    one = df.agg(*aggs).first()
    probs = (0.25, 0.5, 0.75)
    quartiles = {}
    wanted = {}
    for c in exact_int:
        n = one[f"{c}__n"]
        if n:
            wanted[c] = sorted({k for p in probs for k in (math.floor(p * (n - 1)) + 1, math.ceil(p * (n - 1)) + 1)})
    if wanted:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("g"), sortable_long_hex(F.col(c).cast("long")).alias("v")) for c in wanted])).alias("e")
        ).select("e.g", "e.v")
        def hex_of(x):
            return format((int(x) + 2**63) % 2**64, "016x")

        start = {}
        for c in wanted:
            lo, hi = hex_of(one[f"{c}__lo"]), hex_of(one[f"{c}__hi"])
            n = 0
            while n < 16 and lo[n] == hi[n]:
                n += 1
            start[c] = lo[:n]
        stats = order_statistics(long, "g", "v", wanted, start=start)
        for c in wanted:
            n = one[f"{c}__n"]
            vals = []
            for p in probs:
                pos = p * (n - 1)
                lo, hi = math.floor(pos), math.ceil(pos)
                a = float(int(stats[(c, lo + 1)], 16) - 2**63)
                b = float(int(stats[(c, hi + 1)], 16) - 2**63)
                vals.append(a if lo == hi else (hi - pos) * a + (pos - lo) * b)
            quartiles[c] = vals
    rows = []
    for c in columns:
        q = quartiles.get(c) if c in exact_int else one[f"{c}__q"]
        q = q or [None, None, None]
        rows.append((c, one[f"{c}__nnull"], one[f"{c}__min"], q[0], q[1], q[2], one[f"{c}__max"], one[f"{c}__mean"]))
    schema = "column string, n_null bigint, min double, q1 double, median double, q3 double, max double, mean double"
    return df.sparkSession.createDataFrame(rows, schema)


def _bin_of(x, w: float, lo_bin: int):
    return F.greatest(F.ceil(x / F.lit(w) - F.lit(0.5) - F.lit(1e-8)), F.lit(lo_bin)).cast("long")


def histogram_by_width(values: DataFrame, col: str, width: float) -> DataFrame:
    """Counts in right-closed bins of ``width`` centred on multiples of it.

    Every bin from the lowest to the highest occupied one is returned, the
    empty inner ones with n = 0; the bin range is generated by Spark, so a
    wide range is spread over tasks too.
    """
    stats = values.agg(F.min(col).alias("m"), F.max(col).alias("M")).first()
    return _histogram(values, col, float(width), stats["m"], stats["M"])


def histogram_by_count(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Histogram with ``bins`` bins over the data's range: width = (max - min) / (bins - 1)."""
    stats = values.agg(F.min(col).alias("m"), F.max(col).alias("M")).first()
    m, M = stats["m"], stats["M"]
    spark = values.sparkSession
    if m is None:
        return spark.createDataFrame([], "bin_lo double, bin_hi double, n bigint")
    if M == m:
        n = values.where(F.col(col).isNotNull()).count()
        return spark.createDataFrame([(float(m), float(M), n)], "bin_lo double, bin_hi double, n bigint")
    w = (float(M) - float(m)) / (bins - 1)
    return _histogram(values, col, w, m, M)


def _histogram(values: DataFrame, col: str, w: float, m, M) -> DataFrame:
    spark = values.sparkSession
    if m is None:
        return spark.createDataFrame([], "bin_lo double, bin_hi double, n bigint")
    lo_bin = int(math.floor(float(m) / w + 0.5))
    x = F.col(col).cast("double")
    counts = (
        values.where(F.col(col).isNotNull())
        .select(_bin_of(x, w, lo_bin).alias("b"))
        .groupBy("b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hi_bin = counts.agg(F.max("b")).first()[0]
    every = spark.range(lo_bin, hi_bin + 1).withColumnRenamed("id", "b")
    return every.join(counts, "b", "left").select(
        ((F.col("b") - F.lit(0.5)) * F.lit(w)).alias("bin_lo"),
        ((F.col("b") + F.lit(0.5)) * F.lit(w)).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
