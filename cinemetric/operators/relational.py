"""Filters, joins, set operations, ordering and ranking.

Rankings that the callers need over whole tables avoid windows without a
partition key, which would pull every row into one task: top-k uses the
k-th weight as a cut-off, and positions over a sorted table come from
per-partition counts of a range-partitioned sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_group_size(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """Rows of groups with strictly more than ``min_count`` rows, unchanged.

    The group sizes are partially aggregated before the shuffle; the rows are
    kept with a semi join to the large groups.  These are few, and they are
    written first, so that Spark knows their size and leaves the rows in place.
    """
    from cinemetric import workspace

    big = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(min_count)).select(key)
    return df.join(workspace.materialize(big, "large-groups"), key, "left_semi")


def left_enrich(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join of facts to a dimension with a unique key; unmatched facts stay."""
    return facts.join(dim, key, "left")


def lookup_chain(df: DataFrame, lookups: list[tuple[DataFrame, str]], null_safe: frozenset = frozenset()) -> DataFrame:
    """Fold of left joins to tables with a unique key; row count unchanged.

    Each lookup is ``(table, key)``; the table's other columns are added.
    Keys in ``null_safe`` match null to null.
    """
    out = df
    for i, (t, k) in enumerate(lookups):
        tk = f"_lk{i}"
        t2 = t.withColumnRenamed(k, tk)
        cond = out[k].eqNullSafe(t2[tk]) if k in null_safe else out[k] == t2[tk]
        out = out.join(t2, cond, "left").drop(tk)
    return out


def anti_rows(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left rows with no right row equal on all ``cols`` (null equals null); duplicates survive."""
    r = right.select(*cols).distinct()
    r = r.select(*[F.col(c).alias(f"_ar_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_ar_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


def union_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates."""
    return a.unionByName(b, allowMissingColumns=True)


def preview_rows(df: DataFrame, order: list[str], n: int = 6) -> DataFrame:
    """First ``n`` rows under ``order`` with ``pos`` 1..n (a bounded top-n)."""
    top = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return top.withColumn("pos", F.row_number().over(w).cast("int"))


def positions(df: DataFrame, order: list) -> DataFrame:
    """Add ``pos``: the 1-based position of each row in a total sort.

    The sort is range-partitioned over the cluster; each row's position is
    its index within its sorted partition plus the sizes of the partitions
    before it.  Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    from cinemetric import workspace

    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    stored = workspace.materialize(sorted_df, "sorted")
    counts = sorted(
        (r["_pid"], r["n"]) for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        stored.join(F.broadcast(off), "_pid")
        .withColumn("pos", F.col("_off") + within + F.lit(1))
        .drop("_pid", "_mid", "_off")
    )


def top_k_with_ties(weights: DataFrame, weight: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger weight) is at most ``k``.

    The k-th largest weight is found with a bounded top-k; the rank of each
    surviving row is computed over the distinct surviving weights only, of
    which there are at most k.
    """
    kth = weights.orderBy(F.col(weight).desc_nulls_last()).limit(k).agg(F.min(weight).alias("w")).first()["w"]
    if kth is None:
        return weights.withColumn("rank", F.lit(None).cast("int")).limit(0)
    kept = weights.where(F.col(weight) >= F.lit(kth))
    levels = kept.groupBy(weight).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col(weight).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(weight, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + F.lit(1)).cast("int").alias("rank"))
    return kept.join(F.broadcast(levels), weight)


def argmin_row(df: DataFrame, value: str, order: list[str]) -> DataFrame:
    """First row with the smallest non-null ``value``, ties broken by ``order``."""
    return df.where(F.col(value).isNotNull()).orderBy(F.col(value).asc(), *[F.col(c).asc() for c in order]).limit(1)
