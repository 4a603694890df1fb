"""Exact order statistics without sorting a whole group in one task.

``kth_smallest`` finds, for each group, the k-th smallest value of a
fixed-width sortable text column (such as an md5 digest or an encoded
integer).  It narrows the candidates one block of leading characters at a
time: each round counts rows per (group, prefix), which partially aggregates
before the shuffle and returns at most ``groups * 16**digits`` counts to the
driver.  Once the prefix that holds the k-th value covers few enough rows,
those rows alone are ranked.  The answer is exact for any skew, and no task
ever holds more than ``exact_limit`` rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789abcdef"


def sortable_long_hex(col) -> "F.Column":
    """Fixed-width hex text of a 64-bit integer whose text order is numeric order."""
    return F.lower(F.lpad(F.hex(col.bitwiseXOR(F.lit(-(2**63)))), 16, "0"))


def kth_smallest(
    df: DataFrame,
    group_col: str,
    value_col: str,
    ks: dict,
    digits: int = 3,
    exact_limit: int = 200_000,
) -> dict:
    """Return ``{group: k-th smallest value}`` for each group with k >= 1.

    ``value_col`` must be fixed-width text whose lexicographic order is the
    wanted order.  ``ks`` maps group values to 1-based ranks.
    """
    wanted = {g: [int(k)] for g, k in ks.items() if k and k > 0}
    got = order_statistics(df, group_col, value_col, wanted, digits, exact_limit)
    return {g: got[(g, ks[g])] for g in wanted}


def _prefix_filter(pairs):
    cond = None
    for g, prefix in pairs:
        c = F.col("g") == F.lit(g)
        if prefix:
            c = c & (F.substring("v", 1, len(prefix)) == F.lit(prefix))
        cond = c if cond is None else (cond | c)
    return cond


def order_statistics(
    df: DataFrame,
    group_col: str,
    value_col: str,
    wanted: dict,
    digits: int = 3,
    exact_limit: int = 200_000,
    start: dict | None = None,
) -> dict:
    """Return ``{(group, k): k-th smallest value}`` for every wanted 1-based k of each group.

    ``start`` may give, per group, a prefix that every value of the group
    shares (such as the common prefix of its minimum and maximum), so the
    search skips it.
    """
    start = start or {}
    base = df.select(F.col(group_col).alias("g"), F.col(value_col).alias("v")).where(F.col("v").isNotNull())
    pending = {(g, int(k)): (start.get(g, ""), int(k)) for g, ks in wanted.items() for k in ks}
    result: dict = {}
    while pending:
        pairs = sorted({(g, prefix) for (g, _), (prefix, _) in pending.items()}, key=repr)
        lengths = {g: len(prefix) + digits for g, prefix in pairs}
        blen = F.element_at(F.create_map(*[x for g, n in lengths.items() for x in (F.lit(g), F.lit(n))]), F.col("g"))
        rows = (
            base.where(_prefix_filter(pairs))
            .groupBy("g", F.substring(F.col("v"), F.lit(1), blen).alias("p"))
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.length("v")).alias("w"))
            .collect()
        )
        buckets: dict = {}
        for r in rows:
            buckets.setdefault(r["g"], []).append((r["p"], r["n"], r["w"]))
        finish, nxt = {}, {}
        for (g, k), (prefix, k_left) in pending.items():
            seen, chosen = 0, None
            for p, n, width in sorted(buckets.get(g, [])):
                if not p.startswith(prefix):
                    continue
                if seen + n >= k_left:
                    chosen = (p, n, width)
                    break
                seen += n
            if chosen is None:
                raise ValueError(f"group {g!r} has fewer than {k} values")
            p, n, width = chosen
            if width <= len(p):
                # All values of the bucket equal its prefix; there is nothing to rank.
                result[(g, k)] = p
            elif n <= exact_limit:
                finish[(g, k)] = (p, k_left - seen)
            else:
                nxt[(g, k)] = (p, k_left - seen)
        if finish:
            by_bucket: dict = {}
            for (g, k), (p, k_left) in finish.items():
                by_bucket.setdefault((g, p), set()).add(k_left)
            ranks = F.create_map(
                *[x for (g, p), r in by_bucket.items() for x in (F.lit(f"{g}\u0000{p}"), F.array(*[F.lit(v) for v in sorted(r)]))]
            )
            key = F.concat(F.col("g").cast("string"), F.lit("\u0000"), F.col("b"))
            sub = base.where(_prefix_filter(list(by_bucket)))
            sub = sub.select("g", "v", *[F.lit(None).cast("string").alias("b")])
            pick = None
            for (g, p) in by_bucket:
                c = (F.col("g") == F.lit(g)) & (F.substring("v", 1, len(p)) == F.lit(p))
                pick = F.when(c, F.lit(p)) if pick is None else pick.when(c, F.lit(p))
            sub = sub.withColumn("b", pick)
            w = Window.partitionBy("g", "b").orderBy("v")
            picked = (
                sub.withColumn("rn", F.row_number().over(w))
                .where(F.array_contains(F.element_at(ranks, key), F.col("rn")))
                .select("g", "b", "rn", "v")
                .collect()
            )
            found = {(r["g"], r["b"], r["rn"]): r["v"] for r in picked}
            for (g, k), (p, k_left) in finish.items():
                result[(g, k)] = found[(g, p, k_left)]
        pending = nxt
    return result
