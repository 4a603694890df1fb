"""Repeatable stratified holdout with cold-start repair.

The draw cuts a numeric label into at most four strata at its quartiles and,
within each stratum of n rows, holds out the ``ceil(fraction * n)`` rows
with the smallest md5 digest of ``'seed:user:film:ts'``.  The digest does
not depend on partitioning and is reproducible in any SQL engine.

No window spans a stratum: counts per first digits tell where the digest
cut-off of each stratum lies, and
:func:`cinemetric.operators.order_stats.kth_smallest` finds it among the rows
there, after which "drawn" is a plain comparison applied row by row.

The repair then returns to training every drawn row whose user or film
occurs in no undrawn row, judged against the undrawn rows as they stood
before any row moved, so no validation row has an unseen user or film.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.operators.order_stats import kth_smallest

ROW_KEY = ("user_id", "film_id", "ts")

#: Hex digits of a digest that place its row among the others.
LEAD = 3


def quartile_strata(df: DataFrame, label: str = "rating", frequency=1):
    """Stratum expression of ``label`` from its minimum and interpolated quartiles.

    ``frequency`` may be a column telling how many rows each row stands for.
    """
    row = df.agg(
        F.min(label).alias("q0"),
        F.percentile(F.col(label), [0.25, 0.5, 0.75], frequency).alias("q"),
    ).first()
    q0 = row["q0"]
    if q0 is None:
        return F.lit(0)
    q1, q2, q3 = row["q"]
    r = F.col(label)

    def step(hi, lo):
        return F.when((r > F.lit(hi)) & F.lit(hi > lo), 1).otherwise(0)

    return (step(q1, q0) + step(q2, q1) + step(q3, q2)).cast("int")


def draw_digest(seed, cols: list[str]) -> "F.Column":
    """Lowercase hex md5 of 'seed:c1:c2:...' with integers as decimal text."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def draw_lead(seed, cols=ROW_KEY) -> "F.Column":
    """The first digits of the digest, which settle the draw of nearly every row."""
    return F.substring(draw_digest(seed, list(cols)), 1, LEAD)


def quota(n: int, fraction) -> int:
    """ceil(fraction * n), computed exactly."""
    return int(math.ceil(Decimal(str(fraction)) * n))


def stratified_draw(
    df: DataFrame,
    label: str = "rating",
    seed=1,
    fraction=0.1,
    row_key: tuple[str, ...] = ROW_KEY,
    lead: str | None = None,
) -> DataFrame:
    """Add ``stratum`` and a non-null ``drawn`` flag to every row.

    ``lead`` may name a column that holds :func:`draw_lead` of every row.  The
    whole digest is then taken only of rows whose first digits are those of
    their stratum's cut-off.  Quartiles, stratum sizes and these first digits
    all come from one count of the rows per label and first digits.
    """
    digest = draw_digest(seed, list(row_key))
    first = F.col(lead) if lead else draw_lead(seed, row_key)
    counts = workspace.materialize(df.groupBy(F.col(label), first.alias("_lead")).agg(F.count("*").alias("_n")), "draw-counts")
    stratum = quartile_strata(counts, label, F.col("_n"))
    sizes: dict = {}
    for s, start, n in sorted(map(tuple, counts.groupBy(stratum, "_lead").agg(F.sum("_n")).collect())):
        sizes.setdefault(s, []).append((start, n))
    edges, ranks = {}, {}
    for s, starts in sizes.items():
        left = quota(sum(n for _, n in starts), fraction)
        for start, n in starts:
            if 0 < left <= n:
                edges[s], ranks[s] = start, left
            left -= n
    with_s = df.withColumn("stratum", stratum)
    if not edges:
        return with_s.withColumn("drawn", F.lit(False))
    edge = F.element_at(_by_stratum(edges), F.col("stratum"))
    near = with_s.where(first == edge).select("stratum", digest.alias("_draw"))
    cut = kth_smallest(workspace.materialize(near, "draw-edges"), "stratum", "_draw", ranks)
    last = F.element_at(_by_stratum(cut), F.col("stratum"))
    return with_s.withColumn("drawn", F.coalesce((first < edge) | ((first == edge) & (digest <= last)), F.lit(False)))


def _by_stratum(values: dict) -> "F.Column":
    return F.create_map(*[x for s, v in sorted(values.items()) for x in (F.lit(s), F.lit(v))])


def repair_cold_start(
    drawn: DataFrame, user: str = "user_id", film: str = "film_id", flag: str = "drawn"
) -> DataFrame:
    """Add ``is_validation``: drawn rows whose user and film each occur among undrawn rows.

    Only drawn rows are joined to the (partially aggregated) sets of users
    and films that keep an undrawn row; undrawn rows pass straight through.
    """
    kept = drawn.where(~F.col(flag))
    held = mark_known(drawn.where(F.col(flag)), kept, user, film)
    return kept.withColumn("is_validation", F.lit(False)).unionByName(held)


def mark_known(held: DataFrame, kept: DataFrame, user: str = "user_id", film: str = "film_id") -> DataFrame:
    """Add ``is_validation`` to held-out rows: whether their user and film each occur in ``kept``."""
    users = kept.select(F.col(user).alias("_u")).distinct()
    films = kept.select(F.col(film).alias("_f")).distinct()
    return (
        held.join(users, held[user] == users["_u"], "left")
        .join(films, held[film] == films["_f"], "left")
        .withColumn("is_validation", F.col("_u").isNotNull() & F.col("_f").isNotNull())
        .drop("_u", "_f")
    )


def semi_known(held: DataFrame, training: DataFrame, keys=("user_id", "film_id")) -> DataFrame:
    """Keep held rows whose value of each key occurs in training; one test per key."""
    out = held
    for k in keys:
        out = out.join(training.select(k).distinct(), k, "left_semi")
    return out
