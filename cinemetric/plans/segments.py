"""Segments of users who like the same genres."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.plans.ingest import dedupe_rating_events
from cinemetric.plans.profile import single_genres
from cinemetric.sources import tables

#: A user sits well if no other segment's mean is nearer than their own by more than this share.
SLACK = 0.01
#: Share of users who may sit badly when the segments are taken as settled.
UNSETTLED = 0.005


def genre_tastes(ratings: DataFrame, films: DataFrame, lam: float = 4.8) -> tuple[DataFrame, list[str]]:
    """Each user's taste for every genre, as columns ``t0, t1, ...``, and the genres in that order.

    Taste is the mean deviation from the user's own mean over their films of a
    genre, shrunk by ``lam`` for few films.  ``ratings`` has one row per user and
    film.  All sums of a user come from one grouping, with a column per genre;
    the catalogue's list of genres is short.
    """
    genres = sorted(r["genre"] for r in single_genres(films).select("genre").distinct().collect())
    rated = ratings.join(films.select("film_id", F.split("genres", "[|]").alias("genres")), "film_id", "left")
    sums = [F.avg("rating").alias("mean")]
    for i, genre in enumerate(genres):
        own = F.when(F.array_contains("genres", genre), F.col("rating"))
        sums += [F.sum(own).alias(f"s{i}"), F.count(own).alias(f"n{i}")]
    tastes = [
        F.when(F.col(f"n{i}") > 0, F.round((F.col(f"s{i}") - F.col(f"n{i}") * F.col("mean")) / (F.col(f"n{i}") + F.lit(float(lam))), 9))
        .otherwise(0.0)
        .alias(f"t{i}")
        for i in range(len(genres))
    ]
    return rated.groupBy("user_id").agg(*sums).select("user_id", *tastes), genres


def _distance(columns: list[str], center: list[float]) -> Column:
    return F.sqrt(reduce(Column.__add__, [(F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(columns, center)], F.lit(0.0)))


def _nearest(columns: list[str], centers: list[list[float]]) -> Column:
    """Distance to the nearest centre and its number; the first one on a tie."""
    return F.array_min(F.array(*[F.struct(_distance(columns, c).alias("far"), F.lit(i).alias("segment")) for i, c in enumerate(centers)]))


def divide(tastes: DataFrame, columns: list[str], k: int = 8, rounds: int = 100) -> tuple[DataFrame, list[list[float]]]:
    """Divide rows into ``k`` segments around their means; returns ``tastes`` with ``segment``, and the means.

    K-means finds the first centres.  Rows and means are then fitted to each
    other until nearly all rows sit in their nearest segment.  An empty segment
    is given the row that is farthest from its own centre.  With fewer than
    ``k`` different rows there are as many segments as rows that differ.
    """
    if not columns or tastes.isEmpty():
        return tastes.withColumn("segment", F.lit(0)), [[0.0] * len(columns)]
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(tastes)
    centers = [c.tolist() for c in KMeans(k=k, seed=1, maxIter=40).fit(vectors.select("features")).clusterCenters()] if k > 1 else []
    centers = centers or [[0.0] * len(columns)]
    before = None
    for _ in range(rounds):
        near = tastes.withColumn("near", _nearest(columns, centers))
        badly = F.lit(1)
        if before:
            old = F.element_at(F.array(*[_distance(columns, c) for c in centers]), F.col("old.segment") + 1)
            near = near.withColumn("old", _nearest(columns, before))
            badly = F.when(old * (1 - SLACK) > F.col("near.far"), 1).otherwise(0)
        found = near.groupBy("near.segment").agg(
            F.count("*").alias("n"),
            F.sum(badly).alias("badly"),
            F.max(F.struct("near.far", F.array(*columns).alias("row"))).alias("last"),
            F.array(*map(F.avg, columns)).alias("mean"),
        ).collect()
        if before and sum(r["badly"] for r in found) <= UNSETTLED * sum(r["n"] for r in found):
            return tastes.withColumn("segment", _nearest(columns, before)["segment"]), centers
        means = [list(r["mean"]) for r in sorted(found, key=lambda r: r["segment"])]
        last = max((r["last"] for r in found), key=lambda x: x["far"])
        if len(means) < k and last["far"] > 1e-9:
            before, centers = None, [*means, list(last["row"])]
        else:
            before, centers = (centers if len(means) == len(centers) else None), means
    return tastes.withColumn("segment", _nearest(columns, centers)["segment"]), centers


def user_segments(spark: SparkSession, data_dir: str, k: int = 8, lam: float = 4.8, target: str | None = None) -> DataFrame:
    """Put every user into one of ``k`` segments of similar genre taste, by their latest ratings.

    Each segment's number of users and mean taste per genre are written to
    ``target``, or beside the job's other tables.
    """
    ratings = dedupe_rating_events(spark, data_dir).select("user_id", "film_id", "rating")
    tastes, genres = genre_tastes(ratings, tables.films(spark, data_dir), lam)
    columns = [f"t{i}" for i in range(len(genres))]
    placed, _ = divide(workspace.materialize(tastes, "genre-tastes"), columns, k)
    placed = workspace.materialize(placed, "user-segments")
    tastes_of = [F.struct(F.lit(g).alias("genre"), F.avg(c).alias("mean_taste")) for g, c in zip(genres, columns)]
    profile = placed.groupBy("segment").agg(F.count("*").alias("n_users"), F.array(*tastes_of).alias("tastes"))
    workspace.publish(profile, target or workspace.table_path(spark, "segment-profiles"))
    return placed.select("user_id", "segment")
