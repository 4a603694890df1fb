"""Profiles of the training rows of the holdout split.

Where an analyst would draw a chart, these jobs return the table behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.operators import aggregates, relational, trend
from cinemetric.plans.explore import histogram_sql, loess_sql
from cinemetric.plans.prepare import SPLIT_CTES, TRAIN_CTES, holdout_split


def _train(spark, data_dir) -> DataFrame:
    return holdout_split(spark, data_dir).training


def item_popularity_histogram(spark: SparkSession, data_dir: str, width: float = 50) -> DataFrame:
    """Distribution of training ratings per film, bins of ``width``."""
    counts = aggregates.group_count(_train(spark, data_dir), "film_id", "n")
    return aggregates.histogram_by_width(counts, "n", width)


def item_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Distribution of films' mean training rating in ``bins`` bins."""
    means = aggregates.group_mean(_train(spark, data_dir), "film_id", "rating")
    return aggregates.histogram_by_count(means, "mean_rating", bins)


def user_mean_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Distribution of users' mean training rating in ``bins`` bins."""
    means = aggregates.group_mean(_train(spark, data_dir), "user_id", "rating")
    return aggregates.histogram_by_count(means, "mean_rating", bins)


def most_rated_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated titles with ties; films sharing a title merge."""
    counts = aggregates.group_count(_train(spark, data_dir), "title")
    return relational.top_k_with_ties(counts, "n_ratings", k).select("title", "n_ratings", "rank")


def weekly_rating_trend(spark: SparkSession, data_dir: str, span: float = 0.75) -> DataFrame:
    """Mean training rating per week and its local quadratic trend."""
    weekly = _train(spark, data_dir).groupBy("week_ts").agg(F.avg("rating").alias("mean_rating"))
    return trend.smooth_series(weekly, [], "week_ts", "mean_rating", span)


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all training ratings per release year (null is one group)."""
    return _train(spark, data_dir).groupBy("release_year").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def popular_genre_means(spark: SparkSession, data_dir: str, min_count: int = 100000) -> DataFrame:
    """Mean training rating per genre combination with more than ``min_count`` ratings.

    The size filter is a HAVING on the grouped result; the surviving groups
    (at most rows / min_count of them) are ranked by mean.
    """
    g = (
        _train(spark, data_dir)
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .where(F.col("n_ratings") > F.lit(min_count))
    )
    w = Window.orderBy(F.col("mean_rating").asc(), F.col("genres").asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def single_genres(df: DataFrame) -> DataFrame:
    """One row per (rating, distinct single genre of its film)."""
    listed = df.where(F.col("genres").isNotNull() & (F.col("genres") != F.lit("(no genres listed)")))
    return listed.withColumn("genre", F.explode(F.array_distinct(F.split("genres", "[|]"))))


def single_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating per single genre, each rating counted once per genre of its film."""
    return (
        single_genres(_train(spark, data_dir))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def genre_weekly_trends(spark: SparkSession, data_dir: str, span: float = 0.75) -> DataFrame:
    """Weekly mean rating and its trend for every genre combination, smoothed in parallel."""
    weekly = _train(spark, data_dir).groupBy("genres", "week_ts").agg(F.avg("rating").alias("mean_rating"))
    return trend.smooth_series(weekly, ["genres"], "week_ts", "mean_rating", span)


# Reference SQL (DuckDB dialect) over the training rows of the split.
_TR = SPLIT_CTES + TRAIN_CTES


def _on_training(body: str) -> str:
    return _TR + ", res AS (" + body + ") SELECT * FROM res"


ITEM_POPULARITY_HISTOGRAM_SQL = _on_training(
    histogram_sql("SELECT count(*) AS x FROM tr GROUP BY film_id", "CAST(50 AS DOUBLE)")
)

ITEM_MEAN_HISTOGRAM_SQL = _on_training(histogram_sql("SELECT avg(rating) AS x FROM tr GROUP BY film_id", "(mx - m) / 29"))

USER_MEAN_HISTOGRAM_SQL = _on_training(histogram_sql("SELECT avg(rating) AS x FROM tr GROUP BY user_id", "(mx - m) / 29"))

MOST_RATED_TITLES_SQL = _on_training(
    """SELECT title, n_ratings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT title, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC) AS rank FROM tr GROUP BY title)
WHERE rank <= 10"""
)

WEEKLY_RATING_TREND_SQL = _on_training(
    "SELECT x AS week_ts, y AS mean_rating, trend FROM ("
    + loess_sql("SELECT week_ts AS x, avg(rating) AS y FROM tr GROUP BY week_ts")
    + ")"
)

MEAN_BY_RELEASE_YEAR_SQL = _on_training(
    "SELECT release_year, avg(rating) AS mean_rating, count(*) AS n_ratings FROM tr GROUP BY release_year"
)

POPULAR_GENRE_MEANS_SQL = _on_training(
    """SELECT genres, n_ratings, mean_rating,
       CAST(row_number() OVER (ORDER BY mean_rating, genres NULLS LAST) AS INTEGER) AS rank
FROM (SELECT genres, count(*) AS n_ratings, avg(rating) AS mean_rating FROM tr GROUP BY genres HAVING count(*) > 100000)"""
)

SINGLE_GENRE_MEANS_SQL = _on_training(
    """SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating FROM (
  SELECT rating, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM tr
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
GROUP BY genre"""
)

GENRE_WEEKLY_TRENDS_SQL = _on_training(
    "SELECT s AS genres, x AS week_ts, y AS mean_rating, trend FROM ("
    + loess_sql("SELECT genres AS g, week_ts AS x, avg(rating) AS y FROM tr GROUP BY genres, week_ts", series="g")
    + ")"
)
