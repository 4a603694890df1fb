"""Ratings in their time: the catalogue as it was, and sittings of a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.text import extract_release_year
from cinemetric.functions.timefn import catalogue_day, day_start_epoch
from cinemetric.plans.ingest import INGEST_CATALOGUE_LINES_SQL, ingest_catalogue_lines
from cinemetric.plans.prepare import ENRICHED_SQL, enriched_table, valid_ratings
from cinemetric.sources import tables

RATED = ("user_id", "film_id", "rating", "ts")
DAY_SECONDS = 86400


def catalogue_versions(films: DataFrame, lines: DataFrame) -> DataFrame:
    """Each film's versions with the time span ``[since, until)`` in which they hold.

    The stored row holds from the beginning, a delivered line from 00:00 UTC of
    the date in its archive path; lines without a date are no version.  Of
    several on one date the highest line number counts, then the greatest
    archive path.  Open ends are null.
    """
    day = day_start_epoch(catalogue_day("archive"))
    last = F.max(F.struct("line_no", "archive", "title", F.nullif("genres", F.lit("")).alias("genres"))).alias("last")
    delivered = lines.withColumn("since", day).where("since IS NOT NULL").groupBy("film_id", "since").agg(last)
    stored = films.select("film_id", "title", "genres")
    versions = stored.unionByName(delivered.select("film_id", "since", "last.*"), allowMissingColumns=True)
    until = F.lead("since").over(Window.partitionBy("film_id").orderBy(F.col("since").asc_nulls_first()))
    return versions.withColumn("until", until)


def as_of_rating(ratings: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each rating the version of its film that held at ``ts``; nulls if there was none.

    At most one version holds at any time, so the join keeps the number of rows.
    """
    v = versions.withColumnRenamed("film_id", "_film")
    holds = (F.col("since").isNull() | (F.col("since") <= F.col("ts"))) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    joined = ratings.join(v, (F.col("film_id") == F.col("_film")) & holds, "left")
    return joined.select(*RATED, "title", "genres", extract_release_year("title").alias("release_year"), "archive", "line_no")


def enrich_as_of_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with the film title and genres that the catalogue held when it was given."""
    versions = catalogue_versions(tables.films(spark, data_dir), ingest_catalogue_lines(spark, data_dir))
    return as_of_rating(enriched_table(spark, data_dir).select(*RATED), versions)


def _join_neighbours(spans: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Join spans of a group that follow each other within ``gap`` seconds, and number them."""
    order = Window.partitionBy(*by).orderBy("start_ts")
    apart = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(order) > gap, F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("int")).withColumn("session_no", F.sum("_apart").over(order).cast("int"))
    return numbered.groupBy(*by, "session_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
    )


def sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Sittings of each user: ratings that follow each other within ``gap`` seconds.

    First the ratings of one day are joined, then the day's sittings with those
    of the next one.  So a user with very many ratings is spread over tasks by
    day, and of each day only its few sittings meet in one place.
    """
    moments = ratings.groupBy("user_id", F.col("ts").alias("start_ts")).agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    spans = moments.withColumn("end_ts", F.col("start_ts")).withColumn("day", F.floor(F.col("start_ts") / DAY_SECONDS))
    days = _join_neighbours(spans, ["user_id", "day"], gap).drop("day", "session_no")
    mean = (F.col("total") / F.col("n_ratings")).alias("mean_rating")
    return _join_neighbours(days, ["user_id"], gap).select("user_id", "session_no", "start_ts", "end_ts", "n_ratings", mean)


def rating_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """How much each user rates at a time, and how high, sitting by sitting."""
    return sessions(valid_ratings(tables.ratings(spark, data_dir)), gap)


# Reference SQL (DuckDB dialect).
ENRICH_AS_OF_RATING_SQL = f"""
WITH v AS (
  SELECT film_id, title, genres, NULL AS archive, NULL AS line_no, -9223372036854775808 AS since FROM films
  UNION ALL
  SELECT film_id, title, nullif(genres, ''), archive, line_no, epoch(CAST(regexp_extract(archive, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)) AS since
  FROM ({INGEST_CATALOGUE_LINES_SQL}) WHERE regexp_matches(archive, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT r.user_id, r.film_id, r.rating, r.ts, v.title, v.genres,
       nullif(regexp_extract(v.title, '[(]([^()]+)[)]$', 1), '') AS release_year, v.archive, v.line_no
FROM ({ENRICHED_SQL}) AS r LEFT JOIN v ON v.film_id = r.film_id AND v.since <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.film_id, r.ts
                           ORDER BY v.since DESC NULLS LAST, v.line_no DESC NULLS LAST, v.archive DESC NULLS LAST) = 1
"""

RATING_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, film_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS apart FROM r),
n AS (SELECT *, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT user_id, CAST(k AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM n GROUP BY user_id, k
"""
