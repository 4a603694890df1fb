"""Questions over the stored ratings as they are (before the holdout split).

"Valid ratings" are non-null ratings within [0.5, 5] with identical rows
counted once; jobs that speak of rows count every stored row, copies and
invalid values included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions import numeric, timefn
from cinemetric.operators import aggregates, relational, trend
from cinemetric.plans.prepare import valid_ratings
from cinemetric.sources import tables

RATING_COLUMNS = ["user_id", "film_id", "rating", "ts"]
ROW_KEY = ["user_id", "film_id", "ts"]


def _ratings(spark, data_dir):
    return tables.ratings(spark, data_dir)


def _valid(spark, data_dir):
    return valid_ratings(_ratings(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all valid ratings and their count."""
    return aggregates.global_mean(_valid(spark, data_dir), "rating")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct users and films (a null counts as one value)."""
    r = _ratings(spark, data_dir)
    return r.agg(
        aggregates.distinct_count("user_id").cast("long").alias("n_users"),
        aggregates.distinct_count("film_id").cast("long").alias("n_films"),
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per film, copies counted."""
    return aggregates.group_count(_ratings(spark, data_dir), "film_id")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid rating per user and the number of valid ratings."""
    return aggregates.group_mean(_valid(spark, data_dir), "user_id", "rating")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, extremes, exact quartiles and mean of every column of the ratings."""
    return aggregates.column_summary(_ratings(spark, data_dir), RATING_COLUMNS)


def histogram_by_width(spark: SparkSession, data_dir: str, width: float = 50) -> DataFrame:
    """Histogram of the number of stored rows per film, bins of ``width``."""
    counts = aggregates.group_count(_ratings(spark, data_dir), "film_id", "n")
    return aggregates.histogram_by_width(counts, "n", width)


def histogram_by_count(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of users' mean valid rating in ``bins`` bins over its range."""
    means = aggregates.group_mean(_valid(spark, data_dir), "user_id", "rating")
    return aggregates.histogram_by_count(means, "mean_rating", bins)


def weekly_means(valid: DataFrame) -> DataFrame:
    return valid.groupBy(timefn.round_to_week("ts").alias("week_ts")).agg(F.avg("rating").alias("mean_rating"))


def smooth_trend(spark: SparkSession, data_dir: str, span: float = 0.75) -> DataFrame:
    """Weekly mean valid rating and its local quadratic trend, every week weighted equally."""
    return trend.smooth_series(weekly_means(_valid(spark, data_dir)), [], "week_ts", "mean_rating", span)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """First rows of the ratings by user, film and time."""
    p = relational.preview_rows(_ratings(spark, data_dir), ROW_KEY, n)
    return p.select("pos", *RATING_COLUMNS)


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its position by rating descending (nulls last), then row key."""
    order = [F.col("rating").desc_nulls_last(), *[F.col(c).asc() for c in ROW_KEY]]
    return relational.positions(_ratings(spark, data_dir), order).select("pos", *RATING_COLUMNS)


def top_k_with_ties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Films ranked k or better by stored rows, ties at the cut included."""
    counts = aggregates.group_count(_ratings(spark, data_dir), "film_id")
    return relational.top_k_with_ties(counts, "n_ratings", k).select("film_id", "n_ratings", "rank")


def argmin_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the lowest mean valid rating; the smallest user id on a tie."""
    means = aggregates.group_mean(_valid(spark, data_dir), "user_id", "rating")
    return relational.argmin_row(means, "mean_rating", ["user_id"]).select("user_id", "mean_rating")


def clamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored rating limited to [0, 5]; null stays null."""
    r = _ratings(spark, data_dir)
    return r.select("user_id", "film_id", "ts", "rating", numeric.clamp_range("rating", 0.0, 5.0).alias("clamped"))


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual and squared error of each valid rating against the mean valid rating."""
    v = _valid(spark, data_dir)
    mu = v.agg(F.avg("rating")).first()[0]
    res = numeric.residual("rating", F.lit(mu))
    return v.select(*ROW_KEY, res.alias("residual"), numeric.squared(res).alias("squared"))


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with a non-null ``usable`` flag (valid rating or not)."""
    r = _ratings(spark, data_dir)
    return r.select(*ROW_KEY, "rating", numeric.is_valid_rating("rating").alias("usable"))


def filter_group_size(spark: SparkSession, data_dir: str, min_count: int = 1000) -> DataFrame:
    """Stored rows of films with strictly more than ``min_count`` rows."""
    return relational.filter_group_size(_ratings(spark, data_dir), "film_id", min_count).select(*RATING_COLUMNS)


def join_left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the catalogue title and genres (null when the film is unknown)."""
    f = tables.films(spark, data_dir).select("film_id", "title", "genres")
    return relational.left_enrich(_ratings(spark, data_dir), f, "film_id").select(*RATING_COLUMNS, "title", "genres")


def join_anti_rows(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Stored rows equal to no row rated in calendar year ``year`` (UTC); copies survive."""
    r = _ratings(spark, data_dir)
    lo = timefn.day_start_epoch(F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    hi = timefn.day_start_epoch(F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))
    right = r.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return relational.anti_rows(r, right, RATING_COLUMNS).select(*RATING_COLUMNS)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times as UTC wall-clock timestamps without time zone."""
    r = _ratings(spark, data_dir)
    return r.select("user_id", "film_id", "ts", timefn.epoch_to_timestamp("ts").alias("rated_at"))


def round_to_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating times rounded to the nearest Sunday 00:00 UTC."""
    r = _ratings(spark, data_dir)
    return r.select("user_id", "film_id", "ts", timefn.round_to_week("ts").alias("week_ts"))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: stored rows, valid ratings, first and last rating time, mean valid rating.

    Copies are collapsed first (keeping their multiplicity), so one
    partially aggregated pass feeds the per-user aggregate.
    """
    r = _ratings(spark, data_dir)
    rows = r.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    valid = numeric.is_valid_rating("rating")
    return rows.groupBy("user_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.when(valid, 1)).cast("long").alias("n_valid"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"),
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str, precision: int = 13) -> DataFrame:
    """Distinct raters per film from a theta sketch of ``2 ** precision`` hashes.

    A sketch that is not yet full is exact; beyond, the standard error is
    about ``2 ** (-precision / 2)``, or 1.1 %.
    """
    sketch = F.theta_sketch_agg("user_id", precision)
    return _ratings(spark, data_dir).groupBy("film_id").agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("n_users_approx")
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of rating time per film from a mergeable quantile sketch.

    Each value is a rating time of the film whose rank is within
    ``1 / accuracy`` of the requested rank.
    """
    r = _ratings(spark, data_dir)
    q = r.groupBy("film_id").agg(F.percentile_approx("ts", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("film_id", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


# Reference SQL (DuckDB dialect, tables as views named after them).
_VALID = "SELECT DISTINCT user_id, film_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5"
_WEEK = "ts + 302400 - (((ts + 43200) % 604800) + 604800) % 604800"

GLOBAL_MEAN_SQL = f"SELECT avg(rating) AS mean_rating, count(*) AS n FROM ({_VALID})"

DISTINCT_COUNTS_SQL = """
SELECT CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_users,
       CAST(count(DISTINCT film_id) + max(CASE WHEN film_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_films
FROM ratings
"""

GROUP_COUNT_SQL = "SELECT film_id, count(*) AS n_ratings FROM ratings GROUP BY film_id"

GROUP_MEAN_SQL = f"SELECT user_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM ({_VALID}) GROUP BY user_id"

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max,
       avg(CAST({c} AS DOUBLE)) AS mean FROM ratings"""
    for c in RATING_COLUMNS
)


def histogram_sql(values_sql: str, width_sql: str) -> str:
    """Histogram of column ``x`` of ``values_sql`` with bin width ``width_sql`` (over m, M)."""
    return f"""
WITH v AS ({values_sql}),
mm AS (SELECT CAST(min(x) AS DOUBLE) AS m, CAST(max(x) AS DOUBLE) AS mx FROM v),
p AS (SELECT {width_sql} AS w, m FROM mm),
b AS (SELECT CAST(greatest(ceil(CAST(x AS DOUBLE) / w - 0.5 - 1e-8), floor(m / w + 0.5)) AS BIGINT) AS b
      FROM v CROSS JOIN p WHERE x IS NOT NULL),
c AS (SELECT b, count(*) AS n FROM b GROUP BY b),
r AS (SELECT range AS b FROM range((SELECT min(b) FROM c), (SELECT max(b) FROM c) + 1))
SELECT (r.b - 0.5) * p.w AS bin_lo, (r.b + 0.5) * p.w AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM r CROSS JOIN p LEFT JOIN c ON c.b = r.b
"""


HISTOGRAM_BY_WIDTH_SQL = histogram_sql("SELECT count(*) AS x FROM ratings GROUP BY film_id", "CAST(50 AS DOUBLE)")

HISTOGRAM_BY_COUNT_SQL = histogram_sql(
    f"SELECT avg(rating) AS x FROM ({_VALID}) GROUP BY user_id", "(mx - m) / 29"
)


def loess_sql(points_sql: str, series: str | None = None, span: float = 0.75) -> str:
    """LOESS trend of points (``s``, ``x``, ``y``) per series ``s`` (or one series)."""
    s = series or "CAST(1 AS INTEGER)"
    same = "a.s IS NOT DISTINCT FROM b.s"
    return f"""
WITH pts AS (SELECT {s} AS s, x, y FROM ({points_sql})),
n AS (SELECT s, CAST(floor({span} * count(*)) AS BIGINT) AS q FROM pts GROUP BY s),
d AS (SELECT a.s, a.x AS x0, b.x, b.y, CAST(abs(b.x - a.x) AS DOUBLE) AS dist,
             row_number() OVER (PARTITION BY a.s, a.x ORDER BY abs(b.x - a.x)) AS rk
      FROM pts AS a JOIN pts AS b ON {same}),
h AS (SELECT d.s, d.x0, d.dist AS h FROM d JOIN n ON d.s IS NOT DISTINCT FROM n.s AND d.rk = n.q),
u AS (SELECT d.s, d.x0, d.y, (d.x - d.x0) / h.h AS u FROM d JOIN h ON d.s IS NOT DISTINCT FROM h.s AND d.x0 = h.x0
      WHERE h.h > 0),
w AS (SELECT s, x0, y, u, CASE WHEN abs(u) < 1 THEN power(1 - power(abs(u), 3), 3) ELSE 0 END AS w FROM u),
m AS (SELECT s, x0, sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3,
             sum(w * u * u * u * u) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2,
             count(*) FILTER (WHERE w > 0) AS npos FROM w GROUP BY s, x0),
f AS (SELECT *, s2 * s4 - s3 * s3 AS ca, s2 * s3 - s1 * s4 AS cb, s1 * s3 - s2 * s2 AS cc FROM m)
SELECT p.s, p.x, p.y,
       CASE WHEN f.npos >= 3 AND (ca * s0 + cb * s1 + cc * s2) <> 0
            THEN (ca * t0 + cb * t1 + cc * t2) / (ca * s0 + cb * s1 + cc * s2) END AS trend
FROM pts AS p LEFT JOIN f ON p.s IS NOT DISTINCT FROM f.s AND p.x = f.x0
"""


SMOOTH_TREND_SQL = (
    "SELECT x AS week_ts, y AS mean_rating, trend FROM ("
    + loess_sql(f"SELECT {_WEEK} AS x, avg(rating) AS y FROM ({_VALID}) GROUP BY 1")
    + ")"
)

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id, film_id, ts) AS INTEGER) AS pos, user_id, film_id, rating, ts
FROM ratings ORDER BY user_id, film_id, ts LIMIT 6
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST, user_id, film_id, ts) AS pos, user_id, film_id, rating, ts
FROM ratings
"""

TOP_K_WITH_TIES_SQL = """
SELECT film_id, n_ratings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT film_id, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC) AS rank FROM ratings GROUP BY film_id)
WHERE rank <= 10
"""

ARGMIN_ROW_SQL = f"""
SELECT user_id, avg(rating) AS mean_rating FROM ({_VALID}) GROUP BY user_id ORDER BY mean_rating, user_id LIMIT 1
"""

CLAMP_RANGE_SQL = """
SELECT user_id, film_id, ts, rating,
       CASE WHEN rating > 5 THEN 5.0 WHEN rating < 0 THEN 0.0 ELSE rating END AS clamped FROM ratings
"""

ROW_ERRORS_SQL = f"""
WITH v AS ({_VALID}), mu AS (SELECT avg(rating) AS mu FROM v)
SELECT user_id, film_id, ts, rating - mu AS residual, (rating - mu) * (rating - mu) AS squared FROM v CROSS JOIN mu
"""

PARTITION_ROWS_SQL = """
SELECT user_id, film_id, ts, rating, coalesce(rating BETWEEN 0.5 AND 5, false) AS usable FROM ratings
"""

FILTER_GROUP_SIZE_SQL = """
SELECT user_id, film_id, rating, ts FROM ratings
WHERE film_id IN (SELECT film_id FROM ratings GROUP BY film_id HAVING count(*) > 1000)
"""

JOIN_LEFT_ENRICH_SQL = """
SELECT r.user_id, r.film_id, r.rating, r.ts, f.title, f.genres FROM ratings AS r LEFT JOIN films AS f USING (film_id)
"""

JOIN_ANTI_ROWS_SQL = """
SELECT l.user_id, l.film_id, l.rating, l.ts FROM ratings AS l
WHERE NOT EXISTS (
  SELECT 1 FROM ratings AS r
  WHERE r.ts >= 1451606400 AND r.ts < 1483228800
    AND r.user_id IS NOT DISTINCT FROM l.user_id AND r.film_id IS NOT DISTINCT FROM l.film_id
    AND r.rating IS NOT DISTINCT FROM l.rating AND r.ts IS NOT DISTINCT FROM l.ts)
"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT user_id, film_id, ts, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts) AS TIMESTAMP) AS rated_at FROM ratings
"""

ROUND_TO_WEEK_SQL = f"SELECT user_id, film_id, ts, {_WEEK} AS week_ts FROM ratings"

USER_ACTIVITY_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT user_id, film_id, rating, ts FROM ratings)
SELECT a.user_id, a.n_rows, coalesce(v.n_valid, 0) AS n_valid, a.first_ts, a.last_ts, v.mean_rating
FROM (SELECT user_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM ratings GROUP BY user_id) AS a
LEFT JOIN (SELECT user_id, count(*) AS n_valid, avg(rating) AS mean_rating FROM d
           WHERE rating BETWEEN 0.5 AND 5 GROUP BY user_id) AS v USING (user_id)
"""
