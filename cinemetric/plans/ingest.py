"""Ingest raw deliveries and keep the stored tables clean.

Rating deliveries are archives of ``user::film::rating::ts`` lines; the
catalogue delivery is a set of ``film::title::genres`` lines.  Every job
accounts for every line: it is either returned or written to a quarantine
table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.functions import numeric, text, timefn
from cinemetric.operators import relational
from cinemetric.sources import lines as L
from cinemetric.sources import tables

EVENT_COLUMNS = ["archive", "line_no", "user_id", "film_id", "rating", "ts"]
EVENT_KEY = ["user_id", "film_id", "ts"]


def parse_rating_deliveries(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (good typed events, quarantined lines with a reason)."""
    parsed = L.parse_rating_line(delivered)
    good = parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("archive", "line_no", "line", "reason")
    return good, bad


def _ingested(spark: SparkSession, data_dir: str):
    def build():
        # One pass: every line is parsed once and written either to the
        # events partition or to the quarantine partition of one table.
        parsed = L.parse_rating_line(tables.rating_lines(spark, data_dir)).withColumn(
            "quarantined", F.col("reason").isNotNull()
        )
        stored = workspace.materialize(
            parsed.select(*EVENT_COLUMNS, "line", "reason", "quarantined"), "delivered-lines", partition_by=["quarantined"]
        )
        q = F.col("quarantined").cast("boolean")
        return stored.where(~q).select(*EVENT_COLUMNS), stored.where(q).select("archive", "line_no", "line", "reason")

    sig = workspace.input_signature([tables.path_of(data_dir, "rating_lines")])
    return workspace.remembered(spark, ("ingest-ratings", sig), build)


def ingest_rating_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every good delivered line; bad lines are written to quarantine."""
    return _ingested(spark, data_dir)[0]


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingested(spark, data_dir)[1]


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line read leniently as four typed columns."""
    return L.scan_rating_fields(tables.rating_lines(spark, data_dir)).select(
        "archive", "line_no", *L.RATING_FIELDS
    )


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with every '::' replaced by a tab."""
    r = tables.rating_lines(spark, data_dir)
    return r.select("archive", "line_no", text.replace_delimiter("line").alias("text"))


def late_delivery_report(spark: SparkSession, data_dir: str, late_days: int = 7) -> DataFrame:
    """Per delivery day: events, events more than ``late_days`` old on arrival, worst lateness in days."""
    ev = ingest_rating_archives(spark, data_dir)
    day = timefn.delivery_day("archive")
    lateness = timefn.day_start_epoch(day) - F.col("ts")
    return (
        ev.select(day.alias("day"), lateness.alias("_late"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("_late") > F.lit(late_days * 86400), 1)).alias("n_late"),
            (F.max("_late") / F.lit(86400.0)).alias("max_lateness_days"),
        )
    )


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings followed by the delivered events, by column name, duplicates kept."""
    stored = tables.ratings(spark, data_dir)
    delivered = ingest_rating_archives(spark, data_dir).select(*L.RATING_FIELDS)
    return relational.union_rows(stored, delivered).select(*L.RATING_FIELDS)


def earliest_delivery(events: DataFrame) -> DataFrame:
    """One row per event key: the delivered row of the earliest archive, then lowest line."""
    first = F.min(F.struct("archive", "line_no", "rating")).alias("_first")
    return events.groupBy(*EVENT_KEY).agg(first).select(
        F.col("_first.archive").alias("archive"),
        F.col("_first.line_no").alias("line_no"),
        *EVENT_KEY,
        F.col("_first.rating").alias("rating"),
    )


def upsert_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Merge delivered events into stored ratings keyed by (user, film, ts).

    Stored rows win (copies collapse); a new key takes its earliest delivered
    row.  Both tables are summed by key in one pass.
    """
    order = F.struct("delivered", "archive", "line_no", "rating")
    old = stored.select(
        *EVENT_KEY, "rating", F.lit(None).cast("string").alias("archive"), F.lit(None).cast("long").alias("line_no"), F.lit(False).alias("delivered")
    )
    new = events.select(*EVENT_KEY, "rating", "archive", "line_no", F.lit(True).alias("delivered"))
    first = old.unionByName(new).groupBy(*EVENT_KEY).agg(F.min(order).alias("first"))
    source = F.when(F.col("first.delivered"), "delivered").otherwise("existing").alias("source")
    return first.select(*EVENT_KEY, F.col("first.rating").alias("rating"), source)


def upsert_rating_deliveries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stored ratings with the new delivered events merged in.

    With a ``target``, which may be the ratings table itself, the merged
    ratings are also put in its place; running the merge again then leaves
    the same rows.
    """
    merged = upsert_events(tables.ratings(spark, data_dir), ingest_rating_archives(spark, data_dir))
    merged = workspace.materialize(merged.select(*EVENT_KEY, "rating", "source"), "merged-ratings")
    if target:
        workspace.publish(merged.select(*tables.RATINGS_SCHEMA.names), target)
    return merged


def _catalogue(spark: SparkSession, data_dir: str):
    def build():
        parsed = L.parse_catalogue_line(tables.film_lines(spark, data_dir)).withColumn(
            "quarantined", F.col("reason").isNotNull()
        )
        stored = workspace.materialize(parsed, "catalogue-lines", partition_by=["quarantined"])
        q = F.col("quarantined").cast("boolean")
        good = stored.where(~q).select("archive", "line_no", "film_id", "title", "genres", "release_year")
        return good, stored.where(q).select("archive", "line_no", "line", "reason")

    sig = workspace.input_signature([tables.path_of(data_dir, "film_lines")])
    return workspace.remembered(spark, ("ingest-catalogue", sig), build)


def ingest_catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed film rows of every good catalogue line; bad lines go to quarantine."""
    return _catalogue(spark, data_dir)[0]


def catalogue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalogue(spark, data_dir)[1]


def scan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines as three untrimmed text fields."""
    return L.scan_item_fields(tables.film_lines(spark, data_dir)).select("archive", "line_no", "f1", "f2", "f3")


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines as arrays of exactly three fields, taken as stored."""
    f = tables.film_lines(spark, data_dir)
    return f.select("archive", "line_no", text.split_fixed("line", 3).alias("fields"))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first catalogue field, trimmed, as a 64-bit id; null when not a base-10 integer."""
    s = L.scan_item_fields(tables.film_lines(spark, data_dir))
    return s.select("archive", "line_no", text.parse_long(F.trim("f1")).alias("film_id"))


def merge_catalogue(films: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert parsed catalogue lines into the catalogue; the latest line wins per film.

    Lines are ordered by the date in their archive path, then line number, then
    archive path, as in :func:`catalogue_history`.
    An empty genres field becomes null.  ``changed`` tells whether a film
    was inserted, updated or left unchanged.
    """
    day = timefn.catalogue_day("archive")
    latest = F.max(F.struct(day.alias("d"), "line_no", "archive", "title", "genres")).alias("_w")
    win = lines.groupBy("film_id").agg(latest).select(
        "film_id",
        F.col("_w.title").alias("new_title"),
        F.nullif(F.col("_w.genres"), F.lit("")).alias("new_genres"),
    )
    old = films.select("film_id", F.col("title").alias("old_title"), F.col("genres").alias("old_genres"), F.lit(True).alias("_old"))
    j = old.join(win, "film_id", "full")
    has_new = F.col("new_title").isNotNull()
    changed = (
        F.when(F.col("_old").isNull(), F.lit("inserted"))
        .when(
            has_new
            & ~(F.col("old_title").eqNullSafe(F.col("new_title")) & F.col("old_genres").eqNullSafe(F.col("new_genres"))),
            F.lit("updated"),
        )
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "film_id",
        F.when(has_new, F.col("new_title")).otherwise(F.col("old_title")).alias("title"),
        F.when(has_new, F.col("new_genres")).otherwise(F.col("old_genres")).alias("genres"),
        changed.alias("changed"),
    )


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every film row, with the delivery line that set it.

    A film's versions are its stored catalogue row (no archive) followed by
    each good delivery line naming it, in delivery order: archive date, then
    line number, then archive path.  ``version`` counts from 1, ``changed``
    tells whether title or genres differ from the version before (always
    true for the first), and ``is_current`` marks the last version, the one
    the merge keeps.  An empty genres field is null, as in the merge.

    The window partitions by film, so each partition sorts one film's
    versions; nothing is collected.
    """
    delivered = ingest_catalogue_lines(spark, data_dir).select(
        "film_id", "archive", "line_no", timefn.catalogue_day("archive").alias("_day"), "title",
        F.nullif(F.col("genres"), F.lit("")).alias("genres"),
    )
    stored = tables.films(spark, data_dir).select(
        "film_id", F.lit(None).cast("string").alias("archive"), F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("date").alias("_day"), "title", "genres",
    )
    order = [F.col("_day").asc_nulls_first(), F.col("line_no").asc_nulls_first(), F.col("archive").asc_nulls_first()]
    w = Window.partitionBy("film_id").orderBy(*order)
    prev_title, prev_genres = F.lag("title").over(w), F.lag("genres").over(w)
    same = prev_title.eqNullSafe(F.col("title")) & prev_genres.eqNullSafe(F.col("genres"))
    version = F.row_number().over(w)
    versions = stored.unionByName(delivered).select(
        "film_id", version.alias("version"), "archive", "line_no", "title", "genres",
        (prev_title.isNull() | ~same).alias("changed"),
        F.count(F.lit(1)).over(Window.partitionBy("film_id")).alias("_n"),
    )
    return versions.select(
        "film_id", "version", "archive", "line_no", "title", "genres", "changed",
        (F.col("version") == F.col("_n")).alias("is_current"),
    )


def merge_catalogue_delivery(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The catalogue after the delivery is merged in.

    With a ``target``, which may be the catalogue itself, the merged rows are
    also put in its place; running the merge again then leaves the same rows.
    """
    merged = merge_catalogue(tables.films(spark, data_dir), ingest_catalogue_lines(spark, data_dir))
    merged = workspace.materialize(merged, "merged-catalogue")
    if target:
        workspace.publish(merged.select(*tables.FILMS_SCHEMA.names), target)
    return merged


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film with the release year taken from its title."""
    f = tables.films(spark, data_dir)
    return f.select("film_id", "title", "genres", text.extract_release_year("title").alias("release_year"))


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year (text of the bracket pair ending the title) per film."""
    f = tables.films(spark, data_dir)
    return f.select("film_id", text.extract_release_year("title").alias("release_year"))


def strip_enclosing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For films whose title ends in a bracket pair, empty or not: that pair without its brackets."""
    f = tables.films(spark, data_dir).select("film_id", text.ending_bracket_pair("title").alias("_m"))
    return f.where(F.col("_m").isNotNull()).select("film_id", text.strip_enclosing("_m").alias("inner"))


RULES = ["null_rating", "rating_out_of_range", "not_half_step", "unknown_film", "duplicate_row", "rerated"]


def rule_violations(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Every stored row that breaks a rule, with the rule and how many rows it stands for.

    Copies are collapsed first with their multiplicity, so no step holds a
    group of copies; re-ratings are found from the earliest time per
    (user, film), aggregated before the join back.
    """
    rows = ratings.groupBy("user_id", "film_id", "rating", "ts").agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("user_id", "film_id").agg(F.min("ts").alias("_first_ts"))
    known = films.select("film_id").distinct().withColumn("_known", F.lit(True))
    r = F.col("rating")
    flagged = rows.join(first, ["user_id", "film_id"]).join(known, "film_id", "left")
    def rule(name, cond, n=F.col("copies")):
        return F.when(cond, F.struct(F.lit(name).alias("rule"), n.cast("long").alias("n")))

    in_range = r.between(0.5, 5.0)
    rule_rows = F.array(
        rule("null_rating", r.isNull()),
        rule("rating_out_of_range", r.isNotNull() & ~in_range),
        rule("not_half_step", in_range & (r * 2 != F.floor(r * 2))),
        rule("unknown_film", F.col("_known").isNull()),
        rule("duplicate_row", F.col("copies") > 1, F.col("copies") - 1),
        rule("rerated", F.col("ts") > F.col("_first_ts")),
    )
    return (
        flagged.select("user_id", "film_id", "rating", "ts", F.explode(F.filter(rule_rows, lambda x: x.isNotNull())).alias("v"))
        .select("user_id", "film_id", "rating", "ts", F.col("v.rule").alias("rule"), F.col("v.n").alias("n_rows"))
    )


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows breaking each rule; the offending rows are written to quarantine."""
    bad = workspace.materialize(
        rule_violations(tables.ratings(spark, data_dir), tables.films(spark, data_dir)), "ratings-quarantine"
    )
    counts = bad.groupBy("rule").agg(F.sum("n_rows").alias("n"))
    every = spark.createDataFrame([(x,) for x in RULES], "rule string")
    return every.join(counts, "rule", "left").select("rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))


def dedupe_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid rating per (user, film) with the number of distinct rating times; written."""
    r = tables.ratings(spark, data_dir)
    valid = r.where(numeric.is_valid_rating("rating")).select("user_id", "film_id", "ts", "rating").distinct()
    latest = valid.groupBy("user_id", "film_id").agg(
        F.max(F.struct("ts", "rating")).alias("_l"), F.count_distinct("ts").alias("n_versions")
    )
    out = latest.select(
        "user_id", "film_id", F.col("_l.rating").alias("rating"), F.col("_l.ts").alias("ts"), F.col("n_versions").cast("long")
    )
    return workspace.materialize(out, "deduplicated-ratings")


# Reference SQL (DuckDB dialect, tables as views named after them).
_LINE = "regexp_replace(line, '\\r$', '')"
_F = [f"trim(split_part({_LINE}, '::', {i}), ' ')" for i in range(1, 5)]
_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _int_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END"


def _dec_sql(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END"


_PARSED_LINES = f"""
SELECT archive, line_no, line, len(string_split({_LINE}, '::')) AS nf,
       {_int_sql(_F[0])} AS user_id, {_int_sql(_F[1])} AS film_id, {_dec_sql(_F[2])} AS rating, {_int_sql(_F[3])} AS ts
FROM rating_lines
"""

_GOOD_EVENTS = f"""
SELECT archive, line_no, user_id, film_id, rating, ts FROM ({_PARSED_LINES})
WHERE nf = 4 AND user_id IS NOT NULL AND film_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND rating BETWEEN 0.5 AND 5
"""

INGEST_RATING_ARCHIVES_SQL = _GOOD_EVENTS

SCAN_RATINGS_SQL = f"SELECT archive, line_no, user_id, film_id, rating, ts FROM ({_PARSED_LINES})"

REPLACE_DELIMITER_SQL = "SELECT archive, line_no, replace(line, '::', chr(9)) AS text FROM rating_lines"

LATE_DELIVERY_REPORT_SQL = f"""
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE late > 7 * 86400) AS n_late, max(late) / 86400.0 AS max_lateness_days
FROM (SELECT CAST(strptime(regexp_extract(archive, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), '%Y/%m/%d') AS DATE) AS day,
             epoch(CAST(strptime(regexp_extract(archive, '([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})', 1), '%Y/%m/%d') AS DATE)) - ts AS late
      FROM ({_GOOD_EVENTS}))
GROUP BY day
"""

UNION_ROWS_SQL = f"""
SELECT user_id, film_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, film_id, rating, ts FROM ({_GOOD_EVENTS})
"""

UPSERT_RATING_DELIVERIES_SQL = f"""
WITH ex AS (SELECT DISTINCT user_id, film_id, ts, rating FROM ratings),
dl AS (SELECT user_id, film_id, ts, arg_min(rating, archive || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS rating
       FROM ({_GOOD_EVENTS}) GROUP BY user_id, film_id, ts)
SELECT user_id, film_id, ts, rating, 'existing' AS source FROM ex
UNION ALL
SELECT d.user_id, d.film_id, d.ts, d.rating, 'delivered' AS source FROM dl AS d
WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.user_id = d.user_id AND ex.film_id = d.film_id AND ex.ts = d.ts)
"""

_CAT_LINE = "regexp_replace(line, '\\r$', '')"
_CAT_PARTS = f"""
SELECT archive, line_no, line,
       CASE WHEN strpos({_CAT_LINE}, '::') = 0 THEN {_CAT_LINE} ELSE substr({_CAT_LINE}, 1, strpos({_CAT_LINE}, '::') - 1) END AS f1,
       CASE WHEN strpos({_CAT_LINE}, '::') = 0 THEN '' ELSE substr({_CAT_LINE}, strpos({_CAT_LINE}, '::') + 2) END AS rest
FROM film_lines
"""
_CAT_FIELDS = f"""
SELECT archive, line_no, line, f1,
       CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS f2,
       CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS f3
FROM ({_CAT_PARTS})
"""

SCAN_ITEMS_SQL = f"SELECT archive, line_no, f1, f2, f3 FROM ({_CAT_FIELDS})"

SPLIT_FIXED_SQL = f"""
SELECT archive, line_no, [f1, f2, f3] AS fields FROM (
  SELECT archive, line_no,
         CASE WHEN strpos(line, '::') = 0 THEN line ELSE substr(line, 1, strpos(line, '::') - 1) END AS f1,
         CASE WHEN strpos(line, '::') = 0 THEN '' ELSE substr(line, strpos(line, '::') + 2) END AS rest
  FROM film_lines) AS a,
LATERAL (SELECT CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS f2,
                CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS f3)
"""

CAST_COLUMNS_SQL = f"SELECT archive, line_no, {_int_sql("trim(f1, ' ')")} AS film_id FROM ({_CAT_FIELDS})"

_GOOD_FILMS = f"""
SELECT archive, line_no, {_int_sql("trim(f1, ' ')")} AS film_id, trim(f2, ' ') AS title, trim(f3, ' ') AS genres,
       nullif(regexp_extract(trim(f2, ' '), '[(]([^()]+)[)]$', 1), '') AS release_year
FROM ({_CAT_FIELDS})
WHERE {_int_sql("trim(f1, ' ')")} IS NOT NULL AND trim(f2, ' ') <> ''
"""

INGEST_CATALOGUE_LINES_SQL = _GOOD_FILMS

MERGE_CATALOGUE_DELIVERY_SQL = f"""
WITH g AS ({_GOOD_FILMS}),
w AS (SELECT film_id, arg_max(title, d || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0') || archive) AS new_title,
             nullif(arg_max(genres, d || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0') || archive), '') AS new_genres
      FROM (SELECT *, regexp_replace(regexp_extract(archive, '([0-9]{{4}}[-/][0-9]{{2}}[-/][0-9]{{2}})', 1), '/', '-', 'g') AS d FROM g)
      GROUP BY film_id)
SELECT coalesce(f.film_id, w.film_id) AS film_id,
       CASE WHEN w.film_id IS NOT NULL THEN w.new_title ELSE f.title END AS title,
       CASE WHEN w.film_id IS NOT NULL THEN w.new_genres ELSE f.genres END AS genres,
       CASE WHEN f.film_id IS NULL THEN 'inserted'
            WHEN w.film_id IS NOT NULL AND NOT (f.title IS NOT DISTINCT FROM w.new_title
                                                AND f.genres IS NOT DISTINCT FROM w.new_genres) THEN 'updated'
            ELSE 'unchanged' END AS changed
FROM films AS f FULL OUTER JOIN w ON f.film_id = w.film_id
"""

DERIVE_FEATURES_SQL = """
SELECT film_id, title, genres, nullif(regexp_extract(title, '[(]([^()]+)[)]$', 1), '') AS release_year FROM films
"""

EXTRACT_RELEASE_YEAR_SQL = "SELECT film_id, nullif(regexp_extract(title, '[(]([^()]+)[)]$', 1), '') AS release_year FROM films"

STRIP_ENCLOSING_SQL = """
SELECT film_id, title[begin_at + 1 : -2] AS inner FROM (
  SELECT film_id, title, list_max(list_filter(range(1, length(title) + 1), lambda i: title[i] = '('
    AND length(replace(title[i:], '(', '')) = length(replace(title[i:], ')', '')))) AS begin_at
  FROM films WHERE title LIKE '%)') WHERE begin_at IS NOT NULL
"""

VALIDATE_RATINGS_SQL = """
WITH r AS (SELECT *, min(ts) OVER (PARTITION BY user_id, film_id) AS first_ts FROM ratings),
counts AS (
  SELECT 'null_rating' AS rule, count(*) FILTER (WHERE rating IS NULL) AS n FROM r
  UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 0.5 AND 5) FROM r
  UNION ALL SELECT 'not_half_step', count(*) FILTER (WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)) FROM r
  UNION ALL SELECT 'unknown_film', count(*) FILTER (WHERE film_id NOT IN (SELECT film_id FROM films)) FROM r
  UNION ALL SELECT 'duplicate_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
  UNION ALL SELECT 'rerated', count(*) FILTER (WHERE ts > first_ts) FROM r)
SELECT rule, CAST(n AS BIGINT) AS n_rows FROM counts
"""

DEDUPE_RATING_EVENTS_SQL = """
SELECT user_id, film_id, arg_max(rating, ts) AS rating, max(ts) AS ts, count(DISTINCT ts) AS n_versions
FROM (SELECT DISTINCT user_id, film_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5)
GROUP BY user_id, film_id
"""

CATALOGUE_HISTORY_SQL = f"""
WITH g AS ({_GOOD_FILMS}),
v AS (
  SELECT film_id, CAST(NULL AS VARCHAR) AS archive, CAST(NULL AS BIGINT) AS line_no, CAST(NULL AS DATE) AS d, title, genres
  FROM films
  UNION ALL
  SELECT film_id, archive, line_no,
         TRY_CAST(regexp_replace(regexp_extract(archive, '([0-9]{{4}}[-/][0-9]{{2}}[-/][0-9]{{2}})', 1), '/', '-', 'g') AS DATE) AS d,
         title, nullif(genres, '') AS genres
  FROM g)
SELECT film_id, CAST(row_number() OVER w AS INTEGER) AS version, archive, line_no, title, genres,
       (lag(title) OVER w IS NULL
        OR NOT (lag(title) OVER w IS NOT DISTINCT FROM title AND lag(genres) OVER w IS NOT DISTINCT FROM genres)) AS changed,
       row_number() OVER w = count(*) OVER (PARTITION BY film_id) AS is_current
FROM v
WINDOW w AS (PARTITION BY film_id ORDER BY d ASC NULLS FIRST, line_no ASC NULLS FIRST, archive ASC NULLS FIRST)
"""
