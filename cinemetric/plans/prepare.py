"""Clean, enrich and split the ratings.

* valid ratings: non-null ratings within [0.5, 5], identical rows once;
* enriched ratings: valid ratings left-joined to the catalogue, with the
  release year of the title and the rating week;
* holdout split: a repeatable stratified tenth held out as validation,
  with no validation user or film unseen in training.

The enriched table and the split are written to shared storage once per
application and data folder; later jobs read the written tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.functions.numeric import is_valid_rating
from cinemetric.functions.text import extract_release_year
from cinemetric.functions.timefn import round_to_week
from cinemetric.operators import split as splitting
from cinemetric.sources import tables

#: Parts into which the ratings of a film are dealt for the join to the catalogue.
PARTS = 8

#: Seed of the holdout draw whose first digits are written beside the enriched ratings.
SEED = 1

ENRICHED_COLUMNS = ["user_id", "film_id", "rating", "ts", "title", "genres", "release_year", "week_ts"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Non-null ratings in [0.5, 5]; identical rows count once."""
    return ratings.where(is_valid_rating("rating")).distinct()


def films_with_year(films: DataFrame) -> DataFrame:
    return films.withColumn("release_year", extract_release_year("title"))


def enrich(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Valid ratings, left-joined to the catalogue, plus release year and rating week.

    All rows are shuffled once, by film and part: equal rows then lie together,
    and so do a film's rows and its catalogue entry.  The parts deal out a film
    that holds a large share of all ratings.  The merge join leaves the rows in
    the order of films, so that their titles take next to no room when written.
    """
    rows = ratings.where(is_valid_rating("rating")).withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(PARTS)))
    rows = rows.repartition("film_id", "part").distinct()
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    f = films_with_year(films.select("film_id", "title", "genres")).withColumn("part", parts)
    return (
        rows.join(f.hint("merge"), ["film_id", "part"], "left")
        .withColumn("week_ts", round_to_week("ts"))
        .select(*ENRICHED_COLUMNS)
    )


def _sig(data_dir: str, names=("ratings", "films")) -> str:
    return workspace.input_signature([tables.path_of(data_dir, n) for n in names])


def _enriched_with_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings with ``lead``, the first digits of each row's draw for :data:`SEED`."""

    def build():
        df = enrich(tables.ratings(spark, data_dir), tables.films(spark, data_dir))
        return workspace.materialize(df.withColumn("lead", splitting.draw_lead(SEED)), "enriched")

    return workspace.remembered(spark, ("enriched", _sig(data_dir)), build)


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched valid ratings of a data folder, written once per application."""
    return _enriched_with_lead(spark, data_dir).select(*ENRICHED_COLUMNS)


@dataclass(frozen=True)
class Split:
    """The written holdout split of a data folder."""

    table: DataFrame  # enriched columns + stratum, drawn, is_validation
    split_id: str

    @property
    def training(self) -> DataFrame:
        return self.table.where(~F.col("is_validation")).select(*ENRICHED_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.table.where(F.col("is_validation")).select(*ENRICHED_COLUMNS)

    @property
    def drawn(self) -> DataFrame:
        return self.table.select(*ENRICHED_COLUMNS, "stratum", "drawn")


def holdout_split(spark: SparkSession, data_dir: str, seed=SEED, fraction=0.1) -> Split:
    """Stratified draw and cold-start repair, written as a training and a validation table.

    Both lie in one folder as the two values of ``is_validation``, so reading
    either one prunes to its own files.  Each is written by itself, as a write
    that parts the rows would sort all of them first.  Undrawn rows go straight
    to training; the users and films that they hold are read back from there.
    """
    sig = _sig(data_dir)

    def build():
        enriched = _enriched_with_lead(spark, data_dir)
        lead = "lead" if str(seed) == str(SEED) else None
        drawn = splitting.stratified_draw(enriched, "rating", seed=seed, fraction=fraction, lead=lead).drop("lead")
        folder = workspace.table_path(spark, "holdout")
        training, validation = (f"{folder}/is_validation={x}" for x in ("false", "true"))
        drawn.where("NOT drawn").write.parquet(training)
        repaired = workspace.materialize(splitting.mark_known(drawn.where("drawn"), spark.read.parquet(training)), "repaired")
        repaired.where("is_validation").drop("is_validation").write.parquet(validation)
        repaired.where("NOT is_validation").drop("is_validation").write.mode("append").parquet(training)
        table = spark.read.parquet(folder)
        table = table.select(*ENRICHED_COLUMNS, "stratum", "drawn", F.col("is_validation").cast("boolean"))
        return Split(table, f"split:{sig}:{seed}:{fraction}")

    return workspace.remembered(spark, ("split", sig, str(seed), str(fraction)), build)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with catalogue title and genres, release year and rating week (written)."""
    return enriched_table(spark, data_dir)


def build_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched rating with ``is_validation``; training and validation are written."""
    return holdout_split(spark, data_dir).table.select(*ENRICHED_COLUMNS, "is_validation")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw: quartile stratum of each enriched rating and whether it was held out."""
    return holdout_split(spark, data_dir).table.select("user_id", "film_id", "ts", "stratum", "drawn")


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn rows stay held out only if their user and film keep an undrawn row."""
    return holdout_split(spark, data_dir).table.select("user_id", "film_id", "ts", "is_validation")


def join_semi_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn rows whose user and whose film each occur among undrawn rows (two separate tests)."""
    t = holdout_split(spark, data_dir).table
    held = t.where(F.col("drawn"))
    kept = t.where(~F.col("drawn"))
    return splitting.semi_known(held, kept).select("user_id", "film_id", "ts", "rating")


# Reference SQL (DuckDB dialect, tables as views named after them) stating
# the results of the jobs above.  Windows over whole strata are fine for a
# check on small data; the jobs themselves avoid them.
VALID_RATINGS_SQL = "SELECT DISTINCT user_id, film_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5"

ENRICHED_SQL = f"""
SELECT v.user_id, v.film_id, v.rating, v.ts, f.title, f.genres,
       nullif(regexp_extract(f.title, '[(]([^()]+)[)]$', 1), '') AS release_year,
       v.ts + 302400 - (((v.ts + 43200) % 604800) + 604800) % 604800 AS week_ts
FROM ({VALID_RATINGS_SQL}) AS v LEFT JOIN films AS f USING (film_id)
"""

# CTEs ending in ``sp``: every enriched row with stratum, drawn and is_validation.
SPLIT_CTES = f"""
WITH enriched AS ({ENRICHED_SQL}),
q AS (SELECT min(rating) AS q0, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2,
             quantile_cont(rating, 0.75) AS q3 FROM enriched),
s AS (SELECT e.*,
             CAST(CAST(rating > q1 AND q1 > q0 AS INT) + CAST(rating > q2 AND q2 > q1 AS INT)
                  + CAST(rating > q3 AND q3 > q2 AS INT) AS INT) AS stratum,
             md5(concat_ws(':', '1', CAST(user_id AS VARCHAR), CAST(film_id AS VARCHAR), CAST(ts AS VARCHAR))) AS draw
      FROM enriched AS e CROSS JOIN q),
dr AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY draw)
                 <= ceil(count(*) OVER (PARTITION BY stratum) * 0.1) AS drawn FROM s),
sp AS (SELECT *, drawn AND bool_or(NOT drawn) OVER (PARTITION BY film_id)
                       AND bool_or(NOT drawn) OVER (PARTITION BY user_id) AS is_validation FROM dr)
"""

ENRICH_RATINGS_SQL = ENRICHED_SQL

BUILD_HOLDOUT_SPLIT_SQL = (
    SPLIT_CTES
    + "SELECT user_id, film_id, rating, ts, title, genres, release_year, week_ts, is_validation FROM sp"
)

STRATIFIED_SPLIT_SQL = SPLIT_CTES + "SELECT user_id, film_id, ts, stratum, drawn FROM sp"

REPAIR_COLD_START_SQL = SPLIT_CTES + "SELECT user_id, film_id, ts, is_validation FROM sp"

JOIN_SEMI_KNOWN_SQL = (
    SPLIT_CTES
    + """SELECT user_id, film_id, ts, rating FROM sp AS h
WHERE drawn
  AND user_id IN (SELECT user_id FROM sp WHERE NOT drawn)
  AND film_id IN (SELECT film_id FROM sp WHERE NOT drawn)"""
)

# Training and validation CTEs appended to SPLIT_CTES.
TRAIN_CTES = """,
tr AS (SELECT * FROM sp WHERE NOT is_validation),
va AS (SELECT * FROM sp WHERE is_validation),
mu AS (SELECT avg(rating) AS mu FROM tr)
"""
