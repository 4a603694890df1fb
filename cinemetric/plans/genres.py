"""Single-genre extension of the film-plus-user model.

Genre combinations such as ``Comedy|Romance`` are split into single genres.
Each single genre gets the mean residual of the film-plus-user model over
the training rows of its films, and a film's genre term is the mean of its
genres' effects (0 for a film without listed genres).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.operators.effects import AdditiveModel, Effect, fit_children, predictions, residuals, rmse_column, sum_errors
from cinemetric.plans.modeling import ALL_KEYS, FILM, GENRES, USER, WEEK, YEAR, chain, fitter
from cinemetric.plans.prepare import holdout_split

NO_GENRES = "(no genres listed)"


def _split_genres(col: str = "genres"):
    listed = F.col(col).isNotNull() & (F.col(col) != F.lit(NO_GENRES))
    return F.when(listed, F.array_distinct(F.split(F.col(col), "[|]")))


def single_genre_terms(train: DataFrame, fit) -> DataFrame:
    """Per genre combination: the mean single-genre effect of its genres.

    Residuals are aggregated per combination first (few rows), then spread
    to single genres, so the explode never touches rating rows.
    """
    model = fit.model_of(chain((FILM, USER)))
    res = residuals(train.select("rating", FILM, USER, "genres"), model)
    per_combo = res.groupBy("genres").agg(F.sum("_r0").alias("s"), F.count(F.lit(1)).alias("n"))
    per_genre = (
        per_combo.select(F.explode(_split_genres()).alias("genre"), "s", "n")
        .groupBy("genre")
        .agg((F.sum("s") / F.sum("n")).alias("b_genre"))
    )
    combos = per_combo.select("genres", F.explode_outer(_split_genres()).alias("genre"))
    return (
        combos.join(per_genre, "genre", "left")
        .groupBy("genres")
        .agg(
            F.when(F.count("genre") == 0, F.lit(0.0)).otherwise(
                F.when(F.count("b_genre") == F.count("genre"), F.avg("b_genre"))
            ).alias("genre_term")
        )
    )


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of film + user + mean single-genre effect; null if any prediction is null."""
    split = holdout_split(spark, data_dir)
    fit = fitter(spark, data_dir)
    terms = single_genre_terms(split.training, fit)
    model = fit.model_of(chain((FILM, USER)))
    val = predictions(split.validation.select("rating", FILM, USER, "genres"), model)
    scored = val.join(terms, val["genres"].eqNullSafe(terms["genres"]), "left").select(
        "rating", (F.col("pred0") + F.col("genre_term")).alias("pred")
    )
    missing = F.count(F.lit(1)) - F.count("pred")
    return scored.agg(F.when(missing == 0, F.sqrt(F.avg(F.pow(F.col("pred") - F.col("rating"), 2)))).alias("rmse"))


def single_genre_effect(train: DataFrame, fit) -> Effect:
    """The single-genre term as an effect keyed by the genre combination.

    It takes the place of the combination effect after the film and user
    effects; ``n`` is left null since the term pools several combinations.
    """
    terms = single_genre_terms(train, fit).select(
        GENRES, F.lit(None).cast("long").alias("n"), F.col("genre_term").alias("b0")
    )
    table = workspace.materialize(terms, "single-genre-term")
    return Effect(chain((FILM, USER)) + (("single-genres", 0.0),), GENRES, table)


def genre_effect_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-combination effect against the single-genre term, with and without year and week.

    Four sequential models (lambda 0) are scored on the validation rows in
    one pass: film + user + genres and the five-effect model, each once with
    the effect of the whole genre combination and once with the mean of the
    film's single-genre effects in its place; in the five-effect variant the
    year and week effects are fitted on the residual left by the single-genre
    term.  RMSE is null if any prediction is null; ``rank`` orders by RMSE.
    """
    split = holdout_split(spark, data_dir)
    fit = fitter(spark, data_dir)
    train = split.training
    base = fit.model_of(chain((FILM, USER)))
    single = single_genre_effect(train, fit)
    with_single = AdditiveModel(fit.mu, base.effects + (single,))
    (year,) = fit_children(train, with_single, [(YEAR, 0.0)], single.eid, name="single-genre-year")
    after_year = AdditiveModel(fit.mu, with_single.effects + (year,))
    (week,) = fit_children(train, after_year, [(WEEK, 0.0)], year.eid, name="single-genre-week")
    models = {
        "film+user+genres": (3, "combination", fit.model_of(chain((FILM, USER, GENRES)))),
        "film+user+single genres": (3, "single", with_single),
        "five effects": (5, "combination", fit.model_of(chain(ALL_KEYS))),
        "five effects, single genres": (5, "single", AdditiveModel(fit.mu, after_year.effects + (week,))),
    }
    scores = sum_errors(split.validation, {name: m for name, (_, _, m) in models.items()})
    labels = spark.createDataFrame(
        [(name, n, kind) for name, (n, kind, _) in models.items()], "model string, n_effects int, genre_effect string"
    )
    ranked = scores.join(labels, "model").select(
        "model", "genre_effect", "n_effects", rmse_column(strict=True).alias("rmse")
    )
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("n_effects"), F.col("genre_effect"))
    return ranked.withColumn("rank", F.row_number().over(order))
