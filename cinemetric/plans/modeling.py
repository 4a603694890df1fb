"""Fit, tune, compare and apply the additive rating models.

Keys: film ``film_id``, user ``user_id``, genres ``genres`` (the whole
pipe-joined combination as one value), release year ``release_year`` and
rating week ``week_ts``.  Every job trains on the training rows of the
holdout split and scores on its validation rows.

Effects are fitted once per training table and chain of steps and shared
by every job of the application: the leaderboard, the sweep, the final
predictions and the effect listings all reuse the same written tables.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.functions.numeric import clamp_range
from cinemetric.functions.timefn import epoch_to_timestamp
from cinemetric.operators.effects import (
    GRID,
    AdditiveModel,
    Fitter,
    Spread,
    models_sql,
    predictions,
    predictions_of_models,
    residuals,
    rmse_column,
    sum_errors,
)
from cinemetric.plans.prepare import SPLIT_CTES, TRAIN_CTES, holdout_split

FILM, USER, GENRES, YEAR, WEEK = "film_id", "user_id", "genres", "release_year", "week_ts"
ALL_KEYS = (FILM, USER, GENRES, YEAR, WEEK)
#: Keys whose values follow the catalogue and the calendar, not the number of ratings.
FEW = (GENRES, YEAR, WEEK)
LETTER = {"i": FILM, "u": USER, "g": GENRES, "y": YEAR, "d": WEEK}
BOUNDS = (0.0, 5.0)

# The seventeen compared models: ordinal, name, effect letters in fit order.
# "movie+date" fits its two effects side by side on rating minus the mean;
# "regularized" is the five-effect model with shrinkage, clamped to [0, 5].
LEADERBOARD = [
    (1, "simple", ""),
    (2, "movie", "i"),
    (3, "user", "u"),
    (4, "year", "y"),
    (5, "genre", "g"),
    (6, "date", "d"),
    (7, "movie+user", "iu"),
    (8, "movie+year", "iy"),
    (9, "movie+genre", "ig"),
    (10, "movie+date", "i|d"),
    (11, "movie+user+year", "iuy"),
    (12, "movie+user+genre", "iug"),
    (13, "movie+user+date", "iud"),
    (14, "movie+user+genre+year", "iugy"),
    (15, "movie+user+genre+date", "iugd"),
    (16, "movie+user+genre+year+date", "iugyd"),
    (17, "regularized", "iugyd*"),
]

MAX_SLOTS_PER_PASS = 48


def lambda_grid(start=4, stop=6, step=0.05) -> list[float]:
    """start + k * step for k = 0 .. while <= stop, in exact decimal arithmetic."""
    a, b, h = Decimal(str(start)), Decimal(str(stop)), Decimal(str(step))
    n = int((b - a) / h) + 1
    return [float(a + h * k) for k in range(n)]


DEFAULT_GRID = tuple(lambda_grid())


def chain(keys, lam=0.0, first_lam=0.0) -> tuple:
    """Sequential steps: the first key at ``first_lam``, the others at ``lam``."""
    return tuple((k, first_lam if i == 0 else lam) for i, k in enumerate(keys))


def fitter(spark: SparkSession, data_dir: str, grid=(0.0,)) -> Fitter:
    split = holdout_split(spark, data_dir)
    return Fitter(split.training, split.split_id, "rating", grid, few=FEW)


def _chunks(grid, size=MAX_SLOTS_PER_PASS):
    grid = list(grid)
    return [tuple(grid[i : i + size]) for i in range(0, len(grid), size)]


def _sweep_rows(spark, data_dir, train, train_id, scoring, grid, strict=True) -> DataFrame:
    parts = []
    for chunk in _chunks(grid):
        fit = Fitter(train, train_id, "rating", chunk, few=FEW)
        model = fit.model_of(chain(ALL_KEYS, GRID))
        rows = sum_errors(scoring, {"regularized": model}, clamp={"regularized": BOUNDS})
        lam = F.element_at(F.array(*[F.lit(x) for x in chunk]), F.col("slot") + 1)
        parts.append(rows.select(lam.alias("lam"), rmse_column(strict).alias("rmse"), "n_scored", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lambda_sweep(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Validation RMSE of the clamped regularized model for every lambda of ``grid``."""
    grid = tuple(float(g) for g in grid)

    def build():
        split = holdout_split(spark, data_dir)
        rows = _sweep_rows(spark, data_dir, split.training, split.split_id, split.validation, grid)
        return workspace.materialize(rows.select("lam", "rmse"), "lambda-sweep")

    return workspace.remembered(spark, ("sweep", holdout_split(spark, data_dir).split_id, grid), build)


def best_lambda(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> DataFrame:
    """Lambda of the sweep with the lowest RMSE (rounded to 9 decimals), the smallest on a tie."""
    sweep = lambda_sweep(spark, data_dir, grid)
    return (
        sweep.where(F.col("rmse").isNotNull())
        .orderBy(F.round("rmse", 9).asc(), F.col("lam").asc())
        .limit(1)
        .select("lam", "rmse")
    )


def best_lambda_value(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID) -> float:
    """The best lambda; where validation rows have an unseen key, the best on all others."""
    row = best_lambda(spark, data_dir, grid).first()
    if row is not None:
        return float(row["lam"])
    split = holdout_split(spark, data_dir)

    def build():
        scorable = _sweep_rows(spark, data_dir, split.training, split.split_id, split.validation, grid, strict=False)
        best = scorable.where("rmse is not null").orderBy(F.round("rmse", 9).asc(), F.col("lam").asc()).first()
        return float(best["lam"] if best else min(grid))

    return workspace.remembered(spark, ("scorable-lambda", split.split_id, tuple(grid)), build)


def regularized_model(spark: SparkSession, data_dir: str, lam: float, keys=ALL_KEYS) -> AdditiveModel:
    """Film effect unshrunk, then the other keys shrunk by ``lam``.

    A lambda of the default grid is read from the sweep's effect tables
    (one column per lambda), so the tuned model costs no refit.
    """
    lam = float(lam)
    for chunk in _chunks(DEFAULT_GRID):
        if lam in chunk and list(keys) == list(ALL_KEYS[: len(keys)]):
            split = holdout_split(spark, data_dir)
            grid_fit = Fitter(split.training, split.split_id, "rating", chunk, few=FEW)
            full = grid_fit.model_of(chain(ALL_KEYS, GRID)).at_slot(chunk.index(lam))
            return AdditiveModel(full.mu, full.effects[: len(keys)], full.grid)
    return fitter(spark, data_dir).model_of(chain(keys, lam))


def _models(spark, data_dir, lam=None):
    fit = fitter(spark, data_dir)
    lam = best_lambda_value(spark, data_dir) if lam is None else lam
    out = {}
    for ordinal, name, spec in LEADERBOARD:
        if spec == "":
            out[name] = AdditiveModel(fit.mu)
        elif "|" in spec:
            out[name] = fit.marginal([(LETTER[c], 0.0) for c in spec.split("|")])
        elif spec.endswith("*"):
            out[name] = regularized_model(spark, data_dir, lam, [LETTER[c] for c in spec[:-1]])
        else:
            out[name] = fit.model_of(chain([LETTER[c] for c in spec]))
    return out


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the seventeen models, ranked (rounded to 9 decimals, then ordinal)."""

    def build():
        split = holdout_split(spark, data_dir)
        models = _models(spark, data_dir)
        rows = sum_errors(split.validation, models, clamp={"regularized": BOUNDS})
        ords = F.create_map(*[x for o, name, _ in LEADERBOARD for x in (F.lit(name), F.lit(o))])
        scored = rows.select(
            F.element_at(ords, F.col("model")).cast("int").alias("ordinal"),
            F.col("model"),
            rmse_column().alias("rmse"),
        )
        w = Window.orderBy(F.round("rmse", 9).asc_nulls_last(), F.col("ordinal").asc())
        return workspace.materialize(scored.withColumn("rank", F.rank().over(w).cast("int")), "leaderboard")

    return workspace.remembered(spark, ("leaderboard", holdout_split(spark, data_dir).split_id), build)


def leaderboard_confidence(spark: SparkSession, data_dir: str, lam: float = 4.8) -> DataFrame:
    """Whether each model on the leaderboard is really worse than the one above it.

    ``mean_diff`` is the mean of a row's squared error minus that of the model
    ranked directly above, over the validation rows whose week occurs in
    training.  Ratings of one user are alike, so ``std_error`` treats each user
    as one observation; ``worse`` tells whether the difference exceeds 1.96 of
    them.  One row of error sums per user is enough for all of it.
    """

    def build():
        models = _models(spark, data_dir, float(lam))
        rows = predictions_of_models(holdout_split(spark, data_dir).validation, models, by=(USER,))
        names = list(models)
        rows = rows.where(f"_p{names.index('date')}_0 IS NOT NULL")
        preds = [clamp_range(F.col(f"_p{m}_0"), *BOUNDS) if n == "regularized" else F.col(f"_p{m}_0") for m, n in enumerate(names)]
        sums = [F.sum(F.pow(p - F.col("rating"), F.lit(2))).alias(f"e{m}") for m, p in enumerate(preds)]
        users = workspace.materialize(rows.groupBy(USER).agg(F.count("*").alias("n"), *sums), "errors-by-user")
        total = users.agg(F.sum("n").alias("n"), F.count("*").alias("users"), *[F.sum(f"e{m}").alias(f"e{m}") for m in range(len(names))]).first()
        n, g = total["n"] or 0, total["users"]
        rmse = [math.sqrt(total[f"e{m}"] / n) if n else None for m in range(len(names))]
        order = sorted(range(len(names)), key=lambda m: (round(rmse[m] or 0.0, 9), m))
        diff = {b: round((total[f"e{b}"] - total[f"e{a}"]) / n, 12) + 0.0 if n else None for a, b in zip(order, order[1:])}
        apart = {b: F.col(f"e{b}") - F.col(f"e{a}") - F.col("n") * F.lit((total[f"e{b}"] - total[f"e{a}"]) / n if n else 0.0) for a, b in zip(order, order[1:])}
        squares = users.agg(*[F.sum(F.pow(x, F.lit(2))).alias(f"s{b}") for b, x in apart.items()]).first()
        out = []
        for rank, m in enumerate(order, 1):
            error = round(math.sqrt(g / (g - 1) * squares[f"s{m}"]) / n, 12) if m in diff and g > 1 else None
            worse = None if error is None else diff[m] > 1.96 * error
            out.append((LEADERBOARD[m][0], names[m], rmse[m], rank, diff.get(m), error, worse))
        schema = "ordinal int, model string, rmse double, rank int, mean_diff double, std_error double, worse boolean"
        return workspace.materialize(spark.createDataFrame(out, schema), "leaderboard-confidence")

    return workspace.remembered(spark, ("confidence", holdout_split(spark, data_dir).split_id, float(lam)), build)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard row with the lowest RMSE; a null RMSE never wins."""
    board = model_leaderboard(spark, data_dir)
    return (
        board.where(F.col("rmse").isNotNull())
        .orderBy(F.round("rmse", 9).asc(), F.col("ordinal").asc())
        .limit(1)
        .select("ordinal", "model", "rmse")
    )


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped predictions of the tuned regularized model for every validation row.

    Writes the predictions and the fitted effect tables of the tuned model.
    """

    def build():
        split = holdout_split(spark, data_dir)
        lam = best_lambda_value(spark, data_dir)
        model = regularized_model(spark, data_dir, lam)
        for e in model.effects:
            workspace.materialize(e.table, f"final-effect-{e.key}")
        val = split.validation.select("user_id", "film_id", "ts", "rating", *ALL_KEYS[2:])
        pred = clamp_range(F.col("pred0"), *BOUNDS)
        out = predictions(val, model, "pred").select(
            "user_id", "film_id", "ts", "rating", pred.alias("pred"), (pred - F.col("rating")).alias("error")
        )
        return workspace.materialize(out, "final-predictions")

    return workspace.remembered(spark, ("final", holdout_split(spark, data_dir).split_id), build)


def final_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the final predictions; null if any prediction is null, with the counts."""
    p = final_predictions(spark, data_dir)
    n = F.count(F.lit(1))
    missing = F.count(F.lit(1)) - F.count("pred")
    return p.agg(
        F.when(missing == 0, F.sqrt(F.avg(F.pow(F.col("pred") - F.col("rating"), 2)))).alias("rmse"),
        n.alias("n"),
        missing.alias("n_missing"),
    )


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean as the prediction for every validation row, and its RMSE."""
    split = holdout_split(spark, data_dir)
    mu = fitter(spark, data_dir).mu
    v = split.validation
    return v.agg(
        F.lit(mu).cast("double").alias("mu"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def _listing(model: AdditiveModel) -> DataFrame:
    out = None
    for e in model.effects:
        t = e.table.select(
            F.lit(e.key).alias("key_name"),
            F.col(e.key).cast("string").alias("key"),
            F.col("b0").alias("effect"),
            F.col("n").cast("long").alias("n"),
        )
        out = t if out is None else out.unionByName(t)
    return out


def sequential_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five effects fitted in order, each on the residual of those before (lambda 0)."""
    return _listing(fitter(spark, data_dir).model_of(chain(ALL_KEYS)))


def regularized_effects(spark: SparkSession, data_dir: str, lam: float = 4.8) -> DataFrame:
    """The five effects in order, all but the film effect shrunk by ``lam``."""
    return _listing(fitter(spark, data_dir).model_of(chain(ALL_KEYS, float(lam))))


def group_effect(spark: SparkSession, data_dir: str, key: str = FILM) -> DataFrame:
    """Mean deviation from the training mean per value of one key."""
    if key not in ALL_KEYS:
        raise ValueError(f"key must be one of {ALL_KEYS}")
    m = fitter(spark, data_dir).model_of(((key, 0.0),))
    e = m.effects[0]
    return e.table.select(F.col(key).cast("string").alias("key"), F.col("b0").alias("effect"), F.col("n").cast("long"))


def _validation_keys(spark, data_dir):
    return holdout_split(spark, data_dir).validation.select("user_id", "film_id", "ts", "rating", *ALL_KEYS[2:])


def predict_ratings(spark: SparkSession, data_dir: str, clamp: bool = False) -> DataFrame:
    """Validation predictions of the five sequential effects; null on an unseen key."""
    model = fitter(spark, data_dir).model_of(chain(ALL_KEYS))
    pred = F.col("pred0")
    if clamp:
        pred = clamp_range(pred, *BOUNDS)
    return predictions(_validation_keys(spark, data_dir), model).select(
        "user_id", "film_id", "ts", "rating", pred.alias("pred")
    )


def marginal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film and week effects each fitted on rating minus the mean; their sum per validation row."""
    model = fitter(spark, data_dir).marginal([(FILM, 0.0), (WEEK, 0.0)])
    return predictions(_validation_keys(spark, data_dir), model).select(
        "user_id", "film_id", "ts", F.col("pred0").alias("pred")
    )


def join_lookup_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film, user, genres and year effects (lambda 0, in that order) of each validation row."""
    model = fitter(spark, data_dir).model_of(chain((FILM, USER, GENRES, YEAR)))
    out = _validation_keys(spark, data_dir)
    names = {FILM: "b_film", USER: "b_user", GENRES: "b_genres", YEAR: "b_year"}
    for e in model.effects:
        t = e.table.select(F.col(e.key).alias("_k"), F.col("b0").alias(names[e.key]))
        cond = out[e.key].eqNullSafe(t["_k"]) if e.key in (GENRES, YEAR) else out[e.key] == t["_k"]
        out = out.join(t, cond, "left").drop("_k")
    return out.select("user_id", "film_id", "ts", *names.values())


def user_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual of the five sequential effects per user and rating year.

    The week effect takes up drift shared by all users; a user whose mean
    residual moves from year to year has a taste drift the model misses.
    Residuals are taken on the training rows, where every key has an
    effect; the rating year is the calendar year of the rating time in UTC.
    Effect lookups broadcast the tables under Spark's size threshold and
    shuffle-join the rest (users, at scale); a partial aggregate in each
    task shrinks the rows before the shuffle by (user, year).
    """
    fit = fitter(spark, data_dir)
    model = fit.model_of(chain(ALL_KEYS))
    res = residuals(fit.train.select("rating", "ts", *ALL_KEYS), model)
    year = F.year(epoch_to_timestamp("ts")).alias("rating_year")
    return res.groupBy(USER, year).agg(F.count(F.lit(1)).alias("n"), F.avg("_r0").alias("mean_residual"))


def user_drift_model(spark: SparkSession, data_dir: str, lam: float = 4.8) -> DataFrame:
    """What an effect per user and rating year, shrunk by ``lam``, adds to the five effects.

    Both errors are taken over the validation rows whose five keys all occur
    in training; a user and year without training rows add nothing.
    """
    fit = fitter(spark, data_dir)
    model = fit.model_of(chain(ALL_KEYS))
    year = F.year(epoch_to_timestamp("ts")).alias("rating_year")
    left = residuals(fit.train.select("rating", "ts", *ALL_KEYS), model)
    drift = left.groupBy(USER, year).agg((F.sum("_r0") / (F.count(F.lit(1)) + F.lit(float(lam)))).alias("drift"))
    base = predictions(_validation_keys(spark, data_dir), model).select(USER, year, "rating", "pred0")
    scored = F.col("pred0").isNotNull()
    error = F.col("pred0") - F.col("rating")
    return base.join(drift, [USER, "rating_year"], "left").agg(
        F.count(F.when(scored, 1)).alias("n_scored"),
        F.count(F.when(~scored, 1)).alias("n_unseen"),
        F.count(F.when(scored, F.col("drift"))).alias("n_with_drift"),
        F.sqrt(F.avg(F.pow(error, 2))).alias("rmse_base"),
        F.sqrt(F.avg(F.pow(error + F.coalesce("drift", F.lit(0.0)), 2))).alias("rmse_drift"),
    )


def forward_selection(spark: SparkSession, data_dir: str, candidates=ALL_KEYS) -> DataFrame:
    """Greedy effect choice: each round adds the unused key whose sequential model scores best.

    Per round, all candidates are fitted in one grouping-sets pass and
    scored in one pass over validation; only the round's scores reach the
    driver.
    """

    def build():
        split = holdout_split(spark, data_dir)
        fit = fitter(spark, data_dir)
        chosen: list[str] = []
        rows = []
        for rnd in range(1, len(candidates) + 1):
            left = [k for k in candidates if k not in chosen]
            chains = {k: chain(chosen + [k]) for k in left}
            fit.ensure(list(chains.values()))
            models = {k: fit.model_of(c) for k, c in chains.items()}
            scores = {
                r["model"]: r["rmse"]
                for r in sum_errors(split.validation, models).select("model", rmse_column().alias("rmse")).collect()
            }
            order = {k: i for i, k in enumerate(candidates)}
            best = min(
                left,
                key=lambda k: (scores[k] is None, round(scores[k], 9) if scores[k] is not None else 0.0, order[k]),
            )
            chosen.append(best)
            rows.append((rnd, "+".join(chosen), scores[best], best))
        df = spark.createDataFrame(rows, "round int, model string, rmse double, chosen string")
        return workspace.materialize(df, "forward-selection")

    return workspace.remembered(spark, ("forward", holdout_split(spark, data_dir).split_id, tuple(candidates)), build)


def _fold_of(cols=("user_id", "film_id", "ts"), folds=5):
    digest = F.md5(F.concat_ws(":", F.lit("fold"), *[F.col(c).cast("string") for c in cols]))
    return F.pmod(F.conv(F.substring(digest, 1, 1), 16, 10).cast("int"), F.lit(folds))


def cross_validated_lambda(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID, folds: int = 5) -> DataFrame:
    """Choose lambda by k-fold cross-validation on training only.

    The model with the chosen lambda is then scored once on the validation
    rows; :func:`cross_validated_score` returns that score.

    The model of fold f is fitted on the training rows outside fold f and
    scores fold f (clamped; rows with unseen keys are skipped); cv_rmse is
    the mean of the fold scores.  All fold models are fitted together: each
    effect is keyed by (model, key), and a training row is repeated per model it
    trains within a task, after the shuffle, so each pass serves all folds.
    """
    grid = tuple(float(g) for g in grid)

    def build():
        split = holdout_split(spark, data_dir)
        base = split.training.select("rating", *ALL_KEYS, "ts").withColumn("_fold", _fold_of(folds=folds)).drop("ts")
        # Every row is repeated per fold model in the scan of this table, so
        # a small training table read as few files would leave cores idle.
        cores = spark.sparkContext.defaultParallelism
        if base.rdd.getNumPartitions() < cores:
            base = base.repartition(cores)
        train = workspace.materialize(base, "cv-folds")
        sums = [tuple(r) for r in train.groupBy("_fold").agg(F.sum("rating"), F.count("rating")).collect()]
        others = {f: [x for x in sums if x[0] != f] for f in range(folds)}
        means = [(f, sum(x[1] for x in rest) / sum(x[2] for x in rest)) for f, rest in others.items() if rest]
        spread = Spread("_fold", models_sql("_model", "_mu", means, "_model != _fold"), USER)
        means = spark.createDataFrame(means, "_model int, _mu double")
        score_rows = (
            train.withColumn("_model", F.col("_fold"))
            .join(F.broadcast(means), "_model")
            .select("rating", "_mu", "_model", *ALL_KEYS)
        )
        parts = []
        for chunk in _chunks(grid):
            fit = Fitter(train, f"{split.split_id}:cv{folds}", "rating", chunk, mu="_mu", by=("_model",), few=FEW, spread=spread)
            model = fit.model_of(chain(ALL_KEYS, GRID))
            rows = sum_errors(score_rows, {"regularized": model}, clamp={"regularized": BOUNDS}, by=["_model"])
            lam = F.element_at(F.array(*[F.lit(x) for x in chunk]), F.col("slot") + 1)
            parts.append(rows.select(lam.alias("lam"), "_model", rmse_column(strict=False).alias("rmse")))
        allf = parts[0]
        for p in parts[1:]:
            allf = allf.unionByName(p)
        cv = allf.groupBy("lam").agg(F.avg("rmse").alias("cv_rmse"))
        w = Window.orderBy(F.col("cv_rmse").asc_nulls_last(), F.col("lam").asc())
        out = cv.withColumn("chosen", F.row_number().over(w) == 1).select("lam", "cv_rmse", "chosen")
        return workspace.materialize(out, "cv-lambda")

    chosen = workspace.remembered(spark, ("cv", holdout_split(spark, data_dir).split_id, grid, folds), build)
    _score_chosen(spark, data_dir, chosen, grid, folds)
    return chosen


def _score_chosen(spark, data_dir, chosen: DataFrame, grid: tuple, folds: int) -> DataFrame:
    def build():
        split = holdout_split(spark, data_dir)
        lam = float(chosen.where("chosen").first()["lam"])
        model = fitter(spark, data_dir).model_of(chain(ALL_KEYS, lam))
        rows = sum_errors(split.validation, {"tuned": model}, clamp={"tuned": BOUNDS})
        return workspace.materialize(rows.select(F.lit(lam).alias("lam"), rmse_column().alias("rmse"), "n"), "cv-score")

    return workspace.remembered(spark, ("cv-score", holdout_split(spark, data_dir).split_id, grid, folds), build)


def cross_validated_score(spark: SparkSession, data_dir: str, grid=DEFAULT_GRID, folds: int = 5) -> DataFrame:
    """Validation RMSE of the model whose lambda cross-validation chose; null if a row has an unseen key."""
    grid = tuple(float(g) for g in grid)
    return _score_chosen(spark, data_dir, cross_validated_lambda(spark, data_dir, grid, folds), grid, folds)


def archive_to_final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job from raw deliveries: ingest, merge, split, tune and score.

    Delivered rating lines are parsed and merged into the stored ratings,
    the catalogue delivery is merged into the films, both merged tables are
    written as a new data folder, and the tuned regularized model is scored
    on that folder's holdout.  The score is null, with the number of rows that
    have no prediction, where a validation row has a key that training lacks.
    """
    from cinemetric.plans import ingest
    from cinemetric.sources import tables

    def build():
        folder = workspace.table_path(spark, "merged-folder")
        ratings = ingest.upsert_events(tables.ratings(spark, data_dir), ingest.ingest_rating_archives(spark, data_dir))
        ratings.select("user_id", "film_id", "rating", "ts").write.parquet(tables.path_of(folder, "ratings"))
        films = ingest.merge_catalogue(tables.films(spark, data_dir), ingest.ingest_catalogue_lines(spark, data_dir))
        films.select("film_id", "title", "genres").write.parquet(tables.path_of(folder, "films"))
        return folder

    sig = workspace.input_signature([tables.path_of(data_dir, n) for n in ("ratings", "films", "rating_lines", "film_lines")])
    folder = workspace.remembered(spark, ("merged-folder", sig), build)
    return final_rmse(spark, folder).select(F.lit(best_lambda_value(spark, folder)).alias("lam"), "*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the model jobs.  It refits every effect
# with plain GROUP BYs over the training rows of the split, and sweeps the
# lambda grid as an extra grouping column; it states the results, not how
# the jobs compute them.
# ---------------------------------------------------------------------------

_SQL_KEY = {"i": FILM, "u": USER, "g": GENRES, "y": YEAR, "d": WEEK}
_GRID_SQL = "grid AS (SELECT CAST(4 + 0.05 * k AS DOUBLE) AS lam FROM range(0, 41) AS t(k))"


def _effect_ctes(chains: list[str], reg: str | None = None) -> list[str]:
    """CTEs ``e_<letters>`` for every prefix of the sequential chains (lambda 0).

    With ``reg`` set to a chain, also ``r_<letters>``: the film effect
    unshrunk, then the others shrunk by every ``lam`` of ``grid``.
    """
    out, done = [], set()
    for c in chains:
        for j in range(1, len(c) + 1):
            name = c[:j]
            if name in done:
                continue
            done.add(name)
            k = _SQL_KEY[name[-1]]
            joins = "".join(
                f" LEFT JOIN e_{name[:i]} ON t.{_SQL_KEY[name[i - 1]]} IS NOT DISTINCT FROM e_{name[:i]}.k"
                for i in range(1, j)
            )
            res = "t.rating - mu.mu" + "".join(f" - e_{name[:i]}.b" for i in range(1, j))
            out.append(
                f"e_{name} AS (SELECT t.{k} AS k, sum({res}) / count(*) AS b, count(*) AS n "
                f"FROM tr AS t CROSS JOIN mu{joins} GROUP BY t.{k})"
            )
    if reg:
        for j in range(1, len(reg) + 1):
            name = reg[:j]
            k = _SQL_KEY[name[-1]]
            if j == 1:
                out.append(f"r_{name} AS (SELECT g.lam, e.k, e.b, e.n FROM e_{name} AS e CROSS JOIN grid AS g)")
                continue
            joins = "".join(
                f" LEFT JOIN r_{name[:i]} ON r_{name[:i]}.lam = g.lam"
                f" AND t.{_SQL_KEY[name[i - 1]]} IS NOT DISTINCT FROM r_{name[:i]}.k"
                for i in range(1, j)
            )
            res = "t.rating - mu.mu" + "".join(f" - r_{name[:i]}.b" for i in range(1, j))
            out.append(
                f"r_{name} AS (SELECT g.lam, t.{k} AS k, sum({res}) / (count(*) + g.lam) AS b, count(*) AS n "
                f"FROM tr AS t CROSS JOIN mu CROSS JOIN grid AS g{joins} GROUP BY g.lam, t.{k})"
            )
    return out


def _pred_sql(letters: str, table: str = "e", marginal: bool = False) -> tuple[str, str]:
    """(prediction expression, joins) of a chain on validation rows ``v``."""
    names = [c for c in letters] if marginal else [letters[: i + 1] for i in range(len(letters))]
    joins = "".join(
        f" LEFT JOIN {table}_{n} ON v.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM {table}_{n}.k" for n in names
    )
    return "mu.mu" + "".join(f" + {table}_{n}.b" for n in names), joins


def _score_sql(pred: str, joins: str, label: str) -> str:
    return (
        f"SELECT {label}, CASE WHEN count(p) = count(*) THEN sqrt(avg(power(p - rating, 2))) END AS rmse "
        f"FROM (SELECT {pred} AS p, v.rating FROM va AS v CROSS JOIN mu{joins})"
    )


def _clamped(p: str) -> str:
    return f"CASE WHEN ({p}) > 5 THEN 5.0 WHEN ({p}) < 0 THEN 0.0 ELSE ({p}) END"


_SWEEP_CTE = (
    "sweep AS (SELECT lam, CASE WHEN count(p) = count(*) THEN sqrt(avg(power(p - rating, 2))) END AS rmse "
    "FROM (SELECT g.lam AS lam, "
    + _clamped("mu.mu + r_i.b + r_iu.b + r_iug.b + r_iugy.b + r_iugyd.b")
    + " AS p, v.rating FROM va AS v CROSS JOIN mu CROSS JOIN grid AS g"
    + "".join(
        f" LEFT JOIN r_{n} ON r_{n}.lam = g.lam AND v.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM r_{n}.k"
        for n in ("i", "iu", "iug", "iugy", "iugyd")
    )
    + ") GROUP BY lam), "
    "best AS (SELECT lam, rmse FROM sweep WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), lam LIMIT 1)"
)


def _with(ctes: list[str]) -> str:
    seen, unique = set(), []
    for c in ctes:
        name = c.split(" AS ", 1)[0]
        if name not in seen:
            seen.add(name)
            unique.append(c)
    return SPLIT_CTES + TRAIN_CTES + "".join(f",\n{c}" for c in unique) + "\n"


_ALL_CHAINS = ["i", "u", "y", "g", "d", "iu", "iy", "ig", "iuy", "iug", "iud", "iugy", "iugd", "iugyd"]
_REG_CTES = [_GRID_SQL] + _effect_ctes(["iugyd"], reg="iugyd") + [_SWEEP_CTE]

LAMBDA_SWEEP_SQL = _with(_REG_CTES) + "SELECT lam, rmse FROM sweep"

BEST_LAMBDA_SQL = _with(_REG_CTES) + "SELECT lam, rmse FROM best"


def _leaderboard_scores() -> str:
    parts = []
    for ordinal, name, spec in LEADERBOARD:
        label = f"CAST({ordinal} AS INTEGER) AS ordinal, '{name}' AS model"
        if spec == "":
            parts.append(_score_sql("mu.mu", "", label))
        elif "|" in spec:
            parts.append(_score_sql(*_pred_sql(spec.replace("|", ""), marginal=True), label))
        elif spec.endswith("*"):
            parts.append(f"SELECT {label}, rmse FROM best")
        else:
            parts.append(_score_sql(*_pred_sql(spec), label))
    return "scores AS (" + "\nUNION ALL\n".join(parts) + ")"


MODEL_LEADERBOARD_SQL = (
    _with(_REG_CTES + _effect_ctes(_ALL_CHAINS) + [_leaderboard_scores()])
    + "SELECT ordinal, model, rmse, CAST(rank() OVER (ORDER BY round(rmse, 9) ASC NULLS LAST, ordinal) AS INTEGER) AS rank "
    "FROM scores"
)



def _row_errors_sql() -> str:
    """Squared error of every model on every validation row of a known week."""
    parts = []
    for ordinal, name, spec in LEADERBOARD:
        tuned = spec.endswith("*")
        p, joins = _pred_sql(spec.strip("*").replace("|", ""), "r" if tuned else "e", "|" in spec)
        parts.append(
            f"SELECT CAST({ordinal} AS INTEGER) AS ordinal, '{name}' AS model, v.user_id, v.film_id, v.ts, "
            f"power(({_clamped(p) if tuned else p}) - v.rating, 2) AS e FROM va AS v CROSS JOIN mu{joins} "
            "WHERE v.week_ts IN (SELECT week_ts FROM tr)"
        )
    return "errors AS (" + "\nUNION ALL\n".join(parts) + ")"


LEADERBOARD_CONFIDENCE_SQL = (
    _with(["grid AS (SELECT CAST(4.8 AS DOUBLE) AS lam)"] + _effect_ctes(_ALL_CHAINS, reg="iugyd") + [_row_errors_sql()])
    + """, board AS (SELECT ordinal, model, sqrt(avg(e)) AS rmse,
  CAST(row_number() OVER (ORDER BY round(sqrt(avg(e)), 9), ordinal) AS INTEGER) AS rank FROM errors GROUP BY ordinal, model),
steps AS (SELECT b.ordinal, x.user_id, x.e - y.e AS step FROM board AS b JOIN board AS a ON a.rank = b.rank - 1
  JOIN errors AS x ON x.ordinal = b.ordinal JOIN errors AS y ON y.ordinal = a.ordinal AND (y.user_id, y.film_id, y.ts) = (x.user_id, x.film_id, x.ts)),
means AS (SELECT ordinal, avg(step) AS mean_diff, count(*) AS n_rows FROM steps GROUP BY ordinal),
user_sums AS (SELECT ordinal, user_id, sum(step - mean_diff) AS total FROM steps JOIN means USING (ordinal) GROUP BY ALL),
doubt AS (SELECT ordinal, round(any_value(mean_diff), 12) + 0 AS mean_diff,
  CASE WHEN count(*) > 1 THEN round(sqrt(count(*) / (count(*) - 1) * sum(total * total)) / any_value(n_rows), 12) END AS std_error
  FROM user_sums JOIN means USING (ordinal) GROUP BY ordinal)
SELECT ordinal, model, rmse, rank, mean_diff, std_error, mean_diff > 1.96 * std_error AS worse FROM board LEFT JOIN doubt USING (ordinal)"""
)

BEST_MODEL_SQL = (
    _with(_REG_CTES + _effect_ctes(_ALL_CHAINS) + [_leaderboard_scores()])
    + "SELECT ordinal, model, rmse FROM scores WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), ordinal LIMIT 1"
)

MEAN_BASELINE_SQL = (
    _with([]) + "SELECT mu.mu AS mu, sqrt(avg(power(v.rating - mu.mu, 2))) AS rmse, count(*) AS n "
    "FROM va AS v CROSS JOIN mu GROUP BY mu.mu"
)


def _listing_sql(table: str, letters: str, where: str = "") -> str:
    parts = [
        f"SELECT '{_SQL_KEY[letters[j]]}' AS key_name, CAST({table}_{letters[: j + 1]}.k AS VARCHAR) AS key, "
        f"{table}_{letters[: j + 1]}.b AS effect, CAST({table}_{letters[: j + 1]}.n AS BIGINT) AS n "
        f"FROM {table}_{letters[: j + 1]}{where}"
        for j in range(len(letters))
    ]
    return "\nUNION ALL\n".join(parts)


SEQUENTIAL_EFFECTS_SQL = _with(_effect_ctes(["iugyd"])) + _listing_sql("e", "iugyd")

_GRID_48 = "grid AS (SELECT CAST(4.8 AS DOUBLE) AS lam)"
REGULARIZED_EFFECTS_SQL = _with([_GRID_48] + _effect_ctes(["i"], reg="iugyd")) + _listing_sql("r", "iugyd")

GROUP_EFFECT_SQL = _with(_effect_ctes(["i"])) + "SELECT CAST(k AS VARCHAR) AS key, b AS effect, CAST(n AS BIGINT) AS n FROM e_i"


def _per_row(select: str, ctes: list[str], pred_letters: str, marginal=False, table="e", clamp=False) -> str:
    p, joins = _pred_sql(pred_letters, table, marginal)
    if clamp:
        p = _clamped(p)
    return _with(ctes) + f"SELECT {select.format(p=p)} FROM va AS v CROSS JOIN mu{joins}"


PREDICT_RATINGS_SQL = _per_row(
    "v.user_id, v.film_id, v.ts, v.rating, {p} AS pred", _effect_ctes(["iugyd"]), "iugyd"
)

MARGINAL_EFFECTS_SQL = _per_row("v.user_id, v.film_id, v.ts, {p} AS pred", _effect_ctes(["i", "d"]), "id", marginal=True)

JOIN_LOOKUP_CHAIN_SQL = _with(_effect_ctes(["iugy"])) + (
    "SELECT v.user_id, v.film_id, v.ts, e_i.b AS b_film, e_iu.b AS b_user, e_iug.b AS b_genres, e_iugy.b AS b_year "
    "FROM va AS v"
    + "".join(
        f" LEFT JOIN e_{n} ON v.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM e_{n}.k" for n in ("i", "iu", "iug", "iugy")
    )
)

_FINAL_SELECT = (
    "SELECT v.user_id, v.film_id, v.ts, v.rating, "
    + _clamped("mu.mu + r_i.b + r_iu.b + r_iug.b + r_iugy.b + r_iugyd.b")
    + " AS pred FROM va AS v CROSS JOIN mu CROSS JOIN best"
    + "".join(
        f" LEFT JOIN r_{n} ON r_{n}.lam = best.lam AND v.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM r_{n}.k"
        for n in ("i", "iu", "iug", "iugy", "iugyd")
    )
)

FINAL_PREDICTIONS_SQL = (
    _with(_REG_CTES + [f"fp AS ({_FINAL_SELECT})"])
    + "SELECT user_id, film_id, ts, rating, pred, pred - rating AS error FROM fp"
)

FINAL_RMSE_SQL = _with(_REG_CTES + [f"fp AS ({_FINAL_SELECT})"]) + (
    "SELECT CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(pred - rating, 2))) END AS rmse, "
    "count(*) AS n, count(*) - count(pred) AS n_missing FROM fp"
)

USER_YEAR_DRIFT_SQL = _with(_effect_ctes(["iugyd"])) + (
    "SELECT t.user_id, CAST(year(epoch_ms(t.ts * 1000)) AS INTEGER) AS rating_year, count(*) AS n, "
    "avg(t.rating - (mu.mu + e_i.b + e_iu.b + e_iug.b + e_iugy.b + e_iugyd.b)) AS mean_residual "
    "FROM tr AS t CROSS JOIN mu"
    + "".join(
        f" LEFT JOIN e_{n} ON t.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM e_{n}.k" for n in ("i", "iu", "iug", "iugy", "iugyd")
    )
    + " GROUP BY 1, 2"
)

_FIVE_EFFECTS = "mu.mu + e_i.b + e_iu.b + e_iug.b + e_iugy.b + e_iugyd.b"
_FIVE_LOOKUPS = "".join(
    f" LEFT JOIN e_{n} ON t.{_SQL_KEY[n[-1]]} IS NOT DISTINCT FROM e_{n}.k" for n in ("i", "iu", "iug", "iugy", "iugyd")
)
_RATED = "SELECT t.user_id, year(epoch_ms(t.ts * 1000)) AS y, t.rating"
USER_DRIFT_MODEL_SQL = _with(
    _effect_ctes(["iugyd"])
    + [
        f"left_over AS ({_RATED} - ({_FIVE_EFFECTS}) AS r FROM tr AS t CROSS JOIN mu{_FIVE_LOOKUPS})",
        "drift AS (SELECT user_id, y, sum(r) / (count(*) + 4.8) AS b FROM left_over GROUP BY user_id, y)",
        f"base AS ({_RATED}, {_FIVE_EFFECTS} AS p FROM va AS t CROSS JOIN mu{_FIVE_LOOKUPS})",
    ]
) + (
    "SELECT count(p) AS n_scored, count(*) - count(p) AS n_unseen, count(p + b) AS n_with_drift, "
    "sqrt(avg(power(p - rating, 2))) AS rmse_base, sqrt(avg(power(p + coalesce(b, 0) - rating, 2))) AS rmse_drift "
    "FROM base LEFT JOIN drift USING (user_id, y)"
)
