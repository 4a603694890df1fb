"""The additive models on a case small enough to check by hand."""

import re

import pytest
from pyspark.sql import functions as F

from cinemetric.operators.effects import GRID, AdditiveModel, Fitter, Spread, models_sql, predictions, rmse_column, sum_errors

TRAIN = [(1, 10, 5.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 2.0), (2, 30, 5.0), (3, 20, 1.5), (3, 40, 0.5), (4, 40, 2.0)]
VALID = [(1, 30, 5.0), (3, 10, 3.0), (4, 20, 3.5)]
SCHEMA = "user_id long, film_id long, rating double"


@pytest.fixture(scope="module")
def data(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(VALID, SCHEMA)


def score(spark, models, valid, clamp=None):
    rows = sum_errors(valid, models, clamp=clamp or {}).select("model", "slot", rmse_column().alias("rmse")).collect()
    return {(r.model, r.slot): r.rmse for r in rows}


def effects_of(model, i=0):
    return {r[0]: r.b0 for r in model.effects[i].table.collect()}


def test_effects_by_hand(spark, data):
    train, valid = data
    fit = Fitter(train, "hand", "rating")
    assert fit.mu == pytest.approx(3.0)
    iu = fit.model_of((("film_id", 0.0), ("user_id", 0.0)))
    assert effects_of(iu, 0) == pytest.approx({10: 1.5, 20: -0.5, 30: 2.0, 40: -1.75})
    assert effects_of(iu, 1) == pytest.approx({1: 1.0, 2: -1 / 3, 3: -0.875, 4: 0.75})
    shrunk = fit.model_of((("film_id", 0.0), ("user_id", 2.0)))
    assert effects_of(shrunk, 1) == pytest.approx({1: 0.5, 2: -0.2, 3: -0.4375, 4: 0.25})


def test_rmse_by_hand(spark, data):
    train, valid = data
    fit = Fitter(train, "hand", "rating")
    models = {
        "mean": AdditiveModel(fit.mu),
        "item": fit.model_of((("film_id", 0.0),)),
        "item_user": fit.model_of((("film_id", 0.0), ("user_id", 0.0))),
        "user_item": fit.model_of((("user_id", 0.0), ("film_id", 0.0))),
        "marginal": fit.marginal([("film_id", 0.0), ("user_id", 0.0)]),
        "clamped": fit.model_of((("film_id", 0.0), ("user_id", 0.0))),
        "shrunk": fit.model_of((("film_id", 0.0), ("user_id", 2.0))),
    }
    got = score(spark, models, valid, clamp={"clamped": (0.0, 5.0), "shrunk": (0.0, 5.0)})
    expected = {
        "mean": 1.190238071, "item": 1.040833000, "item_user": 0.695970545, "user_item": 1.573393099,
        "marginal": 1.471960144, "clamped": 0.388640794, "shrunk": 0.750867554,
    }
    for name, value in expected.items():
        assert got[(name, 0)] == pytest.approx(value, abs=1e-8), name


def test_grid_slots_equal_separate_fits(spark, data):
    train, valid = data
    grid = (0.0, 1.0, 2.0)
    gfit = Fitter(train, "hand-grid", "rating", grid)
    gm = gfit.model_of((("film_id", 0.0), ("user_id", GRID)))
    got = score(spark, {"g": gm}, valid, clamp={"g": (0.0, 5.0)})
    fit = Fitter(train, "hand", "rating")
    for s, lam in enumerate(grid):
        single = fit.model_of((("film_id", 0.0), ("user_id", lam)))
        one = score(spark, {"m": single}, valid, clamp={"m": (0.0, 5.0)})
        assert got[("g", s)] == pytest.approx(one[("m", 0)], abs=1e-12)


def test_scoring_a_long_grid_stays_compiled(spark, data, capsys):
    """The JVM runs generated methods of more than 8000 bytes without compiling them."""
    train = data[0].selectExpr("*", "film_id % 20 AS genres", "film_id % 3 AS release_year")
    grid = tuple(4 + 0.05 * k for k in range(41))
    steps = (("film_id", 0.0), *((k, GRID) for k in ("user_id", "genres", "release_year")))
    model = Fitter(train, "long-grid", "rating", grid).model_of(steps)
    scores = sum_errors(train, {"m": model}, clamp={"m": (0.0, 5.0)})
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        scores.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_a_grid_without_rows_to_score_has_a_row_per_slot(spark, data):
    model = Fitter(data[0], "hand-grid", "rating", (0.0, 1.0, 2.0)).model_of((("film_id", 0.0), ("user_id", GRID)))
    rows = sum_errors(data[1].where("false"), {"m": model}).select("slot", "n", rmse_column().alias("rmse")).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, None), (1, 0, None), (2, 0, None)]


def test_written_remainder_changes_no_effect(spark, data):
    train = data[0].selectExpr("*", "nullif(film_id % 20, 0) AS genres")
    steps = (("film_id", 0.0), ("user_id", GRID), ("genres", GRID))
    for grid, steps in (((0.0, 1.0, 2.0), steps), ((0.0,), tuple((k, 0.5) for k, _ in steps))):
        plain, few = (Fitter(train, f"few-{x}", "rating", grid, few=x).model_of(steps).effects[2].table for x in ((), ("genres",)))
        a, b = (sorted(map(tuple, t.collect()), key=repr) for t in (plain, few))
        assert len(a) == 2 and all(x == pytest.approx(y, abs=1e-12) for x, y in zip(a, b))


def test_remainder_does_not_grow_with_the_rows(spark, data):
    train = data[0].selectExpr("*", "film_id % 20 AS genres", "film_id % 3 AS release_year")
    fits = [Fitter(t, f"sums-{i}", few=("genres", "release_year")) for i, t in enumerate((train, train.union(train).union(train)))]
    steps = (("film_id", 0.0), ("genres", 0.0))
    sizes = [f._remainder(f.model_of(steps[:1]), steps[:1], ["genres"]).table.count() for f in fits]
    assert sizes[0] == sizes[1] > 0


def test_rows_that_train_several_models_fit_them_as_repeated_rows_do(spark, data):
    rows = data[0].selectExpr("*", "film_id % 20 AS genres", "film_id % 3 AS release_year", "int(film_id / 10) % 3 AS fold")
    means = [(0, 3.0), (1, 2.5), (2, 2.0)]
    repeated = rows.join(spark.createDataFrame(means, "model int, mu double"), F.expr("model != fold"))
    spread = Spread("fold", models_sql("model", "mu", means, "model != fold"), "user_id")
    steps = (("film_id", 0.0), ("user_id", GRID), ("genres", GRID), ("release_year", GRID))
    for grid, steps in (((0.5, 1.0), steps), ((0.0,), tuple((k, 0.5) for k, _ in steps))):
        few = ("genres", "release_year")
        plain = Fitter(repeated, "repeated", grid=grid, mu="mu", by=("model",)).model_of(steps)
        once = Fitter(rows, "once", grid=grid, mu="mu", by=("model",), few=few, spread=spread).model_of(steps)
        for x, y in zip(plain.effects, once.effects):
            a, b = (sorted(map(tuple, e.table.collect())) for e in (x, y))
            assert len(a) == len(b) and all(p == pytest.approx(q, abs=1e-12) for p, q in zip(a, b))


def test_unseen_key_gives_null_prediction_and_score(spark, data):
    train, _ = data
    fit = Fitter(train, "hand", "rating")
    m = fit.model_of((("film_id", 0.0),))
    unseen = spark.createDataFrame([(1, 10, 5.0), (1, 99, 4.0)], SCHEMA)
    preds = {r.film_id: r.pred0 for r in predictions(unseen, m).collect()}
    assert preds[99] is None and preds[10] == pytest.approx(4.5)
    rows = sum_errors(unseen, {"m": m}).collect()[0]
    assert (rows.n, rows.n_scored) == (2, 1)
    assert score(spark, {"m": m}, unseen)[("m", 0)] is None


def test_residuals_sum_to_zero_per_group(spark, data):
    from pyspark.sql import functions as F

    from cinemetric.operators.effects import residuals

    train, _ = data
    fit = Fitter(train, "hand", "rating")
    m = fit.model_of((("film_id", 0.0), ("user_id", 0.0)))
    sums = residuals(train, m).groupBy("user_id").agg(F.sum("_r0").alias("s")).collect()
    assert all(abs(r.s) < 1e-12 for r in sums)


def test_null_keys_form_a_group_and_match(spark):
    train = spark.createDataFrame([(1, None, 4.0), (2, None, 2.0), (3, "a", 3.0)], "user_id long, genres string, rating double")
    fit = Fitter(train, "nulls", "rating")
    m = fit.model_of((("genres", 0.0),))
    preds = {r.user_id: r.pred0 for r in predictions(train, m).collect()}
    assert preds == pytest.approx({1: 3.0, 2: 3.0, 3: 3.0})
