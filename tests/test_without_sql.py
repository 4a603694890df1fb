"""Jobs without reference SQL, checked against exact or brute-force versions."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cinemetric.operators.effects import Fitter, rmse_column, sum_errors
from cinemetric.plans import explore, ingest, modeling
from cinemetric.plans.modeling import ALL_KEYS, BOUNDS, _fold_of, chain
from cinemetric.plans.prepare import holdout_split
from cinemetric.sources import tables
from cinemetric.streaming import feed


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approx_distinct_raters_within_bound(spark, sf001):
    approx = {r.film_id: r.n_users_approx for r in explore.approx_distinct_raters(spark, sf001).collect()}
    exact = {
        r.film_id: r.n
        for r in tables.ratings(spark, sf001).groupBy("film_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    assert all(approx[f] == n for f, n in exact.items() if n < 100)
    close = sum(1 for f, n in exact.items() if abs(approx[f] - n) <= 0.05 * n)
    assert close >= 0.99 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.film_id: (r.p10, r.p50, r.p90) for r in explore.approx_rating_quantiles(spark, sf001).collect()}
    ts = {}
    for r in tables.ratings(spark, sf001).select("film_id", "ts").collect():
        ts.setdefault(r.film_id, []).append(r.ts)
    for f, values in ts.items():
        values.sort()
        n = len(values)
        for p, v in zip((0.1, 0.5, 0.9), got[f]):
            want = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - want) for r in ranks) <= 0.01 * n, (f, p)


def test_cross_validation_equals_separate_fold_fits(spark, sf0001):
    grid = (4.0, 5.0)
    got = {r.lam: r.cv_rmse for r in modeling.cross_validated_lambda(spark, sf0001, grid=grid).collect()}
    split = holdout_split(spark, sf0001)
    train = split.training.withColumn("_fold", _fold_of())
    for lam in grid:
        scores = []
        for f in range(5):
            fit = Fitter(train.where(F.col("_fold") != f), f"check-fold{f}", "rating")
            m = fit.model_of(chain(ALL_KEYS, lam))
            row = sum_errors(train.where(F.col("_fold") == f), {"m": m}, clamp={"m": BOUNDS}).select(rmse_column(False)).first()
            scores.append(row[0])
        assert got[lam] == pytest.approx(sum(scores) / len(scores), abs=1e-12)


def test_lambda_of_cross_validation_is_scored_once(spark, sf0001):
    grid = (4.0, 5.0)
    lam = modeling.cross_validated_lambda(spark, sf0001, grid=grid).where("chosen").first().lam
    got = modeling.cross_validated_score(spark, sf0001, grid=grid).collect()
    split = holdout_split(spark, sf0001)
    m = Fitter(split.training, "check-score", "rating").model_of(chain(ALL_KEYS, lam))
    want = sum_errors(split.validation, {"m": m}, clamp={"m": BOUNDS}).select(rmse_column(), "n").first()
    assert [(r.lam, r.n) for r in got] == [(lam, want[1])] and got[0].rmse == pytest.approx(want[0], abs=1e-12)


def test_forward_selection_equals_trying_every_key(spark, sf0001):
    split = holdout_split(spark, sf0001)
    fit = Fitter(split.training, split.split_id, "rating")
    chosen = []
    expected = []
    for _ in ALL_KEYS:
        scores = {}
        for k in [k for k in ALL_KEYS if k not in chosen]:
            m = fit.model_of(chain(chosen + [k]))
            scores[k] = sum_errors(split.validation, {"m": m}).select(rmse_column()).first()[0]
        best = min(scores, key=lambda k: (scores[k] is None, round(scores[k] or 0, 9), ALL_KEYS.index(k)))
        chosen.append(best)
        expected.append(("+".join(chosen), best))
    got = [(r.model, r.chosen) for r in modeling.forward_selection(spark, sf0001).orderBy("round").collect()]
    assert got == expected


def test_stream_results_equal_batch_ingest(spark, sf0001):
    events = ingest.earliest_delivery(ingest.ingest_rating_archives(spark, sf0001))
    want = sorted(tuple(r) for r in events.select(*feed.EVENT_COLUMNS).collect())
    assert sorted(tuple(r) for r in feed.stream_rating_ingest(spark, sf0001).collect()) == want
    counts = events.groupBy("film_id").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("t"))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in feed.stream_film_counts(spark, sf0001).collect())
    valid = events.where(F.col("rating").between(0.5, 5.0))
    weekly = explore.weekly_means(valid).collect()
    got = {r.week_ts: r.mean_rating for r in feed.stream_weekly_mean(spark, sf0001).collect()}
    assert {r.week_ts for r in weekly} == set(got)
    assert all(got[r.week_ts] == pytest.approx(r.mean_rating, abs=1e-12) for r in weekly)


def test_genre_effect_leaderboard_agrees_with_the_models_it_compares(spark, sf0001):
    from cinemetric.plans import genres

    got = {r.model: r for r in genres.genre_effect_leaderboard(spark, sf0001).collect()}
    assert sorted(r.rank for r in got.values()) == [1, 2, 3, 4]
    board = {r.ordinal: r.rmse for r in modeling.model_leaderboard(spark, sf0001).collect()}
    single = genres.single_genre_effects(spark, sf0001).first().rmse
    assert math.isclose(got["film+user+genres"].rmse, board[12], rel_tol=1e-12)
    assert math.isclose(got["five effects"].rmse, board[16], rel_tol=1e-12)
    assert math.isclose(got["film+user+single genres"].rmse, single, rel_tol=1e-12)
    # The five-effect single-genre model refits year and week on its own
    # residual, so it differs from the combination model but scores every row.
    five_single = got["five effects, single genres"].rmse
    assert five_single is not None and five_single != board[16]
    ordered = sorted(got.values(), key=lambda r: r.rank)
    assert [r.rmse for r in ordered] == sorted(r.rmse for r in ordered)
