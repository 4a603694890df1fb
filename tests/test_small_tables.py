"""Jobs on tables small enough to state their results by hand, or against plain pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from cinemetric.plans import genres, ingest, modeling, prepare, profile
from cinemetric.sources import tables
from cinemetric.streaming import feed

T = 1_273_900_000
RATINGS = [
    (1, 10, 4.0, T), (1, 10, 4.0, T), (1, 10, 3.0, T + 9), (2, 10, None, T),
    (2, 11, 7.0, T), (2, 12, 3.3, T), (3, 99, 5.0, T),
]
FILMS = [(10, "A (1999)", "Comedy|Drama"), (11, "B (2000)", None), (12, "C", "Drama")]
# Made-up deliveries: a stored event again, one event twice, and one whose stored rating is null.
RATING_LINES = [
    ("feed/2010/05/17/node000-00029.zip", 1, f"4::10::5.0::{T}"),
    ("feed/2010/05/17/node000-00029.zip", 2, f"1::10::2.0::{T}"),
    ("feed/2010/05/16/node000-00029.zip", 7, f"4::10::4.5::{T}"),
    ("feed/2010/05/16/node000-00029.zip", 8, f"2::10::1.0::{T}"),
]


@pytest.fixture()
def folder(spark, scratch):
    lines = "archive string, line_no long, line string"
    for name, rows, schema in [
        ("ratings", RATINGS, "user_id long, film_id long, rating double, ts long"),
        ("films", FILMS, "film_id long, title string, genres string"),
        ("rating_lines", RATING_LINES, lines),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(tables.path_of(scratch, name))
    return scratch


def test_rules_and_latest_ratings(spark, folder):
    assert {r.rule: r.n_rows for r in ingest.validate_ratings(spark, folder).collect()} == dict.fromkeys(ingest.RULES, 1)
    latest = {tuple(r) for r in ingest.dedupe_rating_events(spark, folder).collect()}
    assert latest == {(1, 10, 3.0, T + 9, 2), (2, 12, 3.3, T, 1), (3, 99, 5.0, T, 1)}


def test_stored_ratings_win_and_earliest_delivery_counts(spark, folder):
    merged = {tuple(r) for r in ingest.upsert_rating_deliveries(spark, folder).collect()}
    stored = {(u, f, t, r, "existing") for u, f, r, t in RATINGS}
    assert merged == stored | {(4, 10, T, 4.5, "delivered")}


def test_latest_catalogue_line_wins(spark):
    old = spark.createDataFrame(FILMS, "film_id long, title string, genres string")
    days = [f"catalogue/2016-12-{d}/titles.zip" for d in ("05", "12")]
    lines = [(days[1], 1, 10, "A2 (1999)", "Comedy"), (days[0], 5, 10, "A1 (1999)", "Drama"), (days[0], 6, 13, "D", ""), (days[0], 7, 12, "C", "Drama")]
    new = spark.createDataFrame(lines, "archive string, line_no long, film_id long, title string, genres string")
    got = {tuple(r) for r in ingest.merge_catalogue(old, new).collect()}
    assert got == {(10, "A2 (1999)", "Comedy", "updated"), (11, "B (2000)", None, "unchanged"), (12, "C", "Drama", "unchanged"), (13, "D", None, "inserted")}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_genre_jobs_equal_pandas(spark, small):
    split = prepare.holdout_split(spark, small)
    train, valid = (t.select("user_id", "film_id", "rating", "genres").toPandas() for t in (split.training, split.validation))
    means = train.groupby("genres", dropna=False).rating.agg(["count", "mean"])
    means = means[means["count"] > 40]
    got = profile.popular_genre_means(spark, small, min_count=40).orderBy("rank").collect()
    assert len(got) == len(means) > 1 and [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [r.mean_rating for r in got] == pytest.approx(sorted(means["mean"]))

    mean = train.rating.mean()
    film = (train.rating - mean).groupby(train.film_id).mean()
    left = train.rating - mean - train.film_id.map(film)
    user = left.groupby(train.user_id).mean()
    left = left - train.user_id.map(user)
    listed = lambda g: [] if pd.isna(g) or g == "(no genres listed)" else sorted(set(g.split("|")))
    single = pd.DataFrame({"g": train.genres.map(listed), "r": left}).explode("g").groupby("g").r.mean()
    term = valid.genres.map(lambda g: np.mean([single.get(x, np.nan) for x in listed(g)]) if listed(g) else 0.0)
    error = mean + valid.film_id.map(film) + valid.user_id.map(user) + term - valid.rating
    rmse = None if error.isna().any() else pytest.approx(np.sqrt((error**2).mean()))
    assert genres.single_genre_effects(spark, small).first().rmse == rmse


def test_whole_job_equals_its_steps(spark, small, scratch):
    ingest.upsert_rating_deliveries(spark, small, target=tables.path_of(scratch, "ratings"))
    ingest.merge_catalogue_delivery(spark, small, target=tables.path_of(scratch, "films"))
    want = modeling.final_rmse(spark, scratch).first()
    got = modeling.archive_to_final_score(spark, small).first()
    assert got.n == want.n > 0 and got.n_missing == want.n_missing
    assert got.rmse == (want.rmse and pytest.approx(want.rmse, abs=1e-9))
