"""Users by genre taste."""

import os

import numpy as np
import pytest

from cinemetric.plans.segments import divide, genre_tastes, user_segments


def test_tastes_of_hand_made_ratings(spark):
    films = spark.createDataFrame(
        [(1, "Drama|Comedy"), (2, "Comedy"), (3, None), (4, "(no genres listed)")], "film_id long, genres string"
    )
    ratings = spark.createDataFrame(
        [(1, 1, 5.0), (1, 2, 2.0), (1, 3, 2.0), (2, 1, 4.0), (3, 9, 1.0), (3, 4, 3.0)], "user_id long, film_id long, rating double"
    )
    tastes, genres = genre_tastes(ratings, films, lam=1.0)
    assert genres == ["Comedy", "Drama"]
    got = {r["user_id"]: (r["t0"], r["t1"]) for r in tastes.collect()}
    assert got == {1: (pytest.approx(1 / 3), 1.0), 2: (0.0, 0.0), 3: (0.0, 0.0)}


def check(rows, k):
    """No segment is empty, equal rows stay together, and nearly all sit in their nearest segment."""
    points = np.array([r[:-1] for r in rows], float)
    segment = np.array([r[-1] for r in rows])
    assert set(segment) == set(range(k))
    means = np.array([points[segment == s].mean(axis=0) for s in range(k)])
    far = np.linalg.norm(points[:, None] - means, axis=2)
    assert np.mean(far.min(axis=1) < 0.99 * far[np.arange(len(rows)), segment]) <= 0.01
    assert len({tuple(p) for p in points}) == len({(*p, s) for p, s in zip(points, segment)})


@pytest.mark.parametrize("different, k", [(1000, 8), (8, 8), (3, 8), (1, 8), (1000, 1)])
def test_segments_of_any_number_of_different_tastes(spark, different, k):
    made = np.random.default_rng(5).normal(size=(different, 2)).round(6)
    rows = [tuple(map(float, made[min(i, different - 1)])) for i in range(1000)]
    placed, means = divide(spark.createDataFrame(rows, "t0 double, t1 double"), ["t0", "t1"], k)
    check(placed.collect(), min(k, different))
    assert len(means) == min(k, different)


def test_all_users_have_a_segment(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    got = user_segments(spark, folder, target=f"{scratch}/profiles").toPandas()
    profiles = spark.read.parquet(f"{scratch}/profiles").toPandas()
    assert got.user_id.is_unique and set(got.segment) == set(range(8))
    assert dict(zip(profiles.segment, profiles.n_users)) == got.segment.value_counts().to_dict()
