"""Catalogue versions at rating time, and sittings."""

import random

from cinemetric.plans.ingest import merge_catalogue
from cinemetric.plans.timeline import as_of_rating, catalogue_versions, sessions

DAY = 86400


def test_versions_hold_from_their_delivery_on(spark):
    films = spark.createDataFrame([(1, "Old (1990)", "Drama"), (2, "Same", None)], "film_id long, title string, genres string")
    lines = [
        ("c/1970-01-03/b.zip", 4, 1, "New (1991)", ""),
        ("c/1970-01-03/a.zip", 4, 1, "Less", "x"),
        ("c/1970-01-03/z.zip", 3, 1, "Lower line", "x"),
        ("c/1970-01-05/a.zip", 1, 1, "Newest (1992)", "Comedy"),
        ("c/1970-01-05/a.zip", 2, 3, "Added", "Comedy"),
        ("c/undated/a.zip", 9, 2, "Never", "Comedy"),
    ]
    lines = spark.createDataFrame(lines, "archive string, line_no long, film_id long, title string, genres string")
    rated = [(1, 0), (1, 2 * DAY - 1), (1, 2 * DAY), (1, 4 * DAY - 1), (1, 4 * DAY), (2, 9 * DAY), (3, 4 * DAY - 1), (3, 4 * DAY), (4, 0)]
    ratings = spark.createDataFrame([(7, f, 3.0, t) for f, t in rated], "user_id long, film_id long, rating double, ts long")
    got = {(r.film_id, r.ts): (r.title, r.genres, r.release_year, r.archive, r.line_no) for r in as_of_rating(ratings, catalogue_versions(films, lines)).collect()}
    old, new = ("Old (1990)", "Drama", "1990", None, None), ("New (1991)", None, "1991", "c/1970-01-03/b.zip", 4)
    newest, none = ("Newest (1992)", "Comedy", "1992", "c/1970-01-05/a.zip", 1), (None,) * 5
    added = ("Added", "Comedy", None, "c/1970-01-05/a.zip", 2)
    assert [got[x] for x in rated] == [old, old, new, new, newest, ("Same", None, None, None, None), none, added, none]


def test_merge_takes_the_greatest_archive_of_equal_lines(spark):
    films = spark.createDataFrame([], "film_id long, title string, genres string")
    lines = [("c/2016-12-05/b.zip", 1, 1, "Alpha", ""), ("c/2016-12-05/a.zip", 1, 1, "Zeta", ""), ("c/undated/a.zip", 9, 1, "Never", "")]
    lines = spark.createDataFrame(lines, "archive string, line_no long, film_id long, title string, genres string")
    assert [tuple(r) for r in merge_catalogue(films, lines).collect()] == [(1, "Alpha", None, "inserted")]


def test_sittings_end_after_the_gap(spark):
    rnd = random.Random(3)
    times = {1: [5, 5, 105, 206, 306], 2: [DAY - 50, DAY + 50, DAY + 150, DAY + 251], 3: [-10, 90]}
    times[4] = sorted(rnd.randrange(5 * DAY) for _ in range(3000))
    times[5] = list(range(0, 3 * DAY, 100))
    rows = [(u, i, float(1 + i % 5), t) for u, ts in times.items() for i, t in enumerate(ts)]
    expected = []
    for u, ts in times.items():
        runs = []
        for i, t in enumerate(ts):
            if not runs or t - runs[-1][-1][0] > 100:
                runs.append([])
            runs[-1].append((t, 1 + i % 5))
        expected += [(u, k + 1, r[0][0], r[-1][0], len(r), sum(x for _, x in r) / len(r)) for k, r in enumerate(runs)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long").repartition(4)
    assert sorted(tuple(r) for r in sessions(df, gap=100).collect()) == sorted(expected)
    assert len([r for r in expected if r[0] == 5]) == 1
