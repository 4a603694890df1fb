"""Inputs that grow, and holdout rows that no model has seen the like of."""

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.functions.text import strip_trailing_cr
from cinemetric.operators.order_stats import order_statistics
from cinemetric.plans import ingest, modeling
from cinemetric.sources import tables


def test_grown_table_is_read_again(spark, scratch):
    folder = f"file://{scratch}"
    line = lambda n: spark.range(n).select(
        F.lit("feed/2010/05/16/a.zip").alias("archive"), "id", F.format_string("%d::10::4.0::1273900000", "id").alias("line")
    ).withColumnRenamed("id", "line_no")
    path = tables.path_of(folder, "rating_lines")
    line(5).write.parquet(path)
    assert ingest.ingest_rating_archives(spark, folder).count() == 5
    line(7).write.mode("append").parquet(path)
    assert ingest.ingest_rating_archives(spark, folder).count() == 12


def test_validation_rows_of_an_unseen_week(spark, sf001, scratch):
    ratings, films = tables.ratings(spark, sf001), tables.films(spark, sf001)
    # Each added rating stands alone in a week of its own; a tenth is held out.
    lonely = ratings.where("rating between 0.5 and 5").orderBy("ts", "user_id", "film_id").limit(80)
    lonely = lonely.withColumn("ts", F.lit(1_600_000_000).cast("long") + F.pmod(F.hash("user_id", "film_id", "ts"), F.lit(700)) * 1_209_600)
    ratings.union(lonely).write.parquet(tables.path_of(scratch, "ratings"))
    films.write.parquet(tables.path_of(scratch, "films"))
    score = modeling.final_rmse(spark, scratch).first()
    assert score["rmse"] is None and 0 < score["n_missing"] < 80
    board = {r["model"]: r["rmse"] for r in modeling.model_leaderboard(spark, scratch).collect()}
    assert board["regularized"] is None and board["movie+user+genre"] is not None
    for name in ("rating_lines", "film_lines"):
        tables.read_table(spark, sf001, name).write.parquet(tables.path_of(scratch, name))
    (whole,) = modeling.archive_to_final_score(spark, scratch).collect()
    assert 4 <= whole["lam"] <= 6 and whole["rmse"] is None and whole["n_missing"] > 0


def test_frequent_value_needs_no_ranking(spark):
    values = ["aaaa"] * 50 + ["bbbb"] * 900 + ["bbbc"] * 3 + ["cccc"] * 7
    df = spark.createDataFrame([("g", v) for v in values], "g string, v string")
    ranks = [1, 50, 51, 500, 950, 951, 954, 960]
    got = order_statistics(df, "g", "v", {"g": ranks}, digits=1, exact_limit=10)
    assert got == {("g", k): sorted(values)[k - 1] for k in ranks}


def test_only_one_trailing_carriage_return_is_dropped(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\r\n",)], "line string")
    assert [r[0] for r in rows.select(strip_trailing_cr("line")).collect()] == ["a", "a\r", "a\r\n"]


def test_merges_in_place_can_run_again(spark, sf001, scratch):
    for name in ("ratings", "films", "rating_lines", "film_lines"):
        tables.read_table(spark, sf001, name).write.parquet(tables.path_of(scratch, name))
    for merge, name in ((ingest.upsert_rating_deliveries, "ratings"), (ingest.merge_catalogue_delivery, "films")):
        before = tables.read_table(spark, scratch, name).count()
        counts = []
        for _ in range(2):
            merge(spark, scratch, target=tables.path_of(scratch, name))
            rows = tables.read_table(spark, scratch, name)
            counts.append((rows.count(), rows.agg(F.sum(F.xxhash64(*rows.columns) % 1_000_003)).first()[0]))
        assert counts[0] == counts[1] and counts[0][0] > before
