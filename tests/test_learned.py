"""Latent factors, fold-wise features and the learned models."""

import os
import random

import numpy as np
import pytest

from cinemetric import workspace
from cinemetric.plans.modeling import model_leaderboard


def test_rows_written_by_key_are_grouped_without_a_shuffle(spark, capsys):
    rows = spark.range(100).selectExpr("id % 7 AS user", "id AS film")
    written = workspace.materialize_by_key(rows, "by-user", "user", 4)
    counts = written.groupBy("user").count()
    capsys.readouterr()
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(map(tuple, counts.collect())) == [(u, 14 + (u < 2)) for u in range(7)]


def test_written_tables_leave_no_shuffle_files(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    before = tracker.shuffleStatuses().size()
    tables = [workspace.materialize(spark.range(1000).repartition(5, "id"), "shuffled") for _ in range(3)]
    assert tracker.shuffleStatuses().size() <= before
    assert [table.count() for table in tables] == [1000] * 3
