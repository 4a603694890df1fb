"""Properties of the stratified draw and the cold-start repair."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinemetric.operators.order_stats import kth_smallest, sortable_long_hex
from cinemetric.operators.split import draw_lead, quota, repair_cold_start, stratified_draw
from cinemetric.plans.prepare import enrich, holdout_split


def test_quota_is_exact():
    assert quota(30, 0.1) == 3
    assert quota(31, 0.1) == 4
    assert quota(1, 0.1) == 1


def test_kth_smallest_refines_past_the_exact_limit(spark):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("g"), F.md5(F.col("id").cast("string")).alias("v"))
    ks = {0: 1, 1: 1234}
    got = kth_smallest(df, "g", "v", ks, digits=1, exact_limit=10)
    for g, k in ks.items():
        expect = sorted(r.v for r in df.where(F.col("g") == g).collect())[k - 1]
        assert got[g] == expect


def test_sortable_long_hex_orders_negatives(spark):
    vals = [-(2**63), -5, -1, 0, 1, 7, 2**62]
    df = spark.createDataFrame([(v,) for v in vals], "x long").select("x", sortable_long_hex(F.col("x")).alias("h"))
    assert [r.x for r in df.orderBy("h").collect()] == vals


def test_draw_takes_ceil_of_each_stratum(spark):
    rows = [(u, f, float(r), 1000 + u * 10 + f) for u in range(1, 21) for f in range(1, 6) for r in [((u + f) % 5) + 1]]
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long")
    drawn = stratified_draw(df, "rating", seed=1, fraction=0.1)
    per = {r.stratum: (r.n, r.d) for r in drawn.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("drawn").cast("int")).alias("d")).collect()}
    assert all(d == quota(n, 0.1) for n, d in per.values())
    again = stratified_draw(df.repartition(7), "rating", seed=1, fraction=0.1)
    a = sorted((r.user_id, r.film_id, r.ts, r.drawn) for r in drawn.collect())
    b = sorted((r.user_id, r.film_id, r.ts, r.drawn) for r in again.collect())
    assert a == b


def test_repair_moves_users_whose_rows_are_all_drawn(spark):
    rows = [(1, 10, True), (1, 20, True), (2, 10, False), (2, 20, False), (3, 10, True), (3, 20, False), (4, 30, True)]
    df = spark.createDataFrame(rows, "user_id long, film_id long, drawn boolean")
    got = {(r.user_id, r.film_id): r.is_validation for r in repair_cold_start(df).collect()}
    assert got == {(1, 10): False, (1, 20): False, (2, 10): False, (2, 20): False, (3, 10): True, (3, 20): False, (4, 30): False}


def test_split_of_a_data_folder(spark, sf001):
    split = holdout_split(spark, sf001)
    t = split.table
    assert t.count() == split.training.count() + split.validation.count()
    v = split.validation
    tr = split.training
    assert v.join(tr.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert v.join(tr.select("film_id").distinct(), "film_id", "left_anti").count() == 0
    assert t.where(F.col("is_validation") & ~F.col("drawn")).count() == 0


def test_split_is_written_without_parting_rows_by_a_sort(spark, scratch, monkeypatch):
    spark.createDataFrame([(u, f, 1.0 + f, 10**9 + u) for u in range(20) for f in range(4)], "user_id long, film_id long, rating double, ts long").write.parquet(f"{scratch}/ratings.parquet")
    spark.createDataFrame([(f, f"Film {f} (2001)", "Drama") for f in range(4)], "film_id long, title string, genres string").write.parquet(f"{scratch}/films.parquet")
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.partitionBy")
    split = holdout_split(spark, scratch)
    assert split.training.count() + split.validation.count() == 80
    assert split.validation.count() == split.table.where("is_validation").count() > 0


def test_enriching_shuffles_the_ratings_once(spark):
    """Equal rows count once, also where one film has nearly all of them."""
    ratings = spark.createDataFrame([(u % 50, 1, 3.0, u % 50) for u in range(100)] + [(1, None, 4.0, 5)] * 2, "user_id long, film_id long, rating double, ts long")
    films = spark.createDataFrame([(1, "Film (2001)", "Drama")], "film_id long, title string, genres string")
    rows = enrich(ratings, films)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # ratings and films
    assert sorted((r.user_id, r.release_year or "") for r in rows.collect()) == sorted([(u, "2001") for u in range(50)] + [(1, "")])


def test_draw_reads_digests_near_the_cut_off_only(spark):
    rows = spark.range(3000).select((F.col("id") % 97).alias("user_id"), F.col("id").alias("film_id"), (F.col("id") % 5 + 0.5).alias("rating"), F.col("id").alias("ts"))
    marked = rows.withColumn("lead", draw_lead(1))
    keys = ("film_id", "stratum", "drawn")
    expected = sorted(tuple(r) for r in stratified_draw(rows).select(*keys).collect())
    assert sorted(tuple(r) for r in stratified_draw(marked, lead="lead").select(*keys).collect()) == expected
    digest = F.md5(F.concat_ws(":", F.lit("1"), "user_id", "film_id", "ts"))
    by_hand = stratified_draw(rows).withColumn("place", F.row_number().over(Window.partitionBy("stratum").orderBy(digest)))
    by_hand = by_hand.withColumn("n", F.count("*").over(Window.partitionBy("stratum")))
    assert by_hand.where("drawn <> (place <= ceil(n * 0.1))").count() == 0
