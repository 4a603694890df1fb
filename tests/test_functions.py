"""Scalar expressions and small relational operators on hand-built rows."""

from pyspark.sql import functions as F

from cinemetric.functions import numeric, text, timefn
from cinemetric.operators import aggregates, relational
from cinemetric.sources import lines as L


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_split_fixed_keeps_remainder_and_fills_missing(spark):
    df = one_col(spark, ["2::A::B (1990)::C", "3::Only (1999)", "", "a::b::"], "string")
    got = [r[0] for r in df.select(text.split_fixed("x")).collect()]
    assert got == [["2", "A", "B (1990)::C"], ["3", "Only (1999)", ""], ["", "", ""], ["a", "b", ""]]


def test_scan_items_keeps_quotes(spark):
    df = spark.createDataFrame([('1::"Hi" Said: X (1995)::A\r',)], "line string")
    r = L.scan_item_fields(df).first()
    assert (r.f1, r.f2, r.f3) == ("1", '"Hi" Said: X (1995)', "A")


def test_release_year_cases(spark):
    titles = ["A (b) (1995)", "A (TV)", "none", "A ()", "A (x (1999))", "A (1995) ", "A (1994-1996)", None]
    got = [r[0] for r in one_col(spark, titles, "string").select(text.extract_release_year("x")).collect()]
    assert got == ["1995", "TV", None, None, None, None, "1994-1996", None]


def test_bracket_pair_that_ends_a_title(spark):
    pairs = {
        "A (b) (1995)": "(1995)", "A ()": "()", "A (b (1995))": "(b (1995))", "((é)(x))": "((é)(x))",
        "A (1995) ": None, "A 1995)": None, "A (b))": None, "A": None, "": None, None: None, "a) (b": None, "A (b": None,
    }
    df = one_col(spark, list(pairs), "string")
    assert [r[0] for r in df.select(text.ending_bracket_pair("x")).collect()] == list(pairs.values())


def test_strip_enclosing_counts_code_points(spark):
    got = [r[0] for r in one_col(spark, ["(1995)", "(Ünï)"], "string").select(text.strip_enclosing("x")).collect()]
    assert got == ["1995", "Ünï"]


def test_parse_long_rejects_bad_text(spark):
    vals = ["12", " 7", "x", "movieId", "", "99999999999999999999", "-3", "1.0"]
    got = [r[0] for r in one_col(spark, vals, "string").select(text.parse_long("x")).collect()]
    assert got == [12, None, None, None, None, None, -3, None]


def test_round_to_week(spark):
    ts = [1580601600, 1580903999, 1580904000, 0, -43201]
    got = [r[0] for r in one_col(spark, ts, "bigint").select(timefn.round_to_week("x")).collect()]
    assert got == [1580601600, 1580601600, 1581206400, 259200, -345600]


def test_epoch_to_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = one_col(spark, [0], "bigint").select(timefn.epoch_to_timestamp("x").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "1970-01-01 00:00:00"


def test_clamp_keeps_null(spark):
    got = [r[0] for r in one_col(spark, [-0.2, 0.3, 5.4, None], "double").select(numeric.clamp_range("x")).collect()]
    assert got == [0.0, 0.3, 5.0, None]


def test_valid_rating_flag_is_never_null(spark):
    got = [r[0] for r in one_col(spark, [None, 0.0, 0.5, 5.0, 5.5, 45.0], "double").select(numeric.is_valid_rating("x")).collect()]
    assert got == [False, False, True, True, False, False]


def test_anti_rows_nulls_match_and_duplicates_survive(spark):
    left = one_col(spark, [1, 1, 2, 2, None], "int")
    right = one_col(spark, [1, None], "int")
    got = sorted(r[0] for r in relational.anti_rows(left, right, ["x"]).collect())
    assert got == [2, 2]


def test_filter_group_size_leaves_rows_in_place(spark):
    df = spark.range(3_000_000).select((F.col("id") % 1000).alias("k"), "id")
    kept = relational.filter_group_size(df.where("k < 3 OR id < 1000"), "k", 2)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 9000


def test_filter_group_size_is_strict(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3)], "k string, v int")
    got = sorted(r.k for r in relational.filter_group_size(df, "k", 2).collect())
    assert got == ["b", "b", "b"]


def test_distinct_count_counts_null_once(spark):
    got = one_col(spark, [1, 1, 2, None], "int").agg(aggregates.distinct_count("x")).first()[0]
    assert got == 3


def test_column_summary_interpolates(spark):
    r = aggregates.column_summary(one_col(spark, [1, 2, 3, 4, None], "int"), ["x"]).first()
    assert (r.n_null, r.min, r.q1, r.median, r.q3, r.max, r.mean) == (1, 1.0, 1.75, 2.5, 3.25, 4.0, 2.5)


def test_histogram_by_width_right_closed_with_empty_bins(spark):
    got = aggregates.histogram_by_width(one_col(spark, [1, 25, 26, 75, 126], "int"), "x", 50).orderBy("bin_lo").collect()
    assert [(r.bin_lo, r.bin_hi, r.n) for r in got] == [(-25.0, 25.0, 2), (25.0, 75.0, 2), (75.0, 125.0, 0), (125.0, 175.0, 1)]


def test_histogram_by_count_counts_all_values(spark):
    vals = [0.5, 1.0, 2.25, 3.0, 3.0, 4.75, 5.0]
    got = aggregates.histogram_by_count(one_col(spark, vals, "double"), "x", 30).collect()
    assert sum(r.n for r in got) == len(vals)
    assert len(got) == 30


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "k string, w long")
    got = sorted((r.k, r["rank"]) for r in relational.top_k_with_ties(df, "w", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_argmin_skips_null_and_takes_first(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0), (3, 1.0)], "id int, v double")
    assert relational.argmin_row(df, "v", ["id"]).first().id == 2


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5)
    got = relational.positions(df, [F.col("v").desc()]).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == sorted(range(1000), reverse=True)


def test_rating_line_reasons(spark):
    # Made-up delivery lines covering the broken forms of the feed.
    raw = [
        "1::2::4.5::100", "1::2::4::100\r", " 1 :: 2 :: 3.0 :: 100 ", "", "userId::movieId::rating::timestamp",
        "1::2::4,5::100", "1::2::NaN::100", "1::2::4", "1::2::4::100::9", "1::2::4::100.0", "1:2:4:100", "1::2::5.5::100",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(raw)], "line_no long, line string")
    got = {r.line_no: r.reason for r in L.parse_rating_line(df).collect()}
    assert [i for i, r in sorted(got.items()) if r is None] == [0, 1, 2]
    assert all(got[i] is not None for i in range(3, len(raw)))


def test_loess_reproduces_a_quadratic_and_handles_degenerate_series():
    import numpy as np

    from cinemetric.operators.trend import loess_values

    x = np.arange(0, 600, dtype=np.int64) * 604800
    xs = x / 604800.0
    y = 3.0 + 0.01 * xs - 0.00002 * xs**2
    # Every local quadratic fit of an exact quadratic returns the quadratic,
    # also across block boundaries of the vectorized evaluation.
    got = loess_values(x, y, block=64)
    assert np.allclose(got, y, rtol=0, atol=1e-9)
    # Fewer than three points, or all x equal, leave no usable fit.
    assert np.isnan(loess_values(np.array([1, 2]), np.array([1.0, 2.0]))).all()
    assert np.isnan(loess_values(np.array([5, 5, 5, 5]), np.array([1.0, 2.0, 3.0, 4.0]))).all()
    assert loess_values(np.array([], dtype=np.int64), np.array([])).size == 0
    # Repeated x values take part in the fit like any other points.
    xr = np.array([0, 0, 0, 1, 2, 3, 4, 5, 6, 7], dtype=np.int64)
    yr = 1.0 + 2.0 * xr
    assert np.allclose(loess_values(xr, yr, span=0.9), yr, atol=1e-9)
