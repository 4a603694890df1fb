"""The delivery stream survives stops, restarts and replayed batches."""

import os

import pandas as pd
from pyspark.sql import functions as F

from cinemetric.plans.ingest import earliest_delivery, parse_rating_deliveries
from cinemetric.streaming import feed

# Made-up deliveries: the tail of the first archive is sent again at the head
# of the second; one line is broken and one arrives long after its event.
DELIVERIES = [
    ("feed/2010/05/16/node000-00001.zip", ["1::10::4.0::1273900000", "2::10::3.5::1273900100", "3::11::5::1273900200"]),
    ("feed/2010/05/17/node000-00002.zip", ["2::10::3.5::1273900100", "3::11::5::1273900200", "4::12::4,5::1273990000"]),
    ("feed/2010/05/18/node000-00003.zip", ["5::10::2.0::1200000000\r", "1::10::4.5::1274000000", "6::13::45::1274000001"]),
]


def write_delivery(spark, folder, i):
    archive, lines = DELIVERIES[i]
    pdf = pd.DataFrame({"archive": archive, "line_no": range(1, len(lines) + 1), "line": lines})
    pdf.to_parquet(os.path.join(folder, f"delivery-{i:03d}.parquet"), index=False)


def expected(spark):
    rows = [(a, n + 1, line) for a, ls in DELIVERIES for n, line in enumerate(ls)]
    good, _ = parse_rating_deliveries(spark.createDataFrame(rows, "archive string, line_no long, line string"))
    return sorted(tuple(r) for r in earliest_delivery(good).select(*feed.EVENT_COLUMNS).collect())


def run(spark, landing, store):
    for start in (feed.start_ingest, feed.start_weekly_means):
        start(spark, landing, store, max_files_per_trigger=1).awaitTermination()


def test_restart_without_loss_or_double_counting(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = feed.FeedStore(os.path.join(scratch, "store"))
    write_delivery(spark, landing, 0)
    write_delivery(spark, landing, 1)
    run(spark, landing, store)
    first = feed.events(spark, store).count()
    write_delivery(spark, landing, 2)
    run(spark, landing, store)
    run(spark, landing, store)
    got = sorted(tuple(r) for r in feed.events(spark, store).collect())
    assert first == 3
    assert got == expected(spark)
    counts = {r.film_id: (r.n_events, r.last_ts) for r in feed.film_counts(spark, store).collect()}
    assert counts == {10: (4, 1274000000), 11: (1, 1273900200)}
    weekly = feed.weekly_means(spark, store).agg(F.sum("n")).first()[0]
    assert weekly == 5


def test_replayed_batch_rewrites_the_same_output(spark, scratch):
    store = feed.FeedStore(os.path.join(scratch, "store"))
    for i, (archive, lines) in enumerate(DELIVERIES):
        df = spark.createDataFrame([(archive, n + 1, l) for n, l in enumerate(lines)], "archive string, line_no long, line string")
        feed.process_batch(store, df, i)
        if i == 1:
            feed.process_batch(store, df, i)
    assert sorted(tuple(r) for r in feed.events(spark, store).collect()) == expected(spark)
    assert {r.film_id: r.n_events for r in feed.film_counts(spark, store).collect()} == {10: 4, 11: 1}


def test_earliest_archive_wins_in_any_order(spark, scratch):
    # Made-up lines: one event, delivered three times with another rating.
    deliveries = [("feed/2010/05/18/c.zip", 1, "2.0"), ("feed/2010/05/17/b.zip", 1, "3.0"), ("feed/2010/05/16/a.zip", 9, "4.0")]
    landing, store = os.path.join(scratch, "landing"), feed.FeedStore(os.path.join(scratch, "store"))
    for archive, line_no, rating in deliveries:
        rows = [(archive, line_no, f"1::10::{rating}::1273900000"), (archive, 20, "2::10::1.0::1273900000")]
        spark.createDataFrame(rows, "archive string, line_no long, line string").coalesce(1).write.mode("append").parquet(landing)
        run(spark, landing, store)
        assert [(r.archive, r.rating) for r in feed.events(spark, store).where("user_id = 1").collect()] == [(archive, float(rating))]
        assert [(r.n, r.mean_rating) for r in feed.weekly_means(spark, store).collect()] == [(2, (float(rating) + 1) / 2)]


def test_registered_streams_go_on_from_their_store(spark, scratch):
    landing = os.path.join(scratch, "rating_lines.parquet")
    os.makedirs(landing)
    events, weeks = os.path.join(scratch, "events"), os.path.join(scratch, "weeks")
    seen = []
    for i in range(len(DELIVERIES)):
        write_delivery(spark, landing, i)
        seen.append({r.week_ts: (r.n, r.mean_rating) for r in feed.stream_weekly_mean(spark, scratch, store=weeks).collect()})
        assert len(feed.FeedStore(weeks).batches(spark, "weeks")) == i + 1
        got = feed.stream_rating_ingest(spark, scratch, store=events)
    week = 1273968000
    assert seen[0] == seen[1] == {week: (3, 12.5 / 3)}
    assert seen[2] == {week: (4, 17 / 4), 1200182400: (1, 2.0)}
    assert sorted(tuple(r) for r in got.collect()) == expected(spark)
    assert len(feed.FeedStore(events).batches(spark, "events")) == len(DELIVERIES)


def test_replayed_batch_keeps_the_weekly_totals(spark, scratch):
    store = feed.FeedStore(os.path.join(scratch, "store"))
    batch = spark.sql("SELECT 1L user_id, 2L film_id, 1273900000L ts, timestamp'2020-01-01' now, 4D rating")
    state = batch.selectExpr("*", "named_struct('at', now, 'rating', rating) first", "named_struct('rating', rating) earliest")
    for i in (0, 1, 1):
        feed.add_to_weeks(store, state.withColumn("user_id", F.lit(i)), i)
    assert [(r.n, r.mean_rating) for r in feed.weekly_means(spark, store).collect()] == [(2, 4.0)]


def test_data_folder_with_a_file_or_a_folder_of_parts(spark, scratch):
    rows = [(a, n + 1, line) for a, ls in DELIVERIES for n, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "archive string, line_no long, line string")
    single, parts = os.path.join(scratch, "single"), os.path.join(scratch, "parts")
    os.makedirs(single)
    lines.toPandas().to_parquet(os.path.join(single, "rating_lines.parquet"), index=False)
    lines.repartition(3).write.parquet(os.path.join(parts, "rating_lines.parquet"))
    for folder in (single, parts):
        assert sorted(tuple(r) for r in feed.stream_rating_ingest(spark, folder).collect()) == expected(spark)
