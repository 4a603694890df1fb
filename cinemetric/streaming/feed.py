"""Exactly-once ingest of rating deliveries as a stream.

Delivered lines (``archive, line_no, line``) are read as a file stream and
processed micro-batch by micro-batch with ``foreachBatch``:

1. lines are parsed; bad lines go to ``quarantine/batch=N``;
2. good lines are reduced to one row per event key (user, film, ts), the
   earliest archive and line winning, and written to ``events/batch=N``.

A batch reads nothing but its own lines, so its cost does not grow with the
history.  Readers reduce the stored batches to one row per event key, again
the earliest archive and line; the order in which archives arrive does not
matter.  Counts per film are taken from these events.

Weekly means are kept up to date by a stream of their own.  Its state holds two
deliveries of each event: the one that came first, and that of the earliest
archive.  An event is added to its week's totals when it comes first.  Should an
earlier archive come later with another rating, that is noted in ``revised``,
which readers add.  Neither lines nor events of the past are read again.

Every output of batch N is written to its own ``batch=N`` folder in
overwrite mode, so a batch that is replayed after a failure or a restart
rewrites exactly what it wrote before: no loss and no double counting.
Progress lives in the stream's checkpoint folder; a restarted query resumes
after the last committed batch.  Late lines are never dropped: they are
ordinary events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.functions.numeric import is_valid_rating
from cinemetric.functions.timefn import round_to_week
from cinemetric.plans.ingest import EVENT_COLUMNS, EVENT_KEY, earliest_delivery, parse_rating_deliveries
from cinemetric.sources.tables import LINES_SCHEMA, path_of


@dataclass(frozen=True)
class FeedStore:
    """Folders of one feed's outputs under ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def weekly_checkpoint(self) -> str:
        return f"{self.root}/_weekly_checkpoint"

    def part(self, name: str, batch: int) -> str:
        return f"{self.root}/{name}/batch={batch:09d}"

    def batches(self, spark: SparkSession, name: str) -> list[int]:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            n = st.getPath().getName()
            if n.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(n[len("batch=") :]))
        return sorted(out)

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        done = self.batches(spark, name)
        if not done:
            return None
        return spark.read.parquet(*[self.part(name, b) for b in done])


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def process_batch(store: FeedStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of delivered lines; safe to replay with the same id."""
    good, bad = parse_rating_deliveries(batch)
    _write(bad, store.part("quarantine", batch_id))
    _write(earliest_delivery(good).select(*EVENT_COLUMNS), store.part("events", batch_id))


def _lines(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def _start(stream: DataFrame, each_batch, checkpoint: str, available_now: bool):
    writer = stream.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_ingest(
    spark: SparkSession,
    source: str,
    store: FeedStore,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream over ``source``, a folder of delivery files or a pattern of paths."""
    lines = _lines(spark, source, max_files_per_trigger)
    return _start(lines, lambda df, i: process_batch(store, df, i), store.checkpoint, available_now)


def add_to_weeks(store: FeedStore, seen: DataFrame, batch_id: int) -> None:
    """Write the weekly totals after a batch of deliveries; safe to replay with the same id.

    ``seen`` has the state of every event that the batch delivered.
    """
    spark = seen.sparkSession
    fresh = seen.where("first.at = now").select("ts", F.col("first.rating").alias("rating"), F.lit(1).alias("n"))
    totals = _weekly_totals(fresh)
    done = [b for b in store.batches(spark, "weeks") if b < batch_id]
    if done:
        totals = totals.unionByName(spark.read.parquet(store.part("weeks", done[-1])))
    _write(totals.groupBy("week_ts").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), store.part("weeks", batch_id))
    revised = seen.where("earliest.rating <> first.rating").select(*EVENT_KEY, "first", "earliest")
    _write(revised, store.part("revised", batch_id))


def _weekly_totals(changes: DataFrame) -> DataFrame:
    """Count and sum per week of ratings that come in (``n`` = 1) or go out (-1)."""
    valid = changes.where(is_valid_rating("rating"))
    return valid.groupBy(round_to_week("ts").alias("week_ts")).agg(
        F.sum("n").cast("long").alias("n"), F.sum(F.col("n") * F.col("rating")).alias("total")
    )


def start_weekly_means(
    spark: SparkSession,
    source: str,
    store: FeedStore,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream that keeps the weekly means of ``source`` up to date."""
    good, _ = parse_rating_deliveries(_lines(spark, source, max_files_per_trigger))
    # The time of the micro-batch, equal for all its rows and on a replay.
    now = F.current_timestamp()
    state = good.withColumn("at", now).groupBy(*EVENT_KEY).agg(
        F.min(F.struct("at", "archive", "line_no", "rating")).alias("first"),
        F.min(F.struct("archive", "line_no", "rating")).alias("earliest"),
    )
    return _start(state.withColumn("now", now), lambda df, i: add_to_weeks(store, df, i), store.weekly_checkpoint, available_now)


def events(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Ingested events: one row per event key."""
    got = store.read(spark, "events")
    if got is None:
        return spark.createDataFrame([], "archive string, line_no bigint, user_id bigint, film_id bigint, rating double, ts bigint")
    return earliest_delivery(got).select(*EVENT_COLUMNS)


def film_counts(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Ingested events per film, with the latest event time."""
    return events(spark, store).groupBy("film_id").agg(F.count(F.lit(1)).alias("n_events"), F.max("ts").alias("last_ts"))


def weekly_means(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Number and mean of the valid ratings per week, after the last finished batch."""
    done = store.batches(spark, "revised")
    if not done:
        return spark.createDataFrame([], "week_ts bigint, n bigint, mean_rating double")
    # An event may be revised more than once; the earliest archive of all counts.
    revised = store.read(spark, "revised").groupBy(*EVENT_KEY).agg(F.min("first").alias("first"), F.min("earliest").alias("earliest"))
    ways = F.array(*[F.struct(F.col(c).alias("rating"), F.lit(n).alias("n")) for c, n in (("first.rating", -1), ("earliest.rating", 1))])
    totals = spark.read.parquet(store.part("weeks", done[-1])).unionByName(_weekly_totals(revised.select("ts", F.inline(ways))))
    weeks = totals.groupBy("week_ts").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
    return weeks.select("week_ts", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


def _read_feed(spark: SparkSession, data_dir: str, start, store: str | None) -> FeedStore:
    """Run a stream over all lines that a data folder holds now.

    ``store`` names the folder of its progress and outputs, from which a later
    run goes on.  Without it each application reads the lines once, for itself.
    """
    # As a pattern the path may name a single file as well as a folder of parts.
    folder, name = path_of(data_dir, "rating_lines").rsplit("/", 1)

    def run(root: str) -> FeedStore:
        start(spark, f"{folder}/{{{name}}}", FeedStore(root), max_files_per_trigger=100).awaitTermination()
        return FeedStore(root)

    if store:
        return run(store.rstrip("/"))
    sig = workspace.input_signature([path_of(data_dir, "rating_lines")])
    return workspace.remembered(spark, ("feed", start.__name__, sig), lambda: run(workspace.table_path(spark, "feed")))


def stream_rating_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Delivered lines ingested as a stream: one row per distinct event, earliest delivery winning."""
    return events(spark, _read_feed(spark, data_dir, start_ingest, store))


def stream_film_counts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running count of distinct delivered events per film, with the latest event time."""
    return film_counts(spark, _read_feed(spark, data_dir, start_ingest, store))


def stream_weekly_mean(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running mean valid rating per rating week over the delivered events, late lines included."""
    return weekly_means(spark, _read_feed(spark, data_dir, start_weekly_means, store))
