"""Session settings the jobs are tuned for.

On a cluster the session comes from the launcher; ``configure`` only sets
the options the jobs rely on.  ``local_session`` builds a single-machine
session for trials and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Re-plan at runtime: pick broadcast joins from measured sizes, split
    # skewed join partitions and merge small shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Weeks and days are computed from epoch seconds in UTC; keep displayed
    # timestamps in UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Skip Python call-site capture on every Column call; the model jobs
    # build wide expressions and would otherwise spend their time on it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cinemetric") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # The model plans carry one column per lambda of a grid, and their
        # generated methods pass HotSpot's 8000-byte limit for JIT
        # compilation; without this option they run interpreted, several
        # times slower.  On a cluster set it in spark.executor.extraJavaOptions.
        .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
