"""Declared schemas and readers of the stored tables of a data folder.

A data folder holds one Parquet table per name: ``ratings``, ``films``,
``rating_lines`` and ``film_lines``.  Readers select the declared columns
with their declared types, so that column pruning reaches the scan and a
drifting file type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

FILMS_SCHEMA = T.StructType(
    [
        T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "films": FILMS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "film_lines": LINES_SCHEMA,
}


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(path_of(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_lines")
