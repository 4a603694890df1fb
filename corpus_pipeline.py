"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps itself, with the columns of the input; the last returns the place of
every token piece in the training sequences.  A stage's result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric import workspace
from cinemetric.llm.decontamination import benchmark_matches
from cinemetric.llm.minhash_dedup import near_duplicates
from cinemetric.llm.packing import pack_documents
from cinemetric.llm.quality import score_quality
from cinemetric.llm.queries import read, tokenizer_path
from cinemetric.llm.substring_dedup import remove_repeated_passages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; rows without an id stay."""
    rejected = score_quality(docs, read(spark, sf_dir, "labels")).where("not keep")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds.

    Texts without any stay as they are, nulls included; ``n_chars`` follows
    the text where the documents have it.
    """
    cut = remove_repeated_passages(docs)
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"])
        columns["n_chars"] = columns["n_chars"].cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns.get(c, F.col("text")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names and numbers."""
    leaks = benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining texts and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
