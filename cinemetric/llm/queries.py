"""Jobs over a data folder with ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark``.

Each reads whole tables, calls one operator with its production settings and
returns the operator's result; where an output is long text, a digest of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.decontamination import benchmark_matches
from cinemetric.llm.embedding_dedup import near_duplicate_vectors
from cinemetric.llm.labelled import is_held_out
from cinemetric.llm.language_id import identify_languages, train_languages
from cinemetric.llm.minhash_dedup import near_duplicates
from cinemetric.llm.packing import pack_documents
from cinemetric.llm.quality import score_quality
from cinemetric.llm.source_divergence import audit_sources
from cinemetric.llm.substring_dedup import remove_repeated_passages
from cinemetric.llm.suffix_dedup import remove_repeated_strings
from cinemetric.llm.toxicity import score_toxicity, train_toxicity
from cinemetric.llm.url_filter import filter_urls
from cinemetric.sources.tables import path_of

#: URL rules of the crawl: host, path prefix and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_of(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "judged.*")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier ones are cut, as a digest."""
    cut = remove_repeated_passages(read(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated byte strings are cut, as a digest."""
    cut = remove_repeated_strings(read(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    model = train_languages(docs.where(~is_held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, source and language section."""
    return score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other names and numbers."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path())


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the words that set them apart."""
    return audit_sources(read(spark, data_dir, "documents"))


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
