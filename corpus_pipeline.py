"""Turns raw documents into training tokens: a chain of stages, each written before the next begins."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, decontamination, jaccard, quality, repeats
from sensorlake.llm.batches import unused_name
from sensorlake.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = 1_000  # rows that Spark hands to Python at once; whole texts make the default number too heavy


def with_small_batches(stage: Stage) -> Stage:
    """The stage, run with batches that suit whole texts."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling towards good labelled text draws."""
    return quality.resample(docs, quality.fit_ratio(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share four fifths of their five-word shingles."""
    return jaccard.one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that stands earlier in the corpus."""
    found = unused_name(docs, "repeats")
    text = F.when(F.col("text").isNotNull(), F.col(f"{found}.kept").cast("string"))
    marked = repeats.mark_repeats(docs, whole_characters=True, out_col=found).withColumn("text", text)
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the number of bytes they decode to."""
    ranks = bpe.rank_file()
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "token_ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("select_quality", with_small_batches(select_quality)),
    ("drop_near_copies", with_small_batches(drop_near_copies)),
    ("cut_repeats", with_small_batches(cut_repeats)),
    ("drop_leaks", with_small_batches(drop_leaks)),
    ("tokenise", with_small_batches(tokenise)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's rows are kept in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
