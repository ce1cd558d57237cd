"""Quality selection by importance resampling.

Two generative models of hashed word and mark n-grams are counted: one of labelled good
text, one of the whole corpus. The ratio of the chances they give a document is its
importance. Adding Gumbel noise to its logarithm and keeping the k largest sums draws k
documents without replacement, each in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sensorlake.llm.batches import byte_classes, mix, slices, span_hashes, text_bytes, token_bounds, unused_name
from sensorlake.session import checkpoint_dir

BUCKETS = 10_000
MAX_TARGET_DOCS = 20_000
_REPEATED = 0  # the bucket of every n-gram of three tokens that its text holds earlier
_CLASSES = byte_classes("09azAZ", marks="!/:@[`{~")


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram: each token, each pair of neighbours, and each repeated triple."""
    data, offsets = text_bytes(column)
    starts, ends, rows = token_bounds(data, offsets, _CLASSES)
    if not len(starts):
        return np.zeros(0, np.int64), rows
    one = span_hashes(data, starts, ends)[0]
    paired = rows[1:] == rows[:-1]
    two = mix(one[:-1] * np.uint64(3) + one[1:])[paired]
    tripled = rows[2:] == rows[:-2]
    three = mix(mix(one[:-2] * np.uint64(3) + one[1:-1]) * np.uint64(3) + one[2:])[tripled]
    again = rows[2:][tripled][_repeats(rows[2:][tripled], three)]
    buckets = np.r_[one, two] % np.uint64(BUCKETS - 1) + np.uint64(1)
    return (np.r_[buckets.astype(np.int64), np.full(len(again), _REPEATED)],
            np.r_[rows, rows[1:][paired], again])


class Target(NamedTuple):
    """Log ratio of target to raw n-gram chances by bucket, and the ids (`id`) of the target's documents."""
    ratio: np.ndarray
    ids: DataFrame


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the same n-gram came before in its row."""
    again = np.ones(len(rows), bool)
    again[np.unique(mix(rows.astype(np.uint64)) ^ hashes, return_index=True)[1]] = False
    return again


def count_ngrams(docs: DataFrame, target_ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(bucket, raw, target): how often each n-gram bucket occurs in all texts and in the target's."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            bucket, row = ngrams(batch["text"])
            good = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
            tally[0] += np.bincount(bucket, minlength=BUCKETS)
            tally[1] += np.bincount(bucket[good[row]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, tally)],
                                         names=["bucket", "raw", "target"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.join(F.broadcast(target_ids), "id", "left").select("text", "good")
            .mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))


def fit_ratio(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", max_target_docs: int = MAX_TARGET_DOCS) -> Target:
    """Count the target's and the corpus's n-grams.

    The target is at most `max_target_docs` documents labelled 1, drawn evenly by a hash of the
    id; the raw model counts every document. Without target documents all ratios are 0.
    """
    target = (labels.filter((F.col(label_col) == 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id")
              .limit(max_target_docs).withColumn("good", F.lit(True)))
    counts = np.ones((2, BUCKETS))
    for row in count_ngrams(docs, target, id_col, text_col).collect():
        counts[:, row.bucket] += row.raw, row.target
    if counts[1].sum() == BUCKETS:
        return Target(np.zeros(BUCKETS), target)
    raw, good = np.log(counts / counts.sum(axis=1, keepdims=True))
    return Target(good - raw, target)


def log_importance(text: Column, ratio: np.ndarray) -> Column:
    """Log of how much likelier the target model is to write a text than the raw one; 0 for no text."""
    @F.arrow_udf(DoubleType())
    def run(column: pa.Array) -> pa.Array:
        parts = []
        for batch in slices([pa.RecordBatch.from_arrays([column], names=["text"])]):
            bucket, row = ngrams(batch["text"])
            parts.append(np.bincount(row, ratio[bucket], batch.num_rows))
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return run(text)


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a one-column table, by histograms that close in on it."""
    column = values.columns[0]
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        bin_of = F.least(F.floor((F.col(column) - low) / ((high - low) / bins)), F.lit(bins - 1))
        histogram = (values.filter(F.col(column).between(low, high)).groupBy(bin_of.alias("bin"))
                     .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                     .orderBy(F.desc("bin")).collect())
        for row in histogram:
            if row.n >= k:
                break
            k -= row.n
        if row.n == k:
            return row.low
        low, high = row.low, row.high
    return low


def resample(docs: DataFrame, target: Target, k: int | None = None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The k rows drawn by importance, with all their columns.

    By default k is the number of rows that rejection sampling would be expected to accept, if
    its constant is such that it accepts all but a thousandth of the target's documents. The noise is a function of id and
    text, so a repeated run draws the same rows, and rows tied with the last one drawn stay.
    Null and empty texts have importance 1. An empty table stays empty.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    importance = log_importance(F.col(text_col), target.ratio)
    uniform = (F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = unused_name(docs, "importance")
    keyed = docs.withColumn(drawn, F.struct(importance.alias("importance"), (-F.log(-F.log(uniform))).alias("noise")))
    total = F.col(f"{drawn}.importance") + F.col(f"{drawn}.noise")
    keys = keyed.select(F.col(id_col).alias("id"), F.col(f"{drawn}.importance"), total.alias("key"))
    keys = keys.checkpoint()
    if k is None:
        sure = keys.join(F.broadcast(target.ids), "id", "left_semi").agg(F.percentile("importance", F.lit(0.001)))
        chance = F.exp(F.least(F.col("importance") - min(0.0, sure.first()[0] or 0.0), F.lit(0.0)))
        k = round(keys.agg(F.sum(chance)).first()[0] or 0)
    if k <= 0:
        return docs.limit(0)
    if k >= keys.count():
        return docs
    least = kth_largest(keys.select("key"), k)
    return keyed.filter(total >= least).drop(drawn)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that importance resampling towards good labelled text keeps."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return resample(docs, fit_ratio(docs, labels)).select("doc_id", "source", "lang")
