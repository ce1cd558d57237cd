"""Toxicity by multiple-instance learning: document labels train a scorer of sentences.

A document is toxic if at least one sentence is. The chance of that is the noisy-or of its
sentences' scores, and fitting it to document labels teaches which sentences offend.
Sentences are scored by word beginnings and whole words that labelled toxic documents hold
far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.batches import WORD, byte_classes, slices, span_hashes, text_bytes, token_bounds

BUCKETS = 1 << 20
STEMS = (4, 5, 6, 7)  # bytes of a word's beginning that count as features
MAX_TRAINING_DOCS = 10_000
MAX_FEATURES = 4_096
_CLASSES = byte_classes("09azAZ", marks="..!!??\n\n")


class Model(NamedTuple):
    """Weights by feature bucket (ascending) and the score offset of a sentence that has any."""
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


class Evidence(NamedTuple):
    """Known features of a batch: index into the model's buckets, sentence and row of each."""
    feature: np.ndarray
    sentence: np.ndarray
    row: np.ndarray
    spans: tuple[np.ndarray, np.ndarray]


def word_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, tuple]]:
    """Feature bucket, sentence and row for every word of the texts, one feature kind at a time."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, rows = token_bounds(data, offsets, _CLASSES)
    is_word = _CLASSES[data[starts]] == WORD if len(starts) else np.zeros(0, bool)
    first_of_row = np.ones(len(rows), bool)
    first_of_row[1:] = rows[1:] != rows[:-1]
    opens = first_of_row | np.r_[False, ~is_word[:-1]][:len(rows)]
    sentences = np.cumsum(opens) - 1
    begin = starts[opens]
    spans = (begin, np.minimum(np.r_[begin[1:], len(data)][:len(begin)], offsets[rows[opens] + 1]))
    starts, ends, rows, sentences = (x[is_word] for x in (starts, ends, rows, sentences))
    hashes = span_hashes(data, starts, ends, *(np.minimum(starts + stem, ends) for stem in STEMS))
    for stem, hashed in zip((0, *STEMS), hashes):
        long = ends - starts > stem
        yield (((hashed[long] + np.uint64(stem)) % np.uint64(BUCKETS)).astype(np.int64),
               sentences[long], rows[long], spans)


def find_evidence(column: pa.Array, buckets: np.ndarray) -> Evidence:
    found = []
    spans = (np.zeros(0, np.int64),) * 2
    known = np.zeros(BUCKETS, bool)
    known[buckets] = True
    for feature, sentence, row, spans in word_features(column):
        hit = known[feature]
        found.append((np.searchsorted(buckets, feature[hit]), sentence[hit], row[hit]))
    feature, sentence, row = (np.concatenate(x) for x in zip(*found))
    _, once = np.unique(sentence * np.int64(len(buckets) + 1) + feature, return_index=True)
    return Evidence(feature[once], sentence[once], row[once], spans)


def training_rows(docs: DataFrame, labels: DataFrame, use: Column, id_col: str, text_col: str,
                  label_col: str, max_docs: int) -> DataFrame:
    """(text, label) of at most `max_docs` labelled documents, drawn evenly by a hash of the id."""
    chosen = (labels.filter(use & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_docs))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))


def choose_features(rows: DataFrame, max_features: int = MAX_FEATURES) -> np.ndarray:
    """Buckets that toxic documents hold clearly more often than others do."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            labels = batch["label"].to_numpy()
            for bucket, _, row, _ in word_features(batch["text"]):
                once = np.unique(row * np.int64(BUCKETS) + bucket)
                bucket, label = once % BUCKETS, labels[once // BUCKETS]
                for k in (0, 1):
                    found, times = np.unique(bucket[label == k], return_counts=True)
                    tally[k, found] += times
        seen = np.flatnonzero(tally.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(tally[0][seen]), pa.array(tally[1][seen])],
            names=["bucket", "clean", "toxic"])

    sums = (rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    base = rows.agg(F.avg("label")).first()[0]
    if not base:
        return np.zeros(0, np.int64)
    z2 = 2.6 ** 2  # a one-sided confidence of 99.5 %
    share, n = F.col("toxic") / F.col("n"), F.col("n")
    lower = (share + z2 / (2 * n) - F.sqrt(z2 * (share * (1 - share) + z2 / (4 * n)) / n)) / (1 + z2 / n)
    best = (sums.filter("toxic > 1").withColumn("n", F.col("clean") + F.col("toxic"))
            .withColumn("lower", lower).filter(F.col("lower") > min(2 * base, (1 + base) / 2))
            .orderBy(F.desc("lower"), "bucket").limit(max_features).select("bucket"))
    return np.sort(np.array([r.bucket for r in best.collect()], np.int64))


def fit(rows: DataFrame, max_features: int = MAX_FEATURES, steps: int = 400) -> Model:
    """Train sentence weights so that the noisy-or of sentence scores matches document labels.

    Only the `max_features` clearest features get a weight.
    """
    buckets = choose_features(rows, max_features)
    if not len(buckets):
        return Model(buckets, np.zeros(0), 0.0)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, labels = find_evidence(batch["text"], buckets), batch["label"].to_numpy()
            order = np.lexsort((found.feature, found.sentence, found.row))
            bags = np.split(order, np.flatnonzero(np.diff(found.row[order])) + 1) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([labels[found.row[b[0]]] for b in bags], pa.int32()),
                 pa.array([found.feature[b] for b in bags], pa.list_(pa.int64())),
                 pa.array([found.sentence[b] for b in bags], pa.list_(pa.int64()))],
                names=["label", "features", "sentences"])

    bags = rows.mapInArrow(gather, "label int, features array<long>, sentences array<long>").collect()
    label = np.array([b.label for b in bags], float)
    feature = np.concatenate([b.features for b in bags])
    bag_of = np.repeat(np.arange(len(bags)), [len(b.features) for b in bags])
    keys, sentence = np.unique(np.c_[bag_of, np.concatenate([b.sentences for b in bags])],
                               axis=0, return_inverse=True)
    sentence, bag = sentence.ravel(), keys[:, 0]
    weights, bias = np.full(len(buckets), 0.5), -1.0
    mean, square = np.zeros(len(buckets) + 1), np.zeros(len(buckets) + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(bias + np.bincount(sentence, weights[feature], len(keys)))))
        clean = np.exp(np.bincount(bag, np.log1p(-np.minimum(score, 1 - 1e-9)), len(bags)))
        pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[bag] * score
        slope = np.r_[np.bincount(feature, pull[sentence], len(buckets)) + 0.05 * weights, pull.sum()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(buckets, weights, float(bias))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score, offending): each whole text's chance of being toxic, and the sentences to blame.

    A sentence is to blame if its own score is 0.5 or more. A sentence without any known
    feature scores 0, and so does a null or empty text. Every input row gives one row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic = np.zeros(batch.num_rows)
            blamed: list[list[str]] = [[] for _ in range(batch.num_rows)]
            if len(model.buckets):
                found = find_evidence(batch["text"], model.buckets)
                sentences, at, which = np.unique(found.sentence, return_index=True, return_inverse=True)
                one = 1 / (1 + np.exp(-(model.bias + np.bincount(which, model.weights[found.feature],
                                                                 len(sentences)))))
                rows = found.row[at]
                toxic = 1 - np.exp(np.bincount(rows, np.log1p(-np.minimum(one, 1 - 1e-12)), batch.num_rows))
                data = text_bytes(pc.utf8_lower(batch["text"]))[0] if (one >= 0.5).any() else None
                for s, row in zip(sentences[one >= 0.5], rows[one >= 0.5]):
                    blamed[row].append(bytes(data[found.spans[0][s]:found.spans[1][s]]).decode().strip())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(toxic), pa.array(blamed, pa.list_(pa.string()))],
                names=["id", "score", "offending"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double, offending array<string>").withColumnRenamed("id", id_col)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one id in five, by its checksum, is held out of training."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(training_rows(docs, labels, ~held_out, "doc_id", "text", "toxic", MAX_TRAINING_DOCS))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
