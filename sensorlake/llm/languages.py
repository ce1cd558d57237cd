"""Language identification by mixture inference: which languages a text is written in, and how much of each.

A language model per language gives every word a likelihood from its byte n-grams. A text is a
mixture: each word comes from one of its languages. Expectation-maximisation finds the shares,
and a language only joins the text's set if the likelihood it adds outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.batches import byte_classes, slices, text_bytes, token_bounds

BUCKETS = 1 << 16
ORDER = 3  # bytes of a word that an n-gram sees before its last one
UNKNOWN = "und"
_CLASSES = byte_classes("azAZ")
_BLOCK = 1 << 18  # bytes of words looked at together
_SPREAD = np.uint32(0x9E3779B1)


class Model(NamedTuple):
    """Log likelihood tables by language: of an n-gram with its last byte, and of the bytes before it."""
    languages: list[str]
    grams: np.ndarray
    contexts: np.ndarray
    prior: np.ndarray


class Words(NamedTuple):
    """N-gram buckets of the words of a batch, where each word's n-grams begin, and the row of each word."""
    gram: np.ndarray
    context: np.ndarray
    first: np.ndarray
    row: np.ndarray


def word_ngrams(column: pa.Array) -> Iterator[Words]:
    """Every byte of every word, and the word's end, with the `ORDER` bytes before it in the word.

    Blocks of words come one at a time, so a long text needs little memory. A word longer than
    a block counts as several.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    starts, ends, rows = token_bounds(data, offsets, _CLASSES)
    pieces = (ends - starts - 1) // _BLOCK + 1
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + part * _BLOCK
    ends, rows = np.minimum(starts + _BLOCK, np.repeat(ends, pieces)), np.repeat(rows, pieces)
    data = np.append(data, np.uint8(0))
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _BLOCK)))
        sizes = ends[low:high] - starts[low:high] + 1
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        at = np.repeat(starts[low:high], sizes) + place
        last = data[at].astype(np.uint32)
        last[first + sizes - 1] = 0
        context = np.zeros(len(at), np.uint32)
        for back in range(1, ORDER + 1):
            seen = np.where(place >= back, data[at - back], np.uint8(0)).astype(np.uint32)
            context |= seen << np.uint32(8 * (back - 1))
        before = context * _SPREAD
        yield Words(((before ^ last) * _SPREAD) >> np.uint32(16), before >> np.uint32(16), first, rows[low:high])
        low = high


def count_ngrams(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each language's texts hold each bucket, as (language, n-gram or context, bucket)."""
    shape = (len(languages), 2, BUCKETS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros(shape, np.int64)
        for batch in slices(batches):
            language = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for words in word_ngrams(batch["text"]):
                sizes = np.diff(np.append(words.first, len(words.gram)))
                base = np.repeat(language[words.row], sizes).astype(np.int64) * 2 * BUCKETS
                for kind, bucket in enumerate((words.gram, words.context)):
                    np.add.at(tally.reshape(-1), base + kind * BUCKETS + bucket, 1)
        seen = np.flatnonzero(tally)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(tally.reshape(-1)[seen])], names=["slot", "n"])

    sums = rows.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    tally = np.zeros(shape)
    tally.reshape(-1)[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return tally


def fit(docs: DataFrame, use: Column, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn a model of each language from all texts with a language for which `use` holds.

    What reaches Spark's driver is one table of fixed size per language, whatever the corpus holds.
    """
    rows = (docs.filter(use & F.col(lang_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    found = sorted((r.lang, r["count"]) for r in rows.groupBy("lang").count().collect())
    languages, texts = [lang for lang, _ in found], np.array([n for _, n in found], float)
    if not languages:
        return Model([], np.zeros((0, BUCKETS)), np.zeros((0, BUCKETS)), texts)
    counts = count_ngrams(rows, languages)
    # An unseen continuation counts as a sixty-fourth of one observation.
    return Model(languages, np.log(counts[:, 0] + 1 / 64).astype(np.float32),
                 np.log(counts[:, 1] + 1).astype(np.float32), np.log(texts / texts.sum()))


def word_likelihoods(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of every word (row) in every language (column), and the text of each word."""
    values, rows = [np.zeros((0, len(model.languages)))], [np.zeros(0, np.int64)]
    for words in word_ngrams(column):
        values.append(np.column_stack([np.add.reduceat(gram[words.gram] - context[words.context], words.first)
                                       for gram, context in zip(model.grams, model.contexts)]))
        rows.append(words.row)
    return np.concatenate(values), np.concatenate(rows)


def fit_shares(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation-maximisation, and the log likelihood.

    `likelihood` holds words by language; a text's words begin at `first`.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    top = likelihood.max(axis=1, keepdims=True)
    chance = np.exp(likelihood - top)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(steps):
        mixed = chance * np.repeat(shares, sizes, axis=0)
        mixed /= np.maximum(mixed.sum(axis=1, keepdims=True), 1e-300)
        shares = np.add.reduceat(mixed, first) / sizes[:, None]
    mixed = (chance * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(np.maximum(mixed, 1e-300)) + top[:, 0], first)


def choose_languages(likelihood: np.ndarray, first: np.ndarray, prior: np.ndarray, penalty: float,
                     steps: int = 12) -> np.ndarray:
    """Shares of each text's languages, 0 for those outside its set.

    The set begins with the language that explains the whole text best. Others join in the
    order of their shares while each adds more log likelihood than `penalty` times the log of
    one more than the number of words.
    """
    n_texts, n_languages = len(first), likelihood.shape[1]
    sizes = np.diff(np.append(first, len(likelihood)))
    alone = np.add.reduceat(likelihood, first) + prior
    every, _ = fit_shares(likelihood, first, np.ones((n_texts, n_languages)), steps)
    best = alone.argmax(axis=1)
    every[np.arange(n_texts), best] = 2  # first in line
    line = np.argsort(-every, axis=1, kind="stable")
    shares = np.zeros((n_texts, n_languages))
    shares[np.arange(n_texts), best] = 1
    reached = np.add.reduceat(likelihood, first)[np.arange(n_texts), best]
    growing = np.arange(n_texts)
    for size in range(2, n_languages + 1):
        if not len(growing):
            break
        allowed = np.zeros((len(growing), n_languages))
        np.put_along_axis(allowed, line[growing, :size], 1, axis=1)
        inside = np.zeros(n_texts, bool)
        inside[growing] = True
        part = likelihood[np.repeat(inside, sizes)]
        starts = np.cumsum(sizes[growing]) - sizes[growing]
        wider, value = fit_shares(part, starts, allowed, steps)
        better = value - reached[growing] > penalty * np.log1p(sizes[growing])
        growing, wider, value = growing[better], wider[better], value[better]
        shares[growing], reached[growing] = wider, value
    return shares


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
             penalty: float = 3.0) -> DataFrame:
    """(id_col, languages): each whole text's languages with their shares, the largest share first.

    Equal shares stand in the order of the languages' names. Null texts, texts without a letter
    and all texts of a model without languages have no languages. Every input row gives one row;
    repeated rows get equal results.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[list[tuple[str, float]]] = [[] for _ in range(batch.num_rows)]
            likelihood, row_of = word_likelihoods(batch["text"], model) if model.languages else ((), ())
            if len(row_of):
                rows, first = np.unique(row_of, return_index=True)
                for row, share in zip(rows.tolist(), choose_languages(likelihood, first, model.prior, penalty)):
                    found[row] = [(model.languages[k], float(share[k]))
                                  for k in np.argsort(-share, kind="stable") if share[k] > 0]
            sizes = np.cumsum([0, *map(len, found)])
            flat = [pair for pairs in found for pair in pairs]
            pairs = pa.StructArray.from_arrays([pa.array([lang for lang, _ in flat], pa.string()),
                                                pa.array([share for _, share in flat], pa.float64())],
                                               names=["lang", "share"])
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([batch["id"], lists], names=["id", "languages"])

    # Texts without a letter of any script hold no language, whatever their other bytes.
    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, languages array<struct<lang string, share double>>")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document; one id in five, by its checksum, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    main = F.try_element_at("languages", F.lit(1))
    return identify(docs, fit(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
