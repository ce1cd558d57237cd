"""Byte-level BPE: encode whole texts into token ids by a public rank file, and decode them.

Texts longer than a chunk are spread over tasks. Their overlapping chunks are
pre-tokenised side by side. Where two neighbours place a token boundary at the same spot
of their overlap, both go on identically from there, so the text can be cut at that spot.
The pieces between such cuts are encoded on their own and their ids laid end to end.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.batches import slices

# How the published rank files split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Python's \s also takes control characters that are no white space in Unicode.
_SPLIT = regex.compile(SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(
    r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
_LOOKAHEAD = 3  # characters after a token that the pattern may look at
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k rank file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, ranks: str) -> np.ndarray:
    """Ids of one text. Runs of white space that the library's own splitter cannot hold are split here."""
    try:
        return load_encoding(ranks).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        unsplit = load_encoding(ranks, r"(?s).+")
        return np.concatenate([unsplit.encode_to_numpy(m[0], disallowed_special=())
                               for m in _SPLIT.finditer(text)])


def boundaries(text: str, complete: bool = True) -> Iterator[int]:
    """Ends of the pre-tokens of `text` at which it may be cut.

    A cut after white space would change how the run before it is split, so those ends
    are left out. In an incomplete text, ends whose token could still change are too.
    """
    for match in _SPLIT.finditer(text):
        end = match.end()
        if not complete and end + _LOOKAHEAD > len(text):
            return
        if not text[end - 1].isspace():
            yield end


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every row's whole text: (id_col, n_tokens, token_ids).

    `token_ids` holds little-endian unsigned 32-bit integers. Null and empty texts have
    none. Repeated rows and null ids are encoded like any other row. Other columns are
    ignored. `docs` should be a stored table, since long rows are numbered in read order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = F.octet_length("text") > chunk_chars
    whole = _encode_texts(rows.filter(~long), ranks, "id")
    pieces = cut_at_boundaries(rows.filter(long).withColumn("row", F.monotonically_increasing_id()),
                               chunk_chars, overlap_chars)
    encoded = _encode_texts(pieces.repartition("row", "piece"), ranks, "row", "piece", "id")
    joined = (encoded.groupBy("row").agg(F.first("id").alias("id"), F.sort_array(
        F.collect_list(F.struct("piece", F.hex("token_ids").alias("ids")))).alias("parts"))
        .select("id", F.unhex(F.array_join(F.col("parts.ids"), "")).alias("token_ids")))
    return (whole.select("id", "token_ids").unionByName(joined)
            .select(F.col("id").alias(id_col),
                    (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"))


def cut_at_boundaries(rows: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Cut the texts of (row, id, text) at token boundaries into (row, id, piece, text)."""
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, key, text in zip(batch["row"].to_pylist(), batch["id"], batch["text"]):
                text = text.as_py()
                for k, start in enumerate(range(0, max(1, len(text) - overlap_chars), chunk_chars)):
                    part = text[start:start + chunk_chars + overlap_chars]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row], pa.int64()), pa.array([key.as_py()], key.type),
                         pa.array([k]), pa.array([start + len(part) == len(text)]), pa.array([part])],
                        names=["row", "id", "k", "last", "text"])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            heads, tails = [], []
            for k, last, text in zip(*(batch[c].to_pylist() for c in ("k", "last", "text"))):
                ends = [0] * (k == 0) + list(boundaries(text, last))
                heads.append([e + k * chunk_chars for e in ends if e <= overlap_chars])
                tails.append([e + k * chunk_chars for e in ends if e >= chunk_chars])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                                             names=[*batch.schema.names, "head", "tail"])

    id_type = rows.schema["id"].dataType.simpleString()
    chunk_schema = f"row long, id {id_type}, k long, last boolean, text string"
    marked = (rows.mapInArrow(chunks, chunk_schema).repartition("row", "k")
              .mapInArrow(mark, chunk_schema + ", head array<long>, tail array<long>"))
    by_row = Window.partitionBy("row").orderBy("k")
    start = F.col("k") * chunk_chars
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(by_row)))
    parts = (marked.withColumn("cut", F.when(F.col("k") == 0, F.lit(0)).otherwise(agreed))
             .withColumn("until", F.lead("cut").over(by_row))
             .withColumn("piece", F.count("cut").over(by_row)))  # chunks without a common boundary stay together
    begin = F.coalesce("cut", start)
    end = F.when(F.col("last"), F.lit(2**31 - 1)).otherwise(F.coalesce("until", start + chunk_chars))
    parts = parts.select("row", "id", "piece", "k", F.substring(
        F.col("text"), (begin - start + 1).cast("int"), (end - begin).cast("int")).alias("text"))
    return (parts.groupBy("row", "piece").agg(F.first("id").alias("id"), F.sort_array(
        F.collect_list(F.struct("k", "text"))).alias("parts"))
        .select("row", "id", "piece", F.array_join(F.col("parts.text"), "").alias("text")))


def _encode_texts(texts: DataFrame, ranks: str, *keys: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [encode_text(text.as_py(), ranks).astype("<u4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(ids, pa.binary())],
                                             names=[*keys, "token_ids"])
        load_encoding.cache_clear()  # reused workers would keep the tables

    types = ", ".join(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys)
    return texts.select(*keys, "text").mapInArrow(run, f"{types}, token_ids binary")


def decode(encoded: DataFrame, ranks: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for: the raw bytes of each token, laid end to end.

    A null id list stays null, an empty one gives no bytes.
    """
    schema = encoded.withColumn(out_col, F.lit(b"")).schema
    types = {f.name: f for f in schema}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in slices(batches):
            texts = [None if ids is None else encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                     for ids in batch[ids_col].to_pylist()]
            names = [n for n in batch.schema.names if n != out_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(texts, pa.binary())], names=[*names, out_col])
        load_encoding.cache_clear()

    names = [n for n in encoded.columns if n != out_col] + [out_col]
    return encoded.mapInArrow(run, ", ".join(f"`{n}` {types[n].dataType.simpleString()}" for n in names))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token count and digests of ids and decoded bytes."""
    ranks = rank_file()
    tokens = decode(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
