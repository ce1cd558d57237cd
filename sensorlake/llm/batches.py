"""Helpers for Arrow-batched steps: bounded slices, token boundaries and 64-bit hashes in numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

SPACE, WORD, MARK = 0, 1, 2
_BLOCK = 1 << 18  # bytes hashed at a time; one longer token still fits in its own block


def slices(batches: Iterable[pa.RecordBatch], limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about `limit` bytes; one larger row stays alone.

    Small runs keep numpy's working arrays in memory that the process already holds.
    """
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                sizes += np.diff(_offsets(column))
        total, first = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(first, row - first)
                total, first = 0, row
            total += size
        if first < batch.num_rows:
            yield batch.slice(first)
    batch = None
    release_memory()


def release_memory() -> None:
    """Give unused memory back to the system. Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def pack_texts(texts: pa.Array) -> pa.Array:
    """Texts compressed one by one, for steps that move whole texts between tasks. Nulls stay null."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if t is None else pack(t.encode()) for t in texts.to_pylist()], pa.binary())


packed = F.arrow_udf(pack_texts, BinaryType())


def unpacked(texts: Iterable[bytes | None]) -> Iterator[bytes | None]:
    """The UTF-8 bytes of packed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    return (None if t is None else unpack(t) for t in texts)


@F.arrow_udf(StringType())
def unpacked_text(texts: pa.Array) -> pa.Array:
    return pa.array(unpacked(texts.to_pylist()), pa.binary()).cast(pa.string())


def _offsets(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(column.buffers()[1], np.int32)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column laid end to end, and each row's offsets; null rows are empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    offsets = _offsets(column)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def token_bounds(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every token: a longest run of bytes of one class other than SPACE.

    `classes` gives each byte value's class. Tokens never cross rows.
    """
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] != SPACE
    starts, ends = starts[real], ends[real]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 261, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums over `data` and the inverse powers that make spans comparable."""
    size = 1 << max(18, int(len(data)).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return sums, inverse


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, *shorter: np.ndarray
                ) -> list[np.ndarray]:
    """64-bit hashes of the spans from `starts` to `ends`, whatever their place; starts ascend.

    Each array in `shorter` gives earlier ends for the same starts and one more array of hashes.
    """
    all_ends = (ends, *shorter)
    out = [np.empty(len(starts), np.uint64) for _ in all_ends]
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK)))
        sums, inverse = prefix_sums(data[low:ends[last - 1]])
        begin = starts[first:last] - low
        below, scale = sums[begin], inverse[begin]
        for hashes, stops in zip(out, all_ends):
            stop = stops[first:last] - low
            hashes[first:last] = (sums[stop] - below) * scale + (stop - begin).astype(np.uint64)
        first = last
    return [mix(hashes) for hashes in out]


def byte_classes(words: str, marks: str = "") -> np.ndarray:
    """Class table: `words` and `marks` list byte ranges such as "09azAZ" as pairs of ends; bytes from 0x80 are WORD."""
    table = np.full(256, SPACE, np.uint8)
    table[128:] = WORD
    for kind, pairs in ((MARK, marks), (WORD, words)):
        for low, high in zip(pairs[::2], pairs[1::2]):
            table[ord(low):ord(high) + 1] = kind
    return table


def plain_words(text: str | None, table: bytes) -> list[bytes]:
    """Words of a text as UTF-8 bytes; `table` maps every separating byte to a space."""
    return (text or "").encode().translate(table).split()


def word_table(is_word: str) -> bytes:
    """Translation table that lower-cases A-Z and turns ASCII bytes outside `is_word` into spaces."""
    keep = set(is_word.encode()) | set(range(128, 256))
    return bytes(b if b in keep else 32 for b in bytes(range(256)).lower())


def unused_name(df: DataFrame, name: str) -> str:
    """A column name beginning with `name` that `df` doesn't have."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n.lower() not in taken)
