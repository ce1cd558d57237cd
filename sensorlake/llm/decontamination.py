"""Benchmark decontamination: find test items inside documents, allowing for a few edits.

If an item occurs with at most k edits, one of any k + 1 pieces of it occurs unchanged. All
pieces are searched at once. Each hit marks a window of the document, where bit-parallel
edit distance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from sensorlake.llm.batches import plain_words, slices, word_table

PIECE_CHARS = 16  # one edit is allowed for so many characters of an item
BLOCK_CHARS = 8 << 20  # item text that one pass over the documents searches for
_WORDS = word_table("0123456789abcdefghijklmnopqrstuvwxyz")


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between them, one character per UTF-8 byte."""
    return b" ".join(plain_words(text and text.lower(), _WORDS)).decode("latin-1")


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """Split an item into edits + 1 pieces of even length, each with its offset."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn `pattern` into a part of `text`, and where the first such part ends.

    Myers' algorithm: a column of the edit table is two bit vectors of its vertical steps.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(match | down | right) & full, right & (match | down)
        best = min(best, (distance, end))
    return best


class Matcher:
    """Searches texts for a block of items given as (id, plain text).

    Items and texts get a space at both ends, so an item is not found inside a longer word.
    """

    def __init__(self, items: list[tuple[object, str]], piece_chars: int):
        self.items = [(key, f" {text} ", len(text) // piece_chars) for key, text in items if text]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[object, int, int]]:
        """(item id, edits, end in the plain text) of the best occurrence of each item found."""
        windows: dict[int, list[list[int]]] = {}
        if not self.items:
            return
        text = f" {text} "
        for last, (size, where) in self.automaton.iter(text):
            for number, offset in where:
                _, item, edits = self.items[number]
                start = last + 1 - size - offset - edits
                seen = windows.setdefault(number, [])
                if seen and start <= seen[-1][1]:
                    seen[-1][0] = min(seen[-1][0], start)
                    seen[-1][1] = max(seen[-1][1], start + len(item) + 2 * edits)
                else:
                    seen.append([start, start + len(item) + 2 * edits])
        for number, seen in windows.items():
            key, item, edits = self.items[number]
            at = text.find(item)
            found = (0, at + len(item)) if at >= 0 else min(
                (distance, max(0, a) + end) for a, b in seen
                for distance, end in (best_match(item, text[max(0, a):b]),))
            if found[0] <= edits:
                yield key, found[0], max(found[1] - 2, 0)  # without the spaces around text and item


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", piece_chars: int = PIECE_CHARS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(id_col, item_col, edits, end_char): every item found in every document.

    Texts are compared as lower-case words. `end_char` counts the characters (UTF-8 bytes) of
    that form up to the end of the best occurrence. Null or wordless texts and items match
    nothing. Repeated rows are reported once each. Items are searched in blocks, with one pass
    over the documents for each. All items pass through Spark's driver, which holds them while
    the plan is made, so they must fit there.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tests = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    schema = (f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, "
              f"`{item_col}` {tests.schema['item'].dataType.simpleString()}, edits int, end_char long")
    hits = [_search_block(rows, block, piece_chars, schema) for block in item_blocks(tests, block_chars)]
    return reduce(DataFrame.unionByName, hits)


def item_blocks(tests: DataFrame, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """The items (item, text) in plain form, in blocks of about `block_chars` characters; at least one block."""
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    for block in range(n_blocks):
        part = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        yield [(r.item, plain(r.text)) for r in part.collect()]


@lru_cache(maxsize=4)
def load_matcher(items: tuple[tuple[object, str], ...], piece_chars: int) -> Matcher:
    return Matcher(list(items), piece_chars)


def _search_block(rows: DataFrame, items: list[tuple[object, str]], piece_chars: int, schema: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items, piece_chars)
        for batch in slices(batches):
            hits = [(row, *hit) for row, text in enumerate(batch["text"])
                    for hit in matcher.search(plain(text.as_py()))]
            where, keys, edits, ends = zip(*hits) if hits else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(where, pa.int64())), pa.array(keys, item_type),
                 pa.array(edits, pa.int32()), pa.array(ends, pa.int64())],
                names=[*names, "edits", "end_char"])

    fields = to_arrow_schema(StructType.fromDDL(schema))
    names, item_type = fields.names[:2], fields.field(1).type
    return rows.mapInArrow(run, schema)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row per document and item."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_items(docs, items)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text",
                  piece_chars: int = PIECE_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of `docs`, with all their columns, in whose texts no item occurs. Null texts stay."""
    for block in item_blocks(items.select(F.lit(None).alias("item"), F.col(item_text_col).alias("text")), block_chars):
        docs = docs.filter(_is_free_of(block, piece_chars)(F.col(text_col)))
    return docs


def _is_free_of(items: list[tuple[object, str]], piece_chars: int):
    @F.arrow_udf(BooleanType())
    def free(texts: pa.Array) -> pa.Array:
        matcher = load_matcher(tuple(items), piece_chars)
        return pa.array([next(matcher.search(plain(text.as_py())), None) is None for text in texts], pa.bool_())

    return free
