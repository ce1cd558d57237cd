"""Exact removal of repeated passages with sharded suffix arrays.

A byte goes if it lies in a string of a given length that also starts earlier in the
corpus. To find such strings, every window of that length is keyed by its smallest hashed
gram, its anchor, so equal windows share an anchor wherever they stand. Stretches of text
that agree around an anchor as a whole need no closer look. The others, which lie at the
edges of repeated passages, are laid end to end in shards, where a suffix array brings
equal windows together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.batches import mix, packed, prefix_sums, slices, span_hashes, text_bytes, unpacked, unused_name
from sensorlake.llm.jaccard import join_split
from sensorlake.llm.suffixes import same_as_previous, suffix_array
from sensorlake.llm.tables import TableKeeper

GRAM = 24
_BLOCK_BITS = 17
_POSITION = np.uint64((1 << _BLOCK_BITS + 1) - 1)
FLUSH_STRETCHES = 1 << 19  # stretches a task compares among themselves before it sends them on
CROWD = 1_000  # stretches of one anchor that still fit in a shard together
SHARD_BYTES = 1 << 20  # sorting a shard takes about eighty times as much memory


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, context, row, start, windows) of every run of windows that share an anchor.

    `context` is a hash of all bytes the run's windows cover. Windows never cross rows.
    """
    gram = min(GRAM, length)
    width = length - gram + 1
    row_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for low in range(0, len(data) - length + 1, 1 << _BLOCK_BITS):
        part = data[low:low + (1 << _BLOCK_BITS) + length - 1]
        rows = row_of[low:low + len(part)]
        sums, inverse = prefix_sums(part)
        grams = mix((sums[gram:] - sums[:-gram]) * inverse[:len(part) - gram + 1])
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & _POSITION).astype(np.int64)
        place[rows[:len(place)] != rows[length - 1:]] = -1
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        windows = np.diff(np.r_[starts, len(place)])
        inside = place[starts] >= 0
        starts, windows = starts[inside], windows[inside]
        place = place[starts]
        if len(starts):
            context = span_hashes(part, starts, starts + windows + length - 1)[0] + (place - starts).astype(np.uint64)
            yield grams[place], mix(context), rows[starts], starts + low, windows


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, context, doc, start, windows) for (doc, text). Stretches that repeat an earlier one of the
    same task have no context: they are known to go."""
    def settle(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, context, doc, start, windows = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((start, doc, context))
        anchor, context, doc, start, windows = (x[order] for x in (anchor, context, doc, start, windows))
        opens = np.r_[True, context[1:] != context[:-1]]
        first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        repeats = (doc != doc[first]) | (start != start[first])
        anchor = np.where(repeats, mix(context + doc.astype(np.uint64)), anchor)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64), mask=repeats), pa.array(doc),
             pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
            names=["anchor", "context", "doc", "start", "windows"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in slices(batches):
            ids = batch["doc"].to_numpy()
            data, offsets = text_bytes(batch["text"])
            for anchor, context, row, start, windows in stretches(data, offsets, length):
                held.append((anchor, context, ids[row], start - offsets[row], windows))
                count += len(row)
            if count >= FLUSH_STRETCHES:
                yield settle(held)
                held, count = [], 0
        if held:
            yield settle(held)

    return docs.mapInArrow(run, "anchor long, context long, doc long, start int, windows int")


def compare_shard(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, texts: list[bytes], length: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, start, windows) of the runs of windows that also stand in an earlier stretch of the shard."""
    order = np.lexsort((anchor, start, doc))
    order = order[np.r_[True, (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])]]
    doc, start, texts = doc[order], start[order], [texts[i] for i in order]
    data = b"\0".join(texts) + bytes(8)
    sizes = np.array([len(t) for t in texts]) + 1
    begins = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(data, np.uint8)[:sizes.sum()].astype(np.uint16) + np.uint16(2)
    symbols[begins[1:] - 1] = 1
    symbols[-1] = 0
    stretch = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(symbols)) - begins[stretch]
    suffixes = suffix_array(symbols)
    same = same_as_previous(data, suffixes, length, offset < sizes[stretch] - length)
    groups = np.flatnonzero(~same[suffixes])
    earliest = np.repeat(np.minimum.reduceat(suffixes, groups), np.diff(np.r_[groups, len(suffixes)]))
    gone = np.sort(suffixes[suffixes != earliest])
    opens = np.flatnonzero(np.r_[True, np.diff(gone) != 1][:len(gone)])
    at = gone[opens]
    return doc[stretch[at]], start[stretch[at]] + offset[at], np.diff(np.r_[opens, len(gone)])


def compare_stretches(regions: DataFrame, length: int) -> DataFrame:
    """(doc, start, windows) that repeat an earlier window, for (anchor, doc, start, region)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(rows: pa.Table) -> pa.RecordBatch:
            found = compare_shard(*(rows[c].to_numpy() for c in ("anchor", "doc", "start")),
                                  rows["region"].to_pylist(), length)
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int32(), pa.int32()))],
                                              names=["doc", "start", "windows"])

        held = None
        for batch in slices(batches):
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            if held.nbytes >= SHARD_BYTES:
                anchors = held["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole:
                    yield solve(held.slice(0, whole))
                    held = held.slice(whole)
        if held:
            yield solve(held)

    return (regions.select("anchor", "doc", "start", "region").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "doc long, start int, windows int"))


def first_windows(held: list[tuple[np.ndarray, ...]]) -> list[tuple]:
    """Rows of `cut_regions` for single windows, given as (anchors, hashes, docs, starts)."""
    anchor, window, doc, start = (np.concatenate(column) for column in zip(*held))
    order = np.lexsort((start, doc, window, anchor))
    anchor, window, doc, start = (x[order] for x in (anchor, window, doc, start))
    opens = np.r_[True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])]
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    gone = (doc != doc[first]) | (start != start[first])
    rows = [(a, d, s, None, w, 1) for a, w, d, s in zip(*(x[~gone].tolist() for x in (anchor, window, doc, start)))]
    order = np.lexsort((start[gone], doc[gone]))
    anchor, doc, start = (x[gone][order] for x in (anchor, doc, start))
    opens = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)][:len(doc)])
    sizes = np.diff(np.r_[opens, len(doc)])
    return rows + [(a, d, s, None, None, n) for a, d, s, n in
                   zip(*(x.tolist() for x in (anchor[opens], doc[opens], start[opens], sizes)))]


def cut_regions(docs: DataFrame, unclear: DataFrame, length: int) -> DataFrame:
    """Fetch the text of unclear stretches: (anchor, doc, start, region, window, windows).

    Stretches of a crowded anchor come without text. Each window has a row and a hash of its own if
    it is the first of its kind in the task. Runs of the others have no hash: they are known to go.
    """
    wanted = unclear.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("parts"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowd, count = [], 0
        for batch in slices(batches):
            out: list[tuple] = []
            texts = unpacked(batch["text"].to_pylist())
            for doc, text, parts in zip(batch["doc"].to_pylist(), texts, batch["parts"].to_pylist()):
                for part in parts:
                    anchor, start, windows = part["anchor"], part["start"], part["windows"]
                    region = text[start:start + windows + length - 1]
                    if part["crowded"]:
                        at = np.arange(windows)
                        hashes = span_hashes(np.frombuffer(region, np.uint8), at, at + length)[0].view(np.int64)
                        crowd.append((np.full(windows, anchor), hashes, np.full(windows, doc), start + at))
                        count += windows
                    else:
                        out.append((anchor, doc, start, region, None, windows))
            if out:
                yield pack(out)
            if count >= FLUSH_STRETCHES:
                yield pack(first_windows(crowd))
                crowd, count = [], 0
        if crowd:
            yield pack(first_windows(crowd))

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["anchor", "doc", "start", "region", "window", "windows"])

    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32()]
    texts = docs.select("doc", packed("text").alias("text"))
    return join_split(texts, wanted, "doc").select("doc", "text", "parts").mapInArrow(
        run, "anchor long, doc long, start int, region binary, window long, windows int")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc, spans): runs of window starts (start, windows) whose `length` bytes also start earlier, for (doc, text)."""
    by_context = Window.partitionBy("anchor").orderBy("context")
    whole = by_context.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = by_context.rangeBetween(Window.currentRow, Window.currentRow)
    place = F.struct("doc", "start")
    rows = find_stretches(docs, length).select(
        "*", F.min(place).over(alike).alias("first"), (F.min("context").over(whole) < F.max("context").over(whole))
        .alias("mixed"), (F.count("context").over(whole) > CROWD).alias("crowded"))
    known = F.col("context").isNull() | (F.col("first") < place)
    rows = (rows.withColumn("known", known).filter("known or mixed")
            .select("known", "anchor", "doc", "start", "windows", "crowded"))
    keep = TableKeeper(docs.sparkSession, "repeats")
    rows = keep(rows)
    regions = keep(cut_regions(docs, rows.filter("not known"), length))
    single = regions.filter("window is not null").select("anchor", "window", "doc", "start")
    firsts = single.groupBy("anchor", "window").agg(F.min(place).alias("first"))
    key = F.xxhash64("anchor", "window")
    later = (single.withColumn("k", key).join(firsts.withColumn("k", key), ["anchor", "window", "k"])
             .filter(F.col("first") < place).select("doc", "start", F.lit(1).alias("windows")))
    gone = ["doc", "start", "windows"]
    found = (rows.filter("known").select(*gone).unionByName(later)
             .unionByName(regions.filter("region is null and window is null").select(*gone))
             .unionByName(compare_stretches(regions.filter("region is not null"), length)))
    return keep.last(found.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))


def mark_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                 whole_characters: bool = False, out_col: str = "repeats") -> DataFrame:
    """Every row of `docs` with a struct column `out_col`: n_bytes, n_removed, n_spans and the bytes kept.

    A byte of the text goes if a string of `length` bytes around it also starts earlier: in a row of
    smaller id, or further ahead in the same text. Rows without an id come before
    all ids from -2^62 on, in an order of their own. Null texts are empty. Ids are whole numbers and
    should be unique: rows that share one are taken for copies of one text, and lose the same spans,
    as do equal texts without an id. With `whole_characters`, characters of
    which only a part would go are kept.
    """
    if out_col in docs.columns:
        raise ValueError(f"the documents already have a column {out_col}; name another one in out_col")
    no_id = F.lit(-(1 << 63)) + F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1))
    key = F.coalesce(F.col(id_col).cast("long"), no_id)
    spans = repeated_windows(docs.select(key.alias("doc"), F.coalesce(text_col, F.lit("")).alias("text")), length)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary, text string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for whole, found in zip(unpacked(texts.to_pylist()), spans):
            text = whole or b""
            change = np.zeros(len(text) + length + 1, np.int32)
            for span in found.as_py() or ():
                change[span["start"]] += 1
                change[min(span["start"] + span["windows"] + length - 1, len(text))] -= 1
            gone = np.cumsum(change)[:len(text)] > 0
            data = np.frombuffer(text, np.uint8)
            if whole_characters and len(text):
                heads = np.flatnonzero(data & 0xC0 != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.r_[heads, len(text)]))
            out.append((len(text), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum()),
                        data[~gone].tobytes(), whole))
        columns, types = zip(*out) if out else ((),) * 5, (pa.int64(),) * 3 + (pa.binary(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["n_bytes", "n_removed", "n_spans", "kept", "text"])

    key_col, spans_col, result = (unused_name(docs, name) for name in ("key", "spans", "result"))
    moved = docs.withColumn(key_col, key).withColumn(text_col, packed(text_col))
    marked = join_split(moved, spans.toDF(key_col, spans_col), key_col, "left").withColumn(result, cut(text_col, spans_col))
    repeats = F.struct(*[F.col(f"{result}.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept")])
    return marked.select(*[F.col(f"{result}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                         repeats.alias(out_col))


def passage_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes leaves of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_repeats(docs).select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                                     F.sha2("repeats.kept", 256).alias("kept_sha256"))
