"""License scan: notice phrases and identifier tags, with licence expressions evaluated.

One Aho-Corasick pass finds all notice phrases in the words of a text, another all
identifier tags in its raw form. The expression after a tag is read by the shunting-yard
method: OR gives the freer choice, AND the stricter sum, WITH adds an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.batches import plain_words, slices, word_table

# Phrases whose places are counted and reported.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that give a text a label.
NOTICE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# How freely a text under each licence family may be used, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9,
    "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4,
    "agpl": 0.3, "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
TAG = "spdx-license-identifier:"
_WORDS = word_table("0123456789abcdefghijklmnopqrstuvwxyz")
_BINDING = {"or": 1, "and": 2, "with": 3}
_TERM = re.compile(r"[()]|[a-z0-9.+:-]*[a-z0-9+]", re.IGNORECASE | re.ASCII)


def freedom(label: str) -> float:
    """Freedom of the longest licence family that the label begins with; 0 for unknown ones."""
    return max(((len(f), v) for f, v in FREEDOM.items() if label == f or label.startswith(f + "-")),
               default=(0, 0.0))[1]


def evaluate(text: str, start: int = 0, end: int | None = None) -> tuple[set[str], float] | None:
    """Licence names in the expression that begins at `start`, and its freedom; None if it is malformed.

    Reading stops at `end`, or where two names follow each other, which is where prose goes on.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def reduce(least: int) -> bool:
        while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= least:
            operator = waiting.pop()
            if len(values) < 2:
                return False
            (right, b), (left, a) = values.pop(), values.pop()
            values.append((left | right, {"or": max(a, b), "and": min(a, b), "with": a}[operator]))
        return True

    name_expected = True
    for match in _TERM.finditer(text, start, len(text) if end is None else end):
        term = match[0].lower()
        if term == "(" and name_expected:
            waiting.append(term)
        elif term == ")" and not name_expected:
            if not reduce(0):
                return None
            if not waiting:
                break
            waiting.pop()
        elif term in _BINDING and not name_expected:
            if not reduce(_BINDING[term]):
                return None
            waiting.append(term)
            name_expected = True
        elif name_expected and term not in _BINDING and term != ")":
            values.append(({term}, freedom(term)))
            name_expected = False
        else:
            break
    if name_expected or not reduce(0) or waiting or len(values) != 1:
        return None
    return values[0]


def phrase_automaton(phrases: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(docs: DataFrame, base: Mapping[str, str] = BASE_PHRASES, notices: Mapping[str, str] = NOTICE_PHRASES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence evidence of every row's whole text.

    Words are runs of ASCII letters and digits and of other characters from U+0080 on. Returns
    id_col, `n_words`, `n_base` (places of base phrases), `first_word` and `last_word` (smallest
    and largest word position of those places), `base_labels`, `labels` (both sorted, joined by
    commas) and `score` (freedom of use: the strictest of all notices and tags, 0 without any).
    Null and empty texts have no words and no labels. Every input row gives one row.
    """
    base, notices = dict(base), dict(notices)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, tags = phrase_automaton([*base, *notices]), ahocorasick.Automaton()
        tags.add_word(TAG, len(TAG))
        tags.make_automaton()
        for batch in slices(batches):
            out = [examine(text.as_py() or "", automaton, tags, base, notices) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(zip(*out), types))], names=["id", *names])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = ["long"] * 4 + ["string"] * 2 + ["double"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {schema}")
            .withColumnRenamed("id", id_col))


def examine(text: str, automaton: ahocorasick.Automaton, tags: ahocorasick.Automaton,
            base: dict[str, str], notices: dict[str, str]) -> tuple:
    words = plain_words(text, _WORDS)
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base_labels, labels, freedoms = [], set(), set(), []
    at, word = 0, -1  # how many words begin before `at`, less one
    for last, phrase in automaton.iter(joined):
        if phrase in base:
            start = last - len(phrase)
            word += joined.count(" ", at, start) - joined.count(" ", start, at)
            at = start
            places.append(word)
            base_labels.add(base[phrase])
        label = base.get(phrase) or notices[phrase]
        labels.add(label)
        freedoms.append(freedom(label))
    lower, line_end = text.lower(), -1
    for last, _ in tags.iter(lower):
        if line_end < last:
            line_end = lower.find("\n", last) % (len(lower) + 1)  # the last line ends with the text
        if found := evaluate(lower, last + 1, line_end):
            labels |= found[0]
            freedoms.append(found[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(freedoms, default=0.0))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and freedom of use of every document."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
