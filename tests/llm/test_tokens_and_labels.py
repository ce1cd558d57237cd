"""Tokens, toxicity, leaks, licences, URLs, chats and quality on small rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import bpe, chats, decontamination, licenses, quality, toxicity, url_filter

# Made-up texts with odd rows: null, empty, long, repeated, without letters.
ODD = [(1, "Plain words, it's fine."), (2, None), (3, ""), (4, "  \n\n x  "), (4, "  \n\n x  "),
       (None, "no id"), (5, "réglé " * 900 + "\n\n" + "a" * 500), (6, "🙂" * 300)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in ODD], "doc_id long, text string, n_tokens int")


@pytest.mark.parametrize("chunk", [64, 1 << 16])
def test_encoding_matches_the_library_and_decodes_back(odd, chunk):
    ranks = bpe.rank_file()
    library = bpe.load_encoding(ranks)
    rows = bpe.decode(bpe.encode(odd, ranks, chunk_chars=chunk, overlap_chars=16), ranks).collect()
    key = lambda pair: (pair[0] or 0, pair[1])
    expected = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in ODD]
    assert sorted(((r.doc_id, bytes(r.token_ids)) for r in rows), key=key) == sorted(expected, key=key)
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t in ODD)


def test_white_space_too_long_for_the_library_is_still_encoded():
    text = " " * 1_000_000 + "end"
    library = bpe.load_encoding(bpe.rank_file())
    assert library.decode(bpe.encode_text(text, bpe.rank_file()).tolist()) == text


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    # Made-up documents: "grobnik" stands for an insult.
    rng = np.random.default_rng(3)
    words = [f"word{k}" for k in range(60)]
    sentence = lambda: " ".join(rng.choice(words, 6)) + "."
    rows = [(i, " ".join([sentence() for _ in range(4)] + ["You grobnik you."] * (i % 4 == 0)), int(i % 4 == 0))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = toxicity.training_rows(table, table, F.col("doc_id") < 300, "doc_id", "text", "toxic", 1000)
    found = toxicity.score(table.filter("doc_id >= 300"), toxicity.fit(train)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert all(r.offending == ["you grobnik you."] for r in found if r.doc_id % 4 == 0)


def test_blamed_sentences_end_with_their_text(spark):
    # Made-up documents: "grobnik" stands for an insult.
    rows = [(i, "you grobnik" if i % 4 == 0 else '((("quiet words here"', int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").coalesce(1)
    model = toxicity.fit(toxicity.training_rows(table, table, F.lit(True), "doc_id", "text", "toxic", 1000))
    found = toxicity.score(table, model).collect()
    assert {tuple(r.offending) for r in found} == {(), ("you grobnik",)}


def test_toxicity_without_labels_scores_zero(odd, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_rows(odd, none, F.lit(True), "doc_id", "text", "toxic", 10))
    assert [r.score for r in toxicity.score(odd, model).collect()] == [0.0] * len(ODD)


def plain_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, char in enumerate(pattern, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_edit_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        pattern, text = ("".join(rng.choice(list("abc"), n)) for n in (rng.integers(1, 9), rng.integers(0, 15)))
        assert decontamination.best_match(pattern, text)[0] == plain_edit_distance(pattern, text)


def test_items_are_found_with_a_few_edits_and_in_any_block(spark):
    items = [(1, "the quick brown fox jumps over the lazy dog near the old river bank"), (2, None), (3, "...")]
    docs = [(1, "Intro. The QUICK brown fox jumps over the lazy dog, near the old river bank! End"),
            (2, "the quick brown fix jumps over the lazy dog near the cold river bank"),
            (3, "the quick brown fox went home and slept"), (4, None)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block in (10, 1000):
        hits = decontamination.find_items(docs, items, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id, r.edits) for r in hits) == [(1, 1, 0), (2, 1, 2)]
        assert sorted(r.doc_id for r in decontamination.without_items(docs, items, block_chars=block).collect()) == [3, 4]


def test_items_are_not_found_inside_words():
    matcher = decontamination.Matcher([(1, "cat"), (2, "a dog")], 16)
    assert list(matcher.search("concatenate data dogs")) == []
    assert sorted(matcher.search("a dog or a cat")) == [(1, 0, 14), (2, 0, 5)]


def test_edited_items_that_repeat_their_words_are_found():
    item = " ".join(["row row row your boat gently down the stream"] * 4)
    matcher = decontamination.Matcher([(1, item)], 16)
    rng = np.random.default_rng(3)
    for _ in range(300):
        copy = list(item)
        for at in rng.integers(0, len(copy), len(item) // 16):
            copy[at] = rng.choice(["", "x", copy[at] + "y"])
        assert [key for key, _, _ in matcher.search("before it " + "".join(copy) + " after it")] == [1]


@pytest.mark.parametrize("expression, expected", [
    ("MIT", ({"mit"}, 0.9)), ("MIT OR GPL-3.0", ({"mit", "gpl-3.0"}, 0.9)), ("(MIT AND GPL-3.0)", ({"mit", "gpl-3.0"}, 0.4)),
    ("GPL-2.0 WITH Classpath-exception-2.0", ({"gpl-2.0", "classpath-exception-2.0"}, 0.4)), ("MIT OR", None), ("(MIT", None)])
def test_licence_expressions(expression, expected):
    assert licenses.evaluate(expression) == expected


def test_licence_phrases_are_counted_by_word(spark):
    rows = [(1, "Under THE MIT-License, under the mit license"), (2, None), (3, "SPDX-License-Identifier: ISC\nunder the mit licenses")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (8, 2, 0, 4)
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert (found[3].n_base, found[3].base_labels, found[3].labels) == (0, "", "isc")


def test_licence_places_match_a_plain_search():
    """Random words, with phrases that overlap, against a search at every word."""
    rng = np.random.default_rng(4)
    base = {"a b": "x", "b": "y", "b a b c": "z"}
    automaton, tags = licenses.phrase_automaton(base), licenses.phrase_automaton([licenses.TAG])
    for _ in range(100):
        words = rng.choice(list("abc"), rng.integers(0, 30)).tolist()
        places = [i for i in range(len(words)) for phrase in base if words[i:i + len(phrase.split())] == phrase.split()]
        found = licenses.examine(" ".join(words), automaton, tags, base, {})
        assert found[:4] == (len(words), len(places), min(places, default=None), max(places, default=None))


@pytest.mark.parametrize("notice", ["under the mit license, ", "SPDX-License-Identifier: MIT OR ISC ; ", "SPDX-License-Identifier: MIT\n"])
def test_long_texts_of_notices_take_little_time(spark, notice):
    table = spark.createDataFrame([(1, notice * (4_000_000 // len(notice)))], "doc_id long, text string")
    start = time.monotonic()
    assert "mit" in licenses.scan(table).first().labels
    assert time.monotonic() - start < 60


def test_url_rules_and_templates(spark):
    rows = [(1, "http://WWW.Example.com/en/1?x"), (2, "http://a.example.com/en/2"), (3, "http://x.net/es/3"),
            (4, "http://x.net/de/3"), (5, None), (6, "no scheme"), (7, "http://notexample.com"), (8, "http://com/")]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/es/", "block"), 4: (None, "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("com/", "allow")}
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("www.example.com", "/en/1", "", "")


def test_snapshots_of_longer_conversations_go(spark):
    # Made-up chat turns.
    rows = [("a", 1, "user", "hi"), ("b", 1, "user", "hi"), ("b", 2, "bot", "yo"), ("b", 2, "bot", "yo"), ("c", 5, "user", "hi"),
            ("c", 9, "bot", "yo"), ("d", 1, "user", "yo"), ("e", 1, None, None), (None, 1, "user", "x"), ("f", 1, "user", None), ("g", 1, "user", ""), ("h", 1, "user", None), ("h", 2, "bot", "b")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r.conv_id: r.text for r in chats.format_chats(table).collect()}
    assert found == {"b": "<|user|>\nhi\n<|bot|>\nyo\n", "d": "<|user|>\nyo\n", "e": "<|unknown|>\n\n",
                     "h": "<|user|>\n\n<|bot|>\nb\n"}


def test_quality_sample_keeps_good_text_and_all_columns(spark):
    rng = np.random.default_rng(8)
    good = lambda: " ".join(rng.choice([f"w{k}" for k in range(40)], 60))
    rows = [(i, good() if i % 3 else "$$$ ".join(["BUY"] * 60), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    target = quality.fit_ratio(docs, labels)
    kept = quality.resample(docs, target)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert quality.resample(docs, target, k=10).count() == 10
    assert quality.resample(docs.limit(0), target).count() == 0
