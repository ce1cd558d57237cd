"""Language identification on small texts made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import languages

# Syllables of three made-up languages.
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ver ich".split(), "cc": "ño ría ci ón que".split()}


def sentence(rng, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(1)
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return languages.fit(table, F.lit(True))


def test_held_out_texts_and_mixtures(spark, model):
    rng = np.random.default_rng(2)
    rows = [(i, sentence(rng, lang, 30)) for i, lang in enumerate(list(SYLLABLES) * 10)]
    rows.append((100, sentence(rng, "aa", 60) + "\n" + sentence(rng, "cc", 40)))
    found = {r.doc_id: r.languages for r in languages.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for i, lang in enumerate(list(SYLLABLES) * 10):
        assert [x.lang for x in found[i]] == [lang] and found[i][0].share == 1
    assert [x.lang for x in found[100]] == ["aa", "cc"]
    assert found[100][0].share == pytest.approx(0.6, abs=0.02)


def test_odd_rows(spark, model):
    rows = [(1, None, 0), (2, "", 0), (3, "12 $$ 34", 0), (4, "kalomi", 0), (4, "kalomi", 0), (None, "einver " * 200_000, 0), (5, "字", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, languages int")
    found = [(r.doc_id, [x.lang for x in r.languages]) for r in languages.identify(table, model).collect()]
    assert sorted(found, key=str) == sorted([(1, []), (2, []), (3, []), (4, ["aa"]), (4, ["aa"]), (None, ["bb"]), (5, found[-1][1])], key=str)
    assert len(found[-1][1]) == 1
    assert languages.identify(table.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "kalo", None)], "doc_id long, text string, lang string")
    model = languages.fit(table, F.lit(True))
    assert [r.languages for r in languages.identify(table, model).collect()] == [[]]


def test_words_give_the_same_ngrams_in_blocks(monkeypatch):
    column = pa.array(["one two", None, "abcdefghijkl m"])
    whole = list(languages.word_ngrams(column))
    monkeypatch.setattr(languages, "_BLOCK", 8)
    parts = list(languages.word_ngrams(column))
    assert len(whole) == 1 and len(parts) > 1
    # The long word counts as two, which adds one end of a word.
    assert sum(len(p.gram) for p in parts) == len(whole[0].gram) + 1
    assert np.concatenate([p.row for p in parts]).tolist() == [0, 0, 2, 2, 2]


def test_shares_match_a_plain_search():
    """On two languages, expectation-maximisation reaches the best share of a fine grid."""
    rng = np.random.default_rng(4)
    likelihood = rng.normal(0, 3, (50, 2))
    shares, value = languages.fit_shares(likelihood, np.array([0]), np.ones((1, 2)), 500)
    grid = np.linspace(1e-6, 1 - 1e-6, 2001)
    chance = np.exp(likelihood)
    values = np.log(np.outer(grid, chance[:, 0]) + np.outer(1 - grid, chance[:, 1])).sum(axis=1)
    assert shares[0, 0] == pytest.approx(grid[values.argmax()], abs=2e-3)
    assert value[0] == pytest.approx(values.max(), abs=1e-3)
