"""Shingle, vector and passage duplicates against brute force, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import embeddings, jaccard, repeats
from sensorlake.llm.components import connected_components
from sensorlake.llm.suffixes import suffix_array


def reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_suffix_array_matches_sorted_suffixes():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = np.r_[rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)), 0].astype(np.uint16)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = reachable({n for pair in links for n in pair}, links)
    assert {r.node: r.component for r in found} == expected


def made_up_texts():
    rng = np.random.default_rng(4)
    rows = []
    for group in range(12):
        words = [f"g{w}" for w in rng.integers(0, 400, rng.integers(8, 120))]
        for _ in range(rng.integers(1, 9)):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[at] = f"e{rng.integers(0, 50)}"
            rows.append(" ".join(copy))
    for _ in range(4):
        words = [f"p{w}" for w in rng.integers(0, 5000, 200)]
        edited = [*words[:-1], "end"]
        rows += [" ".join(w) for w in (words, edited, *(words[at:at + 55] for at in range(0, 200, 48)))]
    return [*enumerate(rows), (900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "two words"), (None, "one")]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_match_all_pairs(spark, words, percent):
    rows = made_up_texts()
    sets = {}
    for key, text in rows:
        tokens = (text or "").lower().split()
        sets[key] = {tuple(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()
    ids = [k for k, _ in rows if k is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard.similar_groups(docs, words, percent / 100).collect()}
    assert {k: found[k].component_id for k in ids} == reachable(ids, links)
    assert all(found[k].n_shingles == len(sets[k]) for k in found)
    assert found[None].component_id is None


@pytest.mark.parametrize("tile", [512, 4])
def test_vector_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "TILE", tile)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * 0.12 * (i % 3)).tolist(), int(i % 2)) for i in range(90)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [], 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.95).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a in range(90) for b in range(90) if a != b and a % 2 == b % 2 and x[a] @ x[b] >= 0.95]
    low = reachable(range(90), links)
    assert {i: (found[i].n_links, found[i].component_id) for i in range(90)} == {
        i: (sum(a == i for a, _ in links), low[i]) for i in range(90)}
    assert all((found[r[0]].n_links, found[r[0]].kept) == (0, True) for r in odd)


def test_links_of_short_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.standard_normal(2 + 2 * (i % 2)).tolist(), 1) for i in range(400)]
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()}
    for odd in (0, 1):
        x = np.array([r[1] for r in rows[odd::2]])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        assert [found[i] for i in range(odd, 400, 2)] == ((x @ x.T >= 0.98).sum(axis=1) - 1).tolist()


@pytest.mark.parametrize("crowd", [1000, 1])
def test_removed_passages_match_a_scan_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = np.random.default_rng(9)
    letters = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [letters(n) for n in (30, 60, 200)]
    rows = [(i, letters(rng.integers(0, 80)) + shared[i % 3] + letters(rng.integers(0, 50)) + shared[(i + 1) % 3]) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "z" * 300), (103, rows[5][1])]
    found = {r.doc_id: r.repeats for r in repeats.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()}
    seen = set()
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 39):
            window = data[at:at + 40]
            if window in seen:
                gone[at:at + 40] = True
            seen.add(window)
        assert bytes(found[key].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (found[key].n_bytes, found[key].n_removed) == (len(data), gone.sum())


def test_texts_without_ids_do_not_share_their_repeats(spark):
    rng = np.random.default_rng(11)
    one, two, other = ("".join(rng.choice(list("abcdefgh "), n)) for n in (60, 30, 151))
    rows = [(None, one + two + one), (None, other), (1, two + other)]
    found = repeats.mark_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    assert {r.text: r.repeats.n_removed for r in found} == {rows[0][1]: 60, other: 0, rows[2][1]: 151}


def test_columns_of_any_name_survive(spark):
    """Columns named like those that the steps add on their way."""
    text = "one passage that is long enough to count as a repeat of itself"
    names = ["doc_id", "text", "_k", "_id", "key", "spans", "result", "second_key", "importance", "component_id"]
    rows = [(i, f"{i} {text}", *range(i, i + 8)) for i in range(3)]
    docs = spark.createDataFrame(rows, names)
    marked = repeats.mark_repeats(docs, 40, out_col="found")
    assert marked.columns == [*names, "found"]
    assert sorted(map(tuple, marked.drop("found").collect())) == rows
    assert [r[0] for r in marked.orderBy("doc_id").select("found.n_removed").collect()] == [0, len(text) + 1, len(text) + 1]
    assert [tuple(r) for r in jaccard.one_of_each_group(docs, 3).collect()] == rows[:1]
    with pytest.raises(ValueError):
        repeats.mark_repeats(marked, 40, out_col="found")


def test_profiles_of_any_size():
    sets = [np.arange(n, dtype=np.uint64) << np.uint64(50) for n in (0, 5, 16_000, 20_000)]
    counts = jaccard.profile_counts(pa.array([jaccard.set_profile(s) for s in sets]))
    assert counts.sum(axis=1).tolist() == [0, 5, 16_000, 20_000]


def test_links_of_very_large_and_very_small_vectors(spark):
    rows = [(1, [1e200, 2e200, 0.0], 5), (2, [1e-200, 2e-200, 0.0], 5), (3, [1.0, 2.0, 0.0], 5), (4, [2.0, -1.0, 0.0], 5),
            (5, [1e308, -5e307, 5e-324], 5)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98)
    assert {tuple(r) for r in got.collect()} == {(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 1, 4, True),
                                                 (5, 1, 4, False)}


def test_vectors_are_placed_few_times_and_meet_fewer_than_all_others(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((3000, 64))
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    near = 0.98 * x + (1 - 0.98 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    budget = 0.04 * 1.001
    here, there = (embeddings.touched_cells(v, budget, embeddings.BLOCKS) for v in (x, near))
    assert (here & there).any(axis=1).all()
    vectors = spark.createDataFrame([(i, "a", v.tobytes()) for i, v in enumerate(x)], "id long, label string, vector binary")
    placed = embeddings.spread(vectors, "<f8", budget, embeddings.BLOCKS, True)
    sizes = [r["count"] for r in placed.groupBy("label", "size", "cell").count().collect()]
    assert sum(sizes) < 9 * len(x)
    assert sum(n * (n - 1) for n in sizes) < 0.6 * len(x) * (len(x) - 1)
