"""Suffix arrays by induced sorting, in numpy, and common prefixes of neighbouring suffixes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from sensorlake.llm.batches import span_hashes


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the end mark counts as smaller."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(np.r_[-1, changes])
    return np.r_[np.repeat(text[changes] < text[changes + 1], runs), True]


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost-smaller ones, in two linear sweeps.

    A sweep takes the characters' buckets in turn. The suffixes in a bucket, in their order, put
    the suffixes that start one place earlier into their buckets. A bucket moves as a whole.
    """
    size = int(text.max()) + 1

    def sweep(chars: range, given: Callable[[int], np.ndarray], wanted: np.ndarray) -> list[np.ndarray]:
        placed: list[list[np.ndarray]] = [[] for _ in range(size)]

        def push(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            before = before[wanted[before]]
            order = np.argsort(text[before], kind="stable")
            char = text[before[order]]
            cuts = np.flatnonzero(char[1:] != char[:-1]) + 1
            for part in np.split(before[order], cuts) if len(before) else ():
                placed[text[part[0]]].append(part)

        for char in chars:
            done = 0
            while done < len(placed[char]):
                push(placed[char][done])
                done += 1
            push(given(char))
        return [np.concatenate(parts) if parts else seeds[:0] for parts in placed]

    by_char = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, size)))
    larger = sweep(range(size), lambda c: by_char[c], ~smaller)
    falling = sweep(range(size - 1, -1, -1), lambda c: larger[c][::-1], smaller)
    falling[0] = np.array([len(text) - 1])  # the end mark has no later suffix to place it
    return np.concatenate([np.r_[larger[c], falling[c][::-1]] for c in range(size)])


def rank_names(names: np.ndarray) -> np.ndarray:
    """Rank of every suffix of a string of names, counted from 0.

    A name becomes the place where its group starts. Suffixes that still share a group are
    sorted anew by the group of what follows, over twice the distance each time.
    """
    sizes = np.bincount(names)
    return _split_groups((np.cumsum(sizes) - sizes)[names], np.flatnonzero(sizes[names] > 1), 1)


def _split_groups(ranks: np.ndarray, shared: np.ndarray, step: int) -> np.ndarray:
    if not len(shared):
        return ranks
    after = np.where(shared + step < len(ranks), ranks[np.minimum(shared + step, len(ranks) - 1)] + 1, 0)
    keys = ranks[shared] * np.int64(len(ranks) + 1) + after
    order = np.argsort(keys)
    keys, shared = keys[order], shared[order]
    group, place = ranks[shared], np.arange(len(shared))
    opens = np.r_[True, keys[1:] != keys[:-1]]
    start = np.maximum.accumulate(np.where(opens, place, 0))
    group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], place, 0))
    ranks[shared] = group + start - group_start
    alone = opens & np.r_[opens[1:], True]
    return _split_groups(ranks, shared[~alone], 2 * step)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. `text` holds numbers up to 259 and ends with its only 0."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = smaller_types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    rough = induce(text, smaller, seeds[np.argsort(text[seeds], kind="stable")])
    number = np.full(len(text), -1)
    number[seeds] = np.arange(len(seeds))
    order = number[rough]
    order = order[order >= 0]
    ends = np.minimum(np.r_[seeds[1:], len(text) - 1] + 1, len(text))
    pieces = span_hashes(text, seeds, ends)[0][order]
    names = np.empty(len(seeds), np.int64)
    names[order] = np.cumsum(np.r_[False, pieces[1:] != pieces[:-1]])
    return induce(text, smaller, seeds[np.argsort(rank_names(names))])


def same_as_previous(data: bytes, suffixes: np.ndarray, length: int, usable: np.ndarray) -> np.ndarray:
    """Whether each suffix shares its first `length` bytes with the one before it in order.

    Common prefixes are found in text order (permuted), eight bytes at a time. `usable` marks the
    starts that have `length` bytes to compare. The result is indexed by start.
    """
    previous = np.full(len(suffixes), -1)
    previous[suffixes[1:]] = suffixes[:-1]
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = np.flatnonzero(usable & (previous >= 0))
    left = left[usable[previous[left]]]
    for offset in (*range(0, length - 8, 8), length - 8):
        left = left[words[left + offset] == words[previous[left] + offset]]
    same = np.zeros(len(suffixes), bool)
    same[left] = True
    return same
