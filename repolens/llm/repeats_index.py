"""Finds the repeated strings of a collection of short passages on its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and the rank of each, by prefix doubling. No two suffixes may agree
    in ``longest`` symbols."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, step = len(text), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        step *= 2
        if step >= longest or step >= n or rank[order[-1]] == n - 1:
            return order, rank


def repeated_suffixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """For each place in suffix order whether the suffix shares its first ``length`` symbols with the one before.

    Common prefixes are found by increasing value. An interval of suffixes that start with the same string is
    extended backward by each symbol that precedes them, which gives the interval of a string longer by one;
    where its end has no value yet, the common prefix there is as long as the string before it was. Boundaries
    without a value after ``length`` rounds have at least that much in common.
    """
    n = len(text)
    before = rank[order - 1]  # where the suffix that is longer by one symbol stands
    symbol = text[order - 1]
    known = np.zeros(n + 1, bool)
    known[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = highs - lows
        owner = np.repeat(np.arange(len(lows)), sizes)
        places = np.arange(len(owner)) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        by_target = np.argsort(before[places])
        target, owner, extended = before[places][by_target], owner[by_target], symbol[places][by_target]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(target) != 1) | (np.diff(owner) != 0) | (np.diff(extended) != 0)]))
        lows, highs = target[starts], target[np.append(starts[1:], len(target)) - 1] + 1
        # An interval at the very end has no boundary to its right, but its extensions may.
        new = ~known[highs] | ((highs == n) & (lows > 0))
        lows, highs = lows[new], highs[new]
        known[highs] = True
        if not len(lows):
            break
    return ~known[:n]


def repeated_strings(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of strings of ``length`` bytes that occur more than once: a number for each string, the
    passage, and the place in it."""
    sizes = np.array([len(p) + 1 for p in passages])
    ends = np.cumsum(sizes) - 1
    text = np.empty(ends[-1] + 1, np.int64)
    mask = np.ones(len(text), bool)
    mask[ends] = False
    text[mask] = np.frombuffer(b"".join(passages), np.uint8).astype(np.int64) + len(passages)
    text[ends] = np.arange(len(passages))  # each passage ends with a symbol of its own
    order, rank = suffix_array(text, int(sizes.max()))
    repeated = repeated_suffixes(text, order, rank, length)
    group = np.cumsum(~repeated)
    several = repeated | np.append(repeated[1:], False)
    at = order[several]
    passage = np.searchsorted(ends, at)
    return group[several], passage, at - (ends - sizes + 1)[passage]
