"""Word shingles and one-permutation signatures of single texts, in numpy."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is held: some 50 MB at most."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest())
        return value


def shingle_set(text: str | None, length: int, hashes: WordHashes) -> np.ndarray:
    """Ascending distinct 64-bit hashes of every ``length`` consecutive words. A-Z are lower-cased; words are parted
    by ASCII white space. Fewer words make one shingle; no words make none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(length, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ codes[i : len(codes) - n + 1 + i]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def densification_order(bins: int) -> np.ndarray:
    """For each bin all bins in a random order of its own, itself first."""
    rng = np.random.default_rng(1)
    rows = np.array([rng.permutation(bins) for _ in range(bins)])
    return np.concatenate([np.arange(bins)[:, None], rows], axis=1)


def one_permutation_signature(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The least shingle of each bin. An empty bin borrows from the first filled one in its own order, so two
    sets agree in any bin with the probability of their Jaccard similarity."""
    bins = len(order)
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.searchsorted(at, np.arange(bins, dtype=np.uint64))
    filled = np.zeros(bins, bool)
    filled[at.astype(np.int64)] = True
    donor = order[np.arange(bins), filled[order].argmax(axis=1)]
    return shingles[first[donor]]
