"""Vectorised 64-bit hashes of the words and word shingles of a text.

A word is a run of bytes other than space and the controls 0x09-0x0D.  Its hash
is a polynomial over random byte codes modulo 2^64, taken for all words at once
from one running sum, then mixed.  Equal words always hash alike, wherever they
stand; A-Z may be folded to a-z.
"""

from __future__ import annotations

import numpy as np

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_folded = _codes.copy()
_folded[65:91] = _folded[97:123]
_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 1 << 14, 2 * len(_powers))
        step = np.full(n, _BASE, np.uint64)
        back = np.full(n, _INVERSE, np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slice_words(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _grow_powers(len(data))
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _space[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _inverses[start]), start


def word_hashes(text: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``text``, and where it starts."""
    codes, at = _folded if fold_case else _codes, 0
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while at < len(text):
        end = min(at + _SLICE, len(text))
        while end < len(text) and not _space[text[end]]:  # never cut a word
            end += 1
        found, start = _slice_words(np.frombuffer(text, np.uint8, end - at, at), codes)
        hashes.append(found)
        starts.append(start + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def _run_hashes(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    out = words[first] + np.uint64(size)
    for k in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[first + k]
    return mix(out)


class ShingleSets:
    """The distinct word shingles of each segment of a text, as sorted 64-bit hashes.

    A segment ends at each of ``ends`` (ascending positions).  One of fewer than
    ``size`` words has its whole sequence as its only shingle; one without words
    has none.  ``hashes`` holds all sets one after the other, ``offsets`` where
    each starts, ``owner`` the segment of each hash.
    """

    def __init__(self, text: bytes, ends: np.ndarray, size: int = 5):
        words, starts = word_hashes(text)
        segment = np.searchsorted(ends, starts, side="right")
        count = np.bincount(segment, minlength=len(ends))
        first = np.flatnonzero(segment[size - 1:] == segment[:max(len(segment) - size + 1, 0)])
        found, owner = [_run_hashes(words, first, size)], [segment[first]]
        begin = np.cumsum(count) - count
        for n in range(1, size):
            short = np.flatnonzero(count == n)
            found.append(_run_hashes(words, begin[short], n))
            owner.append(short)
        hashes, owner = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = hashes[new], owner[new]
        self.sizes = np.bincount(self.owner, minlength=len(ends))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.keys = self._total(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D))) + self.sizes.astype(np.uint64)

    def _total(self, values: np.ndarray) -> np.ndarray:
        running = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=running[1:])
        return running[self.offsets + self.sizes] - running[self.offsets]

    def prefixes(self, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, segment, position) of each set's rarest shingles: so many that sets
        whose Jaccard similarity reaches ``percent`` share one.  ``common`` lists
        frequent shingles, sorted, in its first row and their ranks in the second."""
        hashes, owner = self.hashes, self.owner
        at = np.minimum(np.searchsorted(common[0], hashes), common.shape[1] - 1)
        rank = np.where(common[0][at] == hashes, common[1][at], np.uint64(0))
        order = np.lexsort((rank, owner)) if rank.any() else slice(None)  # stable: then by hash
        position = np.arange(len(hashes)) - self.offsets[owner]
        keep = position < (self.sizes - (percent * self.sizes + 99) // 100 + 1)[owner]
        return hashes[order][keep], owner[keep], position[keep]


def text_groups(texts: list[str | None], limit: int = 1 << 20):
    """(first index, joined bytes, end of each text) of runs of texts of about ``limit`` bytes."""
    first, group, size = 0, [], 0
    for i, t in enumerate(texts):
        group.append((t or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1]) + 1
        if size >= limit or i == len(texts) - 1:
            yield first, b"\n".join(group) + b"\n", np.cumsum([len(g) + 1 for g in group])
            first, group, size = i + 1, [], 0
