"""A compressed full-text index over words: suffix order, wavelet matrix and backward search.

The index holds many passages, one after the other. Words are numbers. Searches
run for many passages at once, one word further back at a time.
"""

from __future__ import annotations

import numpy as np


class BitRank:
    """A bit vector packed into 64-bit blocks that counts the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WaveletMatrix:
    """A sequence of small numbers, one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray, top: int) -> None:
        self.levels: list[tuple[int, BitRank, int]] = []
        for shift in range(max(1, int(top).bit_length()) - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            self.levels.append((shift, BitRank(bits), int(len(bits) - bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` ends up among the sorted digits of ``value``.

        The difference between two places is how often the value occurs between them.
        """
        for shift, rank, zeros in self.levels:
            ones = rank.ones(place)
            place = np.where(value >> shift & 1, zeros + ones, place - ones)
        return place


class PassageIndex:
    """Passages given as one array of word numbers (from 1) and their lengths.

    ``length`` is the number of words that a match needs. Suffixes that agree
    on so many words are a group; ``group`` maps places in suffix order to it.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray, length: int) -> None:
        self.sizes, self.length = sizes, length
        ends = np.cumsum(sizes + 1) - 1
        n = int(ends[-1]) + 1
        text = np.zeros(n, np.int64)
        text[np.delete(np.arange(n), ends)] = words
        self.starts = ends - sizes
        self.text = text
        # Every passage ends in a mark of its own, smaller than any word, so that no match crosses it.
        rank = text + len(sizes)
        rank[ends] = np.arange(len(sizes))
        alike = None
        span = 1
        while True:
            if span <= length < 2 * span:
                alike = (rank, length - span)
            second = np.zeros(n, np.int64)
            second[:-span] = rank[span:] + 1
            key = rank * (n + len(words) + 2) + second
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            span *= 2
            if span > length and rank[order[-1]] == n - 1:
                break
            if span >= n:
                break
        self.order = order
        top = int(text.max())
        self.wavelet = WaveletMatrix(text[order - 1], top)
        each = np.arange(top + 1)
        before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))[:-1]])
        self.base = before - self.wavelet.descend(each, np.zeros(top + 1, np.int64))
        new = np.ones(n, bool)
        if alike is not None:
            same, rest = alike
            later = np.minimum(order + rest, n - 1)
            new[1:] = (np.diff(same[order]) != 0) | (np.diff(same[later]) != 0)
        self.group = np.cumsum(new) - 1
        self.bounds = np.append(np.flatnonzero(new), n)

    def extend(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """One backward step: the place in suffix order once ``word`` is put in front."""
        return self.base[word] + self.wavelet.descend(word, place)

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Streams every passage back to front: passage, start within it, and group of each match of full length.

        After a full match the search goes on from the whole group, so that
        each word costs one step.
        """
        passages, starts, groups = [], [], []
        low, high = np.zeros(len(self.sizes), np.int64), np.full(len(self.sizes), len(self.text))
        for step in range(1, int(self.sizes.max()) + 1):
            live = np.flatnonzero(self.sizes >= step)
            at = self.sizes[live] - step
            word = self.text[self.starts[live] + at]
            low[live], high[live] = self.extend(word, low[live]), self.extend(word, high[live])
            if step >= self.length:
                found = self.group[low[live]]
                low[live], high[live] = self.bounds[found], self.bounds[found + 1]
                passages.append(live)
                starts.append(at)
                groups.append(found)
        if not passages:
            return (np.zeros(0, np.int64),) * 3
        return np.concatenate(passages), np.concatenate(starts), np.concatenate(groups)

    def least_of_groups(self, values: np.ndarray) -> np.ndarray:
        """The smallest of the passages' ``values`` in each group."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes + 1)
        return np.minimum.reduceat(values[owner[self.order]], self.bounds[:-1])
