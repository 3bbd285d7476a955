"""An FM-index over word numbers: counts and locates phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


class PhraseIndex:
    """Index of several word sequences for exact phrase search.

    ``words`` holds numbers from 1 upwards, with 0 after each sequence; a
    phrase never runs over a 0. Kept are the Burrows-Wheeler transform as a
    wavelet matrix, which answers how often a word occurs before a row, and
    every SAMPLE_STEP-th suffix position.
    """

    def __init__(self, words: np.ndarray):
        self._size = len(words)
        order = self._suffix_order(words)
        previous = words[order - 1]
        self._first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=1))])
        self._levels = []
        column = previous
        for bit in reversed(range(int(words.max(initial=0)).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones)])
            self._levels.append((bit, before, self._size - int(before[-1])))
            column = np.concatenate([column[~ones], column[ones]])
        self._previous = previous
        # A walk to the left ends at a sampled position, at the latest where a sequence starts.
        self._sampled = np.where((order % SAMPLE_STEP == 0) | (previous == 0), order, -1)

    @staticmethod
    def _suffix_order(words: np.ndarray) -> np.ndarray:
        """Positions in the order of their suffixes, by prefix doubling; each 0 differs from every other."""
        ends = np.flatnonzero(words == 0)
        rank = words.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        size, length = len(words), 1
        while True:
            key = rank * (size + len(ends) + int(words.max(initial=0)) + 1)
            key[:max(size - length, 0)] += rank[length:]
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])]) if size else order
            rank[order] = new
            if not size or new[-1] == size - 1:
                return order
            length *= 2

    def _rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` occurs in the transform before ``row``."""
        start = np.zeros_like(row)
        for bit, before, zeros in self._levels:
            one = (word >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            row = np.where(one, zeros + before[row], row - before[row])
        return row - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases`` (one row each, of one length): phrase numbers and positions."""
        number = np.flatnonzero((phrases < len(self._first) - 1).all(axis=1)) if self._size else np.zeros(0, int)
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self._size)
        for step in reversed(range(phrases.shape[1])):
            word = phrases[number, step]
            low = self._first[word] + self._rank(word, low)
            high = self._first[word] + self._rank(word, high)
            some = low < high
            number, low, high = number[some], low[some], high[some]
        count = high - low
        spans = np.concatenate([[0], np.cumsum(count)])
        row = np.repeat(low - spans[:-1], count) + np.arange(spans[-1])
        place, steps = self._sampled[row] if len(row) else row, np.zeros(len(row), np.int64)
        while len(open_ := np.flatnonzero(place < 0)):
            word = self._previous[row[open_]]
            row[open_] = self._first[word] + self._rank(word, row[open_])
            steps[open_] += 1
            place[open_] = self._sampled[row[open_]]
        return np.repeat(number, count), place + steps
