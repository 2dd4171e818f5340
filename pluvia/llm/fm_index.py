"""A full-text index over sequences of word numbers, built with array operations.

The suffixes of all texts are sorted; the word before each suffix, in that order, is the
Burrows-Wheeler transform, held in a wavelet matrix. Backward search turns a phrase into the
range of suffixes that start with it, one word at a time from its end, and a sample of suffix
positions tells where in the texts those lie.
"""

from __future__ import annotations

import numpy as np

#: Every SAMPLE-th text position keeps its place in the sorted order.
SAMPLE = 8


class _Bits:
    """A bit string that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        rest = self.words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(rest)


def sorted_suffixes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Start positions of all suffixes in order. Zero ends a text, and an earlier end sorts first.

    The first symbols of each suffix, packed into one number of ``width`` bits each, settle most
    of the order. Suffixes still tied are sorted by the rank of what follows, doubling the
    compared length each time.
    """
    n, reach = len(symbols), 62 // width
    key, inside = symbols.copy(), symbols > 0
    for j in range(1, min(reach, n)):
        key <<= width
        key[:n - j] += symbols[j:] * inside[:n - j]
        inside[:n - j] &= symbols[j:] > 0
    order = np.argsort(key, kind="stable")
    key, inside = key[order], inside[order]
    new = np.concatenate([[True], key[1:] != key[:-1]]) | ~inside
    del key
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    while len(tied):
        at = order[tied]
        pair = rank[at] * n + rank[at + reach]
        by = np.argsort(pair, kind="stable")
        at, pair = at[by], pair[by]
        order[tied] = at
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = tied[~new | ~np.append(new[1:], True)]
        reach *= 2
    return order


class PhraseIndex:
    """An index of several texts, each an array of numbers from 1 to ``largest``."""

    def __init__(self, texts: list[np.ndarray], largest: int):
        self.width = int(largest).bit_length()
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        symbols = np.zeros(self.starts[-1], np.int64)
        for start, text in zip(self.starts, texts):
            symbols[start:start + len(text)] = text
        order = sorted_suffixes(symbols, self.width)
        self.last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 2))])
        begins = np.zeros(len(symbols), bool)
        begins[self.starts[:-1]] = begins[::SAMPLE] = True
        kept = begins[order]
        self.sampled, self.places = _Bits(kept), order[kept]
        self.kept = kept
        self.levels, rest = [], self.last
        for level in reversed(range(self.width)):
            ones = (rest >> level & 1).astype(bool)
            self.levels.append((_Bits(ones), len(ones) - int(np.count_nonzero(ones))))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where suffixes before ``at`` go when ``symbol`` is put in front of them."""
        low = np.zeros_like(at)
        for level, (bits, zeros) in zip(reversed(range(self.width)), self.levels):
            one = (symbol >> level & 1).astype(bool)
            a, b = bits.ones(low), bits.ones(at)
            low, at = np.where(one, zeros + a, low - a), np.where(one, zeros + b, at - b)
        return self.first[symbol] + at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of phrases of equal length, one per row: row, text and position in the text."""
        row = np.arange(len(phrases))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), len(self.last))
        for symbol in phrases.T[::-1]:
            low, high = self._step(symbol[row], low), self._step(symbol[row], high)
            some = low < high
            row, low, high = row[some], low[some], high[some]
        times = high - low
        at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        place, steps = np.full(len(at), -1), 0
        todo = np.arange(len(at))
        while len(todo):
            here = self.kept[at]
            place[todo[here]] = self.places[self.sampled.ones(at[here])] + steps
            todo, at = todo[~here], at[~here]
            at = self._step(self.last[at], at)
            steps += 1
        text = np.searchsorted(self.starts, place, side="right") - 1
        return np.repeat(row, times), text, place - self.starts[text]
