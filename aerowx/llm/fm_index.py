"""Compressed full-text index over word numbers: backward search in a wavelet tree."""

from __future__ import annotations

import numpy as np

from aerowx.llm.hashing import U
from aerowx.llm.suffix_buckets import first_buckets, refine


class FmIndex:
    """Index of many word sequences.

    ``words`` holds all sequences end to end as numbers from 0 on and ``heads``
    the place at which each starts.  The Burrows-Wheeler transform is kept as a
    wavelet tree of bit rows, one row per bit of a word number, with a running
    count every 64 bits.
    """

    def __init__(self, words: np.ndarray, heads: np.ndarray):
        breaks = len(heads)
        self.words = words.astype(np.int64) + 1  # 0 ends a sequence
        spots = np.append(heads[1:], len(words)) + np.arange(breaks)
        self.text = np.zeros(len(words) + breaks, np.int64)
        inner = np.ones(len(self.text), bool)
        inner[spots] = False
        self.text[inner] = self.words
        keys = self.text + breaks
        keys[spots] = np.arange(breaks)  # each end differs, so no suffix equals another
        names, places = first_buckets(keys, 1)
        step = 1
        while len(places):
            places = refine(names, places, step)
            step *= 2
        before = np.empty(len(self.text), np.int64)
        before[names[: len(self.text)]] = np.roll(self.text, 1)
        self.levels = max(1, int(self.text.max(initial=0)).bit_length())
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(self.levels)):
            bits = (before >> level & 1).astype(bool)
            padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
            padded[: len(bits)] = bits
            packed = np.packbits(padded, bitorder="little").view(U)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.rows.append((packed, counts, len(bits) - int(bits.sum())))
            before = np.concatenate([before[~bits], before[bits]])
        self.first = np.searchsorted(before_sorted := np.sort(self.text), np.arange(before_sorted[-1] + 2 if len(before_sorted) else 1))
        self.origin = self._descend(np.zeros(len(self.first), np.int64), np.arange(len(self.first)))

    def _descend(self, places: np.ndarray, words: np.ndarray) -> np.ndarray:
        for level, (packed, counts, zeros) in zip(reversed(range(self.levels)), self.rows, strict=True):
            block = places >> 6
            ones = counts[block] + np.bitwise_count(packed[block] & ((U(1) << (places & 63).astype(U)) - U(1)))
            places = np.where(words >> level & 1, zeros + ones, places - ones)
        return places

    def extend(self, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of ``word + pattern``, given those of each pattern."""
        both = self._descend(np.concatenate([low, high]), np.concatenate([words, words]))
        shift = self.first[words] - self.origin[words]
        return both[: len(low)] + shift, both[len(low) :] + shift


def repeated_windows(index: FmIndex, heads: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that the index holds at least twice: number of the query, first and last window.

    Query ``i`` is the part of the index's words that starts at ``heads[i]`` and
    has ``lengths[i]`` windows.  Each search goes backwards from a window's last
    word.  Where a string stops repeating, every window that holds it is ruled
    out at once; where it goes on repeating past a window's first word, the
    windows before it are found on the way.
    """
    query = np.arange(len(heads))
    first, last = np.zeros(len(heads), np.int64), lengths - 1
    leftwards = np.zeros(len(heads), bool)  # False: from the first window; True: from the last, the first being found
    place = first + window - 1
    low, high = np.zeros(len(heads), np.int64), np.full(len(heads), len(index.text), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(query):
        low, high = index.extend(low, high, index.words[heads[query] + place])
        again = high - low >= 2
        through = again & (place == first)
        stop = ~again
        done = np.zeros(len(query), bool)
        # The first window repeats: go on from the last one.
        turn = through & ~leftwards
        done |= turn & (first == last)
        whole = through & leftwards
        done |= whole
        closing = done & through
        found.append((query[closing], first[closing], last[closing]))
        # A string that does not repeat: no window from the first one to its start does.
        ahead = stop & ~leftwards
        first = np.where(ahead, place + 1, first)
        # From the last window leftwards, those after the stop repeat.
        back = stop & leftwards
        some = back & (place < last)
        found.append((query[some], place[some] + 1, last[some]))
        last = np.where(some, place, np.where(back, last - 1, last))
        done |= stop & (first > last)
        leftwards = leftwards | turn
        restart = stop | turn
        place = np.where(restart, np.where(leftwards, last, first) + window - 1, place - 1)
        low, high = np.where(restart, 0, low), np.where(restart, len(index.text), high)
        query, first, last, leftwards, place, low, high = (x[~done] for x in (query, first, last, leftwards, place, low, high))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
