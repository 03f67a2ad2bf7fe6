"""Windows of a sequence in runs that share an anchor.

Of the grams in a window, the one with the smallest hash is its anchor.  Equal
windows have equal anchors wherever they stand, so windows need comparing only
within an anchor's group; neighbouring windows mostly share theirs, so a run of
them travels as one record.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from aerowx.llm.hashing import U, mix, range_hashes

#: Windows that are looked at together; small enough for a core's cache.
BLOCK = 1 << 16
PLACE = U((1 << 18) - 1)


class Runs(NamedTuple):
    """Runs of windows: hash of the anchor, hash of the whole run, first window, number of windows."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    length: np.ndarray


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    done = 1
    while done * 2 <= width:
        keys = np.minimum(keys[:-done], keys[done:])
        done *= 2
    rest = width - done
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def find_runs(gram: Callable[[int, int], np.ndarray], size: int, starts: np.ndarray, ends: np.ndarray, window: int, gram_size: int) -> Runs:
    """Runs of all windows that lie within one text.

    ``gram(at, count)`` hashes the grams that start at ``at`` and after it;
    ``starts`` and ``ends`` bound the texts in a sequence of ``size`` items.
    """
    found: list[tuple[np.ndarray, ...]] = []
    fits = ends - starts >= window
    opens, closes = starts[fits], ends[fits] - window + 1
    for at in range(0, size - window + 1, BLOCK):
        count = min(BLOCK, size - window + 1 - at)
        here = slice(np.searchsorted(closes, at, "right"), np.searchsorted(opens, at + count))
        if here.start >= here.stop:
            continue
        hashes = gram(at, count + window - gram_size)
        keys = (hashes & ~PLACE) | np.arange(len(hashes), dtype=U)
        place = (_smallest(keys, window - gram_size + 1) & PLACE).astype(np.int64)
        steps = np.zeros(count + 1, np.int8)
        np.add.at(steps, np.maximum(opens[here] - at, 0), 1)
        np.add.at(steps, np.minimum(closes[here] - at, count), -1)
        inside = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        fresh = np.ones(count, bool)
        np.not_equal(place[1:], place[:-1], out=fresh[1:])
        fresh[1:] |= ~inside[:-1]
        first = np.flatnonzero(fresh & inside)
        breaks = np.append(np.flatnonzero(fresh | ~inside), count)
        last = breaks[np.searchsorted(breaks, first, "right")]
        content = range_hashes(hashes, first, last + window - gram_size)
        # The smallest hashes lie close together: mixed again, they spread evenly over the key ranges.
        found.append((mix(hashes[place[first]]), content, first + at, last - first))
    if not found:
        return Runs(np.zeros(0, U), np.zeros(0, U), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))


def ordered(runs: Runs) -> tuple[Runs, np.ndarray]:
    """Runs by anchor, content and place, and which of them are the first of their content."""
    order = np.lexsort((runs.content, runs.anchor))
    runs = Runs(*(x[order] for x in runs))
    first = np.ones(len(order), bool)
    first[1:] = (runs.content[1:] != runs.content[:-1]) | (runs.anchor[1:] != runs.anchor[:-1])
    return runs, first


def merge(starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans; spans of different texts stay apart."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    text = np.searchsorted(text_starts, starts, "right")
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (starts[1:] > ends[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else ends


def expand(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair, in one array."""
    total = int(lengths.sum())
    return np.repeat(firsts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)


def stretches(mask: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of True within one group."""
    edge = np.ones(len(mask), bool)
    edge[1:] = groups[1:] != groups[:-1]
    before = np.zeros(len(mask), bool)
    before[1:] = mask[:-1]
    after = np.zeros(len(mask), bool)
    after[:-1] = mask[1:]
    closing = np.ones(len(mask), bool)
    closing[:-1] = edge[1:]
    return np.flatnonzero(mask & (edge | ~before)), np.flatnonzero(mask & (closing | ~after))
