"""Word boundaries and rolling hashes of byte arrays, whole arrays at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

U = np.uint64
#: Odd multiplier of the rolling sums.
BASE = 0x9E3779B97F4A7C15
#: White space between words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
#: Bytes that one round of word finding takes.
CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits."""
    x = x ^ (x >> U(32))
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(29)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    return x


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U) * U(BASE))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = (1 << bits) + 1
    out = []
    for step in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, step, U)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=U))
    return out[0], out[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair: the same wherever the same values stand."""
    powers, inverse = _powers(max(1, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, U)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U))


def chunks(data: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of about CHUNK bytes that end after a separator, so that no word is cut."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        while end < len(data):
            last = np.flatnonzero(space[data[max(at, end - 4096) : end]])
            if len(last):
                end = max(at, end - 4096) + int(last[-1]) + 1
                break
            end = min(end + 4096, len(data))
        yield at, data[at:end]
        at = end


def words(data: np.ndarray, space: np.ndarray = SPACE, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a byte array whose texts end with a separator.

    ``space`` marks the bytes that separate words; ``fold`` maps bytes before hashing.
    """
    found: list[tuple[np.ndarray, ...]] = []
    values = _byte_values() if fold is None else _byte_values()[fold]
    for at, piece in chunks(data, space):
        gap = np.ones(len(piece) + 2, bool)
        np.take(space, piece, out=gap[1:-1])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        first, last = edges[::2], edges[1::2]
        found.append((first + at, last + at, range_hashes(values[piece], first, last)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, U)
    for i in range(size):
        out *= U(BASE)
        out += hashes[i : i + count]
    return mix(out)
