"""Suffix order by refining buckets.

Every bucket is named by the index at which it starts in suffix order.  So
names compare as the suffixes do, and refining one bucket renames no other.
"""

from __future__ import annotations

import numpy as np

from aerowx.llm.hashing import U


def bucket_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each one's bucket of equal keys starts."""
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(fresh)
    return np.repeat(at, np.diff(np.append(at, len(keys))))


def _shared(starts: np.ndarray) -> np.ndarray:
    """Which members of sorted buckets are not alone."""
    out = np.zeros(len(starts), bool)
    same = starts[1:] == starts[:-1]
    out[1:] |= same
    out[:-1] |= same
    return out


def first_buckets(keys: np.ndarray, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names by a first key of every place, and the places that share theirs.

    ``spare`` more names follow, for places after the end.
    """
    order = np.argsort(keys)
    starts = bucket_starts(keys[order])
    names = np.zeros(len(keys) + spare, np.uint32)
    names[order] = starts
    return names, np.sort(order[_shared(starts)])


def refine(names: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """Sort the places within each bucket by the names ``step`` places on; returns those that still share one."""
    keys = names[places].astype(U) << U(32) | names[places + step]
    order = np.argsort(keys)
    keys = keys[order]
    old, new = bucket_starts(keys >> U(32)), bucket_starts(keys)
    names[places[order]] = (keys >> U(32)).astype(np.int64) + new - old
    return np.sort(places[order][_shared(new)])
