"""Bits of words predicted by several contexts, whose answers are mixed by weights.

Every context offers odds for the next bit, from counts.  The mix is logistic: a
weighted sum of log odds, with weights chosen by how much the contexts have seen.
Weights of the tree are learnt online from all its upper branches, those of letters
in rounds over all known words; a word that counts already hold is taken out of them
before it is predicted.

A known word is coded by the bits of its hash, which lead to it through a binary
tree of all known words.  A new word is spelt, and ends with a space.
"""

from __future__ import annotations

import numpy as np

from aerowx.llm.hashing import U
from aerowx.llm.window_runs import expand

#: Kinds of documents, which have counts of their own.
KINDS = 32
#: Bits of a hash that lead to a cell; the tree above the cells is small enough to hand to every task.
CELL_BITS = 13
CELLS = 1 << CELL_BITS
#: Counts of zeros and of ones after each hashed context of letters.
CONTEXTS, TABLE = 5, 1 << 17
#: Places of cell counts by kind, words by cell, totals by kind and letter counts in one array of sums.
PLACES = np.cumsum([0, CELLS * KINDS, CELLS, 3 * KINDS, 2 * CONTEXTS * TABLE])
RATE = 0.05
#: Bytes of words whose equal letters are looked at once, and distinct letters whose bits are worked out at a time.
PIECE, SLICE = 1 << 20, 1 << 14
#: Sums for a gate of letters' weights: loss, slopes and bends, in fixed point so that their order doesn't matter.
SUMS, FINE = 1 + CONTEXTS + CONTEXTS**2, 1 << 20
#: How firmly weights stay at their start, in bits of text.
HOLD = 4.0


#: What contexts are multiplied by for their hash, and what each bit of each byte adds to it: the bits before it.
FACTOR = U(0x9E3779B97F4A7C15 * 0xC2B2AE3D27D4EB4F % (1 << 64))
NODES = ((1 << np.arange(8)) | np.arange(256)[:, None] >> 8 - np.arange(8)).astype(U) * U(0xD6E8FEB86659FD93 * 0xC2B2AE3D27D4EB4F % (1 << 64))


def _odds(one: np.ndarray, zero: np.ndarray) -> np.ndarray:
    return np.clip(np.log(one / zero), -12, 12)


def _log_chance(odds: np.ndarray) -> np.ndarray:
    """Natural log of the logistic function."""
    return -np.logaddexp(0, -odds)


class Mixer:
    """Weights of several log odds, a set of them for each gate."""

    def __init__(self, gates: int, start: list[float]):
        self.weights = np.tile(np.array(start), (gates, 1))
        self.slopes = np.full_like(self.weights, 1e-3)

    def mix(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Log odds of the bit that came, from those of the contexts (last axis)."""
        return np.einsum("...k,...k->...", odds, self.weights[gate])

    def learn(self, odds: np.ndarray, gate: np.ndarray, times: np.ndarray) -> None:
        """Make bits that came ``times`` times likelier."""
        miss = times * (1 - np.exp(_log_chance(self.mix(odds, gate))))
        seen = np.maximum(np.bincount(gate, times, len(self.weights)), 1)
        slope = np.stack([np.bincount(gate, miss * o, len(self.weights)) for o in odds.T], axis=1) / seen[:, None]
        self.slopes += slope**2
        self.weights += RATE * slope / np.sqrt(self.slopes)


class Totals:
    """Tokens of each kind, words it has once, and those of them that other kinds know: how often it has new words."""

    def __init__(self, sums: np.ndarray):
        self.size, self.once, elsewhere = sums.reshape(3, KINDS) + np.array([[0.0], [2.0], [1.0]])
        #: Tokens that words of other kinds and new ones count for.
        self.borrowed, self.new = elsewhere, self.once - elsewhere
        self.tokens = self.size.sum()


def _branch(own: np.ndarray, every: np.ndarray, words: np.ndarray, borrowed: np.ndarray, tokens: float, less: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a branch of the tree against its sibling, and the gate.

    The first axis of the counts (tokens of the kind, of all kinds, and words) holds
    the branch and its sibling.  ``less`` tokens are taken out of the branch."""
    taken = np.array([less, 0]).reshape(2, *[1] * (own.ndim - 1))
    share = borrowed * np.maximum(every - taken, 0.05) / max(tokens, 1)
    both = np.maximum(own - taken, 0) + share
    gate = np.minimum(np.log2(np.maximum(own - taken, 0).sum(axis=0) + 1), 15).astype(int)
    pairs = (both, np.maximum(every - taken, 0.05), words)
    return np.stack(np.broadcast_arrays(*(_odds(*p) for p in pairs)), axis=-1), gate


class Words:
    """The tree of known words: chances of its upper part, and weights for all of it."""

    def __init__(self, cells: np.ndarray, words: np.ndarray, totals: Totals):
        self.totals, self.mixer = totals, Mixer(16, [1.0, 0.0, 0.0])
        own, count = cells.reshape(CELLS, KINDS).astype(float), words.astype(float)
        levels = []
        for bits in range(CELL_BITS):
            # Branch and sibling, for both branches of every node.
            split = [a.reshape(1 << bits, 2, -1, *a.shape[1:]).sum(axis=2) for a in (own, count)]
            levels.append([np.stack([a, a[:, ::-1]]) for a in split])
        for _ in range(8):
            for own_at, words_at in levels:
                rows = np.nonzero((own_at[0] > 0) & (words_at[1] > 0)[..., None])
                if len(rows[0]):
                    at = own_at[:, *rows], own_at.sum(axis=-1)[:, *rows[:2]], words_at[:, *rows[:2]]
                    self.mixer.learn(*_branch(*at, totals.borrowed[rows[2]], totals.tokens, less=1), own_at[0][rows])
        self.upper = np.zeros((CELLS, KINDS))
        for bits, (own_at, words_at) in enumerate(levels):
            odds, gate = _branch(own_at, own_at.sum(axis=-1, keepdims=True), np.maximum(words_at, 1)[..., None], totals.borrowed, totals.tokens)
            chance = np.where((words_at[1] > 0)[..., None], _log_chance(self.mixer.mix(odds, gate)), 0)
            self.upper += np.repeat(chance.reshape(2 << bits, KINDS), CELLS >> bits + 1, axis=0)

    def log_chances(self, hashes: np.ndarray, every: np.ndarray, word: np.ndarray, kind: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Of pairs of a known word and a kind: natural log of the word's chance among known ones.

        ``hashes`` are sorted and whole cells; ``every`` has their counts, ``own`` those of the pairs."""
        out = self.upper[(hashes >> U(64 - CELL_BITS)).astype(np.int64)[word], kind]
        order = np.lexsort((word, kind))  # below, pairs of one kind and branch stand together
        word, kind, own = word[order], kind[order], own[order].astype(float)
        chance, before = np.zeros(len(order)), None
        for bits in range(CELL_BITS, 64):
            prefix = hashes >> U(64 - bits)
            of_word = _runs(prefix)
            of_pair = _runs(prefix[word], kind)
            words = np.bincount(of_word)
            now = np.bincount(of_pair, own)[of_pair], np.bincount(of_word, every)[of_word][word], words[of_word][word].astype(float)
            if before is not None:
                rows = np.flatnonzero(before[2] > now[2])
                odds, gate = _branch(*(np.stack([n[rows], b[rows] - n[rows]]) for n, b in zip(now, before, strict=True)), self.totals.borrowed[kind[rows]], self.totals.tokens)
                chance[rows] += _log_chance(self.mixer.mix(odds, gate))
            if words.max(initial=0) < 2:
                break
            before = now
        out[order] += chance
        return out


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of each row's run of equal keys."""
    new = np.zeros(len(keys[0]), bool)
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.cumsum(new)


def _letters(data: np.ndarray, begin: np.ndarray, length: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letters of some words with all that their contexts see, the number of each letter's, and the number of its word."""
    size = length + 1
    of, at = np.repeat(np.arange(len(begin)), size), expand(np.zeros(len(begin), np.int64), size)
    ends = at == length[of]
    byte = np.where(ends, 0x20, data[np.where(ends, 0, begin[of] + at)] if len(data) else 0x20).astype(np.int64)
    seen = kind[of].astype(np.int64) << 2 | np.minimum(at, 3)
    for back in range(1, CONTEXTS):
        seen = seen << 8 | np.where(at >= back, np.roll(byte, back), 0)
    return *np.unique(seen << 8 | byte, return_inverse=True), of


def _bits(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every bit of distinct letters: place of its count of ones less its value, and value."""
    byte, before, place = letters & 0xFF, letters >> 8 & 0xFFFFFFFF, letters >> 40
    kind = (place >> 2) + 1 << 40
    context = [(place & 3) + kind]
    for back in range(1, CONTEXTS):
        context.append((before >> 8 * (CONTEXTS - 1 - back)) + (back << 48) + (kind if back < 3 else 0))
    hashed = (np.stack(context, axis=-1).astype(U) * FACTOR)[:, None] + NODES[byte][..., None]
    hashed >>= U(39)
    hashed &= U(2 * TABLE - 2)
    slot = hashed.view(np.int64)
    slot += np.arange(CONTEXTS) * (2 * TABLE)
    return slot, byte[:, None] >> 7 - np.arange(8) & 1


def _pieces(length: np.ndarray) -> list[np.ndarray]:
    """Numbers of consecutive words with about PIECE bytes together."""
    return np.split(np.arange(len(length)), np.flatnonzero(np.diff(np.cumsum(length + 1) // PIECE)) + 1) if len(length) else []


def _slices(count: int) -> list[slice]:
    return [slice(at, at + SLICE) for at in range(0, count, SLICE)]


def letter_counts(data: np.ndarray, begin: np.ndarray, length: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """How often a zero and a one came after each context in some words."""
    out = np.zeros(2 * CONTEXTS * TABLE, np.int64)
    for rows in _pieces(length):
        letters, which, _ = _letters(data, begin[rows], length[rows], kind[rows])
        times = np.bincount(which)
        for part in _slices(len(letters)):
            slot, value = _bits(letters[part])
            np.add.at(out, (slot + value[..., None]).ravel(), np.repeat(times[part], 8 * CONTEXTS))
    return out


class Spelling:
    """Chances of new words by their letters."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.mixer = counts.astype(np.float32), Mixer(8 * (CONTEXTS + 1), [0.3] * CONTEXTS)
        self.start = self.best = self.mixer.weights
        self.loss = np.full(len(self.start), np.inf)
        self.step = np.zeros_like(self.start)

    def _tables(self, less: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For every count, if ``less`` are taken out of it: log odds of its bit, and whether its context is known."""
        came, other = self.counts - less, self.counts.reshape(-1, 2)[:, ::-1].ravel()
        return _odds(np.maximum(came, 0) + 0.2, other + 0.2), (came + other > 1).astype(np.uint8)

    def _odds(self, tables: tuple[np.ndarray, np.ndarray], slot: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot += value[..., None]
        known = np.einsum("...k->...", tables[1].take(slot))
        return tables[0].take(slot), (np.arange(8) * (CONTEXTS + 1)).astype(np.uint8) + known

    def sums(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """What ``learn`` needs to know of some words that the counts hold; sums of several parts add up."""
        out, tables = np.zeros((len(self.start), SUMS), np.int64), self._tables(less=1)
        for rows in _pieces(length):
            letters, which, _ = _letters(data, begin[rows], length[rows], kind[rows])
            times = np.bincount(which)
            for part in _slices(len(letters)):
                odds, gate = (x.reshape(-1, *x.shape[2:]) for x in self._odds(tables, *_bits(letters[part])))
                order = np.argsort(gate, kind="stable")
                odds, gate, often = odds[order], gate[order], np.repeat(times[part], 8)[order]
                against = np.exp(-self.mixer.mix(odds, gate))
                log, miss = -np.log1p(against), against / (1 + against)
                # Rounded factors make these products and their sums exact.
                coarse, bend = np.rint(odds * 16).astype(float), np.rint(miss * (1 - miss) * (FINE >> 8)) * often
                loss, miss = np.rint(-log * FINE) * often, np.rint(miss * (FINE >> 4)) * often
                ends = np.searchsorted(gate, np.arange(len(out) + 1))
                for k in np.unique(gate):
                    at = slice(ends[k], ends[k + 1])
                    bends = (coarse[at] * bend[at, None]).T @ coarse[at]
                    out[k] += np.concatenate([[loss[at].sum()], miss[at] @ coarse[at], bends.ravel()]).astype(np.int64)
        return out

    def learn(self, sums: np.ndarray) -> None:
        """Go on to better weights by Newton's method, given the sums over all words; half a step back where it went too far."""
        sums, weights = sums / FINE, self.mixer.weights
        loss = sums[:, 0] + HOLD / 2 * ((weights - self.start) ** 2).sum(axis=1)
        better = loss < self.loss
        slope = sums[:, 1 : CONTEXTS + 1] - HOLD * (weights - self.start)
        bends = sums[:, CONTEXTS + 1 :].reshape(-1, CONTEXTS, CONTEXTS) + HOLD * np.eye(CONTEXTS)
        self.step = np.where(better[:, None], np.linalg.solve(bends, slope[..., None])[..., 0], self.step / 2)
        self.best, self.loss = np.where(better[:, None], weights, self.best), np.where(better, loss, self.loss)
        self.mixer.weights = self.best + self.step

    def settle(self) -> None:
        """Keep the best weights that were tried."""
        self.mixer.weights = self.best

    def log_chances(self, data: np.ndarray, begin: np.ndarray, length: np.ndarray, kind: np.ndarray) -> np.ndarray:
        out, tables = np.zeros(len(begin)), self._tables()
        for rows in _pieces(length):
            letters, which, of = _letters(data, begin[rows], length[rows], kind[rows])
            chance = np.concatenate([_log_chance(self.mixer.mix(*self._odds(tables, *_bits(letters[part])))).sum(axis=1) for part in _slices(len(letters))])
            out[rows] = np.bincount(of, chance[which], len(rows))
        return out
