"""Longest common extensions of a sequence from sorted sampled suffixes.

Only positions whose remainder by 31 lies in a difference cover are sorted.  For
any two positions some distance under 31 leads both to sampled ones, so a query
compares a few values, then looks up how far the two sampled suffixes agree: the
least common prefix between them in sorted order, kept in a sparse table.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

PERIOD = 31
#: Each distance from 0 to 30 is the difference of two of these, modulo 31.
COVER = np.array([0, 1, 3, 8, 12, 18])
#: TO_COVER[a, b]: the least distance that leads from remainders a and b both into the cover.
_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
TO_COVER = np.array([[next(d for d in range(PERIOD) if _IN_COVER[a + d] and _IN_COVER[b + d]) for b in range(PERIOD)]
                     for a in range(PERIOD)])
SLOT = np.zeros(PERIOD, np.int64)
SLOT[COVER] = np.arange(len(COVER))
WEIGHTS = np.random.default_rng(31).integers(1, 1 << 63, PERIOD, np.uint64) | np.uint64(1)


class CommonPrefixes:
    """Answers how many values agree from two positions on.

    ``values`` are integers from 0; each value of ``ends`` in them occurs once,
    so that no agreement goes beyond it.  The sampled suffixes are sorted when
    the first query needs them.
    """

    def __init__(self, values: np.ndarray, sections: np.ndarray):
        """``sections`` numbers the part each value belongs to; only positions of one part are compared."""
        self.size = len(values)
        self.blocks = self.size // PERIOD + 2
        past = np.arange(self.blocks * PERIOD + PERIOD - self.size)
        self.values = np.concatenate((values, -1 - past))
        self.sections = np.concatenate((sections, np.full(len(past), -1)))

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """(rank of each sampled suffix, sparse table of the prefixes that neighbours in that order share, in blocks)."""
        step = len(COVER)
        at = (np.arange(self.blocks)[:, None] * PERIOD + COVER).ravel()
        keys = self.sections[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        spread = (self.values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        spread ^= spread >> np.uint64(29)
        for i, weight in enumerate(WEIGHTS):
            keys += spread[at + i] * weight
        rank = np.unique(keys, return_inverse=True)[1]
        count = len(at)
        levels = [rank.astype(np.int32)]
        while rank.max() + 1 < count:  # twice as many blocks decide in each turn
            after = np.zeros(count, np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (count + 1) + after, return_inverse=True)[1]
            levels.append(rank.astype(np.int32))
            step *= 2
        order = np.empty(count, np.int64)
        order[rank] = np.arange(count)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(count - 1, np.int32)
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            shared[same] += 1 << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        table = [shared]
        while (width := 1 << len(table)) < count:
            table.append(np.minimum(table[-1][:-(width // 2)], table[-1][width // 2:]))
        return rank, table

    def _blocks_shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        rank, table = self._sorted
        ranks = [rank[x // PERIOD * len(COVER) + SLOT[x % PERIOD]] for x in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            found[of] = np.minimum(table[k][low[of]], table[k][high[of] - (1 << int(k))])
        return found

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` values agree, one after the other."""
        agree = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.values[a[left] + agree[left]] == self.values[b[left] + agree[left]]]
            agree[left] += 1
            left = left[agree[left] < most[left]]
        return agree

    def query(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values agree from each position in ``a`` and the different one in ``b`` on."""
        to_cover = TO_COVER[a % PERIOD, b % PERIOD]
        agree = self._compared(a, b, to_cover)
        far = np.flatnonzero(agree == to_cover)
        # most pairs differ within the next few values, and need no sorted suffix
        near = self._compared(a[far] + agree[far], b[far] + agree[far], np.full(len(far), PERIOD))
        agree[far] += near
        far = far[near == PERIOD]
        if len(far):
            agree[far] += PERIOD * self._blocks_shared(a[far] + agree[far], b[far] + agree[far])
            agree[far] += self._compared(a[far] + agree[far], b[far] + agree[far], np.full(len(far), PERIOD))
        return agree
