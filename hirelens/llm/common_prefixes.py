"""How far two places of a sequence of numbers agree, for many pairs at once."""

from __future__ import annotations

import numpy as np

# Any two places reach sampled ones, the same distance on, within STEP letters: of the differences modulo STEP, these
# residues have each.
STEP = 16
COVER = (0, 1, 2, 5, 8)

_SAMPLED = np.isin(np.arange(STEP), COVER)
_DISTANCE = np.array([[next(d for d in range(STEP) if _SAMPLED[(i + d) % STEP] and _SAMPLED[(j + d) % STEP])
                       for j in range(STEP)] for i in range(STEP)])


def _numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by ``keys``, first key first, and each row's number from 1; equal rows share one."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), dtype=np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(new) + 1
    return order, number


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes of ``letters`` (integers from 0).

    Only the suffixes at places of a difference cover are sorted, a good third.
    For two places, a few letters are compared until both are sampled; the rest
    is the least common prefix between the two in sorted order, from a table of
    minima over powers of two.
    """

    def __init__(self, letters: np.ndarray):
        n = len(letters)
        self.letters = np.zeros(n + 2 * STEP, dtype=np.int64)  # zeros after the end agree with no letter
        self.letters[:n] = letters + 1
        places = np.flatnonzero(_SAMPLED[np.arange(n + 1) % STEP])
        count = len(places)
        slot = np.full(n + 1 + STEP, count)
        slot[places] = np.arange(count)

        bits = max(int(self.letters.max()).bit_length(), 1)
        per_key = max(1, 63 // bits)
        keys = []
        for at in range(0, STEP, per_key):
            key = np.zeros(count, dtype=np.int64)
            for k in range(at, min(at + per_key, STEP)):
                key = (key << bits) | self.letters[places + k]
            keys.append(key)
        order, number = _numbered(*keys)
        following = np.append(slot[places + STEP], count)
        levels = []
        while True:  # each round doubles the letters that the numbers stand for
            number = np.append(number, 0)
            levels.append((number, following))
            if number.max() == count:
                break
            order, number = _numbered(number[:-1] * (count + 1) + number[following[:-1]])
            following = following[following]

        self.rank = np.zeros(n + 1, dtype=np.int64)
        self.rank[places[order]] = np.arange(count)
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            number, following = levels[level]
            same = number[a] == number[b]
            common += same * (STEP << level)
            a, b = np.where(same, following[a], a), np.where(same, following[b], b)
        ahead = np.arange(STEP)
        a, b = places[a], places[b]
        for at in range(0, len(a), 1 << 16):
            part = slice(at, at + (1 << 16))
            common[part] += (self.letters[a[part, None] + ahead] != self.letters[b[part, None] + ahead]).argmax(axis=1)
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            last, width = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-width], last[width:]))

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different places, up to and with the end: the number of letters that agree from there on."""
        distance = _DISTANCE[i % STEP, j % STEP]
        found = distance.copy()
        open_pairs = np.arange(len(i))
        for k in range(int(distance.max(initial=0))):
            open_pairs = open_pairs[distance[open_pairs] > k]
            same = self.letters[i[open_pairs] + k] == self.letters[j[open_pairs] + k]
            found[open_pairs[~same]] = k
            distance[open_pairs[~same]] = -1
            open_pairs = open_pairs[same]
        synchronised = np.flatnonzero(distance >= 0)
        step = distance[synchronised]
        a, b = self.rank[i[synchronised] + step], self.rank[j[synchronised] + step]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        for at in np.unique(level):
            chosen = level == at
            table = self.minima[at]
            found[synchronised[chosen]] += np.minimum(table[low[chosen]], table[high[chosen] - (1 << at)])
        return found
