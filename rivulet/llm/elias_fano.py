"""Compact sorted sequences, and a two-level trie of word pairs built from them.

An Elias-Fano sequence stores ``n`` ascending integers below ``u`` in about ``2 + log2(u / n)`` bits each: the
low bits as they are, the high bits as the gaps between ones in a bit string.  Any value can be read without
decoding the others.  All arrays are views of one buffer, so a trie can be used straight from a memory map.
"""

from __future__ import annotations

import mmap

import numpy as np

_ONE = np.uint64(1)


def _select_in_word(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the ``k``-th one (from 0) of each 64-bit word."""
    at, k, words = np.zeros(len(words), np.uint64), k.astype(np.int64), words.copy()
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
        up = k >= low
        k -= np.where(up, low, 0)
        step = np.where(up, np.uint64(width), np.uint64(0))
        at += step
        words >>= step
    return at


class EliasFano:
    """An ascending sequence; ``arrays`` is what :meth:`parts` made."""

    def __init__(self, arrays: list[np.ndarray]):
        self._head, self._low, self._high, self._ones = arrays
        self.n, self._bits = int(self._head[0]), self._head[1]

    @staticmethod
    def parts(values: np.ndarray) -> list[np.ndarray]:
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max((top // max(n, 1)).bit_length() - 1, 0)
        place = np.arange(n, dtype=np.uint64)
        low = np.zeros(n * bits // 64 + 2, np.uint64)
        if bits:
            part = values & np.uint64((1 << bits) - 1)
            at = place * np.uint64(bits)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            over = np.flatnonzero(shift + np.uint64(bits) > 64)
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        ones = (values >> np.uint64(bits)) + place
        high = np.zeros((int(ones[-1]) if n else 0) // 64 + 1, np.uint64)
        np.bitwise_or.at(high, (ones >> np.uint64(6)).astype(np.int64), _ONE << (ones & np.uint64(63)))
        counts = np.bitwise_count(high).astype(np.int64)
        return [np.array([n, bits], np.uint64), low, high, np.cumsum(counts) - counts]

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at the places ``i``."""
        word = np.searchsorted(self._ones, i, "right") - 1
        one = (word.astype(np.uint64) << np.uint64(6)) + _select_in_word(self._high[word], i - self._ones[word])
        place = i.astype(np.uint64)
        high = one - place
        if not self._bits:
            return high
        at = place * self._bits
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        low = self._low[word] >> shift
        over = shift > 0
        low |= np.where(over, self._low[word + 1] << (np.uint64(64) - np.where(over, shift, _ONE)), np.uint64(0))
        return high << self._bits | low & ((_ONE << self._bits) - _ONE)

    def successor(self, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first place in ``begin`` to ``end`` whose value is not below the wanted one."""
        begin, end = begin.copy(), end.copy()
        active = np.flatnonzero(begin < end)
        while len(active):
            middle = (begin[active] + end[active]) >> 1
            below = self.get(middle) < wanted[active]
            begin[active[below]] = middle[below] + 1
            end[active[~below]] = middle[~below]
            active = active[begin[active] < end[active]]
        return begin


class PairTrie:
    """Values of pairs (context, successor): contexts, pointers to their successors, successors, values.

    Contexts are 64-bit and successors 32-bit integers.  Successors are stored relative to their context.
    """

    def __init__(self, buffer):
        sizes = np.frombuffer(buffer, np.int64, 13)
        arrays, at = [], sizes.nbytes
        for i, size in enumerate(sizes.tolist()):
            kind = np.dtype(np.uint16 if i == 12 else np.int64 if i % 4 == 3 else np.uint64)
            arrays.append(np.frombuffer(buffer, kind, size, at))
            at += size * kind.itemsize
        self._contexts, self._pointers, self._successors = (EliasFano(arrays[i : i + 4]) for i in (0, 4, 8))
        self._values = arrays[12]

    @classmethod
    def build(cls, contexts: np.ndarray, rank: np.ndarray, successors: np.ndarray, values: np.ndarray) -> PairTrie:
        """``contexts`` ascend; pairs ascend by the rank of their context, then by successor."""
        starts = np.searchsorted(rank, np.arange(len(contexts) + 1))
        lifted = rank.astype(np.uint64) << np.uint64(32) | successors.astype(np.uint64)
        arrays = [*EliasFano.parts(contexts), *EliasFano.parts(starts), *EliasFano.parts(lifted), values.astype(np.uint16)]
        sizes = np.array([len(a) for a in arrays], np.int64)
        mapped = mmap.mmap(-1, sizes.nbytes + sum(a.nbytes for a in arrays))
        for array in (sizes, *arrays):
            mapped.write(array.tobytes())
        return cls(mapped)

    def find(self, contexts: np.ndarray, runs: np.ndarray, successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether the pair exists, its value or 0); ``runs`` is the number of successors asked of each context."""
        n = self._contexts.n
        known = np.zeros(len(successors), bool)
        if not n or not len(successors):
            return known, np.zeros(len(successors), np.uint16)
        rank = np.minimum(self._contexts.successor(contexts, np.zeros(len(contexts), np.int64), np.full(len(contexts), n)), n - 1)
        there = self._contexts.get(rank) == contexts
        begin = self._pointers.get(rank).astype(np.int64)
        end = np.where(there, self._pointers.get(rank + 1).astype(np.int64), begin)
        begin, end, rank = (np.repeat(x, runs) for x in (begin, end, rank))
        wanted = rank.astype(np.uint64) << np.uint64(32) | successors.astype(np.uint64)
        at = self._successors.successor(wanted, begin, end)
        inside = np.flatnonzero(at < end)
        known[inside] = self._successors.get(at[inside]) == wanted[inside]
        return known, np.where(known, self._values[np.minimum(at, len(self._values) - 1)], 0)
