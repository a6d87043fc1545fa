"""Canonical, length-limited Huffman codes for token ids, encoded and decoded with numpy.

Codes are at most MAX_LENGTH bits, so one table lookup decodes a token. Every
BLOCK tokens the bit offset is kept; blocks decode independently, all side by
side, one token of each per step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

MAX_LENGTH = 20
BLOCK = 256
#: Ids packed at once, which bounds the memory that packing takes beside the longest text.
_PACK_IDS = 1 << 20


def code_lengths(counts: Mapping[int, int], limit: int = MAX_LENGTH) -> dict[int, int]:
    """Optimal code length of each symbol under ``limit``, by package-merge."""
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} symbols need codes longer than {limit} bits")
    symbols = sorted(counts, key=lambda s: (counts[s], s))
    if len(symbols) < 2:
        return dict.fromkeys(symbols, 1)
    weights = np.array([counts[s] for s in symbols], np.int64)
    # Each level merges the coins of single symbols with packages of two from the level below.
    single = np.arange(len(symbols))
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate((weights, packages))
        order = np.argsort(merged, kind="stable")
        levels.append(order)
        merged = merged[order]
        even = merged[: merged.size // 2 * 2]
        packages = even[::2] + even[1::2]
    lengths = np.zeros(len(symbols), np.int64)
    taken = 2 * (len(symbols) - 1)
    for order in reversed(levels):
        chosen = order[:taken]
        is_single = chosen < single.size
        lengths[chosen[is_single]] += 1
        taken = 2 * int((~is_single).sum())
    return dict(zip(symbols, lengths.tolist(), strict=True))


class Code:
    """The canonical code given by code lengths: shorter codes first, symbols in order within a length."""

    def __init__(self, lengths: Mapping[int, int]):
        symbols = sorted(lengths, key=lambda s: (lengths[s], s))
        self.symbols = np.array(symbols, np.uint32)
        self.lengths = np.array([lengths[s] for s in symbols], np.int64)
        spans = 1 << (MAX_LENGTH - self.lengths)
        self.codes = ((np.cumsum(spans) - spans) >> (MAX_LENGTH - self.lengths)).astype(np.uint64)

    def encode(self, texts: Sequence[np.ndarray]) -> list[tuple[bytes, np.ndarray]]:
        """For the ids of each text: their bits in whole 32-bit words, first bit highest, and the bit offset of each block."""
        packed, part, size = [], [], 0
        for ids in texts:
            part.append(ids)
            size += len(ids)
            if size >= _PACK_IDS:
                packed += self._pack(part)
                part, size = [], 0
        return packed + self._pack(part)

    def _pack(self, texts: Sequence[np.ndarray]) -> list[tuple[bytes, np.ndarray]]:
        counts = np.array([len(ids) for ids in texts], np.int64)
        if not counts.sum():
            return [(b"", np.empty(0, np.int64)) for _ in texts]
        if not hasattr(self, "_place"):
            self._place = np.zeros(int(self.symbols.max()) + 1, np.int64)
            self._place[self.symbols] = np.arange(self.symbols.size)
        at = self._place[np.concatenate(texts)]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        # Each text begins with a new word.
        bits = np.diff(np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))])
        sizes = bits + 31 >> 5
        firsts = np.cumsum(sizes) - sizes
        starts = ends - lengths + np.repeat(32 * firsts - (np.cumsum(bits) - bits), counts)
        window = self.codes[at] << (64 - lengths - (starts & 31)).astype(np.uint64)
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = word[first]
        out = np.zeros(int(sizes.sum()) + 1, np.uint64)
        out[words] = np.bitwise_or.reduceat(window >> np.uint64(32), first)
        out[words + 1] |= np.bitwise_or.reduceat(window & np.uint64(0xFFFFFFFF), first)
        payload = out.astype(">u4").tobytes()
        token = np.cumsum(counts) - counts
        return [
            (payload[4 * f : 4 * (f + size)], starts[t : t + n : BLOCK] - 32 * f)
            for f, size, t, n in zip(firsts.tolist(), sizes.tolist(), token.tolist(), counts.tolist(), strict=True)
        ]

    def decode(self, payloads: Sequence[bytes], offsets: Sequence[np.ndarray], counts: Sequence[int]) -> list[np.ndarray]:
        """The ids (uint32) of many payloads, given their blocks' offsets and their numbers of tokens."""
        if not hasattr(self, "_table"):
            spans = 1 << (MAX_LENGTH - self.lengths)
            size = 1 << MAX_LENGTH
            # Each entry holds an id above the 5 bits of its length.
            self._table = np.resize(np.repeat(self.symbols.astype(np.int64) << 5 | self.lengths, spans), size)
        joined = b"".join(payloads) + bytes(MAX_LENGTH * BLOCK // 8 + 8)
        windows = np.ndarray(len(joined) - 3, ">u4", joined, strides=(1,))
        firsts = np.cumsum([0, *map(len, payloads)])[:-1] * 8
        at = np.concatenate([np.asarray(o, np.int64) + f for o, f in zip(offsets, firsts, strict=True)] or [np.empty(0, np.int64)])
        ids = np.empty((BLOCK, at.size), np.uint32)
        for step in range(BLOCK if at.size else 0):
            bits = windows[at >> 3].astype(np.int64) >> (32 - MAX_LENGTH - (at & 7)) & ((1 << MAX_LENGTH) - 1)
            found = self._table[bits]
            ids[step] = found >> 5
            at += found & 31
        ids = np.ascontiguousarray(ids.T)
        ends = np.cumsum([len(o) for o in offsets])
        return [ids[e - len(o) : e].ravel()[:n] for e, o, n in zip(ends, offsets, counts, strict=True)]
