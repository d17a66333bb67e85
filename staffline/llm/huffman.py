"""Canonical Huffman codes of limited length for arrays of token ids.

Bits are written from the highest to the lowest bit of 32-bit words. Every ``STRIDE`` ids the encoder
notes the bit offset; the decoder starts at all these checkpoints at once and looks up one id for each
of them in every step, so the work stays in whole-array operations.
"""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints.
STRIDE = 256


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits of each id's code, at most ``most``, by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} different ids need codes of more than {most} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """The canonical code for given code lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.most = max(int(self.lengths.max(initial=0)), 1)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(self.lengths[ids], kind="stable")]
        span = 1 << (self.most - self.lengths[ids])
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = first >> (self.most - self.lengths[ids])
        self.table = np.zeros(1 << self.most, np.int64)  # id and code length for each possible next bits
        self.table[: int(span.sum())] = np.repeat(ids << 6 | self.lengths[ids], span)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """32-bit words and the bit offset of every checkpoint."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        wide = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        size = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
        # codes in a word share no bit, so their sum stays below 2**32 and is exact in a double
        words = np.bincount(at >> 5, (wide >> np.uint64(32)).astype(np.float64), size)
        words += np.bincount((at >> 5) + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return words.astype("<u4"), at[::STRIDE].astype("<u8")

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, number: int) -> np.ndarray:
        """The first ``number`` ids."""
        padded = np.concatenate([words.astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = padded[:-1] << np.uint64(32) | padded[1:]
        at = checkpoints.astype(np.int64)
        out = np.empty((min(STRIDE, number), len(at)), np.uint32)
        shift = np.uint64(64 - self.most)
        full = number - (len(at) - 1) * STRIDE  # ids behind the last checkpoint
        for step in range(len(out)):
            if step == full:
                at = at[:-1]
            found = self.table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> shift]
            out[step, : len(at)] = found >> 6
            at = at + (found & 63)
        return out.T.reshape(-1)[:number] if len(checkpoints) else np.zeros(0, np.uint32)
