"""Canonical Huffman codes with a longest length, for arrays of ids.

A code is known by its lengths alone: ids of equal length get consecutive
codes in ascending order.  Bits are written from the highest down.  Every
``STEP``-th id of an array has a checkpoint, the offset of its first bit, so
decoding can begin at any of them, and numpy decodes all of them side by side.
"""

from __future__ import annotations

import numpy as np

STEP = 128


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best code with no length above ``longest``; 0 for ids
    that do not occur.

    Package-merge (Larmore and Hirschberg): in each of ``longest`` rounds, the
    cheapest pairs of the round before join the single ids.  An id's length is
    the number of rounds in which it is among the chosen.
    """
    ids = np.flatnonzero(counts)
    if len(ids) > 1 << longest:
        raise ValueError(f"{len(ids)} ids need codes longer than {longest} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    ids = ids[np.argsort(counts[ids], kind="stable")]
    single = counts[ids].astype(np.int64)
    chosen, rounds = single, [np.ones(len(ids), bool)]
    for _ in range(longest - 1):
        pairs = chosen[:len(chosen) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        chosen = both[order]
        rounds.append(order < len(ids))
    taken = 2 * len(ids) - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:taken].sum())
        lengths[ids[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """Encoder and decoder of the canonical code with these lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        self.ids = ids[np.argsort(lengths[ids], kind="stable")]
        self.width = int(lengths.max(initial=1))
        room = 1 << (self.width - self.lengths[self.ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.ids] = (np.cumsum(room) - room) >> (self.width - self.lengths[self.ids])

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode arrays that stand one after the other in ``ids``.

        Each array fills whole 32-bit words.  Returns all words, each array's
        number of words, and the bit offsets of its checkpoints, one array
        after the other.
        """
        bits = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(bits)])
        edges = np.concatenate([[0], np.cumsum(sizes)])
        words = -(-(before[edges[1:]] - before[edges[:-1]]) // 32)
        first_word = np.cumsum(words) - words
        inside = before[:-1] - np.repeat(before[edges[:-1]], sizes)  # bit offset in the id's own array
        at = inside + np.repeat(32 * first_word, sizes)
        word = at >> 5
        value = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        out = np.zeros(int(words.sum()) + 1, np.uint64)
        if len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(value, starts)
            out[word[starts]] |= sums >> np.uint64(32)
            out[word[starts] + 1] |= sums & np.uint64(0xFFFFFFFF)
        place = np.arange(len(ids)) - np.repeat(edges[:-1], sizes)
        return out[:-1].astype(">u4"), words, inside[place % STEP == 0]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and the code length for every value of the next ``width`` bits."""
        room = 1 << (self.width - self.lengths[self.ids])
        ids = np.repeat(self.ids, room).astype(np.uint32)
        spare = np.zeros((1 << self.width) - len(ids), np.uint32)  # a code of one id leaves half of the values unused
        ids = np.concatenate([ids, spare])
        return ids, self.lengths[ids]

    def decoder(self):
        """A function from words, the checkpoints' bit offsets in them and the
        number of ids behind each checkpoint to all ids."""
        symbols, lengths = self.table()
        width, mask = self.width, np.uint64((1 << self.width) - 1)

        def decode(words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            high = words.astype(np.uint64)
            pairs = (high << np.uint64(32)) | np.append(high[1:], np.uint64(0))
            order = np.argsort(-sizes, kind="stable")  # those that end first come last and are left out then
            at, left = offsets[order].astype(np.int64), sizes[order]
            running = len(left) - np.searchsorted(left[::-1], np.arange(1, STEP + 1))
            out = np.zeros((STEP, len(sizes)), np.uint32)
            for i, n in enumerate(running):
                if not n:
                    break
                at = at[:n]
                value = (pairs[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)) & mask
                out[i, :n] = symbols[value]
                at = at + lengths[value]
            back = np.empty_like(order)
            back[order] = np.arange(len(order))
            return out[:, back].T[np.arange(STEP) < sizes[:, None]]

        return decode
