"""Words of a batch of texts as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than a space and the control
characters tab to carriage return (``[^\\x20\\x09-\\x0D]+``).  Hashing works on
the UTF-8 bytes of many texts at once, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: The same words as a pattern for Spark's and Python's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE, np.uint64))


def word_hashes(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    Null and blank texts have no words.  Work is cut into slices of about a
    megabyte at white space, so one very long text needs little memory beyond
    its own bytes and hashes.
    """
    data = np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", np.uint8)
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(len(data), lo + _SLICE)
        while hi < len(data) and not _SPACE[data[hi - 1]]:
            more = np.flatnonzero(_SPACE[data[hi:hi + _SLICE]])
            hi = hi + int(more[0]) + 1 if len(more) else min(len(data), hi + _SLICE)
        part = data[lo:hi]
        space = _SPACE[part]
        edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=np.int8(1)))
        begin, end = edges[0::2], edges[1::2]
        if len(begin):
            size = end - begin
            first = np.cumsum(size) - size
            inner = np.arange(int(size.sum())) - np.repeat(first, size)
            value = _powers(int(size.max()))[inner] * part[~space]
            hashes.append(mix(np.add.reduceat(value, first) + size.astype(np.uint64)))
            starts.append(begin + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), text_ends), prepend=0)


def window_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words that lies inside one text, and the
    number of such runs of each text (none for texts of fewer words)."""
    total = len(words) - n + 1
    kept = np.maximum(counts - n + 1, 0)
    if total < 1 or not kept.sum():
        return np.zeros(0, np.uint64), kept
    value = np.zeros(total, np.uint64)
    for i in range(n):
        value = (value + words[i:i + total]) * np.uint64(_BASE)
        value ^= value >> np.uint64(32)
    first = np.cumsum(counts) - counts
    at = np.arange(int(kept.sum())) + np.repeat(first - (np.cumsum(kept) - kept), kept)
    return mix(value[at]), kept


def by_size(rows: Sequence, texts: Sequence[bytes | str | None], limit: int = 1 << 21) -> Iterator[tuple[list, list]]:
    """Cut rows and their texts into runs of about ``limit`` bytes of text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield rows[first:i + 1], texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield rows[first:], texts[first:]
