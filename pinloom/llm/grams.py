"""Hashes of words and of runs of words, for many texts at once.

Texts come as one Arrow string column and are hashed with numpy over the UTF-8
bytes, without making a Python object for each word. A word is a longest run of
characters other than space, tab, line feed, vertical tab, form feed and carriage
return; nulls and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds the memory.
BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, n of each at least."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """The words of some texts, in order. `start` and `end` are byte positions in
    `data`; the words of text i are those from `first[i]` up to `first[i + 1]`."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """How many words its text has from each word on, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))


def words_of(texts: pa.Array) -> Words:
    """Find and hash the words of an Arrow string column."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return Words(data, start, end, mix((total[end] - total[start]) * down[start]),
                 np.searchsorted(start, offsets))


def runs(words: Words, k: int) -> np.ndarray:
    """A hash of the k words from each word on; of no meaning where fewer are left."""
    have, out, seen = words.hash, np.zeros(len(words.hash), np.uint64), 0
    width = 1
    while seen < k:
        if k & width:  # append the run of `width` words that starts `seen` words on
            out[:len(out) - seen or None] += have[seen:] * np.uint64(pow(_STEP, seen, 1 << 64))
            seen += width
        longer = have.copy()
        longer[:-width or None] += have[width:] * np.uint64(pow(_STEP, width, 1 << 64))
        have, width = longer, width * 2
    return mix(out)


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the width - 1 after it; near the end, of those there."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        if step < len(out):
            out[:-step] = np.minimum(out[:-step], out[step:])
        have += step
    return out


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Split an Arrow string column into ranges of rows of about `size` bytes; a
    longer text is a range of its own."""
    if len(column) == 0:
        return
    import pyarrow.compute as pc

    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    begin, held = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if held and held + n > size:
            yield begin, i
            begin, held = i, 0
        held += n
    yield begin, len(lengths)
