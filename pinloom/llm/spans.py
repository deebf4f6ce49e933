"""Words and lines of many texts at once, as Arrow arrays of their bytes.

Texts come as one Arrow string column and are cut with numpy over the UTF-8 bytes. The
pieces are compared by Arrow as whole byte strings, so equal numbers mean equal pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def byte_set(characters: str) -> np.ndarray:
    """A table of 256 flags that is true for the given ASCII characters."""
    flags = np.zeros(256, bool)
    flags[list(characters.encode("ascii"))] = True
    return flags


@dataclass
class Texts:
    """The bytes of some texts; those of text i go from `offset[i]` up to `offset[i + 1]`."""

    data: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """The texts of an Arrow string column; nulls are empty."""
        column = column.cast(pa.large_string()).fill_null("")
        if len(column) == 0 or column.buffers()[2] is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offset = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        return cls(np.frombuffer(column.buffers()[2], np.uint8)[offset[0]:offset[-1]], offset - offset[0])

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has; one flag for each byte of `data`."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offset])


@dataclass
class Pieces:
    """The longest runs of some kind of bytes in each text, in order. `first[i]` is the
    number of the first piece of text i, `start` and `end` are positions in the texts' data."""

    values: pa.Array
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, kind: np.ndarray, cuts: np.ndarray | None = None) -> "Pieces":
        """Cut texts into runs of the bytes that the table `kind` flags, and these before each
        byte for which `cuts` is true."""
        data, offset = texts.data, texts.offset
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offset[(offset > 0) & (offset < len(data))]
        if cuts is not None:
            edges = np.concatenate([edges, np.flatnonzero(cuts[1:]) + 1])
        begins[edges] |= inside[1:-1][edges]
        ends[edges - 1] |= inside[1:-1][edges - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        limits = np.zeros(len(start) + 1, np.int64)
        np.cumsum(end - start, out=limits[1:])
        values = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(data[inside[1:-1]]))])
        return cls(values, start, end, np.searchsorted(start, offset))

    def text_of(self) -> np.ndarray:
        """The index of the text that each piece belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    """A number from 0 for each value; the same for equal values and for no others."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
