"""Conversions between Arrow string, binary or list columns and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from reviewmart.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary column holding the bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def clip(self, row_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert row-relative positions to indices into ``values``, clipped to the end of each row."""
        return np.minimum(
            self.offsets[row_indices] + positions, self.offsets[row_indices + 1]
        )

    def grams(self, ngram_size: int) -> RaggedArray:
        """Hash every n-gram of ``ngram_size`` values within each row."""
        counts = np.maximum(self.lengths - ngram_size + 1, 0)
        return RaggedArray(
            ngram_hashes(self.values, ngram_size), self.offsets
        ).excerpts(self.offsets[:-1], counts)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Return a new array whose rows are the given slices of ``values``."""
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def unnest(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of numeric structs into parent row indices and field arrays. Nulls count as empty lists."""
    structs = column.flatten()
    fields = {
        field.name: np.asarray(values)
        for field, values in zip(structs.type, structs.flatten())
    }
    return segment_ids(column.value_lengths().fill_null(0).to_numpy()), fields


def nest(lengths: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list-of-structs column from list lengths and flat field arrays."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), structs
    )
