"""Ragged arrays stored as flat values and offsets, for vectorised NumPy operations on batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` of all spans."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> "Ragged":
        """Build one row per string or binary value, viewing its bytes as `dtype`."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists. Null lists become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def looked_up(self, lookup_table: np.ndarray) -> "Ragged":
        """Replace each value `v` with `lookup_table[v]`."""
        return self.holding(lookup_table.take(self.values))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets.take(indices)
        sizes = self.offsets[1:].take(indices) - starts
        return Ragged(
            self.values.take(expand_spans(starts, sizes)), sizes_to_offsets(sizes)
        )

    def expanded(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value `v` with all values in row `v` of `lookup_table`."""
        gathered = lookup_table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def where(self, wanted: np.ndarray) -> "Ragged":
        """Filter the values of each row by the boolean mask `wanted`."""
        return Ragged(
            self.values[wanted],
            self.offsets - np.searchsorted(np.flatnonzero(~wanted), self.offsets),
        )

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        is_non_empty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][is_non_empty])
        results = np.zeros(len(self), reduced.dtype)
        results[is_non_empty] = reduced
        return results

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return self.reduce(np.add)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
