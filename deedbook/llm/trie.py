"""A double-array trie over bytes (Aoe, 1989), with vectorised prefix search from many text positions at once."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node `n` transitions on byte `b` to `base[n] + b` if its `check` is `n`. Node 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray([1]) * _ALPHABET_SIZE
        search_from = 0
        base, check, value = {}, {}, {}
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            if not keys:
                continue
            branches = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            base[node] = _find_free_base(
                occupied, list(branches), search_from if len(branches) > 1 else 0
            )
            # Single-child nodes fill the gaps, so nodes with multiple children need not search far back.
            search_from = max(search_from, base[node] - _ALPHABET_SIZE)
            for label, group in branches.items():
                child = base[node] + label
                occupied[child], check[child] = 1, node
                stack.append((child, depth + 1, group))
        size = len(occupied) + _ALPHABET_SIZE
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, _NONE),
            _to_dense_array(value, size, _NONE),
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, ends, values) for the keys that are prefixes of each `data[start:limit]`, shortest first."""
        nodes, length = np.zeros(len(starts), np.int32), 0
        while len(nodes):
            children = self.base.take(nodes) + data.take(starts + length, mode="clip")
            length += 1
            active = np.flatnonzero(
                (self.check.take(children) == nodes) & (starts + length <= limits)
            )
            nodes = children.take(active)
            starts = starts.take(active)
            limits = limits.take(active)
            values = self.value.take(nodes)
            matched = np.flatnonzero(values != _NONE)
            yield starts.take(matched), starts.take(matched) + length, values.take(
                matched
            )


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Find the first base that maps every label to a free slot, with the lowest label at or after `slot`."""
    occupied.extend(
        bytes(max(0, occupied.rfind(1) + 2 * _ALPHABET_SIZE - len(occupied)))
    )
    while True:
        slot = occupied.find(0, slot)
        if not any(occupied[slot - labels[0] + label] for label in labels):
            return slot - labels[0]
        slot += 1


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
