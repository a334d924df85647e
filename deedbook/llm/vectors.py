"""The routines that compare embeddings inside tasks, each on a bounded number of them at a time."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from deedbook.llm.batches import make_struct_array
from deedbook.llm.ragged import Ragged

_SKETCH_BITS = 256
_CODE_BITS = 64
_LEAF_SIZE = 256
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class NNDescentConfig:
    """How the neighbour graph is searched.

    threshold       the least cosine of a link
    neighbours      the first length of a list, which doubles whenever links fill it
    max_neighbours  the greatest length; the links of vectors that fill even that are found without lists
    reach           neighbours are kept and followed up to this many times the angle of the threshold
    target_recall   the share of its links that an audited vector must have on average
    audit_queries   how many vectors the audit compares with all others
    max_attempts    how often the graph is seeded afresh while the audit fails
    block_size      how many vectors share one set of candidates
    cell_size       how many crowded vectors are enclosed and compared together; it does not change the result
    """

    threshold: float = 0.98
    neighbours: int = 16
    max_neighbours: int = 256
    reach: float = 3.0
    target_recall: float = 0.999
    audit_queries: int = 1000
    max_attempts: int = 3
    block_size: int = 512
    cell_size: int = 1024

    @property
    def bit_flip_chance(self) -> float:
        """The chance that a random hyperplane parts two vectors at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def list_lengths(self) -> list[int]:
        """The lengths through which a list grows."""
        doublings = math.ceil(math.log2(self.max_neighbours / self.neighbours))
        return [
            *(self.neighbours << step for step in range(doublings)),
            self.max_neighbours,
        ]

    def trees_for(self, vectors: int) -> int:
        """Enough trees that a lone pair among so many vectors is missed a tenth as often as the target allows."""
        together = (1 - self.bit_flip_chance) ** (
            1 + math.log2(max(vectors / _LEAF_SIZE, 1))
        )
        return math.ceil(
            math.log(max(1 - self.target_recall, 1e-6) / 10, max(1 - together, 0.1))
        )


def sketch(vectors: pa.Array, trees: int, seed: int) -> pa.Array:
    """Each vector's sides of random hyperplanes: all of them as `sketch`, and a choice for each tree as `codes`."""
    sizes = vectors.value_lengths().to_numpy()
    signs = np.zeros((len(vectors), _SKETCH_BITS), bool)
    for size in np.unique(sizes):
        planes = np.random.default_rng(seed).standard_normal((size, _SKETCH_BITS))
        signs[sizes == size] = l2_normalise(vectors.filter(sizes == size)) @ planes > 0
    choices = (
        np.random.default_rng(seed)
        .random((trees, _SKETCH_BITS))
        .argsort()[:, :_CODE_BITS]
    )
    codes = np.packbits(signs[:, choices]).view(">i8").astype(np.int64)
    rows = np.arange(len(vectors) + 1)
    return make_struct_array(
        sketch=Ragged(np.packbits(signs), rows * _SKETCH_BITS // 8).to_binary(),
        codes=Ragged(codes, rows * trees).to_lists(),
    )


def seed_neighbours(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """From sketches in the order of their codes, each node's most promising `other` nodes of the same leaf.

    All that may be links are equally promising and get a random `distance`, so that a tight cluster within a
    wider one does not keep to itself.
    """
    expected = _SKETCH_BITS * descent.bit_flip_chance
    plausible = expected + 3 * math.sqrt(expected)
    for batch in batches:
        nodes = batch["node"].to_numpy()
        groups = batch["group"].dictionary_encode().indices.to_numpy()
        words = Ragged.of_bytes(batch["sketch"], "u8").values.reshape(len(batch), -1)
        for leaf in np.array_split(
            np.arange(len(batch)), math.ceil(len(batch) / _LEAF_SIZE)
        ):
            differing = sum(
                np.bitwise_count(word[:, None] ^ word).astype(np.int16)
                for word in words[leaf].T.copy()
            )
            near = (differing <= max(plausible, descent.reach * expected)) & (
                groups[leaf, None] == groups[leaf]
            )
            rows, columns = np.nonzero(near & (nodes[leaf, None] != nodes[leaf]))
            node = nodes[leaf][rows]
            other = nodes[leaf][columns]
            distance = np.maximum(
                differing[rows, columns], plausible
            ) + _hash_pair_to_unit_interval(node, other)
            order = np.lexsort((distance, rows))
            best = order[
                np.arange(len(rows)) - np.searchsorted(rows, rows) < descent.neighbours
            ]
            if len(best):
                yield pa.record_batch(
                    {
                        "node": node[best],
                        "other": other[best],
                        "distance": distance[best],
                    }
                )


def nearest_candidates(
    batches: Iterator[pa.RecordBatch], descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """From blocks that list their owners and then their candidates, the `cosine` of each owner's nearest ones."""
    lengths = np.array(descent.list_lengths)
    horizon = math.cos(math.pi * min(descent.reach * descent.bit_flip_chance, 1))
    for _, runs in groupby(
        _iter_key_batches(batches, "block", "group", "owns"),
        lambda run: (run["block"][0], run["group"][0]),
    ):
        owners = []
        for run in runs:
            if run["owns"][0].as_py():
                owners.append((run["node"], l2_normalise(run["vector"])))
                continue
            for nodes, units in owners:
                cosines = units @ l2_normalise(run["vector"]).T
                cosines[nodes.to_numpy()[:, None] == run["node"].to_numpy()] = -np.inf
                nearest = np.argsort(-cosines)[:, : descent.max_neighbours]
                cosines = np.take_along_axis(cosines, nearest, axis=1)
                links = (cosines >= descent.threshold).sum(axis=1)
                length = lengths.take(
                    np.searchsorted(lengths, links, side="right"), mode="clip"
                )
                kept = (cosines >= min(horizon, descent.threshold)) & (
                    np.arange(nearest.shape[1]) < length[:, None]
                )
                found = {
                    "node": nodes.take(kept.nonzero()[0]),
                    "other": run["node"].take(nearest[kept]),
                }
                yield pa.record_batch(found | {"cosine": cosines[kept]})


def count_partners(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """By brute force, how many of one task's vectors each query links with."""
    query_nodes = queries["node"].to_numpy()
    counts = np.zeros(len(queries), np.int64)
    by_group = {}
    for group in queries["group"].unique().to_pylist():
        rows = np.flatnonzero(queries["group"].to_numpy() == group)
        by_group[group] = rows, l2_normalise(
            queries["vector"].take(rows).combine_chunks()
        )
    for run in _iter_key_batches(
        (batch.sort_by("group") for batch in batches), "group"
    ):
        if (group := run["group"][0].as_py()) in by_group:
            rows, units = by_group[group]
            linked = units @ l2_normalise(run["vector"]).T >= threshold
            counts[rows] += (
                linked & (query_nodes[rows, None] != run["node"].to_numpy())
            ) @ run["copies"].to_numpy()
    yield pa.record_batch({"node": query_nodes, "expected": counts}).filter(counts > 0)


def l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size at length 1, in double precision. Scaling them first keeps their squares in range."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _iter_key_batches(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Bounded stretches of rows that agree in the key columns."""
    for batch in batches:
        begins = np.arange(len(batch)) % _COLUMNS_PER_BATCH == 0
        for key in keys:
            begins |= (
                np.diff(batch[key].dictionary_encode().indices.to_numpy(), prepend=-1)
                != 0
            )
        for start, stop in pairwise([*np.flatnonzero(begins), len(batch)]):
            yield batch[start:stop]


def _hash_pair_to_unit_interval(node: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 that looks random but depends only on the pair."""
    mixed = (node * 0x2545F4914F6CDD1D ^ other) * 0x5851F42D4C957F2D
    return ((mixed ^ mixed >> 32) * 0x2545F4914F6CDD1D).view(np.uint64) / 2.0**64
