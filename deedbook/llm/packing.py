"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, so every shard has
the same length distribution, and each shard is packed independently using only ids and lengths. Compared with
global packing, this costs about one extra sequence per shard.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from deedbook.llm.identity import deduplicate_by_id
from deedbook.llm.tokens import ID_BYTES, token_ids
from deedbook.runtime.workspace import materialize

SEQUENCE_LENGTH = 4096


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`), append `end_id` to each, and split every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (the piece's token offset in the document), `length` and the
    binary `ids`. A null or empty text yields one piece containing only `end_id`. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    ids = concat(
        token_ids("text", tokenizer_file), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    piece_bytes = capacity * ID_BYTES
    split_expr = f"transform(sequence(1, length(ids), {piece_bytes}), first -> substring(ids, first, {piece_bytes}))"
    return (
        documents.select("doc_id", ids.alias("ids"))
        .selectExpr("doc_id", f"posexplode({split_expr}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 200_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, overwriting those columns if present.

    Pieces are keyed by `doc_id` and `piece` and must have a `length` from 1 to `capacity`; any other length raises
    an error. Other columns are preserved. Ties in length are broken by key, so the result does not depend on
    partitioning. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    keys = ["doc_id", "piece"]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        bin_ids, offsets = np.fromiter(
            pack_best_fit(shard["length"].to_pylist(), capacity), (np.int64, 2)
        ).T
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {key: shard[key] for key in keys}
            | {"sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        pieces.select(
            *keys, "length", pmod(xxhash64(*keys), lit(num_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            f"{pieces.select(keys).schema.toDDL()}, sequence_id LONG, offset LONG",
        )
    )
    return pieces.join(assignments, keys)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its binary `ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin that can fit it, and yield its bin id and offset."""
    open_bins = _BinCapacityTree(capacity)
    num_bins = 0
    for length in lengths:
        if not length or not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be packed into sequences of {capacity}"
            )
        best_fit = open_bins.take_tightest(length)
        bin_id, free_space = best_fit or (num_bins, capacity)
        num_bins += best_fit is None
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


class _BinCapacityTree:
    """A max segment tree over open bins, with leaves indexed by free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins.setdefault(free_space, []).append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length` and return its id and free space, or None if no bin fits."""
        tree, node = self._most, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        free_space = tree[node]
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        tree, node = self._most, self._leaves + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2
