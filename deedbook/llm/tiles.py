"""Partition candidate pairs that share a bucket into bounded-size tasks, without materialising the pairs.

Each node is assigned to one *cell*, a group of nodes with the same anchor. A *tile* is a `host` cell plus a `batch`
of guest cells that share a bucket with it. A tile covers the host-guest node pairs, and batch 0 also covers the
pairs within the host. Each pair therefore belongs to exactly one tile, however many buckets it shares.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, lit, zeroifnull

from deedbook.runtime.workspace import ScratchSpace

# Texts longer than this count as multiple nodes when sizing a cell.
_BYTES_PER_NODE = 4096


def assign_cells(
    nodes: DataFrame, nodes_per_cell: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition each anchor's stored nodes into cells, adding the count (`cells`), `cell` and its `load`."""
    load = F.sum(greatest(col("bytes") / _BYTES_PER_NODE, lit(1))) / nodes_per_cell
    anchor_sizes = nodes.groupBy("anchor").agg(
        ceil(load).alias("cells"), (load / ceil(load)).alias("load")
    )
    cell_id = expr("xxhash64(anchor, pmod(xxhash64(anchor, node), cells))")
    return scratch.store(
        nodes.join(scratch.store(anchor_sizes), "anchor").withColumn("cell", cell_id)
    )


def meeting_tiles(placed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build tiles for cells that share a bucket, skipping pairs whose `root` already puts them in one cluster."""
    entries = placed.selectExpr(
        "explode(buckets) AS bucket",
        "IF(root IS NULL, cell, anchor) AS party",
        "struct(load, cell) AS own",
    )
    bucket_cells = scratch.store(entries.groupBy("bucket", "party", "own").count())
    other_cells = bucket_cells.selectExpr(
        "bucket", "party AS other_party", "own AS other"
    )
    # Join at the `party` level first so that cells in one cluster are never paired, even in intermediate results.
    cell_pairs = (
        bucket_cells.join(other_cells.drop("other").distinct(), "bucket")
        .where("party < other_party")
        .join(other_cells, ["bucket", "other_party"])
        .selectExpr("greatest(own, other).cell AS host", "least(own, other) AS guest")
    )
    return _batch_into_tiles(
        cell_pairs.union(
            bucket_cells.where("count > 1").selectExpr(
                "own.cell", "struct(0D, own.cell)"
            )
        )
    )


def build_hot_anchor_tiles(placed: DataFrame) -> DataFrame:
    """For anchors that span multiple cells, build a tile pairing each cell with the anchor's first cell."""
    hot_nodes = placed.where("cells > 1")
    return _batch_into_tiles(
        hot_nodes.selectExpr(
            "cell AS host", "struct(load, xxhash64(anchor, 0L) AS cell) AS guest"
        )
    )


def find_candidate_pairs(
    tile: pa.Table, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs covered by a tile that match in at least one column of `bands`."""
    is_host = tile["cell"].to_numpy() == tile["host"].to_numpy()
    host_rows = np.flatnonzero(is_host)
    shares_band = np.zeros((is_host.sum(), len(tile)), bool)
    for band in bands.T.copy():
        shares_band |= band[host_rows, None] == band
    is_later = host_rows[:, None] < np.arange(len(tile))
    left, right = np.nonzero(
        shares_band
        & (~is_host | is_later if tile["batch"][0].as_py() == 0 else ~is_host)
    )
    return host_rows[left], right


def _batch_into_tiles(cell_pairs: DataFrame) -> DataFrame:
    """Return one row per tile and `cell`. Small guest cells are batched to avoid replicating the host for each."""
    preceding_window = (
        Window.partitionBy("host")
        .orderBy("guest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cell_pairs.distinct()
        .withColumn(
            "batch", floor(zeroifnull(F.sum("guest.load").over(preceding_window)))
        )
        .selectExpr("host", "batch", "explode(array(host, guest.cell)) AS cell")
        .distinct()
    )
