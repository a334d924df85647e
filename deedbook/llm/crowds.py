"""Exact similarity search, with few comparisons, for dense clusters whose links are too numerous to enumerate.

Each cluster's vectors are hash-partitioned into *cells* of bounded size, and each cell gets a *bounding ball*: a
centre direction and the maximum angle between it and any member. By the triangle inequality, comparing two balls
often decides every pair across their cells: distant balls have no links, while in sufficiently close balls every
pair is linked. Only the remaining cell pairs are compared vector by vector, so neither many clusters nor a single
huge, tight cluster makes the work quadratic in the number of vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, pmod, xxhash64

from deedbook.llm.classes import LINK_SUMMARY_SCHEMA, summarise_links
from deedbook.llm.vectors import l2_normalise
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace

# A ball represents its cell as a single node, with the minimum id and the total number of copies.
_BALL_SCHEMA = "group STRING, cell LONG, node LONG, copies LONG, vector ARRAY<DOUBLE>, radius DOUBLE"
# Added to every radius so that rounding errors in angles cannot misclassify a pair.
_TOLERANCE = 1e-6


def summarise_cluster_links(
    members: DataFrame, threshold: float, cell_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Summarise all links between materialized `members` (`node`, `vector`, `copies`) within each `group`.

    Members of the same cluster (`crowd`) should be close together. This affects performance, never the result.
    """
    salted = _salt_by_key(members, "crowd", cell_size, scratch)
    cell_members = scratch.store(
        salted.selectExpr(
            "group", "xxhash64(crowd, part) AS cell", "node", "copies", "vector"
        )
    )
    balls = scratch.store(
        cell_members.groupBy("group", "cell").applyInArrow(
            _compute_bounding_ball, _BALL_SCHEMA
        )
    )
    ball_tiles = (
        _salt_by_key(balls, "group", cell_size, scratch)
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS facing")
        .selectExpr(
            "*", "least(part, facing) AS first", "greatest(part, facing) AS second"
        )
        .groupBy("group", "first", "second")
    )
    max_angle = math.acos(threshold)

    def summarise_fully_linked_balls(tile: pa.Table) -> pa.Table:
        left, right, is_fully_linked = _find_candidate_ball_pairs(tile, max_angle)
        return summarise_links(tile, left[is_fully_linked], right[is_fully_linked])

    def find_undecided_cell_pairs(tile: pa.Table) -> pa.Table:
        left, right, is_fully_linked = _find_candidate_ball_pairs(tile, max_angle)
        left = left[~is_fully_linked]
        right = right[~is_fully_linked]
        cells = tile["cell"]
        return pa.table(
            {
                "group": tile["group"].take(left),
                "first": cells.take(left),
                "second": cells.take(right),
            }
        )

    def compare_vectors(tile: pa.Table) -> pa.Table:
        left, right, cosines = _compute_tile_cosines(tile, "cell")
        rows, columns = np.nonzero(cosines >= threshold)
        return summarise_links(tile, left[rows], right[columns])

    tile_assignments = scratch.store(
        ball_tiles.applyInArrow(
            find_undecided_cell_pairs, "group STRING, first LONG, second LONG"
        )
        .union(balls.select("group", "cell", "cell"))
        .selectExpr("*", "explode(array_distinct(array(first, second))) AS cell")
    )
    vector_tiles = cell_members.join(tile_assignments, ["group", "cell"]).groupBy(
        "group", "first", "second"
    )
    ball_links = scratch.store(
        ball_tiles.applyInArrow(summarise_fully_linked_balls, LINK_SUMMARY_SCHEMA)
    )
    return vector_tiles.applyInArrow(compare_vectors, LINK_SUMMARY_SCHEMA).union(
        _expand_ball_links(ball_links, balls, cell_members)
    )


def _salt_by_key(
    df: DataFrame, key: str, target_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Add a salt (`part`) to a materialized DataFrame, splitting each key into `parts` of about `target_size` rows."""
    salt_counts = scratch.store(
        df.groupBy(key).agg(ceil(count("*") / target_size).alias("parts"))
    )
    return lookup_join(df, salt_counts, [key]).withColumn(
        "part", pmod(xxhash64(key, "node"), "parts")
    )


def _expand_ball_links(
    ball_links: DataFrame, balls: DataFrame, cell_members: DataFrame
) -> DataFrame:
    """Expand a ball-level link summary into a member-level one."""
    cell_links = (
        ball_links.groupBy("node")
        .agg(F.sum("partners").alias("partners"))
        .join(balls, "node")
        .selectExpr("group", "cell", "partners", "node AS root")
    )
    member_links = cell_members.join(cell_links, ["group", "cell"]).select(
        "node", "partners", "root"
    )
    return member_links.union(ball_links.selectExpr("node", "0L AS partners", "root"))


def _compute_bounding_ball(cell: pa.Table) -> pa.Table:
    unit_vectors = l2_normalise(cell["vector"].combine_chunks())
    vector_sum = unit_vectors.sum(axis=0)
    centre = pa.array([vector_sum if vector_sum.any() else unit_vectors[0]])
    radius = (
        math.acos(np.clip((unit_vectors @ l2_normalise(centre)[0]).min(), -1, 1))
        + _TOLERANCE
    )
    node = cell["node"].to_numpy().min()
    copies = cell["copies"].to_numpy().sum()
    keys = {key: cell[key][:1] for key in ("group", "cell")}
    return pa.table(
        keys
        | {"node": [node], "copies": [copies], "vector": centre, "radius": [radius]}
    )


def _find_candidate_ball_pairs(
    tile: pa.Table, max_angle: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's ball pairs that may contain a link, and a mask of those guaranteed to be fully linked."""
    left, right, cosines = _compute_tile_cosines(tile, "part")
    angles = np.arccos(cosines.clip(-1, 1))
    radii = tile["radius"].to_numpy()
    radius_sums = radii[left, None] + radii[right]
    rows, columns = np.nonzero(angles - radius_sums <= max_angle)
    return (
        left[rows],
        right[columns],
        (angles + radius_sums <= max_angle)[rows, columns],
    )


def _compute_tile_cosines(
    tile: pa.Table, block_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's `first` and `second` blocks, and their cosine similarity matrix.

    When a block is compared with itself, each pair appears once and the rest of the matrix is NaN.
    """
    block_ids = tile[block_column].to_numpy()
    unit_vectors = l2_normalise(tile["vector"].combine_chunks())
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    left = np.flatnonzero(block_ids == first)
    right = np.flatnonzero(block_ids == second)
    cosines = unit_vectors[left] @ unit_vectors[right].T
    if first == second:
        cosines[left[:, None] >= right] = np.nan
    return left, right, cosines
