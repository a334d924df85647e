"""Group linked items into connected components without collecting a whole component in one place.

Identical items are first merged into one *node*, identified by their smallest id. Links (edges) between nodes are
represented as a *link summary*: each row records that `node` has `partners` additional linked items and is in the
same component as `root`. A task that finds a million links among a thousand nodes thus returns a thousand rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from deedbook.runtime.workspace import ScratchSpace

LINK_SUMMARY_SCHEMA = "node LONG, partners LONG, root LONG"


def summarise_links(nodes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarise the links between rows `left[i]` and `right[i]` of a table with `node` and `copies` columns."""
    ids = nodes["node"].to_numpy()
    copies = nodes["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    components = _find_local_components(left, right, len(ids))
    min_ids = ids.copy()
    np.minimum.at(min_ids, components, ids)
    summary = pa.table(
        {
            "node": ids,
            "partners": link_counts.astype(np.int64),
            "root": min_ids[components],
        }
    )
    return summary.filter(link_counts > 0)


def assign_components(
    members: DataFrame, summary: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id` (the smallest id in its connected component).

    `members` has `id`, `node` and the node's `copies`; the last two are null for an item with no links.
    `summary` is a materialized link summary.
    """
    roots = connected_components(
        summary.where("node != root").select("node", "root"), scratch
    )
    node_stats = scratch.store(
        summary.select("node", "partners")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"), F.min("root").alias("root"))
    )
    return members.join(node_stats, "node", "left").selectExpr(
        "id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(root, node, id) AS class_id",
    )


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map every non-root node to the smallest node in its component, given edges with `node` > `root`.

    Each iteration points every node at its smallest neighbour and contracts the resulting trees. Two iterations at
    least halve a component's node count. Both sides of every join are materialized so that adaptive query execution
    can split the skewed partition of a very large tree.
    """
    roots = None
    while True:
        parents = scratch.store(edges.groupBy("node").agg(F.min("root").alias("root")))
        while parents.join(parents.selectExpr("node AS root"), "root", "semi").count():
            parents = scratch.store(_replace_with_parent(parents, "root", parents))
        roots = (
            parents
            if roots is None
            else scratch.store(
                _replace_with_parent(roots, "root", parents).unionByName(parents)
            )
        )
        edges = scratch.store(
            _replace_with_parent(
                _replace_with_parent(edges, "node", parents), "root", parents
            )
            .where("node != root")
            .selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
        )
        if edges.isEmpty():
            return roots.select("node", "root")


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    parent_lookup = parents.select(
        col("node").alias(column), col("root").alias("parent")
    )
    return (
        df.join(parent_lookup, column, "left")
        .withColumn(column, coalesce("parent", column))
        .drop("parent")
    )


def _find_local_components(
    left: np.ndarray, right: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
