"""Tests for similarity links between densely clustered vectors, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from deedbook.llm.classes import assign_components
from deedbook.llm.crowds import summarise_cluster_links
from deedbook.runtime.workspace import ScratchSpace
from tests.llm.building import reference_connected_components

MEMBER_SCHEMA = "node LONG, group STRING, vector ARRAY<DOUBLE>, copies LONG, crowd LONG"


def make_clustered_vectors(cluster_stds: list[float], cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(8)
    noise = np.reshape(cluster_stds, (-1, 1, 1)) * rng.standard_normal(
        (len(cluster_stds), cluster_size, 24)
    )
    return (rng.standard_normal((len(cluster_stds), 1, 24)) + noise).reshape(-1, 24)


@pytest.mark.parametrize(
    "crowd_of",
    [lambda node: node // 60, lambda node: node // 7],
    ids=["whole", "split"],
)
def test_links_and_components_are_exact_regardless_of_cluster_assignment(
    spark, crowd_of
):
    vectors = make_clustered_vectors([0.01, 0.06, 0.14, 0.3], 60)
    vectors = np.vstack([vectors, vectors[:1], -vectors[:1]])
    nodes = np.arange(len(vectors))
    groups = np.where(nodes % 11 == 3, "a", "b")
    copies = 1 + nodes % 3
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (groups[:, None] == groups)
    components = reference_connected_components(
        nodes.tolist(), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = {
        node: (adjacency[node] @ copies - 1, components[node][1]) for node in components
    }

    rows = zip(
        nodes.tolist(),
        groups.tolist(),
        vectors.tolist(),
        copies.tolist(),
        crowd_of(nodes).tolist(),
    )
    with ScratchSpace(spark, "crowds") as scratch:
        members_df = scratch.store(spark.createDataFrame(rows, MEMBER_SCHEMA))
        summary_df = scratch.store(
            summarise_cluster_links(members_df, 0.98, 8, scratch)
        )
        actual = assign_components(
            members_df.selectExpr("node AS id", "node", "copies"), summary_df, scratch
        ).collect()
    assert {row.id: (row.n_links, row.class_id) for row in actual} == expected


def test_tight_cluster_members_are_compared_only_within_their_cell(spark):
    rows = [
        (node, "a", vector, 1, node // 600)
        for node, vector in enumerate(make_clustered_vectors([0.01] * 2, 600).tolist())
    ]
    with ScratchSpace(spark, "crowds") as scratch:
        summary_df = summarise_cluster_links(
            scratch.store(spark.createDataFrame(rows, MEMBER_SCHEMA)), 0.98, 30, scratch
        )
        by_node = (
            summary_df.where("partners > 0")
            .groupBy("node")
            .agg({"partners": "sum", "*": "count"})
            .collect()
        )
    # Each member gets one row from its own cell and one from the bounding balls of the other 19 cells.
    assert [(row["sum(partners)"], row["count(1)"]) for row in by_node] == [
        (599, 2)
    ] * 1200
