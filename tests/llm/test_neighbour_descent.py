"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np

from deedbook.llm import queries
from deedbook.llm.neighbour_descent import find_similar_vectors
from deedbook.llm.vectors import NNDescentConfig
from tests.llm.building import (
    reference_connected_components,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
)


def brute_force_components(rows) -> dict:
    unit_vectors = {
        vec_id: ((label, len(vector)), np.array(vector) / np.linalg.norm(vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a[0] == b[0] and a[1] @ b[1] >= 0.98
    ]
    return reference_connected_components([row[0] for row in rows], edges)


def rows_to_components(rows) -> dict:
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len({row.vec_id for row in rows}) == len(rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def make_clustered_vectors(
    seed: int, num_clusters: int, cluster_size: int, spread: float
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((num_clusters, 1, 24)) + spread * rng.standard_normal(
        (num_clusters, cluster_size, 24)
    )
    return points.reshape(-1, 24).astype(np.float32).tolist()


def test_sample_components_match_brute_force(spark, sample_data):
    expected = brute_force_components(
        query_corpus("SELECT vec_id, embedding, label FROM embeddings", sample_data)
    )
    assert (
        rows_to_components(queries.similar_embeddings(spark, sample_data).collect())
        == expected
    )


def test_neighbour_lists_grow_to_full_recall_with_dense_clusters_and_edge_cases(
    spark, as_if_huge
):
    arc = [
        np.float32([math.cos(step / 7), math.sin(step / 7)]).tolist()
        for step in range(12)
    ]
    vectors = [
        *make_clustered_vectors(1, 1, 150, 0.05),
        *make_clustered_vectors(2, 2, 25, 0.12),
        *make_clustered_vectors(3, 100, 2, 0.1),
        *arc,
        *[arc[3]] * 200,
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [3e38, 0.0],
    ] * 2
    labelled = [
        *((vector, 1) for vector in vectors + edge_cases),
        (arc[0], 2),
        (arc[1], 2),
        (arc[0], None),
        (arc[0], None),
    ]
    rows = [((i * 37) % 1009 - 300, *entry) for i, entry in enumerate(labelled)]
    embeddings = with_conflicting_columns(
        make_corpus_df(spark, "embeddings", [*rows, rows[0], (None, arc[0], 1)])
    )
    actual = find_similar_vectors(
        embeddings, NNDescentConfig(neighbours=4, max_neighbours=32, block_size=16)
    ).collect()
    assert rows_to_components(actual) == brute_force_components(rows)
    assert actual[0].audited_recall == 1


def test_failed_audit_retries_with_new_trees_and_reports_true_recall(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(NNDescentConfig, "trees_for", lambda config, num_vectors: 1)
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(make_clustered_vectors(4, 480, 2, 0.09))
    ]
    actual = find_similar_vectors(
        make_corpus_df(spark, "embeddings", rows), NNDescentConfig(max_attempts=2)
    ).collect()
    expected = brute_force_components(rows)
    recall = np.mean(
        [
            row.n_links / expected[row.vec_id][0]
            for row in actual
            if expected[row.vec_id][0]
        ]
    )
    assert caplog.records[0].args[1] < recall == actual[0].audited_recall
