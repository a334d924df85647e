"""Tests for the n-gram Jaccard similarity join, checked against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import jaccard_join, queries
from deedbook.llm.buckets import HOT_NGRAM_DOC_FREQUENCY
from deedbook.llm.jaccard_join import drop_similar_documents, find_similar_documents
from deedbook.llm.minhash import Banding, jaccard_similarity, hash_word_ngrams
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    apply_random_edits,
    make_prose,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
)


def get_shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_components(documents) -> dict:
    shingles = {doc_id: get_shingles(text) for doc_id, text in documents}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    return reference_connected_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )


def collect_components(result_df) -> dict:
    rows = result_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == Banding(bands=24, rows=5)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > max(Banding(23, 5).recall(0.8), Banding(21, 6).recall(0.8))
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.01, 0.9999, 16)


def test_band_collision_rate_matches_theory():
    texts = [
        make_numbered_words(f"w{pair}x", start, start + 49)
        for pair in range(2000)
        for start in (0, 5)
    ]
    ngrams = hash_word_ngrams(pa.array(texts), 5)
    left = np.arange(0, len(texts), 2)
    bands = Banding(24, 5).band_hashes(ngrams)
    assert (jaccard_similarity(ngrams, left, left + 1) == 0.8).all()
    collisions = (bands[left] == bands[left + 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.03)
    assert collisions.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.15)


def test_sample_document_links_match_brute_force(spark, sample_data):
    expected = brute_force_components(
        query_corpus("SELECT doc_id, text FROM documents", sample_data)
    )
    assert collect_components(queries.similar_documents(spark, sample_data)) == expected


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_group_is_tiled_without_losing_links(
    spark, as_if_huge, configure, count_links
):
    configure(HOT_NGRAM_DOC_FREQUENCY.key, 100)
    cluster = [
        apply_random_edits(make_prose(1, 150), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    chain = [
        make_numbered_words("chain", start, start + 100) for start in range(0, 120, 8)
    ]
    near_threshold = [
        make_numbered_words("edge", start, start + 49) for start in (0, 5, 11)
    ]
    shared_passage = [
        f"{make_prose(2, 60)} {make_prose(seed, 25)}" for seed in range(100, 140)
    ]
    shared_passage += [f"{text} and more" for text in shared_passage[:9]]
    long_texts = [
        make_prose(3, 30_000),
        apply_random_edits(make_prose(3, 30_000), 0, 100),
        make_prose(3, 30_000) + make_prose(4, 15_000),
    ]
    texts = [
        *cluster,
        *[cluster[0]] * 50,
        cluster[1].upper(),
        *chain,
        *near_threshold,
        *shared_passage,
        *long_texts,
    ]
    rows = [
        ((i * 37) % 1009 - 300, text)
        for i, text in enumerate(texts + EDGE_CASE_TEXTS * 2)
    ]
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, "documents", [*rows, rows[0], (None, cluster[0])])
    )
    result_df = find_similar_documents(
        documents_df.repartition(3), count_links=count_links, cell_nodes=8
    )
    expected = brute_force_components(rows)
    assert_same_rows(
        result_df.select("doc_id", "class_id"),
        [(doc_id, root) for doc_id, (_, root) in expected.items()],
    )
    assert not count_links or collect_components(result_df) == expected


@pytest.mark.parametrize(
    "own_words, classes",
    [(40, 400), (5, 1)],
    ids=["shared passage", "crowd of near copies"],
)
def test_deduplication_avoids_all_pairs_comparison_in_large_buckets(
    spark, monkeypatch, own_words, classes
):
    original_meeting_tiles = jaccard_join.meeting_tiles
    cell_counts = []

    def meeting_tiles_spy(assignments_df, scratch):
        cell_counts.append(
            (tiles_df := original_meeting_tiles(assignments_df, scratch)).count()
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "meeting_tiles", meeting_tiles_spy)
    texts = [
        f"{make_prose(0, 120)} {make_numbered_words(f'w{seed}x', 0, own_words)}"
        for seed in range(400)
    ]
    assert (
        drop_similar_documents(
            make_corpus_df(spark, "documents", enumerate(texts)), cell_nodes=8
        ).count()
        == classes
    )
    assert sum(cell_counts) <= 4 * len(texts) / 8
