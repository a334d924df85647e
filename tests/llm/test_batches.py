"""Tests for the helpers shared by the corpus operators."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm.batches import iter_slices
from deedbook.llm.classes import connected_components, summarise_links
from deedbook.llm.identity import deduplicate_by_id
from deedbook.llm.ragged import Ragged
from deedbook.llm.words import Words
from deedbook.runtime.workspace import ScratchSpace
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import reference_connected_components, make_corpus_df


@settings(deadline=None)
@given(st.lists(st.text("ab \n\té")))
def test_word_tokens_match_str_split(texts):
    words = Words.of_texts(pa.array(["cut off", *texts])[1:])
    vocabulary = words.vocabulary.to_pylist()
    assert [
        [vocabulary[i] for i in row] for row in words.texts.to_lists().to_pylist()
    ] == list(map(str.split, texts))


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9)))
def test_ragged_array_filters_and_sums_per_row(values):
    ragged = Ragged.of_bytes(pa.array([b"cut off", *values])[1:])
    odd_bytes = ragged.where(ragged.values % 2 == 1)
    assert odd_bytes.to_binary().to_pylist() == [
        bytes(byte for byte in value if byte % 2) for value in values
    ]
    assert ragged.sums().tolist() == list(map(sum, values))


def test_slices_cover_batch_and_isolate_oversized_text():
    slices = iter_slices(pa.array(["ab", None, "cd", "long text", "", "e"]), 4)
    assert [(batch_slice.start, batch_slice.stop) for batch_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_deduplicate_by_id_is_independent_of_row_order(spark, either_scale):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, None), (2, "c"), (None, "d"), (3, "e")]
    forward_df, reversed_df = (
        deduplicate_by_id(make_corpus_df(spark, "documents", data), "doc_id")
        for data in (rows, rows[::-1])
    )
    assert sorted(row[0] for row in collect_rows(forward_df)) == [1, 2, 3]
    assert_same_rows(forward_df, collect_rows(reversed_df))


def test_connected_components_match_reference_on_chain_and_star_graphs(spark):
    ids = random.Random(1).sample(range(-500, 500), 160)
    edges = [
        *zip(ids[:60], ids[1:60]),
        *((ids[60], leaf) for leaf in ids[61:120]),
        *zip(ids[120::2], ids[121::2]),
    ]
    expected = reference_connected_components(ids, edges)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], "node LONG, root LONG"
    )
    with ScratchSpace(spark, "test") as scratch:
        roots = dict(collect_rows(connected_components(edges_df, scratch)))
    assert roots == {node: root for node, (_, root) in expected.items() if node != root}

    left, right = np.array([[ids.index(node) for node in edge] for edge in edges]).T
    summary = summarise_links(
        pa.table({"node": ids, "copies": [1] * len(ids)}), left, right
    )
    assert {
        row["node"]: (row["partners"], row["root"]) for row in summary.to_pylist()
    } == expected
