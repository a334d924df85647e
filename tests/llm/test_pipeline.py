"""Tests for the corpus pipeline on synthetic data, and for every corpus query on empty tables."""

import inspect

import pytest

import corpus_pipeline
from deedbook.llm import queries
from deedbook.runtime.workspace import materialize
from tests.comparing import run_checks_concurrently, collect_rows
from tests.llm.building import (
    SYLLABLES,
    apply_random_edits,
    make_low_quality_text,
    make_prose,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCUMENTS = [
    (i, make_prose(i, lang=lang), lang) for i, lang in enumerate([*SYLLABLES] * 30)
]
JUNK_DOCUMENTS = [
    (i, make_low_quality_text(i, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 16, 100)
]
NON_ALPHABETIC_DOCUMENTS = [(200, None, "aa"), (201, "", None), (202, "12 34", "bb")]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1], None),
    (301, CLEAN_DOCUMENTS[3][1] + " Ka.", "aa"),
    (302, apply_random_edits(CLEAN_DOCUMENTS[6][1], 1, 1), "aa"),
]
LABELS = [
    *((row[0], 1) for row in CLEAN_DOCUMENTS[20:] + DUPLICATE_DOCUMENTS),
    *((row[0], 0) for row in JUNK_DOCUMENTS[8:]),
]
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    data_dir = write_corpus(tmp_path, labels=LABELS)
    rows = [
        *CLEAN_DOCUMENTS,
        *JUNK_DOCUMENTS,
        *NON_ALPHABETIC_DOCUMENTS,
        *DUPLICATE_DOCUMENTS,
        CLEAN_DOCUMENTS[1],
        (None, make_prose(999)),
    ]
    documents, removed_ids = (
        with_conflicting_columns(make_corpus_df(spark, "documents", rows)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents, data_dir), name)
        assert filtered_df.dtypes == documents.dtypes
        assert set(collect_rows(filtered_df)) <= set(collect_rows(documents))
        documents, removed_ids[name] = filtered_df, {
            row[0]
            for row in set(collect_rows(documents)) - set(collect_rows(filtered_df))
        }
    assert removed_ids == {
        "language_id": {200, 201, 202},
        "quality_classifier": {row[0] for row in JUNK_DOCUMENTS},
        "exact_dedup": {0, None},
        "jaccard_join": {301, 302},
    }
    packed_df = corpus_pipeline.pack_documents(spark, documents, data_dir)
    assert sorted(row.doc_id for row in packed_df.collect()) == [*range(1, 90), 300]


def test_drops_only_non_alphabetic_texts_and_duplicates_without_languages_or_labels(
    spark, tmp_path
):
    documents = [
        row[:2]
        for row in (
            *CLEAN_DOCUMENTS[:4],
            JUNK_DOCUMENTS[0],
            *NON_ALPHABETIC_DOCUMENTS,
            *DUPLICATE_DOCUMENTS[:2],
            (400, make_prose(400, 30_000)),
        )
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=documents))
    assert {row.doc_id for row in packed_df.collect()} == {1, 2, 3, 100, 300, 400}


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"))
    return run_checks_concurrently(
        spark, request, lambda session, name: QUERIES[name](session, data_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
