"""Tests for language identification. The languages `aa`, `bb` and `cc` are synthetic."""

import numpy as np
import pyarrow as pa

from deedbook.llm import language, queries
from deedbook.llm.language import train_language_identifier
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_prose,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)

DOCUMENTS = [
    (i, make_prose(i, lang=lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)
]


def predict_languages(spark, train_rows, texts, **options):
    identifier = train_language_identifier(
        with_conflicting_columns(make_corpus_df(spark, "documents", train_rows)),
        **options,
    )
    predictions_df = make_corpus_df(spark, "documents", enumerate(texts)).select(
        identifier.identify("text")
    )
    return [tuple(prediction) for (prediction,) in predictions_df.collect()]


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    labels = dict(query_corpus("SELECT doc_id, lang FROM documents", sample_data))
    predictions = queries.document_languages(spark, sample_data).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_known_words_take_precedence_and_unknown_words_back_off_to_char_ngrams(spark):
    train_rows = [(1, "ababa babab ababab " * 5, "aa"), (2, "abab xyzw xyzzy", "bb")]
    predictions = predict_languages(
        spark, train_rows, ["ABAB!", "abababab", "xyzx", "qwq"]
    )
    assert [lang for lang, _ in predictions] == ["bb", "aa", "bb", "bb"]


def test_language_ties_are_broken_alphabetically(spark):
    assert (
        predict_languages(
            spark, [(1, "same", "bb"), (2, "same", "aa")], ["same", "qqq"]
        )
        == [("aa", 0.5)] * 2
    )


def test_trains_on_edge_case_rows_and_scores_long_text_without_truncation(
    spark, either_scale
):
    train_rows = [
        *DOCUMENTS,
        DOCUMENTS[0],
        (None, make_prose(1), None),
        *((None, text, "aa") for text in EDGE_CASE_TEXTS),
    ]
    long_text = make_prose(1, 2000) + f" {make_prose(2, lang='cc')}" * 3000
    predictions = predict_languages(
        spark, train_rows, [long_text, "schung" * 100_000, *EDGE_CASE_TEXTS]
    )
    assert [lang for lang, _ in predictions[:2]] == ["cc", "bb"]
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions[2:]):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_model_size_respects_max_entries(spark):
    identifier = train_language_identifier(
        make_corpus_df(spark, "documents", DOCUMENTS), max_entries=1000
    )
    assert (
        100
        < sum(len(table.gains.values) for table in identifier.frequencies.values())
        <= 1000
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path_factory):
    def predict(documents):
        folder = write_corpus(tmp_path_factory.mktemp("corpus"), documents=documents)
        return collect_rows(queries.document_languages(spark, folder))

    baseline = predict(DOCUMENTS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert_same_rows(
        predict(
            [
                (i, text, "zz" if i in held_out_ids else lang)
                for i, text, lang in DOCUMENTS
            ]
        ),
        baseline,
    )


def test_predicts_undetermined_without_labelled_training_data(spark):
    assert (
        predict_languages(spark, [(1, "words", None)], ["words", None])
        == [("und", 0.0)] * 2
    )


def test_word_counts_are_aggregated_across_batches_within_a_task():
    batch = pa.record_batch(
        {"lang": ["aa", "aa", "bb"], "text": ["Ab, ab-ÇA", "ça—x 1\u0301y ¿?", "AB"]}
    )
    counts = pa.Table.from_batches(language._count_words(iter([batch] * 50))).select(
        ["lang", "feature", "n"]
    )
    expected = [
        ("aa", "ab", 100),
        ("aa", "ça", 100),
        ("aa", "x", 50),
        ("aa", "y", 50),
        ("bb", "ab", 50),
    ]
    assert_same_rows([row.values() for row in counts.to_pylist()], expected)
