"""Tests for the quality classifier, using synthetic prose and low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import queries
from deedbook.llm.additive_model import fit_additive_model
from deedbook.llm.quality import train_quality_classifier
from deedbook.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.comparing import assert_same_rows, get_final_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_low_quality_text,
    make_prose,
    query_corpus,
    make_corpus_df,
    with_conflicting_columns,
    write_corpus,
)

DOCUMENTS = [
    (i, make_prose(i) if i % 3 else make_low_quality_text(i)) for i in range(180)
]
LABELS = [(i, int(i % 3 > 0)) for i in range(180)]


def test_features_match_hand_computed_values():
    features = extract_text_features(
        pa.array(["other text", "Go go go!\n12 ##\nGo go go!\nend end", ""])
    )
    assert dict(zip(FEATURE_NAMES, features[1])) == pytest.approx(
        {
            "log_words": np.log(11),
            "word_length": 2.4,
            "words_per_line": 2.5,
            "capital_share": 2 / 24,
            "digit_share": 2 / 24,
            "symbol_share": 4 / 24,
            "short_word_share": 0.8,
            "letterless_word_share": 0.2,
            "symbol_laden_word_share": 0.1,
            "sentence_end_share": 0.2,
            "different_word_share": 0.6,
            "commonest_word_share": 0.1,
            "stutter_share": 0.1,
            "repeated_line_share": 0.25,
        }
    )
    assert not features[2].any()


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracies = [
        ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 < 0.93 < accuracies[1]


def test_held_out_sample_predictions_match_labels(spark, sample_data):
    labels = dict(query_corpus("SELECT doc_id, quality FROM labels", sample_data))
    scored_df = queries.quality_scores(spark, sample_data)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_df.collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97
    assert "Exchange" not in get_final_plan(scored_df)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(labels):
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=DOCUMENTS, labels=labels
        )
        return collect_rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores(LABELS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert [(doc_id, predicted) for doc_id, _, _, predicted in baseline] == LABELS
    assert_same_rows(
        compute_scores(
            [
                (doc_id, 1 - label if doc_id in held_out_ids else label)
                for doc_id, label in LABELS
            ]
        ),
        baseline,
    )


def test_scoring_handles_edge_cases_and_does_not_truncate_long_text(spark):
    text_with_junk_suffix = " ".join(
        [make_prose(1, 400), *(make_low_quality_text(4 * seed) for seed in range(4000))]
    )
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, make_prose(0)),
        DOCUMENTS[1],
        (2000, text_with_junk_suffix),
    ]
    documents = with_conflicting_columns(
        make_corpus_df(spark, "documents", DOCUMENTS + edge_cases)
    )
    labels = make_corpus_df(
        spark, "labels", [*LABELS, *LABELS[:9], (None, 1), (1000, None), (9999, 0)]
    )
    classifier = train_quality_classifier(
        documents, with_conflicting_columns(labels), max_examples=150
    )
    scores = dict(collect_rows(documents.select("doc_id", classifier.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1000] == scores[1001]
    assert scores[2000] < 0.3 < scores[None]


def test_scores_default_to_half_without_labels(spark):
    documents = make_corpus_df(spark, "documents", DOCUMENTS[:3])
    classifier = train_quality_classifier(
        documents, make_corpus_df(spark, "labels", [])
    )
    assert collect_rows(documents.select(classifier.score("text"))) == [(0.5,)] * 3
