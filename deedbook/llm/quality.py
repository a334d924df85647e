"""An interpretable quality classifier whose predictions are sums of lookup table entries.

Text features are extracted on the executors. The tables are fitted to the features of a bounded sample of
labelled documents, and scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from deedbook.llm.additive_model import AdditiveModel, fit_additive_model
from deedbook.llm.batches import apply_in_slices, sanitise_text
from deedbook.llm.identity import sample_by_id
from deedbook.llm.ragged import Ragged
from deedbook.llm.text_features import FEATURE_NAMES, extract_text_features
from deedbook.runtime.workspace import ScratchSpace


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over the features listed in `FEATURE_NAMES`."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality, using the full text regardless of length.

        Null is scored as empty text. Rows are scored independently, so duplicate rows get the same score, other
        columns are ignored, and empty input returns no rows.
        """
        return apply_in_slices(self._scores, "DOUBLE", sanitise_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.model.probabilities(extract_text_features(texts)))


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityClassifier:
    """Train a classifier on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `quality` of 0 or 1).

    At most `max_examples` labelled documents are used, sampled by a hash of their ids. Labels that are null or
    match no document are ignored. Duplicate ids count as one example with the lowest label. With no training
    examples, every text scores 0.5.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    features = apply_in_slices(
        _extract_feature_lists, "ARRAY<DOUBLE>", sanitise_text("text")
    )
    with ScratchSpace(documents.sparkSession, "examples") as scratch:
        examples = (
            documents.select("doc_id", "text")
            .join(
                broadcast(
                    sample_by_id(scratch.store(valid_labels), "doc_id", max_examples)
                ),
                "doc_id",
            )
            .select("doc_id", "quality", features.alias("features"))
            .groupBy("doc_id", "quality")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    feature_matrix = Ragged.of_lists(
        examples["features"].combine_chunks()
    ).values.reshape(-1, len(FEATURE_NAMES))
    return QualityClassifier(
        fit_additive_model(feature_matrix, examples["quality"].to_numpy())
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return Ragged(
        extract_text_features(texts).ravel(),
        np.arange(len(texts) + 1) * len(FEATURE_NAMES),
    ).to_lists()
