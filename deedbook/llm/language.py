"""Word-based language identification with backoff to progressively shorter character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean over its known n-grams, using the longest n-gram length that has a match (Jauhiainen et al., VarDial 2016).
Words are lowercased sequences of letters. N-grams are looked up by 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from deedbook.llm.batches import (
    SLICE_SIZE,
    apply_in_slices,
    iter_slices,
    make_struct_array,
    sanitise_text,
)
from deedbook.llm.ragged import Ragged, sizes_to_offsets, expand_spans
from deedbook.llm.words import Words
from deedbook.operators.joins import lookup_join
from deedbook.runtime.workspace import ScratchSpace

UNDETERMINED = "und"

# A feature's `width` is its character count for n-grams, or this sentinel for whole words.
_WHOLE_WORD_WIDTH = 0
_COUNTS_SCHEMA = "lang STRING, width INT, feature STRING, n LONG"
_WORD_SEPARATOR_PATTERN = r"^\pM+|[^\pL\pM]\PL*"
# Smoothing: a feature unseen in a language gets the model's minimum frequency divided by this factor.
_UNSEEN_DISCOUNT = 4
# Lowercases ASCII letters, maps other ASCII bytes to a space, and leaves non-ASCII bytes unchanged.
_ASCII_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A task aggregates and flushes its buffered word counts once they reach this many bytes.
_COUNT_BUFFER_BYTES = 32 << 20


@dataclass(frozen=True)
class _Frequencies:
    """Maps each feature to its languages and its gain in each: the log frequency ratio to an unseen feature."""

    features: pa.Array
    languages: Ragged
    gains: Ragged
    width: int

    @classmethod
    def of(cls, entries: pa.Table, languages: pa.Array, width: int) -> "_Frequencies":
        entries = entries.filter(pc.field("width") == width)
        entries = entries.sort_by([("feature", "ascending"), ("lang", "ascending")])
        features = entries["feature"].combine_chunks().dictionary_encode()
        gains = Ragged(
            entries["gain"].to_numpy(),
            sizes_to_offsets(np.bincount(features.indices.to_numpy())),
        )
        vocabulary = features.dictionary
        keys = (
            vocabulary
            if width == _WHOLE_WORD_WIDTH
            else pa.array(_hash_char_ngrams(vocabulary, width).values)
        )
        return cls(
            keys,
            gains.holding(pc.index_in(entries["lang"], languages).to_numpy()),
            gains,
            width,
        )

    def add_to(
        self, scores: np.ndarray, words: pa.Array, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add the mean gains of each word's known features to `scores` in place; return a mask of matched words."""
        keys = words
        if self.width != _WHOLE_WORD_WIDTH:
            ngrams = _hash_char_ngrams(_pad_words(words), self.width)
            keys = pa.array(ngrams.values)
            word_ids = np.repeat(word_ids, ngrams.sizes)
        feature_ids = pc.index_in(keys, self.features).fill_null(-1).to_numpy()
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        match_counts = np.bincount(word_ids, minlength=len(scores))
        languages = self.languages.take(feature_ids)
        word_ids = np.repeat(word_ids, languages.sizes)
        flat_indices = word_ids * scores.shape[1] + languages.values
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self.gains.take(feature_ids).values / match_counts[word_ids],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: the sorted languages and their word and n-gram frequency tables, keyed by width."""

    languages: tuple[str, ...]
    frequencies: dict[int, _Frequencies]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` for the whole text and a confidence `score` from 0 to 1.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
        go to the first language in sort order. Rows are classified independently, so duplicate rows get the same
        result, other columns are ignored, and empty input returns no rows.
        """
        # Each word in a slice is scored for every language, so shrink the slices as the language count grows.
        slice_size = SLICE_SIZE // (1 + len(self.languages) // 32)
        return apply_in_slices(
            self._identify, "lang STRING, score DOUBLE", sanitise_text(text), slice_size
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return make_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        words = _extract_words(texts)
        word_count = words.texts.sizes
        totals = np.array(
            [
                words.texts.looked_up(scores).sums()
                for scores in self._scores(words.vocabulary).T
            ]
        )
        # Words in a text are not independent, so assume evidence grows with the square root of the word count.
        odds = np.exp(
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(word_count, 1))
        )
        best_indices = np.where(
            word_count > 0, totals.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return make_struct_array(
            lang=labels.take(best_indices), score=(word_count > 0) / odds.sum(axis=0)
        )

    def _scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        scores = np.zeros((len(vocabulary), len(self.languages)))
        unscored_ids = np.arange(len(vocabulary))
        for width in (_WHOLE_WORD_WIDTH, *range(max(self.frequencies), 0, -1)):
            is_scored = self.frequencies[width].add_to(
                scores, vocabulary.take(unscored_ids), unscored_ids
            )
            unscored_ids = unscored_ids[~is_scored[unscored_ids]]
        return scores


def train_language_identifier(
    documents: DataFrame, max_ngram_width: int = 4, max_entries: int = 2_000_000
) -> LanguageIdentifier:
    """Train a model on the word and n-gram counts in the `text` of all documents with a non-null `lang`.

    Rows are not deduplicated. A feature is kept for a language only if its relative frequency there meets a
    cutoff that limits the model to `max_entries` entries, regardless of corpus size.
    """
    labelled_docs = documents.where(col("lang").isNotNull()).select(
        "lang", sanitise_text("text").alias("text")
    )
    with ScratchSpace(documents.sparkSession, "languages") as scratch:
        words = scratch.store(
            _sum_feature_counts(labelled_docs.mapInArrow(_count_words, _COUNTS_SCHEMA))
        )
        ngrams = scratch.store(
            _sum_feature_counts(
                words.mapInArrow(
                    partial(_count_ngrams, longest=max_ngram_width), _COUNTS_SCHEMA
                )
            )
        )
        counts = words.union(ngrams)
        totals = scratch.store(
            counts.groupBy("lang", "width").agg(F.sum("n").alias("total"))
        )
        min_frequency = max(totals.count(), 1) / max_entries
        entries = (
            lookup_join(counts, totals, ["lang", "width"])
            .withColumn("excess", col("n") / col("total") / min_frequency)
            .where("excess >= 1")
            .select(
                "lang",
                "width",
                "feature",
                log(col("excess") * _UNSEEN_DISCOUNT).alias("gain"),
            )
            .toArrow()
        )
    languages = entries["lang"].unique().sort()
    frequencies = {
        width: _Frequencies.of(entries, languages, width)
        for width in range(max_ngram_width + 1)
    }
    return LanguageIdentifier(tuple(languages.to_pylist()), frequencies)


def _extract_words(texts: pa.Array) -> Words:
    """Split texts into words. Only non-ASCII words need the regex, which may add duplicates to the vocabulary."""
    raw_bytes = Ragged.of_bytes(texts)
    folded_bytes = raw_bytes.holding(
        np.frombuffer(raw_bytes.values.tobytes().translate(_ASCII_FOLD_TABLE), np.uint8)
    )
    words = Words.of_texts(folded_bytes.to_binary().view(pa.string()))
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary.filter(is_non_ascii)),
        _WORD_SEPARATOR_PATTERN,
        " ",
    )
    tokens = pc.ascii_split_whitespace(
        pc.replace_with_mask(words.vocabulary, is_non_ascii, normalised)
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_ids = Ragged(
        np.cumsum(is_word, dtype=np.int32) - 1,
        sizes_to_offsets(tokens.value_lengths().to_numpy()),
    )
    return Words(
        tokens.flatten().filter(is_word), words.texts.expanded(word_ids.where(is_word))
    )


def _pad_words(words: pa.Array) -> pa.Array:
    """Pad each word with a space on both sides so that n-grams capture word boundaries."""
    return pc.binary_join_element_wise(" ", words, " ", "")


def _hash_char_ngrams(texts: pa.Array, width: int) -> Ragged:
    """Hash every character n-gram of length `width` in each text."""
    code_points = np.frombuffer(
        Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    hashes = code_points.astype(np.uint64)
    for offset in range(1, width):
        hashes = hashes[:-1]
        hashes *= _HASH_MULTIPLIER
        hashes ^= code_points[offset:]
    lengths = pc.utf8_length(texts).to_numpy()
    counts = np.maximum(lengths - width + 1, 0)
    return Ragged(
        hashes.take(expand_spans(sizes_to_offsets(lengths)[:-1], counts)),
        sizes_to_offsets(counts),
    )


def _extract_char_ngrams(words: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of length `width` and the index of each one's source word."""
    padded = Ragged.of_bytes(_pad_words(words))
    char_offsets = np.append(
        np.flatnonzero(padded.values & 0xC0 != 0x80), len(padded.values)
    )
    word_starts = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_starts) - width + 1, 0)
    ngram_starts = expand_spans(word_starts[:-1], counts)
    sizes = char_offsets[ngram_starts + width] - char_offsets[ngram_starts]
    ngrams = Ragged(
        padded.values.take(expand_spans(char_offsets[ngram_starts], sizes)),
        sizes_to_offsets(sizes),
    )
    return ngrams.to_binary().view(pa.string()), np.repeat(
        np.arange(len(words)), counts
    )


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "width", "feature").agg(F.sum("n").alias("n"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts across slices, since per-row overhead is much higher in Spark than in Arrow."""
    buffer, buffered_bytes = [], 0
    for counts in _count_words_by_slice(batches):
        buffer.append(counts)
        if (buffered_bytes := buffered_bytes + counts.nbytes) >= _COUNT_BUFFER_BYTES:
            yield from _merge_count_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _merge_count_batches(buffer)


def _merge_count_batches(counts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grouped_counts = pa.Table.from_batches(counts).group_by(
        ["lang", "feature"], use_threads=False
    )
    for sums in grouped_counts.aggregate([("n", "sum")]).to_batches():
        yield _counts(sums["lang"], _WHOLE_WORD_WIDTH, sums["feature"], sums["n_sum"])


def _count_words_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 4 * SLICE_SIZE):
            words = _extract_words(batch["text"][row_slice])
            languages = batch["lang"][row_slice].dictionary_encode()
            language_ids = np.repeat(
                languages.indices.to_numpy().astype(np.int64), words.texts.sizes
            )
            packed_keys, counts = np.unique(
                language_ids << 32 | words.texts.values, return_counts=True
            )
            features = words.vocabulary.take(packed_keys & 0xFFFFFFFF)
            yield _counts(
                languages.dictionary.take(packed_keys >> 32),
                _WHOLE_WORD_WIDTH,
                features,
                counts,
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for words in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["feature"])
    ):
        for width in range(1, longest + 1):
            ngrams, word_ids = _extract_char_ngrams(words["feature"], width)
            counts = pa.table(
                {
                    "lang": words["lang"].take(word_ids),
                    "gram": ngrams,
                    "n": words["n"].take(word_ids),
                }
            )
            for sums in (
                counts.group_by(["lang", "gram"], use_threads=False)
                .aggregate([("n", "sum")])
                .to_batches()
            ):
                yield _counts(sums["lang"], width, sums["gram"], sums["n_sum"])


def _counts(
    languages: pa.Array, width: int, features: pa.Array, n: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": languages,
            "width": np.full(len(n), width, np.int32),
            "feature": features,
            "n": n,
        }
    )
