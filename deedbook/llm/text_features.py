"""Language-agnostic features that distinguish prose from lists and all-caps, symbol-heavy or repetitive text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm.ragged import Ragged, sizes_to_offsets
from deedbook.llm.words import Words

FEATURE_NAMES = (
    "log_words",
    "word_length",
    "words_per_line",
    "capital_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "symbol_laden_word_share",
    "sentence_end_share",
    "different_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_line_share",
)
_CHAR_CLASSES = _SMALL_LETTER, _CAPITAL, _DIGIT, _SENTENCE_END, _SYMBOL = range(5)
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_SHORT_WORD_LENGTH = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per text, without truncation. Texts with no words get all zeros."""
    words = Words.of_texts(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n")).texts
    classes = _classify_characters(words.vocabulary)
    lower, upper, digits, terminators, others = (
        classes.holding(classes.values == c).sums() for c in _CHAR_CLASSES
    )
    letters = lower + upper
    symbols = terminators + others
    word_count = words.texts.sizes
    word_repeats = _count_repeats(words.texts)

    def sum_per_text(per_word: np.ndarray) -> np.ndarray:
        return words.texts.looked_up(per_word).sums()

    char_count = sum_per_text(classes.sizes)
    features = {
        "log_words": np.log1p(word_count),
        "word_length": _safe_ratio(char_count, word_count),
        "words_per_line": _safe_ratio(word_count, lines.sizes),
        "capital_share": _safe_ratio(sum_per_text(upper), char_count),
        "digit_share": _safe_ratio(sum_per_text(digits), char_count),
        "symbol_share": _safe_ratio(sum_per_text(symbols), char_count),
        "short_word_share": _safe_ratio(
            sum_per_text((letters > 0) & (letters <= _SHORT_WORD_LENGTH)), word_count
        ),
        "letterless_word_share": _safe_ratio(sum_per_text(letters == 0), word_count),
        "symbol_laden_word_share": _safe_ratio(sum_per_text(symbols > 1), word_count),
        "sentence_end_share": _safe_ratio(sum_per_text(terminators > 0), word_count),
        "different_word_share": _safe_ratio(word_repeats.sizes, word_count),
        "commonest_word_share": _safe_ratio(
            word_repeats.reduce(np.maximum), word_count
        ),
        "stutter_share": _safe_ratio(
            words.texts.holding(~_mark_run_starts(words.texts)).sums(), word_count
        ),
        "repeated_line_share": _safe_ratio(_count_repeats(lines).sums(), lines.sizes)
        * (word_count > 0),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mark_run_starts(rows: Ragged) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    is_run_start = np.diff(rows.values, prepend=-1) != 0
    is_run_start[rows.offsets[:-1][rows.sizes > 0]] = True
    return is_run_start


def _count_repeats(rows: Ragged) -> Ragged:
    """Count the occurrences of each distinct value in a row, excluding the first occurrence."""
    sorted_rows = rows.holding(np.sort(rows.owners << 32 | rows.values))
    run_starts = np.flatnonzero(_mark_run_starts(sorted_rows))
    return Ragged(
        np.diff(run_starts, append=len(rows.values)) - 1,
        np.searchsorted(run_starts, rows.offsets),
    )


def _classify_characters(words: pa.Array) -> Ragged:
    code_points = np.frombuffer(
        Ragged.of_bytes(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    occurrences = np.bincount(code_points)
    classes = np.zeros(len(occurrences), np.uint8)
    classes[occurrences > 0] = [
        _get_char_class(chr(code_point)) for code_point in np.flatnonzero(occurrences)
    ]
    return Ragged(
        classes.take(code_points), sizes_to_offsets(pc.utf8_length(words).to_numpy())
    )


def _get_char_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL_LETTER
    if category[0] == "N":
        return _DIGIT
    return _SENTENCE_END if character in _SENTENCE_TERMINATORS else _SYMBOL
