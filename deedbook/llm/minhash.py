"""Word n-gram hashing, MinHash LSH banding, and exact Jaccard similarity between n-gram sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedbook.llm.ragged import Ragged, sizes_to_offsets, expand_spans
from deedbook.llm.words import Words

_EXTRA_WHITESPACE_PATTERN = r"[\pZ\x1c-\x1f\x85]"
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in at least one of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that finds a pair at `threshold` with probability at least `recall`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: Ragged) -> np.ndarray:
        """Return one hash per set and band, combining the band index with its MinHash values."""
        values = (ngrams.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        is_nonempty = ngrams.sizes > 0
        starts = ngrams.offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        hashes = np.zeros((len(ngrams), self.bands), np.uint64)
        for band in range(self.bands):
            band_hash = np.full(len(starts), band << 32, np.uint64)
            for row in range(self.rows):
                np.multiply(
                    values,
                    np.uint32(xxhash.xxh32_intdigest(f"{band}/{row}") | 1),
                    out=permuted,
                )
                band_hash = _mix_hashes(
                    band_hash + np.minimum.reduceat(permuted, starts)
                )
            hashes[is_nonempty, band] = band_hash
        return hashes.view(np.int64)


def hash_word_ngrams(texts: pa.Array, width: int) -> Ragged:
    """Return the 64-bit hashes of each text's n-grams of `width` words, in order.

    Text is lowercased and split on whitespace. A text with fewer than `width` words yields a single n-gram; a
    text without words yields none.
    """
    words = Words.of_texts(texts).respelt(
        lambda vocabulary: pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), _EXTRA_WHITESPACE_PATTERN, " "
        )
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    sizes = words.texts.sizes
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(
        word_hashes.take(words.texts.values),
        np.repeat(words.texts.offsets[1:], padding),
        0,
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = _mix_hashes(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(sizes + padding - width + 1, 0)
    return Ragged(
        hashes.take(expand_spans(sizes_to_offsets(sizes + padding)[:-1], counts)),
        sizes_to_offsets(counts),
    )


def jaccard_similarity(
    ngrams: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity of the value sets in rows `left[i]` and `right[i]`, which must be non-empty.

    Values shared by multiple rows are encoded as bitsets, so comparing near-duplicates takes a few machine words.
    """
    order = np.argsort(ngrams.values, kind="stable")
    values = ngrams.values[order]
    row_ids = ngrams.owners[order]
    is_new_value = np.append(True, values[1:] != values[:-1])
    is_distinct = is_new_value | np.append(True, row_ids[1:] != row_ids[:-1])
    value_ids = np.cumsum(is_new_value[is_distinct]) - 1
    row_ids = row_ids[is_distinct]
    set_sizes = np.bincount(row_ids, minlength=len(ngrams))
    is_shared = np.bincount(value_ids) > 1

    bit_pos = (np.cumsum(is_shared) - 1)[value_ids][is_shared[value_ids]]
    row_ids = row_ids[is_shared[value_ids]]
    width = int(is_shared.sum()) // 64 + 1
    bitsets = np.zeros((len(ngrams), width), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        row_ids * width + bit_pos // 64,
        np.uint64(1) << (bit_pos % 64).astype(np.uint64),
    )
    num_batches = math.ceil((len(left) + 1) * width / _WORDS_PER_BATCH)
    pairs = zip(np.array_split(left, num_batches), np.array_split(right, num_batches))
    overlap = np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in pairs
        ]
    )
    return overlap / (set_sizes[left] + set_sizes[right] - overlap)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes
