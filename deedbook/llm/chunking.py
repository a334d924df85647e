"""Content-defined chunking: boundaries depend only on the bytes just before them, making them shift-resistant."""

import numpy as np

from deedbook.llm.ragged import Ragged

# A candidate boundary follows each 16-byte window whose hash has its top ten bits clear (1 in 1,024 positions).
_HASH_WINDOW_BYTES = 16
_BOUNDARY_HASH_THRESHOLD = 1 << 22
# Odd multipliers that mix the hash across all 32 bits each time the window doubles.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)

MIN_CHUNK, MAX_CHUNK = 256, 8192


def find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Return the start offset of each chunk in `texts.values`, followed by the end offset of the last chunk.

    Chunks are `MIN_CHUNK` to `MAX_CHUNK` bytes, though a text's last chunk may be shorter. Empty texts have no chunks.
    """
    candidates = np.append(
        np.flatnonzero(_compute_rolling_hashes(texts.values) < _BOUNDARY_HASH_THRESHOLD)
        + _HASH_WINDOW_BYTES,
        np.iinfo(np.int64).max,
    )
    boundaries = [0]
    for end in texts.offsets[1:].tolist():
        while (start := boundaries[-1]) < end:
            boundaries.append(
                min(
                    int(candidates[candidates.searchsorted(start + MIN_CHUNK)]),
                    start + MAX_CHUNK,
                    end,
                )
            )
    return np.array(boundaries)


def _compute_rolling_hashes(data: np.ndarray) -> np.ndarray:
    hashes = data * np.uint32(_HASH_MULTIPLIERS[0])
    for level, multiplier in enumerate(_HASH_MULTIPLIERS[1:]):
        width = 1 << level
        hashes = hashes[:-width] * np.uint32(multiplier) + hashes[width:]
    return hashes
