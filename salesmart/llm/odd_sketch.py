"""Word shingling, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of their sketches, so its
population count estimates how many samples differ, most accurately for similar sets. See Mitzenmacher, Pagh and Pham,
"Efficient estimation for high similarities using odd sketches" (2014).
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_MINHASH_SAMPLES = 240
SKETCH_BITS = 512

# Maximum probability that a pair exactly at the threshold shares no band. The sketch distance filter has a similar
# false negative rate. Both rates fall steeply above the threshold.
_BAND_FALSE_NEGATIVE_RATE = 1e-5
_SKETCH_DEVIATIONS = 4.5
_SHINGLE_BATCH_SIZE = 1024
# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's `width`-word shingles.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A non-blank text with fewer than `width`
    words gives a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = _mix_hashes(shingles) + word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class Sketcher:
    """Computes LSH band keys and odd sketches for finding pairs with a Jaccard similarity of at least `threshold`."""

    def __init__(self, threshold: float, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._multipliers = rng.integers(
            0, 1 << 32, (NUM_MINHASH_SAMPLES, 1), np.uint32
        ) | np.uint32(1)
        self._sample_tags = rng.integers(0, 1 << 64, NUM_MINHASH_SAMPLES, np.uint64)
        self.band_width = _max_band_width(threshold)
        self.max_distance = _sketch_distance_limit(threshold)

    def summarise(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the band keys and odd sketch of a non-empty shingle set."""
        signature = _mix_hashes(_mix_hashes(self._minima(shingles) + self._sample_tags))
        bands = signature[
            : NUM_MINHASH_SAMPLES - NUM_MINHASH_SAMPLES % self.band_width
        ].reshape(-1, self.band_width)
        flip_counts = np.bincount(
            (signature % np.uint64(SKETCH_BITS)).view(np.int64), minlength=SKETCH_BITS
        )
        return bands.sum(axis=1).view(np.int64), np.packbits(flip_counts & 1).tobytes()

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(NUM_MINHASH_SAMPLES, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * hashes[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes


def stack_sketches(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between `sketch` and each row of `other_sketches`."""
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=1)


def estimate_similarity(distance: float) -> float:
    """Estimate Jaccard similarity from the Hamming `distance` between two sketches."""
    if 2 * distance >= SKETCH_BITS:
        return 0.0
    return max(
        0.0,
        1
        + SKETCH_BITS
        / (4 * NUM_MINHASH_SAMPLES)
        * math.log1p(-2 * distance / SKETCH_BITS),
    )


def _max_band_width(threshold: float) -> int:
    """Return the largest band width that meets the target false negative rate, or 1 if none does.

    Wider bands produce fewer false positives but miss more true pairs.
    """
    widths = range(1, NUM_MINHASH_SAMPLES + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (NUM_MINHASH_SAMPLES // w)
            <= _BAND_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def _sketch_distance_limit(threshold: float) -> int:
    """Return the largest Hamming distance consistent with `threshold`, allowing for sampling and collision error."""
    load_factor = 4 * NUM_MINHASH_SAMPLES * (1 - threshold) / SKETCH_BITS
    sampling_variance = threshold * (1 - threshold) / NUM_MINHASH_SAMPLES
    collision_variance = (
        SKETCH_BITS
        * (math.expm1(2 * load_factor) - 2 * load_factor)
        / (4 * NUM_MINHASH_SAMPLES) ** 2
    )
    min_similarity = threshold - _SKETCH_DEVIATIONS * math.sqrt(
        sampling_variance + collision_variance
    )
    return max(
        distance
        for distance in range(SKETCH_BITS + 1)
        if estimate_similarity(distance) >= min_similarity
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))
