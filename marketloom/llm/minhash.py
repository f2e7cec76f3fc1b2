"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham 2014)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketloom.llm.text import Words, counts_to_offsets, mix64, ranges, slice_by_bytes

SIGNATURE_SCHEMA = "size long, fingerprint binary, bands array<long>, sketch binary"
# How far a similar pair's sketch estimate may fall below the threshold, in standard deviations.
_SKETCH_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation.

    Two texts are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. The number of bands, each of `band_rows` hashes, is chosen so that a pair exactly at
    the threshold has a false negative rate of at most `miss_rate`; that rate falls steeply at higher similarity.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "threshold and miss_rate must lie strictly between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @property
    def sketch_bits(self) -> int:
        """Sketch size: eight bits per expected bit flip for a pair at the threshold, to keep collisions rare."""
        return 64 * math.ceil(16 * self.samples * (1 - self.threshold) / 64)

    @cached_property
    def lowest_estimate(self) -> float:
        """Estimated similarity below which a pair can be pruned, allowing for sampling and bit collision variance."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        collision_variance = 2 * (1 - self.threshold) ** 2 / self.sketch_bits
        return self.threshold - _SKETCH_MARGIN * math.sqrt(
            sampling_variance + collision_variance
        )

    def estimate(self, sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to many from the Hamming distances of their odd sketches."""
        hamming_distances = np.bitwise_count(sketches ^ sketch).sum(axis=1)
        correlation = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(correlation), 0
        )

    def alike(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether each Jaccard similarity meets the threshold, using exact integer arithmetic."""
        return (
            intersection_sizes * self._ratio.denominator
            >= union_sizes * self._ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        sets = []
        for rows in slice_by_bytes(texts):
            words = Words(texts[rows])
            shingles, offsets = self._distinct_shingles(
                words, words.bounds[:-1], words.bounds[1:]
            )
            sets += [shingles[start:end] for start, end in pairwise(offsets.tolist())]
        return sets

    def sign(
        self, words: Words, first: np.ndarray, stop: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute the `SIGNATURE_SCHEMA` columns for each word span `first:stop`.

        The fingerprint is a 128-bit hash of the whole shingle set. For an empty span, only `size` is meaningful.
        """
        shingles, offsets = self._distinct_shingles(words, first, stop)
        sizes = np.diff(offsets)
        non_empty = sizes > 0
        starts = offsets[:-1][non_empty]
        fingerprints = np.zeros((len(sizes), 2), np.uint64)
        fingerprints[non_empty] = np.stack(
            [np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))],
            axis=1,
        )
        min_hashes = np.zeros((len(sizes), self.samples), np.uint64)
        min_hashes[non_empty] = self._minima(shingles.astype(np.uint32), starts)
        samples = mix64(
            min_hashes | np.arange(1, self.samples + 1, dtype=np.uint64) << 32
        )
        band_keys = samples.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return {
            "size": pa.array(sizes),
            "fingerprint": _to_binary_array(fingerprints),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1, dtype=np.int32) * self.bands, band_keys
            ),
            "sketch": _to_binary_array(self._odd_sketches(samples)),
        }

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _distinct_shingles(
        self, words: Words, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets and their offsets. A non-empty span shorter than a shingle counts as one."""
        counts = np.maximum(stop - first - self.shingle_words + 1, stop > first)
        starts = ranges(first, counts)
        shingles = words.run_hashes(
            starts, np.minimum(starts + self.shingle_words, np.repeat(stop, counts))
        )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first_occurrence)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def _minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash per permutation; multiplying by an odd number mod 2^32 is a permutation."""
        multipliers = mix64(np.arange(1, self.samples + 1)).astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1)

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build odd sketches by flipping one bit per sample, so shared samples cancel when two sketches are XORed."""
        sketches = np.zeros((len(samples), self.sketch_bits // 64), np.uint64)
        bit_positions = samples % self.sketch_bits
        flat_indices = (bit_positions >> 6).view(np.int64) + sketches.shape[
            1
        ] * np.arange(len(samples))[:, None]
        np.bitwise_xor.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (np.uint64(1) << (bit_positions & 63)).ravel(),
        )
        return sketches


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    fixed_size_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        fixed_size_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    ).cast(pa.binary())
