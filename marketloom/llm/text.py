"""Vectorised NumPy kernels for tokenising batches of texts and hashing their words."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_ALL_BYTES = [bytes([byte]) for byte in range(256)]
# Byte translation tables that map word delimiters to a space. The last two also lowercase A-Z.
BY_WHITESPACE = b"".join(b" " if byte.isspace() else byte for byte in _ALL_BYTES)
BY_WHITESPACE_LOWER = BY_WHITESPACE.lower()
BY_PUNCTUATION_LOWER = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _ALL_BYTES
).lower()

# Added to each row's text size, so the byte limit also bounds a chunk's row count.
_ROW_OVERHEAD_BYTES = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 20) -> list[slice]:
    """Return row slices of about `target_bytes` each, to keep intermediate arrays small. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = counts_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // target_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)])]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` in their `text` column."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], target_bytes):
            yield batch[rows]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by a space, and their byte offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets_buffer, data = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


class Words:
    """The words of a batch of texts, indexed consecutively. Text i has the words `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = BY_WHITESPACE_LOWER
    ) -> None:
        raw, self.text_bounds = concat_texts(texts)
        self.raw = np.frombuffer(raw, np.uint8)
        # Pad the buffer so every word can be read eight bytes at a time.
        self.data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) * _GOLDEN_RATIO_64 + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offset = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks * _GOLDEN_RATIO_64 + offset.view(np.uint64)),
            counts_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)

    def run_hashes(
        self, first: np.ndarray | slice, stop: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent rolling hash of each word range `first:stop`."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[stop] - prefix_sums[first]) * inverse_powers[first])

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of every word n-gram, including those that cross text boundaries."""
        return self.run_hashes(slice(max(len(self) - n + 1, 0)), slice(n, None))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each word range `first:stop`, as code point offsets in its text."""
        continuation_offsets = np.flatnonzero((self.raw & 0xC0) == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.text_bounds[self.text_of(first)],
                self.starts[first],
                self.ends[stop - 1],
            )
        )
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_GOLDEN_RATIO_64, pow(_GOLDEN_RATIO_64, -1, 1 << 64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )
