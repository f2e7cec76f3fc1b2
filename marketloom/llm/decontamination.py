"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents.

Items are bucketed by length. Item-sized document windows are embedded and hashed (see `cgk`), then looked
up in the item keys, and each candidate is verified by exact word-level edit distance. A window is skipped
only if it shares too few word trigrams with the benchmark to match any item.
Items too short to allow an edit are matched by exact hash. Long items are split into segments, at least
one of which matches as closely as the full item; segment matches are then verified against the full item.

Documents are read once and never shuffled: tasks build the index in blocks, which are distributed as files.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from marketloom.llm.cgk import WalkHasher
from marketloom.llm.corpus import select_texts, exclude_ids
from marketloom.llm.shipping import distribute_as_files
from marketloom.llm.text import (
    BY_PUNCTUATION_LOWER,
    SPACE,
    Words,
    counts_to_offsets,
    chunk_batches,
    offsets_to_run_ids,
    ranges,
)

_LEAK_SCHEMA = "doc_id long, item_id long, item_words int, edits int, end int"
# Maximum ratio of a length bucket's longest segment to its window width, in words.
_LENGTH_BUCKET_RATIO = 1.25
# Long items are split into segments of at least this many words, and fewer than twice as many.
_PIECE_WORDS = 64
_NGRAM_SIZE = 3
_NGRAM_SLOTS = 1 << 22
_WINDOWS_PER_BATCH = 4096
_MAX_CELLS = 1 << 20
# Inclusive code point ranges of scripts that are written without spaces: Thai to Myanmar, Khmer,
# and Chinese and Japanese with their punctuation, compatibility forms, full-width forms and extensions.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3000, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF00, 0xFFEF),
    (0x20000, 0x323BF),
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold, target recall and index block size for leak detection.

    A document leaks an item if some span of its words matches it within `edit_share` word edits per item
    word, ignoring case and ASCII punctuation. In scripts without spaces, every character is a word. Matches
    exactly at the threshold are found with probability `recall`. The index has one block per
    `block_bytes` of benchmark text, and a task holds one block in memory at a time.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError("edit_share must lie in [0, 0.3], and recall in (0, 1)")

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.edit_share + 1e-9).astype(np.int64)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document row and leaked item: doc_id, item_id, item_words, edits and end.

    `benchmark` has an integer `item_id` and a `text`. Items of any length are matched; use `item_words`
    to identify those short enough to occur by chance. `edits` is the edit distance of the closest match
    and `end` its exclusive end offset in code points; ties go to the first match. Texts are never truncated.
    Null and wordless texts match nothing, null ids are passed through, and duplicate items count once.
    Other columns are ignored. If either table is empty, the result is empty.
    """
    items = (
        benchmark.select(col("item_id").cast("long").alias("item_id"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // config.block_bytes + 1
    items_by_block = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    ).groupBy("block")

    def build_index(block: pa.Table) -> pa.Table:
        return pa.table(
            {"content": [cloudpickle.dumps(_BenchmarkIndex(block, config))]}
        )

    files = distribute_as_files(
        items_by_block.applyInArrow(build_index, "content binary")
    )
    return select_texts(docs).mapInArrow(partial(_search_batches, files), _LEAK_SCHEMA)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose id is null or belongs to a document that leaks an item. All columns are preserved."""
    return exclude_ids(
        docs, find_leaks(docs, benchmark, config).select("doc_id").distinct()
    )


def substring_edit_distances(
    items: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the edit distance and end of the region substring closest to the item (truncated to its length)."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    distances = np.zeros((len(items), len(columns)), np.int32)
    final_distances = distances.copy()
    for position in range(int(lengths.max())):
        substitution_costs = distances[:, :-1] + (regions != items[:, position, None])
        distances += 1
        np.minimum(distances[:, 1:], substitution_costs, out=distances[:, 1:])
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
        is_done = lengths == position + 1
        final_distances[is_done] = distances[is_done]
    return final_distances.min(axis=1), final_distances.argmin(axis=1)


def _search_batches(
    files: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def load_index(filename: str) -> _BenchmarkIndex:
        with open(SparkFiles.get(filename), "rb") as file:
            return pickle.load(file)

    for chunk in chunk_batches(batches):
        words = _NormalizedWords(chunk["text"])
        for filename in files:
            yield from load_index(filename).search(chunk, words)


class _NormalizedWords(Words):
    """Lower-cased words, treating each character of a script without spaces as a separate word."""

    def __init__(self, column: pa.Array) -> None:
        super().__init__(pc.utf8_lower(column), BY_PUNCTUATION_LOWER)
        # UTF-8 preserves code point order, and the first three bytes are enough to identify these ranges.
        limits = [
            int.from_bytes(chr(code).encode()[:3])
            for first, last in _UNSPACED_SCRIPT_RANGES
            for code in (first, last + 1)
        ]
        char_starts = np.flatnonzero(self.data >= 0xE0)
        prefixes = self.data[char_starts[:, None] + np.arange(3)] @ [1 << 16, 1 << 8, 1]
        unspaced_starts = char_starts[
            np.searchsorted(limits, prefixes, "right") % 2 == 1
        ]
        if len(unspaced_starts):
            splits = np.concatenate(
                [
                    unspaced_starts,
                    unspaced_starts + 3 + (self.data[unspaced_starts] >= 0xF0),
                ]
            )
            splits = splits[
                (self.data[splits - 1] != SPACE) & (self.data[splits] != SPACE)
            ]
            self.starts, self.ends = np.union1d(self.starts, splits), np.union1d(
                self.ends, splits
            )
            self.bounds = np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.hashes.astype(np.uint32) | 1


class _ExactMatchBucket:
    """Sorted hash index of equal-length segments that must match exactly."""

    def __init__(
        self,
        words: _NormalizedWords,
        members: np.ndarray,
        first: np.ndarray,
        length: int,
    ) -> None:
        keys = words.run_hashes(first, first + length)
        self.keys = np.sort(keys)
        self.members = members[np.argsort(keys)]
        self.reach = length

    def matches(
        self, words: _NormalizedWords, cumulative_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        ngram_hashes = words.grams(self.reach)
        start, key_idx = _join_sorted_keys(self.keys, ngram_hashes)
        doc_idx = words.text_of(start)
        stop = start + self.reach
        yield np.stack(
            [doc_idx, self.members[key_idx], np.zeros_like(doc_idx), stop], axis=1
        )[stop <= words.bounds[doc_idx + 1]]


def _join_sorted_keys(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probe_keys` and `sorted_keys` of all pairs of equal keys."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    hits = np.flatnonzero(sorted_keys.take(starts, mode="clip") == probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys[hits], "right") - starts[hits]
    return np.repeat(hits, counts), ranges(starts[hits], counts)


class _LengthBucket:
    """Sorted LSH key index of segments of similar length."""

    def __init__(
        self,
        words: _NormalizedWords,
        members: np.ndarray,
        first: np.ndarray,
        lengths: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        self.members = members
        self.lengths = lengths
        self.allowed = config.allowed_edits(lengths)
        self.items = words.hashes.take(
            first[:, None] + np.arange(self.lengths.max()), mode="clip"
        )
        self.reach = int((self.lengths + self.allowed).max())
        # Each edit changes at most three of an item's word trigrams.
        self.triples_needed = int(
            (self.lengths - _NGRAM_SIZE + 1 - _NGRAM_SIZE * self.allowed).min()
        )
        self.hasher = WalkHasher.reaching(
            config.recall, int(self.lengths.min()), int(self.allowed.max())
        )
        keys = self.hasher.keys(words.symbols, first)
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == 0) :]
        self.keys = keys.ravel()[order]
        self.key_items = (order // keys.shape[1]).astype(np.int32)

    def matches(
        self, words: _NormalizedWords, cumulative_hits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield verified matches as rows of (document, segment, edits, exclusive end word index)."""
        ngram_hits = (
            cumulative_hits[self.reach : self.reach + len(words)]
            - cumulative_hits[: len(words)]
        )
        window_starts = np.flatnonzero(ngram_hits >= self.triples_needed)
        for window_offset in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            candidates = self._candidates(
                words, window_starts[window_offset : window_offset + _WINDOWS_PER_BATCH]
            )
            batch_size = max(_MAX_CELLS // (4 * self.reach), 1)
            for offset in range(0, len(candidates), batch_size):
                yield self._verified(words, *candidates[offset : offset + batch_size].T)

    def _candidates(self, words: _NormalizedWords, starts: np.ndarray) -> np.ndarray:
        """Return distinct (document, item, position bin) rows for LSH key collisions. Each bin spans `reach` words."""
        keys = self.hasher.keys(words.symbols, starts)
        probe_idx, key_idx = _join_sorted_keys(self.keys, keys.ravel())
        start = starts[probe_idx // keys.shape[1]]
        item_idx = self.key_items[key_idx]
        start, item_idx = np.divmod(
            np.unique(start * len(self.members) + item_idx), len(self.members)
        )
        return np.unique(
            np.stack([words.text_of(start), item_idx, start // self.reach], axis=1),
            axis=0,
        )

    def _verified(
        self,
        words: Words,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
        bin_idx: np.ndarray,
    ) -> np.ndarray:
        start = np.maximum((bin_idx - 1) * self.reach, words.bounds[doc_idx])
        positions = start[:, None] + np.arange(4 * self.reach)
        regions = words.hashes.take(positions, mode="clip") * (
            positions < words.bounds[doc_idx + 1, None]
        )
        edits, ends = substring_edit_distances(
            self.items[item_idx], self.lengths[item_idx], regions
        )
        return np.stack([doc_idx, self.members[item_idx], edits, start + ends], axis=1)[
            edits <= self.allowed[item_idx]
        ]


class _BenchmarkIndex:
    """Search index for one block of the benchmark. Most items consist of a single segment."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        words = _NormalizedWords(items["text"].combine_chunks())
        self.hashes = words.hashes
        self.bounds = words.bounds
        self.lengths = np.diff(words.bounds)
        self.allowed = config.allowed_edits(self.lengths)
        self.pieces = np.maximum(self.lengths // _PIECE_WORDS, self.lengths > 0)
        self.item_of, ordinals = offsets_to_run_ids(
            counts_to_offsets(self.pieces)
        ), ranges(np.zeros_like(self.pieces), self.pieces)
        starts, self.piece_ends = (
            (ordinals + offset)
            * self.lengths[self.item_of]
            // self.pieces[self.item_of]
            for offset in (0, 1)
        )
        self.classes = list(
            self._classes(
                words,
                self.bounds[self.item_of] + starts,
                self.piece_ends - starts,
                config,
            )
        )
        self.is_known = np.zeros(_NGRAM_SLOTS, bool)
        self.is_known[self._slots(words)] = True

    def search(
        self, chunk: pa.RecordBatch, words: _NormalizedWords
    ) -> Iterator[pa.RecordBatch]:
        padding = (
            max((bucket.reach for bucket in self.classes), default=0) + _NGRAM_SIZE
        )
        cumulative_hits = counts_to_offsets(
            np.pad(self.is_known[self._slots(words)], (0, padding))
        )
        segment_matches = [
            rows
            for bucket in self.classes
            for rows in bucket.matches(words, cumulative_hits)
        ]
        if any(map(len, segment_matches)) and len(
            matches := self._whole_items(
                words, np.concatenate(segment_matches), 4 * padding
            )
        ):
            yield self._closest(chunk, words, np.unique(matches, axis=0))

    @staticmethod
    def _classes(
        words: _NormalizedWords,
        first: np.ndarray,
        lengths: np.ndarray,
        config: LeakSearchConfig,
    ) -> Iterator:
        bucket_ids = np.where(
            config.allowed_edits(lengths),
            (np.log(lengths) / np.log(_LENGTH_BUCKET_RATIO)).astype(int),
            -lengths,
        )
        for bucket_id in np.unique(bucket_ids).tolist():
            members = np.flatnonzero(bucket_ids == bucket_id)
            if bucket_id < 0:
                yield _ExactMatchBucket(
                    words, members, first[members], length=-bucket_id
                )
            else:
                yield _LengthBucket(
                    words, members, first[members], lengths[members], config
                )

    def _whole_items(
        self, words: _NormalizedWords, segment_matches: np.ndarray, tolerance: int
    ) -> np.ndarray:
        """Extend segment matches to item matches. A segment locates its item within `tolerance` plus the allowed edits."""
        doc_idx, segment_idx, edits, stop = segment_matches.T
        item_idx = self.item_of[segment_idx]
        is_full_item = self.pieces[item_idx] == 1
        margin = self.allowed[item_idx] + tolerance
        matches = [np.stack([doc_idx, item_idx, edits, stop], axis=1)[is_full_item]]
        approx_start = (stop - self.piece_ends[segment_idx]) // margin * margin
        regions = np.stack(
            [
                doc_idx,
                item_idx,
                approx_start - margin,
                approx_start + self.lengths[item_idx] + 2 * margin,
            ],
            axis=1,
        )
        for doc_idx, item_idx, *region_bounds in np.unique(
            regions[~is_full_item], axis=0
        ):
            start, stop = np.clip(region_bounds, *words.bounds[doc_idx : doc_idx + 2])
            item_hashes = self.hashes[
                None, self.bounds[item_idx] : self.bounds[item_idx + 1]
            ]
            (edits,), (end,) = substring_edit_distances(
                item_hashes, self.lengths[[item_idx]], words.hashes[None, start:stop]
            )
            if edits <= self.allowed[item_idx]:
                matches.append([[doc_idx, item_idx, edits, start + end]])
        return np.concatenate(matches)

    def _closest(
        self, chunk: pa.RecordBatch, words: Words, sorted_matches: np.ndarray
    ) -> pa.RecordBatch:
        doc_idx, item_idx, edits, stop = sorted_matches[
            np.unique(sorted_matches[:, :2], axis=0, return_index=True)[1]
        ].T
        ids = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "item_id": self.item_ids.take(item_idx),
        }
        counts = {
            "item_words": self.lengths[item_idx].astype(np.int32),
            "edits": edits.astype(np.int32),
        }
        return pa.record_batch(ids | counts | {"end": words.spans(stop - 1, stop)[1]})

    @staticmethod
    def _slots(words: Words) -> np.ndarray:
        return words.grams(_NGRAM_SIZE).view(np.int64) & (_NGRAM_SLOTS - 1)
