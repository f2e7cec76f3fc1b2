"""Sequence packing for training data using sum-of-squares bin packing (Csirik et al. 2006)."""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from marketloom.llm.corpus import deduplicate_by_id, select_texts
from marketloom.llm.text import counts_to_offsets, offsets_to_run_ids, ranges
from marketloom.llm.tokens import (
    Vocabulary,
    coalesce_small_splits,
    concat_with_separator,
)
from marketloom.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    shard_pieces: int = 50_000,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, splitting only those that exceed it.

    Each document is tokenized and terminated with `end_id`, so a null or empty text yields one token.
    Pieces are hash-partitioned into shards of about `shard_pieces` rows, and each shard is packed by
    length alone, with ties broken by ascending id. Null and duplicate ids are handled by
    `deduplicate_by_id`.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (checksum of the token ids as
    little-endian 32-bit integers), sequence_id, offset and, if `with_ids` is set, ids. Empty input
    returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = partial(_tokenize_and_split, vocabulary, end_id, capacity, with_ids)
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    pieces_df = materialize(
        coalesce_small_splits(deduplicate_by_id(select_texts(docs))).mapInArrow(
            split_fn, schema
        )
    )
    shard_id = pmod(
        xxhash64("doc_id", "piece"), lit(pieces_df.count() // shard_pieces + 1)
    )
    shards = pieces_df.drop("ids").withColumn("shard", shard_id).groupBy("shard")
    placements_df = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity),
        f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}",
    )
    return (
        placements_df.join(
            pieces_df.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
        )
        if with_ids
        else placements_df
    )


def assemble_sequences(placements_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces with token ids into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        placements_df.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def bin_pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin index and offset.

    Each item goes into the bin that minimizes the sum of N(g)^2, where N(g) is the number of open bins
    with remaining capacity (gap) g. Ties go to the fullest bin. This keeps gaps of all sizes available
    for exact fits.
    """
    # Change in the sum when a bin is removed from or added to a gap size. Full and unopened bins aren't counted.
    remove_delta = np.full(capacity + 1, np.inf)
    add_delta = np.ones(capacity + 1)
    remove_delta[capacity] = add_delta[0] = 0
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    num_bins = 0
    for i, length in enumerate(lengths):
        new_gap = int(
            np.argmin(remove_delta[length:] + add_delta[: capacity + 1 - length])
        )
        old_gap = new_gap + length
        bin_id = num_bins if old_gap == capacity else bins_by_gap[old_gap].pop()
        num_bins += old_gap == capacity
        bins_by_gap[new_gap].append(bin_id)
        bins[i], offsets[i] = bin_id, capacity - old_gap
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[gap])
            remove_delta[gap], add_delta[gap] = (
                1 - 2 * count if count else np.inf
            ), 2 * count + 1
    return bins, offsets


def _tokenize_and_split(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, token_ids in vocabulary.encode(batches):
        tokens, doc_offsets = concat_with_separator(token_ids, end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = offsets_to_run_ids(counts_to_offsets(piece_counts))
        piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_idx] + piece_idx * capacity, len(tokens)
        )
        little_endian = tokens.astype("<i4", copy=False)
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": pa.array(
                [
                    zlib.crc32(little_endian[a:b])
                    for a, b in pairwise(piece_offsets.tolist())
                ],
                pa.int64(),
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32), tokens
            )
        yield pa.record_batch(columns)


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    sorted_shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bins, offsets = bin_pack_sum_of_squares(
        sorted_shard["length"].to_pylist(), capacity
    )
    sequence_ids = sorted_shard["shard"].to_numpy() << 32 | bins
    return (
        sorted_shard.drop_columns("shard")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )
