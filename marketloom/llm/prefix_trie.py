"""Prefix trie over conversations, with the tokens saved by storing or serving each shared prefix once.

Texts are never shuffled: each turn is encoded as 128 bits of its SHA-256 plus its size. Conversations
are range-partitioned and sorted by that encoding, then split into bounded-size shards, so a common
prefix spans many shards. Each shard dictionary-encodes its turns and builds a ternary search tree.
Only nodes on a shard's first and last path can appear in another shard, so only those are merged.

Long conversations are split into segments (see `stretches`), each under a node for its prefix hash.
These subtries are aggregated first, so each segment can carry the leaf count and savings below its end.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    sha2,
    spark_partition_id,
    when,
)

from marketloom.functions.columns import aggregate
from marketloom.llm.stretches import TURN_DTYPE, split_into_segments, with_suffix_sums
from marketloom.llm.ternary_tree import ROOT, TernaryTree
from marketloom.llm.text import counts_to_offsets, slice_by_bytes
from marketloom.operators.lookups import Lookup, with_group_min_max
from marketloom.sources.scratch import materialize

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# One shard's partial result for a node. Boundary nodes are keyed by `prefix`; their children reference it as `anchor`.
_PARTIAL_NODE_SCHEMA = (
    "shard long, prefix binary, anchor binary, conv_id long, stretch long, level long, parent_conv_id long, "
    f"tokens long, {', '.join(f'{name} long' for name in _TOTAL_COLUMNS)}, ends array<long>"
)
# The `level` of the prefix-hash nodes. Turns are below it, and above it is a single synthetic root.
_STEM = 1


class PrefixTrie(NamedTuple):
    """A trie of turn prefixes. Each node is keyed by its `depth` and the smallest `conv_id` with that prefix.

    `nodes` also has parent_conv_id (null at the root), n_convs (conversations with the prefix), n_children,
    n_leaves and saved_tokens (both over the subtree, including the node), and ends_sha256, the digest of
    the ascending, comma-joined ids of the conversations that end there. `endings` maps each conversation
    (`member`) to the node where it ends.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_bytes: int = 4 << 20,
    segment_length: int = 512,
) -> PrefixTrie:
    """Build the trie of `turns`, which has an integer `conv_id`, a `turn` sort key, a `role` and a `text`.

    Each node saves its last turn's `tokens` for all but one of its conversations. `tokens` must depend only
    on role and text, and defaults to the text's UTF-8 byte length. A `conv_id` in `conversations` that has
    no turns ends at the root.

    Null roles and texts are treated as empty, and rows with a null id are dropped. A null `turn` sorts first.
    Duplicate rows count as repeated turns, and ties are broken by digest, consistently across conversations.
    Other columns are ignored. Empty input yields no nodes, not even a root. Texts and conversations are
    never truncated; no record holds more than `segment_length` turns of a conversation.
    """
    if segment_length < 1:
        raise ValueError("a stretch must hold at least one turn")
    short_convs, long_conv_segments = split_into_segments(
        turns, conversations, tokens, segment_length
    )
    segments = _with_zero_descendant_totals(short_convs)
    if long_conv_segments is not None:
        segments = segments.unionByName(
            _with_descendant_totals(long_conv_segments, shard_bytes)
        )
    depth = col("stretch") * segment_length + col("level") - _STEM
    nodes, endings = (
        df.withColumn("depth", depth) for df in _build_trie_nodes(segments, shard_bytes)
    )

    # A full segment's last node is also the next segment's prefix-hash node. One row has the parent, the other the subtree.
    last_level = _STEM + segment_length
    segment_boundaries = aggregate(
        nodes.where(col("level").isin(_STEM, last_level)),
        ["conv_id", "depth"],
        parent_conv_id=f"max(if(level = {last_level}, parent_conv_id, NULL))",
        **{name: f"max({name})" for name in _TOTAL_COLUMNS},
        ends_sha256="min_by(ends_sha256, level)",
    )
    return PrefixTrie(
        nodes.where(f"level > {_STEM} AND level < {last_level}")
        .select(segment_boundaries.columns)
        .union(segment_boundaries),
        endings.where(f"level < {last_level}").select(
            explode("ends").alias("member"), "conv_id", "depth"
        ),
    )


def _with_zero_descendant_totals(stretches: DataFrame) -> DataFrame:
    return stretches.selectExpr("*", "0L AS leaves_beyond", "0L AS saved_beyond")


def _with_descendant_totals(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add the totals of later segments' subtries, propagating each to its ancestors via its smallest conv_id."""
    nodes, _ = _build_trie_nodes(
        _with_zero_descendant_totals(segments.where("stretch > 0")), shard_bytes
    )
    subtrie_roots = nodes.where(col("level") == _STEM).select(
        "conv_id", "stretch", "n_leaves", "saved_tokens"
    )
    return with_suffix_sums(
        segments.join(subtrie_roots, ["conv_id", "stretch"], "left"),
        leaves_beyond="coalesce(n_leaves - 1, 0)",
        saved_beyond="coalesce(saved_tokens, 0)",
    )


def _build_trie_nodes(
    stretches: DataFrame, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trie nodes, keyed by conv_id, stretch and level, and lists of the ids whose paths end at each."""
    num_partitions = int(
        stretches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = stretches.repartitionByRange(num_partitions, "path", "conv_id")
    ordered = partitioned.sortWithinPartitions("path", "conv_id").withColumn(
        "range", spark_partition_id()
    )
    partial_nodes = materialize(
        ordered.mapInArrow(partial(_build_shards, shard_bytes), _PARTIAL_NODE_SCHEMA)
    )
    interior = partial_nodes.where("prefix IS NULL")
    boundary = partial_nodes.where("prefix IS NOT NULL")

    merged = materialize(_merge_boundary_nodes(boundary))
    id_lookup = Lookup.measure(merged.select("prefix", "conv_id"))
    nodes = (
        interior.withColumn("ends_sha256", sha2(_concat_ids("ends"), 256))
        .select(merged.columns)
        .union(merged)
    )
    boundary_children = nodes.where("anchor IS NOT NULL").drop("parent_conv_id")
    linked = nodes.where("anchor IS NULL").unionByName(
        id_lookup.named("anchor", "parent_conv_id").join_skewed(boundary_children)
    )
    return linked, interior.unionByName(
        id_lookup.join_skewed(boundary.where("size(ends) > 0").drop("conv_id"))
    )


def _build_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["path"], shard_bytes)
    )
    for shard_index, shard in enumerate(shards):
        columns = _build_shard_nodes(shard)
        shard_ids = np.full(
            len(columns["level"]), shard["range"][0].as_py() << 32 | shard_index
        )
        yield pa.record_batch({"shard": shard_ids} | columns)


def _build_shard_nodes(shard: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
    """Build every `_PARTIAL_NODE_SCHEMA` column except `shard` for a batch of consecutive segments."""
    paths = shard["path"].to_pylist()
    conv_ids = shard["conv_id"].to_numpy()
    dictionary, turn_ids = np.unique(
        np.frombuffer(b"".join(paths), f"S{TURN_DTYPE.itemsize}"), return_inverse=True
    )
    offsets, turn_ids = (
        counts_to_offsets(
            [len(path) // TURN_DTYPE.itemsize for path in paths]
        ).tolist(),
        turn_ids.tolist(),
    )
    tree = TernaryTree([turn_ids[start:end] for start, end in pairwise(offsets)])
    tokens = np.append(dictionary.view(TURN_DTYPE)["tokens"], 0)[tree.symbol]

    def reduce_by_end_node(ufunc: np.ufunc, column: str, initial: int = 0) -> list[int]:
        values = np.full(len(tree), initial)
        ufunc.at(values, tree.ends, shard[column].to_numpy())
        return values.tolist()

    end_counts = np.bincount(tree.ends, minlength=len(tree))
    parents, levels, segment_indices, min_conv_ids, *totals = _accumulate(
        tree,
        tokens.tolist(),
        stretches=reduce_by_end_node(np.maximum, "stretch"),
        smallest=reduce_by_end_node(np.minimum, "conv_id", conv_ids.max()),
        members=end_counts.tolist(),
        leaves=reduce_by_end_node(np.add, "leaves_beyond"),
        saved=reduce_by_end_node(np.add, "saved_beyond"),
    )

    prefixes = [None] * len(tree)
    for path, node in ((paths[0], tree.ends[0]), (paths[-1], tree.ends[-1])):
        for prefix in reversed(_prefix_digests(path)):
            prefixes[node], node = prefix, parents[node]
    prefixes = pa.array(prefixes, pa.binary())
    ids_by_end_node = conv_ids[np.argsort(tree.ends, kind="stable")]
    return {
        "prefix": prefixes,
        "anchor": prefixes.take(pa.array(parents, mask=levels == 0)),
        "conv_id": min_conv_ids,
        "stretch": segment_indices,
        "level": levels,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=levels == 0),
        "tokens": tokens,
        **dict(zip(_TOTAL_COLUMNS, totals)),
        "ends": pa.ListArray.from_arrays(
            counts_to_offsets(end_counts).astype(np.int32), ids_by_end_node
        ),
    }


def _accumulate(
    tree: TernaryTree,
    tokens: list[int],
    stretches: list[int],
    smallest: list[int],
    members: list[int],
    leaves: list[int],
    saved: list[int],
) -> np.ndarray:
    """Iteratively roll up end-node values into rows of parent, level, segment, min conv_id and `_TOTAL_COLUMNS`."""
    parents, levels, child_counts = ([0] * len(tree) for _ in range(3))
    top_down = list(tree.walk())
    for node, parent in top_down:
        parents[node], levels[node] = parent, levels[parent] + 1
    for node, parent in reversed(top_down):
        leaves[node] += not child_counts[node]
        saved[node] += (members[node] - 1) * tokens[node]
        members[parent] += members[node]
        child_counts[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        stretches[parent], smallest[parent] = stretches[node], min(
            smallest[parent], smallest[node]
        )
    return np.array(
        [parents, levels, stretches, smallest, members, child_counts, leaves, saved],
        np.int64,
    )


def _prefix_digests(path: bytes) -> list[bytes]:
    """Return a digest of each prefix of the path, starting with the empty prefix."""
    digests = [bytes(16)]
    for start in range(0, len(path), TURN_DTYPE.itemsize):
        digests.append(
            hashlib.sha256(
                digests[-1] + path[start : start + TURN_DTYPE.itemsize]
            ).digest()[:16]
        )
    return digests


def _merge_boundary_nodes(boundary: DataFrame) -> DataFrame:
    """Merge partial nodes into one row per boundary node, first correcting their totals to be additive.

    If the node is also in an earlier shard, the partial saves its first conversation's tokens too, and does
    not count as a new child of its parent. If it is also in a later shard, that shard counts the leaf.
    """
    with_shard_range = with_group_min_max(boundary.drop("ends"), "prefix", "shard")
    in_earlier_shard = col("least") < col("shard")
    in_later_shard = col("shard") < col("greatest")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("level"))

    def sum_along_path(on_path: Column, amount: Column | int) -> Column:
        return when(
            on_path, F.sum(when(on_path, amount)).over(bottom_up_window)
        ).otherwise(0)

    corrections = {
        "saved_tokens": col("saved_tokens")
        + sum_along_path(in_earlier_shard, col("tokens")),
        "n_children": col("n_children")
        - (sum_along_path(in_earlier_shard, 1) > 1).cast("long"),
        "n_leaves": col("n_leaves")
        - sum_along_path(in_later_shard, (col("n_children") == 0).cast("long")),
    }
    mins = {name: f"min({name})" for name in ("conv_id", "stretch", "parent_conv_id")}
    sums = {name: f"sum({name})" for name in _TOTAL_COLUMNS}
    merged = aggregate(
        with_shard_range.withColumns(corrections),
        ["prefix", "anchor", "level"],
        **mins,
        **sums,
    )

    id_lists = boundary.where("size(ends) > 0").select(
        "prefix", "shard", _concat_ids("ends").cast("binary").alias("ids")
    )
    ordered = id_lists.repartition("prefix").sortWithinPartitions("prefix", "shard")
    digests = ordered.mapInArrow(_hash_id_lists, "prefix binary, ends_sha256 string")
    return merged.join(digests, "prefix", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _concat_ids(column: str) -> Column:
    return array_join(col(column).cast("array<string>"), ",")


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's ids. SHA-256 is sequential, so they are streamed shard by shard rather than held in memory."""
    id_lists = (
        (prefix.as_py(), ids)
        for batch in batches
        for prefix, ids in zip(batch["prefix"], batch["ids"])
    )
    digests = {}
    for prefix, group in groupby(id_lists, itemgetter(0)):
        digest = hashlib.sha256(next(group)[1].as_py())
        for _, ids in group:
            digest.update(b"," + ids.as_py())
        digests[prefix] = digest.hexdigest()
    if digests:
        yield pa.record_batch(
            {"prefix": list(digests), "ends_sha256": list(digests.values())}
        )
