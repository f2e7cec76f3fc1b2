"""Clustering of similar texts by MinHash signature, without enumerating all pairs in an LSH bucket.

Identical shingle sets are deduplicated first. The smallest item of each band bucket is its pivot, and the
others are assigned to it, so two items that share a bucket either have the same pivot or one is the other's
pivot. The first pass compares each item with its pivot, which already connects most of a duplicate cluster.
The second compares items with the same pivot only across components. Every candidate pair is therefore
either checked or transitively connected, regardless of bucket size.

Comparisons run in tiles of bounded weight. Odd sketches prefilter each tile before the texts are joined,
and every edge is verified against the full shingle sets.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketloom.llm.components import connected_components, relabel_components
from marketloom.llm.corpus import join_by_id
from marketloom.llm.minhash import MinHash
from marketloom.llm.text import counts_to_offsets, chunk_batches
from marketloom.operators.lookups import Lookup, with_group_min_max
from marketloom.session import run_concurrently
from marketloom.sources.scratch import materialize

# An item's weight is its shingle count plus a fixed overhead. A tile is two blocks: about a thousand
# short texts, or half a million words.
BLOCK_WEIGHT = 1 << 18
_ITEM_WEIGHT = 512
# Above this many components per pivot, counting shared shingles is cheaper than replicating sketches to tiles.
CROWD_COMPONENTS = 1000


def cluster_similar_items(
    items: DataFrame, load_texts: Callable[[Lookup], DataFrame], scheme: MinHash
) -> DataFrame:
    """Return `items` without the hash columns, adding the smallest item of each cluster as `component`.

    `items` is a materialized table with a unique integer `item` and the columns of `minhash.SIGNATURE_SCHEMA`.
    `load_texts` returns (item, text) for a lookup of items. Items with no shingles remain singletons.
    """
    non_empty = items.where("size > 0")
    exact_duplicates = Lookup.store(
        _assign_pivots(non_empty.select("item", col("fingerprint").alias("bucket")))
    )
    entries = join_by_id(non_empty, exact_duplicates, "anti").select(
        "item", explode("bands").alias("bucket")
    )
    assignments = materialize(_assign_pivots(entries).distinct())
    pivot_groups = assignments.union(assignments.select("pivot", "pivot").distinct())

    candidates = Lookup.store(pivot_groups.select("item").distinct())
    sketches, texts = run_concurrently(
        items.sparkSession,
        lambda: Lookup.store(
            join_by_id(items, candidates, "semi").select("item", "size", "sketch")
        ),
        lambda: Lookup.store(load_texts(candidates)),
    )

    def find_components(members: DataFrame) -> Lookup:
        tiles = _partition_by_tile(_tiles(sketches.join(members)))
        prefiltered = tiles.mapInArrow(partial(_screen, scheme), tiles.schema)
        edges = _partition_by_tile(texts.join(prefiltered)).mapInArrow(
            partial(_verify_candidates, scheme), "one long, other long"
        )
        return connected_components(edges)

    first_pass = find_components(
        pivot_groups.withColumns(
            {"component": col("item"), "side": col("item") == col("pivot")}
        )
    )
    relabelled = relabel_components(
        assignments.withColumn("component", col("item")), first_pass
    )
    second_pass = find_components(_assign_sides(relabelled, texts, scheme))
    singletons = items.drop("fingerprint", "bands", "sketch").withColumn(
        "component", col("item")
    )
    return relabel_components(singletons, exact_duplicates, first_pass, second_pass)


def _assign_pivots(entries: DataFrame) -> DataFrame:
    """Map (item, bucket) to (item, pivot), where the pivot is the bucket's smallest item. Self-pairs are dropped."""
    return (
        with_group_min_max(entries, "bucket", "item")
        .where("item > least")
        .selectExpr("item", "least AS pivot")
    )


def _assign_sides(assignments: DataFrame, texts: Lookup, scheme: MinHash) -> DataFrame:
    """Give items that may gain an edge a `side` (usually their component) within which no comparison is needed.

    Shared boilerplate creates hot buckets of otherwise unrelated texts. For their members, the fraction of
    shingles that also occur in another component is computed in linear time. With a threshold of t, both
    texts of a similar pair need a fraction of at least t, and the shorter one at least 2t / (1 + t). Items
    below the first bound are pruned, and all those below the second share one side. No edges are lost.
    """

    def side_key(is_low_overlap: Column) -> Column:
        return struct(
            is_low_overlap.alias("aloof"),
            when(is_low_overlap, 0).otherwise(col("component")).alias("component"),
        )

    component_counts = assignments.groupBy("pivot").agg(
        count_distinct("component").alias("components")
    )
    hot_pivots = Lookup.store(
        component_counts.where(col("components") > CROWD_COMPONENTS).select("pivot")
    )
    if not hot_pivots.count:
        return assignments.withColumn("side", side_key(lit(False)))
    hot_assignments = materialize(hot_pivots.join_skewed(assignments, "semi"))
    members = texts.join(hot_assignments.select("item", "component").distinct())
    shingles = materialize(
        members.mapInArrow(
            partial(_explode_shingles, scheme),
            "item long, component long, shingle long",
        )
    )
    component_ranges = with_group_min_max(shingles, "shingle", "component")
    overlap_ratios = component_ranges.groupBy("item").agg(
        expr("count_if(least < greatest) / count(*) AS shared")
    )
    eligible_items = Lookup.store(
        overlap_ratios.where(col("shared") >= scheme.threshold - 1e-6)
    )
    is_low_overlap = (
        col("shared") < 2 * scheme.threshold / (1 + scheme.threshold) - 1e-6
    )
    hot_candidates = (
        eligible_items.join(hot_assignments)
        .withColumn("side", side_key(is_low_overlap))
        .drop("shared")
    )
    return (
        hot_pivots.join_skewed(assignments, "anti")
        .withColumn("side", side_key(lit(False)))
        .unionByName(hot_candidates)
    )


def _explode_shingles(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingle_sets = scheme.shingle_sets(chunk["text"])
        exploded = chunk.select(["item", "component"]).take(
            np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        )
        yield exploded.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each pivot's members across tiles so that any two with a different `side` share a tile.

    The side with the largest weight is `passive`: its blocks are paired only with those of other sides.
    The cost of a large duplicate cluster with a few outliers is therefore linear in its size.
    """
    side_weights = members.groupBy("pivot", "side").agg(
        F.sum(col("size") + _ITEM_WEIGHT).alias("weight")
    )
    totals = side_weights.groupBy("pivot").agg(
        F.max(struct("weight", "side")).alias("top"), F.sum("weight").alias("all")
    )
    plans = totals.where("all > top.weight").select(
        "pivot",
        col("top.side").alias("passive_side"),
        ceil((col("all") - col("top.weight")) / BLOCK_WEIGHT).alias("active_blocks"),
        ceil(col("top.weight") / BLOCK_WEIGHT).alias("passive_blocks"),
    )
    is_passive = col("side") == col("passive_side")
    active_blocks = col("active_blocks")
    passive_blocks = col("passive_blocks")
    item_hash = xxhash64("item")
    block = when(is_passive, active_blocks + pmod(item_hash, passive_blocks)).otherwise(
        pmod(item_hash, active_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(is_passive, active_blocks).otherwise(active_blocks + passive_blocks) - 1,
    )
    replicated = (
        Lookup.store(plans)
        .join_skewed(members)
        .withColumn("other", explode(array_remove(other_blocks, block)))
    )
    tile = xxhash64("pivot", least(block, "other"), greatest(block, "other"))
    return replicated.select(
        tile.alias("tile"), "item", "component", is_passive.alias("passive"), "sketch"
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(num_partitions, "tile").sortWithinPartitions("tile")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by tile so that no tile is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start or (
            buffered and buffered[-1]["tile"][-1].as_py() != tiles[0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


class _Tile:
    """The members of one tile; `rows` is their slice of the record batch."""

    def __init__(self, scheme: MinHash, rows: slice, columns: list[np.ndarray]) -> None:
        self.scheme, self.rows = scheme, rows
        self.sketches, self.components, is_passive = (
            column[rows] for column in columns
        )
        self.active = np.flatnonzero(~is_passive).tolist()
        self._waiting = np.ones(len(is_passive), bool)

    @classmethod
    def all_in(cls, scheme: MinHash, batch: pa.RecordBatch) -> Iterator["_Tile"]:
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint64
        ).reshape(len(batch), -1)
        columns = [sketches, np.array(batch["component"]), np.array(batch["passive"])]
        offsets = np.unique(batch["tile"].to_numpy(), return_index=True)[1].tolist()
        return (
            cls(scheme, slice(start, end), columns)
            for start, end in pairwise([*offsets, len(batch)])
        )

    def visit(self, member: int) -> np.ndarray:
        """Mark `member` as visited and return the unvisited members of other components with similar sketches."""
        self._waiting[member] = False
        candidates = np.flatnonzero(
            self._waiting & (self.components != self.components[member])
        )
        return candidates[
            self.scheme.estimate(self.sketches[candidates], self.sketches[member])
            >= self.scheme.lowest_estimate
        ]

    def links(self, shingle_sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest connecting the components that contain similar shingle sets."""
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
        shingle_mask = np.zeros(len(shingles), bool)
        for member in self.active:
            candidates = self.visit(member)
            if not len(candidates):
                continue
            shingle_mask[shingle_sets[member]] = True
            is_shared = shingle_mask[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            shingle_mask[shingle_sets[member]] = False
            intersection_sizes = np.add.reduceat(
                is_shared, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self.scheme.alike(
                    intersection_sizes,
                    sizes[candidates] + sizes[member] - intersection_sizes,
                )
            ]
            component, matched_components = self.components[member], np.unique(
                self.components[matches]
            )
            self.components[np.isin(self.components, matched_components)] = component
            yield from ((component, other) for other in matched_components)


def _screen(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter to members whose odd sketches indicate a possible match within their tile."""
    for batch in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(batch), bool)
        for tile in _Tile.all_in(scheme, batch):
            for member in tile.active:
                if len(candidates := tile.visit(member)):
                    is_candidate[tile.rows][np.append(candidates, member)] = True
        yield batch.filter(is_candidate)


def _verify_candidates(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(chunk_batches(batches)):
        shingle_sets = scheme.shingle_sets(batch["text"])
        edges = [
            edge
            for tile in _Tile.all_in(scheme, batch)
            for edge in tile.links(shingle_sets[tile.rows])
        ]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"one": src, "other": dst})
