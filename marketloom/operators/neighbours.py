"""Approximate nearest-neighbour text search by cosine similarity, for when neither table can be broadcast.

Indexed vectors are partitioned into cells around centroids (an inverted file index; Jégou, Douze and
Schmid, 2011), and each query probes only its nearest cells. The probe count is calibrated by running
a brute-force search for trial queries and checking which cells contain their true neighbours.
Large cells are split into blocks on both sides, so that no task gets more than one block of each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, explode, xxhash64

from marketloom.functions.columns import aggregate, repartition_for_expansion
from marketloom.functions.numbers import finite_or_null
from marketloom.functions.vectors import as_lists, as_matrix
from marketloom.sources.scratch import materialize

_PAIR_SCHEMA = "text string, neighbour string, cell int, similarity double"
_TILE_KEY = ["cell", "query_block", "indexed_block"]
_KMEANS_ITERATIONS = 10
# Maximum number of similarity scores held in memory at once.
_MAX_MATRIX_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class NeighbourSearchConfig:
    # Target recall: the fraction of the trial queries' true neighbours that the probed cells must contain.
    recall: float = 0.98
    trial_queries: int = 1000
    # Maximum number of indexed vectors sampled to fit centroids. There is at most one cell per eight samples.
    fitting_sample: int = 32_768
    block_rows: int = 8192


class NeighbourSearchResult(NamedTuple):
    # Columns: text, place (1-based rank), neighbour and similarity.
    rows: DataFrame
    # Search metrics: cell count, cells probed per query, and recall on the trial queries.
    figures: dict


def find_nearest_neighbours(
    queries: DataFrame,
    indexed: DataFrame,
    k: int,
    config: NeighbourSearchConfig = NeighbourSearchConfig(),
) -> NeighbourSearchResult:
    """Find the `k` nearest indexed texts per query, or all if there are fewer. Both inputs have columns (text, vector).

    Texts must be unique within each table. Rows with a null, zero or non-finite vector are dropped.
    Similarity scores are exact, and ties are broken by text.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Among texts with the same normalised vector, only the first k can appear in a result.
    ranked = _normalise_vectors(indexed).selectExpr(
        "*", "row_number() OVER (PARTITION BY vector ORDER BY text) AS copy"
    )
    queries, indexed = materialize(_normalise_vectors(queries)), materialize(
        ranked.where(f"copy <= {k}").drop("copy")
    )
    # Deduplicate the second trial set by vector, so that a frequent vector can't mask poor recall on the others.
    distinct_queries = materialize(aggregate(queries, ["vector"], text="min(text)"))
    trial_sets = [
        _sample_by_hash(df, config.trial_queries) for df in (queries, distinct_queries)
    ]
    sample = _sample_by_hash(indexed, config.fitting_sample)
    if not (len(trial_sets[0]) and len(sample)):
        return NeighbourSearchResult(
            _keep_top_k_pairs(
                queries.sparkSession.createDataFrame([], _PAIR_SCHEMA), k
            ).drop("cell"),
            {"cells": 0},
        )

    centroids = _fit_centroids(
        as_matrix(sample["vector"]),
        min(math.isqrt(indexed.count()), len(sample) // 8 + 1),
    )
    indexed = materialize(indexed.withColumn("cell", _nearest_cells(centroids, 1)[0]))
    cell_sizes = np.zeros(len(centroids), int)
    for cell, size in indexed.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    required_probes = [
        _count_required_probes(trials, indexed, centroids, k) for trials in trial_sets
    ]
    probes_for_recall = max(
        np.quantile(counts, config.recall, method="higher")
        for counts in required_probes
    )
    # Probe enough cells that even the smallest hold k vectors in total, or a query could return too few results.
    num_probes = int(
        min(
            max(probes_for_recall, np.sort(cell_sizes).cumsum().searchsorted(k) + 1),
            len(centroids),
        )
    )
    recall = min(float((counts <= num_probes).mean()) for counts in required_probes)

    probes = queries.withColumn("cell", explode(_nearest_cells(centroids, num_probes)))
    sides = (
        repartition_for_expansion(side, *_TILE_KEY).groupBy(*_TILE_KEY)
        for side in _tiles(probes, indexed, config.block_rows)
    )
    pairs = (
        next(sides)
        .cogroup(next(sides))
        .applyInArrow(lambda left, right: _closest(left, right, k), _PAIR_SCHEMA)
    )
    metrics = {
        "cells": len(centroids),
        "cells_visited": num_probes,
        "trial_recall": recall,
    }
    return NeighbourSearchResult(_keep_top_k_pairs(pairs, k).drop("cell"), metrics)


def _normalise_vectors(encoded: DataFrame) -> DataFrame:
    with_norm = encoded.selectExpr(
        "text",
        "vector",
        "sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2))) AS norm",
    )
    return with_norm.where(f"{finite_or_null('norm')} > 0").selectExpr(
        "text", "transform(vector, x -> x / norm) AS vector"
    )


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Sample up to `size` rows by text hash, in hash order. Prefiltering keeps the sort small."""
    prefiltered = df.where(
        f"pmod(xxhash64(text), {max(df.count(), 1)}) < {2 * size + 30}"
    )
    return prefiltered.orderBy(xxhash64("text")).limit(size).toArrow()


def _fit_centroids(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first `num_cells` vectors."""
    centroids = vectors[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_top_k(vectors, centroids, 1)[0][:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _find_top_k(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each vector's `k` nearest candidates, unsorted."""
    k = min(k, len(candidates))
    batch_size = max(_MAX_MATRIX_ELEMENTS // len(candidates), 1)
    results = []
    for start in range(0, len(vectors), batch_size):
        similarities = vectors[start : start + batch_size] @ candidates.T
        indices = similarities.argpartition(-k, axis=1)[:, -k:].astype(np.int32)
        results.append((indices, np.take_along_axis(similarities, indices, axis=1)))
    return tuple(map(np.concatenate, zip(*results)))


def _nearest_cells(centroids: np.ndarray, num_cells: int) -> Column:
    @arrow_udf("array<int>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        return as_lists(
            _find_top_k(as_matrix(vectors, centroids.shape[1]), centroids, num_cells)[0]
        )

    return find_cells("vector")


def _closest(queries: pa.Table, indexed_block: pa.Table, k: int) -> pa.Table:
    """Pair each query with its `k` nearest neighbours in `indexed_block`, as `_PAIR_SCHEMA` rows."""
    indices = np.empty((0, 0), int)
    similarities = np.empty(0)
    if len(queries) and len(indexed_block):
        indices, similarities = _find_top_k(
            as_matrix(queries["vector"]), as_matrix(indexed_block["vector"]), k
        )
    neighbours = indexed_block.select(["text", "cell"]).take(indices.ravel())
    texts = queries["text"].take(np.arange(len(indices)).repeat(indices.shape[1]))
    return pa.table(
        [texts, *neighbours.columns, similarities.ravel()],
        ["text", "neighbour", "cell", "similarity"],
    )


def _keep_top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY text ORDER BY similarity DESC, neighbour) AS place"
    return pairs.selectExpr("text", rank_expr, "neighbour", "cell", "similarity").where(
        f"place <= {k}"
    )


def _count_required_probes(
    trials: pa.Table, indexed: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Count the cells each trial query must probe to find each of its true neighbours."""
    exact_pairs = _keep_top_k_pairs(
        indexed.mapInArrow(partial(_brute_force_search, trials, k), _PAIR_SCHEMA), k
    ).collect()
    cell_scores = dict(
        zip(trials["text"].to_pylist(), as_matrix(trials["vector"]) @ centroids.T)
    )
    return np.array(
        [
            (cell_scores[pair.text] >= cell_scores[pair.text][pair.cell]).sum()
            for pair in exact_pairs
        ]
    )


def _brute_force_search(
    trials: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _closest(trials, pa.table(batch), k).to_batches()


def _tiles(probes: DataFrame, indexed: DataFrame, block_rows: int) -> list[DataFrame]:
    """Add `_TILE_KEY` columns to both sides, hashing each row to one block and replicating it per block of the other side."""
    block_count_expr = f"int(ceil(count(*) / {block_rows}))"
    block_counts = aggregate(probes, ["cell"], query_blocks=block_count_expr).join(
        aggregate(indexed, ["cell"], indexed_blocks=block_count_expr), "cell"
    )
    # Safe to collect: there is one row per cell, and the fitting sample size bounds the cell count.
    block_counts = block_counts.toArrow()

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(block_counts)), "cell"
        ).selectExpr(
            *("text", "vector", "cell"),
            f"pmod(hash(text), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    return [
        assign_blocks(probes, "query", "indexed"),
        assign_blocks(indexed, "indexed", "query"),
    ]
