"""Top-k similarity search over each filing's lines, for a concept catalogue of any size.

A small catalogue is broadcast. A large one stays distributed: filings and concepts are hash-partitioned
into blocks, and each task ranks one block of filings against one block of concepts. Both strategies are
exact. Every filing needs a shortlist for every concept, so an approximate index could not prune any pair.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline, lit

from marketloom.functions.columns import repartition_for_expansion
from marketloom.functions.vectors import as_matrix
from marketloom.operators.embeddings import (
    Encoder,
    cosine_similarity_matrix,
    cosine_similarity_column,
)
from marketloom.operators.statements import STATEMENTS
from marketloom.sources.scratch import materialize

CONCEPTS_PER_BLOCK = 1000
LINES_PER_BLOCK = 1000
# Similarities that are equal to nine decimal places are treated as ties.
_TIE_SCALE = 1e9
SIMILARITY_ORDER_SQL = f"rint(similarity * {_TIE_SCALE}D) DESC"

# Placeholder for any statement that a concept references but filings don't contain.
_ABSENT = "absent"
_TILE_KEY = ["sought_in", "line_block", "concept_block"]
_MATCHES_SCHEMA = "array<struct<statement: string, concept: string, phrase: string, similarity: double, place: int>>"


class BroadcastConcepts:
    """A broadcast catalogue of up to one block of (concept, statement, phrase) rows, with one vector per phrase."""

    def __init__(self, concepts: pa.Table, vectors: np.ndarray) -> None:
        self.statements: Sequence[str] = list(
            dict.fromkeys([*STATEMENTS, *concepts["statement"].to_pylist()])
        )
        self._concepts = concepts.append_column(
            "concept_no", pa.array(range(len(concepts)), pa.int32())
        )
        self._vectors = vectors

    def best_lines(
        self, encoded_lines: DataFrame, size: int, tasks: int = 1
    ) -> DataFrame:
        """Return the top `size` lines per filing and concept, with their rank in `place` and `vector` dropped.

        `tasks` is the minimum number of partitions used for ranking.
        """
        concepts = broadcast(encoded_lines.sparkSession.createDataFrame(self._concepts))
        lines = encoded_lines.withColumn(
            "similarities", cosine_similarity_column(self._vectors)
        ).drop("vector")
        parallelism = encoded_lines.sparkSession.sparkContext.defaultParallelism
        # Shuffle the lines once, before the join with concepts; all later steps reuse this partitioning.
        pairs = (
            lines.repartition(max(tasks, parallelism), "filing_id")
            .join(concepts, "statement")
            .selectExpr(
                "* EXCEPT (similarities, concept_no)",
                "similarities[concept_no] AS similarity",
            )
        )
        partition_sql = "PARTITION BY filing_id, statement, concept"
        ranked = pairs.selectExpr(
            "*",
            f"row_number() OVER ({partition_sql} ORDER BY {SIMILARITY_ORDER_SQL}, line_no) AS place",
        )
        return ranked.where(f"place <= {size}")


class PartitionedConcepts:
    """A catalogue of any number of (concept, statement, phrase) rows, encoded and stored only by the executors."""

    statements: Sequence[str] = (*STATEMENTS, _ABSENT)

    def __init__(self, concepts: DataFrame, encoder: Encoder) -> None:
        target_statement_sql = (
            f"if(statement IN {STATEMENTS}, statement, '{_ABSENT}') AS sought_in"
        )
        self._concepts = materialize(
            encoder(concepts, "phrase").selectExpr("*", target_statement_sql)
        )
        self._blocks = self._concepts.count() // CONCEPTS_PER_BLOCK + 1

    def best_lines(
        self, encoded_lines: DataFrame, size: int, tasks: int = 1
    ) -> DataFrame:
        """Return the same rows as `BroadcastConcepts.best_lines`. Each task emits only its shortlisted pairs."""
        materialized_lines = materialize(
            encoded_lines.withColumnRenamed("statement", "sought_in")
        )
        block_counts = {
            "line_block": materialized_lines.count() // LINES_PER_BLOCK + 1,
            "concept_block": self._blocks,
        }

        def replicate_to_tiles(
            rows: DataFrame, key: str, hash_column: str, replica_column: str
        ) -> DataFrame:
            tiled = rows.selectExpr(
                "*",
                f"pmod(xxhash64({key}), {block_counts[hash_column]}) AS {hash_column}",
                f"explode(sequence(0L, {block_counts[replica_column] - 1})) AS {replica_column}",
            )
            return repartition_for_expansion(tiled, *_TILE_KEY, at_least=tasks)

        lines = replicate_to_tiles(
            materialized_lines, "filing_id", "line_block", "concept_block"
        ).groupBy(*_TILE_KEY)
        concepts = replicate_to_tiles(
            repartition_for_expansion(self._concepts, "concept"),
            "concept",
            "concept_block",
            "line_block",
        )
        schema = (
            materialized_lines.drop("vector")
            .withColumn("matches", lit(None).cast(_MATCHES_SCHEMA))
            .schema
        )
        ranked = lines.cogroup(concepts.groupBy(*_TILE_KEY)).applyInArrow(
            lambda left, right: _rank_tile(left, right, size), schema
        )
        line_columns = materialized_lines.drop("vector", "sought_in").columns
        matched = ranked.select(*line_columns, inline("matches"))
        return matched.select(
            "statement", *line_columns, "concept", "phrase", "similarity", "place"
        )


def _rank_tile(lines: pa.Table, concepts: pa.Table, size: int) -> pa.Table:
    """Add `matches`: the concepts for which a line ranks in its statement's top `size`. Requires complete statements."""
    lines = lines.sort_by([("filing_id", "ascending"), ("line_no", "ascending")])
    similarities = cosine_similarity_matrix(
        as_matrix(lines["vector"]), as_matrix(concepts["vector"])
    )
    sort_keys = -np.rint(similarities * _TIE_SCALE)
    ranks = np.zeros(similarities.shape, np.int32)
    filing_offsets = np.unique(lines["filing_id"].to_numpy(), return_index=True)[1]
    for start, stop in pairwise([*filing_offsets, len(lines)]):
        top_indices = sort_keys[start:stop].argsort(axis=0, kind="stable")[:size]
        np.put_along_axis(
            ranks[start:stop],
            top_indices,
            np.arange(1, len(top_indices) + 1)[:, None],
            axis=0,
        )

    match_indices = np.nonzero(ranks)
    matches = concepts.select(["statement", "concept", "phrase"]).take(match_indices[1])
    matches = matches.append_column(
        "similarity", pa.array(similarities[match_indices], from_pandas=True)
    )
    matches = matches.append_column("place", pa.array(ranks[match_indices]))
    match_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    matches_per_line = pa.ListArray.from_arrays(
        match_indices[0].searchsorted(np.arange(len(lines) + 1)).astype(np.int32),
        match_structs,
    )
    return lines.drop_columns(["vector", "line_block", "concept_block"]).append_column(
        "matches", matches_per_line
    )
