"""Connected components for graphs of any size, using min-label hooking and pointer jumping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(pairs: DataFrame) -> Lookup:
    """Return (node, root) for every non-root node, where `root` is the smallest node in its component.

    `pairs` is an edge list with two integer columns. Each iteration roughly halves the longest chain and
    is materialized, so losing an executor only recomputes part of one iteration.
    """
    edges = materialize(_orient_edges(pairs, *map(col, pairs.columns)))
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    while True:
        edges = edges.coalesce(num_partitions)
        roots = Lookup.store(edges.groupBy("node").agg(F.min("parent").alias("root")))
        joined = roots.named("parent", "grandparent").join_skewed(
            roots.join_skewed(edges), "left"
        )
        if joined.where("parent != root OR grandparent IS NOT NULL").isEmpty():
            return roots
        # Keep each node's edge to its smallest parent, and connect its other parents to that parent.
        source = when(col("parent") == col("root"), col("node")).otherwise(col("root"))
        edges = materialize(
            _orient_edges(joined, source, coalesce("grandparent", "parent")).distinct()
        )


def relabel_components(df: DataFrame, *mappings: Lookup) -> DataFrame:
    """Apply each (old, new) mapping to the `component` column in order, leaving unmapped values unchanged."""
    for mapping in mappings:
        mapped = mapping.named("component", "merged_into").join_skewed(df, "left")
        df = mapped.withColumn(
            "component", coalesce("merged_into", "component")
        ).select(df.columns)
    return df


def _orient_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
    return df.where(source != target).select(
        greatest(source, target).alias("node"), least(source, target).alias("parent")
    )
