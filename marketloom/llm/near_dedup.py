"""Near-duplicate detection: MinHash LSH candidate generation, odd sketch prefiltering and exact Jaccard verification."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketloom.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from marketloom.llm.linking import cluster_similar_items
from marketloom.llm.minhash import SIGNATURE_SCHEMA, MinHash
from marketloom.llm.text import Words, chunk_batches
from marketloom.sources.scratch import materialize


def find_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Words are split on ASCII whitespace, with A-Z lower-cased. Returns one row per ID: doc_id,
    n_shingles, component_id (the cluster's smallest ID) and kept. Texts are never truncated. A text
    shorter than a shingle counts as one shingle, and one that is null or has no words is a singleton cluster.
    Null and duplicate IDs are handled by `deduplicate_by_id`. Empty input returns an empty result.
    """
    return _cluster_documents(deduplicate_by_id(select_texts(docs)), scheme)


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest ID in each `find_near_duplicates` cluster, preserving all columns of `docs`."""
    unique_docs = deduplicate_by_id(docs)
    return exclude_ids(
        unique_docs,
        _cluster_documents(select_texts(unique_docs), scheme).where(~col("kept")),
    )


def _cluster_documents(docs: DataFrame, scheme: MinHash) -> DataFrame:
    items = docs.withColumnRenamed("doc_id", "item")
    signatures = materialize(
        items.mapInArrow(
            partial(_compute_signatures, scheme), f"item long, {SIGNATURE_SCHEMA}"
        )
    )
    return cluster_similar_items(
        signatures, lambda item_ids: join_by_id(items, item_ids, "semi"), scheme
    ).select(
        col("item").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        (col("item") == col("component")).alias("kept"),
    )


def _compute_signatures(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        yield pa.record_batch(
            {
                "item": chunk["item"],
                **scheme.sign(words, words.bounds[:-1], words.bounds[1:]),
            }
        )
