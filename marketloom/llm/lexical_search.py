"""Exact BM25 ranking of all documents for a set of queries, using integer arithmetic.

The inverted index is partitioned by document into segments of bounded size, so neither texts nor
postings are shuffled, and very common terms cause no skew. Only document frequencies are aggregated
across the corpus. Queries are then broadcast in blocks of bounded size; each task maintains a running
top-k across its segments (see `postings`) and emits only those documents.

A term is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from marketloom.functions.columns import aggregate
from marketloom.llm.corpus import select_texts
from marketloom.llm.postings import TopKDocuments, Segment
from marketloom.llm.text import (
    BY_PUNCTUATION_LOWER,
    SPACE,
    Words,
    counts_to_offsets,
    chunk_batches,
    offsets_to_run_ids,
    ranges,
)
from marketloom.operators.embeddings import ascii_lower
from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import materialize, parquet_writer, scratch_path

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Stores an ID and length per document, a document frequency per term, and two 32-bit integers per posting.
_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<string>, counts array<long>, docs binary, tfs binary"
# Segments are large rows, so the row group size has to be checked after each one.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}
_HIT_SCHEMA = "item_id long, doc_id long, score long"
_RANKED_SCHEMA = "item_id long, rank int, doc_id long, score long"
# Number of salt buckets per query in the first stage of the top-k merge.
_NUM_MERGE_GROUPS = 64


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation k1 in tenths, and length normalisation b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie in [0, 100]"
            )

    def dampings(self, lengths: list[int], documents: int, terms: int) -> np.ndarray:
        """Return k1 * (1 - b + b * dl / avgdl) per document, in thousandths. Intermediate products may exceed 64 bits."""
        norms = [
            100 - self.b_percent + self.b_percent * length * documents // terms
            for length in lengths
        ]
        return self.k1_tenths * np.array(norms, np.int64)


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized segments, per-term document frequency `df`, non-empty document count and total token count."""

    segments: DataFrame
    frequencies: DataFrame
    documents: int
    terms: int


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Build an index for these queries only and run `search` on it."""
    return search(build_index(docs, queries), queries, k, scoring)


def build_index(
    docs: DataFrame, for_queries: DataFrame | None = None, segment_bytes: int = 16 << 20
) -> LexicalIndex:
    """Index the full texts in one scan, restricted to the terms of `for_queries` if those fit in a broadcast.

    Every row with a non-null ID is a document, so duplicate rows count separately. Null texts and texts without
    terms never match and are excluded from the statistics. Other columns are ignored, and the input may be empty.
    """
    spark, term_filter = docs.sparkSession, None
    if for_queries is not None:
        terms = Lookup.store(_query_terms(for_queries).select("term").distinct())
        if terms.is_small:
            term_filter = spark.sparkContext.broadcast(
                terms.table.toArrow()["term"].combine_chunks()
            )
    path = scratch_path(spark)
    inverted_index = (
        select_texts(docs)
        .where("doc_id IS NOT NULL")
        .mapInArrow(
            partial(_build_segments, term_filter, segment_bytes), _SEGMENT_SCHEMA
        )
    )
    parquet_writer(inverted_index).options(**_SMALL_ROW_GROUP_OPTIONS).save(path)
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    segment_doc_freqs = segments.selectExpr(
        "inline(arrays_zip(terms, counts)) AS (term, documents)"
    )
    totals = segments.selectExpr("explode(lengths) AS n").selectExpr(
        "count_if(n > 0)", "coalesce(sum(n), 0)"
    )
    return LexicalIndex(
        segments,
        materialize(aggregate(segment_doc_freqs, ["term"], df="sum(documents)")),
        *totals.first(),
    )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the top `k` documents with a positive score per query: item_id, rank (1-based), doc_id and score.

    `queries` has an integer `item_id` and a `text`. Each occurrence of a query term contributes its IDF,
    floor(1000 ln((2N + 2) / (2df + 1))), times tf / (tf + damping) in millionths, rounded down. Ties are
    broken by ascending doc_id. Query rows are deduplicated, and different texts with the same ID (including
    null) form one query. A query with null text, no terms or no matching terms returns no rows. The segments
    are scanned once per `block_bytes` of queries, and only one block is in memory at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    output_dir = scratch_path(queries.sparkSession)
    query_terms = _query_terms(queries)
    doc_freqs = Lookup.store(
        index.frequencies.join(query_terms.select("term").distinct(), "term", "semi")
    )
    idf_expr = f"floor(1000 * ln({2 * index.documents + 2}D / (2 * df + 1)))"
    weighted_terms = doc_freqs.join_skewed(query_terms).selectExpr(
        "item_id", "term", f"repeats * {idf_expr} AS weight"
    )
    query_vectors = Lookup.store(
        aggregate(
            weighted_terms.where("weight > 0"),
            ["item_id"],
            terms="collect_list((term, weight))",
        )
    )

    num_blocks = query_vectors.size // block_bytes + 1
    dampings = partial(scoring.dampings, documents=index.documents, terms=index.terms)
    for block_id in range(num_blocks):
        block = query_vectors.table.where(
            f"pmod(xxhash64(item_id), {num_blocks}) = {block_id}"
        ).toArrow()
        broadcast_block = spark.sparkContext.broadcast(block)
        hits = index.segments.mapInArrow(
            partial(_search_segments, broadcast_block, dampings, k), _HIT_SCHEMA
        )
        parquet_writer(_merge_top_k(hits, k)).save(f"{output_dir}/{block_id}")
        broadcast_block.destroy()
    return (
        spark.read.schema(_RANKED_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return each query's term frequencies as (item_id, term, repeats)."""
    distinct_queries = queries.selectExpr(
        "bigint(item_id) AS item_id", "text"
    ).distinct()
    terms = distinct_queries.selectExpr(
        "item_id",
        f"explode(regexp_extract_all({ascii_lower('text')}, r'{_TERM_PATTERN}', 0)) AS term",
    )
    return aggregate(terms, ["item_id", "term"], repeats="count(*)")


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    for partition_keys in (
        ["item_id", pmod(xxhash64("doc_id"), lit(_NUM_MERGE_GROUPS))],
        ["item_id"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc("score"), "doc_id")
        )
        hits = hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= k
        )
    return hits


def _build_segments(
    wanted: Broadcast | None, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, size):
        tokenized = [_tokenize(subchunk["text"]) for subchunk in chunk_batches([chunk])]
        lengths = np.concatenate([lengths for _, lengths in tokenized])
        if not lengths.any():
            continue
        encoded = pa.concat_arrays(
            [terms for terms, _ in tokenized]
        ).dictionary_encode()
        occurrences = encoded.indices.to_numpy().astype(
            np.int64
        ) << 32 | offsets_to_run_ids(counts_to_offsets(lengths))
        if wanted is not None:
            is_query_term = pc.is_in(encoded.dictionary, wanted.value).to_numpy(
                zero_copy_only=False
            )
            occurrences = occurrences[is_query_term[encoded.indices.to_numpy()]]
        postings, tfs = np.unique(occurrences, return_counts=True)
        term_ids, doc_freqs = np.unique(postings >> 32, return_counts=True)
        terms = encoded.dictionary.take(term_ids)
        list_columns = {
            "doc_ids": chunk["doc_id"],
            "lengths": lengths,
            "terms": terms,
            "counts": doc_freqs,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                "docs": [postings.astype("<u4").tobytes()],
                "tfs": [tfs.astype("<u4").tobytes()],
            }
        )


def _tokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words = Words(column, BY_PUNCTUATION_LOWER)
    buffers = (
        counts_to_offsets(words.ends - words.starts).astype(np.int32),
        words.data[words.data != SPACE],
    )
    return pa.StringArray.from_buffers(
        len(words), *map(pa.py_buffer, buffers)
    ), np.diff(words.bounds)


def _search_segments(
    block: Broadcast, dampings: partial, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, query_terms = (
        block.value[name].combine_chunks() for name in ("item_id", "terms")
    )
    encoded = query_terms.flatten().field("term").dictionary_encode()
    weights = query_terms.flatten().field("weight").to_numpy()
    offsets = counts_to_offsets(query_terms.value_lengths().to_numpy()).tolist()
    term_ids = encoded.indices.to_numpy()
    queries = [
        (term_ids[start:end], weights[start:end], TopKDocuments(k))
        for start, end in pairwise(offsets)
    ]
    for batch in batches:
        for row in batch.to_struct_array():
            segment = _load_segment(
                row, encoded.dictionary, dampings(row["lengths"].as_py())
            )
            for query in queries:
                segment.search(*query)
    if results := [top_k for *_, top_k in queries]:
        yield pa.record_batch(
            {
                "item_id": item_ids.take(
                    offsets_to_run_ids(
                        counts_to_offsets([len(top_k.scores) for top_k in results])
                    )
                ),
                "doc_id": np.concatenate([top_k.doc_ids for top_k in results]),
                "score": np.concatenate([top_k.scores for top_k in results]),
            }
        )


def _load_segment(
    row: pa.StructScalar, vocabulary: pa.Array, dampings: np.ndarray
) -> Segment:
    """Load the posting lists for `vocabulary`, in its order, converting term frequencies to impact scores."""
    doc_freqs = np.append(row["counts"].values.to_numpy(), 0)
    term_indices = (
        pc.index_in(vocabulary, row["terms"].values)
        .fill_null(len(doc_freqs) - 1)
        .to_numpy()
    )
    posting_indices = ranges(
        counts_to_offsets(doc_freqs)[term_indices], doc_freqs[term_indices]
    )
    docs, tfs = (
        np.frombuffer(row[name].as_buffer(), "<u4")[posting_indices].astype(np.int64)
        for name in ("docs", "tfs")
    )
    impacts = 1_000_000_000 * tfs // (1000 * tfs + dampings[docs])
    return Segment(
        row["doc_ids"].values.to_numpy(), doc_freqs[term_indices], docs, impacts
    )
