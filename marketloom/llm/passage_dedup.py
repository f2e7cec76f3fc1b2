"""Cross-document passage deduplication that keeps the copy in the document with the smallest id.

Paragraphs are clustered by MinHash banding and exact Jaccard similarity, which also catches
near-duplicates. That misses passages embedded in a longer paragraph or spread over short lines, so
each sliding window of words also gets a single-sample MinHash: its minimizer, the long shingle with
the smallest hash. Adjacent windows usually share a minimizer (winnowing; Schleimer, Wilkerson and
Aiken 2003) and collapse into one run, giving about one row per ten words. Runs whose minimizers
collide are verified by comparing whole runs first, then individual windows where the runs differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from marketloom.llm.corpus import join_by_id, deduplicate_by_id, select_texts
from marketloom.llm.linking import cluster_similar_items
from marketloom.llm.minhash import SIGNATURE_SCHEMA, MinHash
from marketloom.llm.spans import extract_span_texts, replace_spans
from marketloom.llm.text import (
    Words,
    counts_to_offsets,
    chunk_batches,
    offsets_to_run_ids,
    ranges,
)
from marketloom.operators.lookups import Lookup, with_group_min_max
from marketloom.sources.scratch import materialize

_SPAN_SCHEMA = "doc_id long, start int, end int"
_SPAN_ROLES = ("removed", "retained", "paragraphs")


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for detecting duplicate passages.

    A paragraph has at least `min_words` words, either on one line or across shorter lines with no blank
    line between them, as in wrapped text. `similarity` configures paragraph matching. Exact matches of at
    least `min_words` words are detected in full at any position; shorter ones are ignored.
    `sample_words` only affects performance: shorter shingles produce fewer rows but more collisions.
    """

    min_words: int = 50
    sample_words: int = 32
    similarity: MinHash = MinHash(band_rows=4, miss_rate=1e-3)

    def __post_init__(self) -> None:
        if not 0 < self.sample_words <= self.min_words:
            raise ValueError("sample_words must lie between 1 and min_words")


def remove_shared_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns one row per id: doc_id, text (after removal), removed (deleted spans, as code point offsets
    into the original), retained (shared spans for which this document holds the first copy) and
    paragraphs (the part of `removed` found by paragraph matching).

    Passages repeated only within one document are kept. Texts are scanned in full regardless of length,
    and null texts become empty strings. Null and duplicate ids are handled by `deduplicate_by_id`.
    Other columns are ignored. Empty input returns no rows.
    """
    docs = deduplicate_by_id(select_texts(docs))
    role_sql = "explode(if(is_first, array('retained'), array('removed', 'paragraphs'))) AS role"
    fuzzy_df = _find_cross_document_spans(
        _cluster_paragraphs(docs, passages)
    ).selectExpr("*", role_sql)
    exact_df = _find_exact_match_spans(docs, passages).selectExpr(
        "*", "if(is_first, 'retained', 'removed') AS role"
    )
    annotated_df = join_by_id(
        docs, Lookup.store(_merge_overlapping_spans(fuzzy_df.union(exact_df))), "left"
    )
    deduped_text = replace_spans(col("text"), col("removed"), lambda span: lit(""))
    return annotated_df.select(
        "doc_id",
        deduped_text.alias("text"),
        *(coalesce(role, array()).alias(role) for role in _SPAN_ROLES),
    )


def _cluster_paragraphs(docs: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    signatures_df = docs.mapInArrow(
        partial(_compute_paragraph_signatures, passages),
        f"{_SPAN_SCHEMA}, {SIGNATURE_SCHEMA}",
    )
    paragraphs_df = materialize(
        signatures_df.withColumn("item", monotonically_increasing_id())
    )

    def fetch_texts(item_lookup: Lookup) -> DataFrame:
        spans = collect_list(struct("item", "start", "end")).alias("spans")
        matched_docs = join_by_id(
            docs,
            Lookup.store(
                item_lookup.join(paragraphs_df, "semi").groupBy("doc_id").agg(spans)
            ),
        )
        texts_df = matched_docs.select(
            "spans.item", extract_span_texts(col("text"), col("spans")).alias("text")
        )
        return texts_df.selectExpr("inline(arrays_zip(item, text))")

    return cluster_similar_items(
        paragraphs_df, fetch_texts, passages.similarity
    ).select("component", "doc_id", "start", "end")


def _find_exact_match_spans(docs: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return spans covering exactly the windows shared by two or more documents.

    The output schema matches `_find_cross_document_spans`. Inside a duplicated passage, whole minimizer
    runs match. Runs with the same minimizer but different content occur only at its boundaries, and
    only the first copy of each variant is exploded into windows.
    """
    runs_df = materialize(
        docs.mapInArrow(
            partial(_explode_minimizer_runs, passages),
            f"sample long, wording long, {_SPAN_SCHEMA}",
        )
    )
    collisions_df = (
        with_group_min_max(runs_df, "sample", "doc_id")
        .where("least < greatest")
        .select(runs_df.columns)
    )
    variants_df = materialize(
        with_group_min_max(materialize(collisions_df), "wording", "doc_id")
    )
    first_copies_df = variants_df.where("doc_id = least").select(runs_df.columns)
    mismatched_df = with_group_min_max(first_copies_df, "sample", "wording").where(
        "least < greatest"
    )
    candidate_docs = join_by_id(
        docs,
        Lookup.store(
            mismatched_df.groupBy("doc_id").agg(collect_list("start").alias("starts"))
        ),
    )
    windows_df = materialize(
        candidate_docs.mapInArrow(
            partial(_explode_windows, passages), f"component long, {_SPAN_SCHEMA}"
        )
    )
    return _filter_shared_spans(variants_df).union(
        _find_cross_document_spans(windows_df)
    )


def _find_cross_document_spans(spans_df: DataFrame) -> DataFrame:
    """Return spans whose component occurs in multiple documents, with `is_first` marking the smallest doc_id."""
    return _filter_shared_spans(with_group_min_max(spans_df, "component", "doc_id"))


def _filter_shared_spans(spans_df: DataFrame) -> DataFrame:
    return spans_df.where("least < greatest").selectExpr(
        "doc_id", "start", "end", "doc_id = least AS is_first"
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping spans and return one row per document, with a sorted span array for each `role`."""
    window_spec = Window.partitionBy("doc_id", "role").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.repartition("doc_id").withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    span_groups = flagged_df.withColumn(
        "run", count_if("opens").over(window_spec)
    ).groupBy("doc_id", "role", "run")
    merged_df = span_groups.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_df.groupBy("doc_id").agg(
        *(
            sort_array(collect_list(when(col("role") == role, col("span")))).alias(role)
            for role in _SPAN_ROLES
        )
    )


def _build_span_columns(
    chunk: pa.RecordBatch, words: Words, first: np.ndarray, stop: np.ndarray
) -> dict:
    start, end = words.spans(first, stop)
    return {
        "doc_id": chunk["doc_id"].take(words.text_of(first)),
        "start": start,
        "end": end,
    }


def _find_paragraph_bounds(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) word indices of each paragraph."""

    def find_long_segments(*split_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        boundaries = np.unique(np.concatenate([words.bounds, *split_points]))
        is_long = np.diff(boundaries) >= min_words
        return boundaries[:-1][is_long], boundaries[1:][is_long]

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n")))
    after_blank_lines = line_starts[1:][np.diff(line_starts) == 0]
    return find_long_segments(after_blank_lines, *find_long_segments(line_starts))


def _compute_paragraph_signatures(
    passages: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        first, stop = _find_paragraph_bounds(words, passages.min_words)
        yield pa.record_batch(
            _build_span_columns(chunk, words, first, stop)
            | passages.similarity.sign(words, first, stop)
        )


def _find_minimizer_runs(
    words: Words, passages: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer, first word index and window count of each run of windows sharing a minimizer."""
    shingles_per_window = passages.min_words - passages.sample_words + 1
    window_starts = ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - passages.min_words + 1, 0)
    )
    shingles = words.grams(passages.sample_words)
    # Pack the position into the low 32 bits of each key, so the minimum key also gives the argmin.
    min_keys = shingles << 32 | np.arange(len(shingles), dtype=np.uint64)
    width = 1
    while width < shingles_per_window:
        step = min(width, shingles_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    minimizer_idx = min_keys[window_starts].astype(np.uint32).astype(np.int64)
    run_offsets = np.flatnonzero(np.diff(minimizer_idx, prepend=-1))
    return (
        shingles[minimizer_idx[run_offsets]],
        window_starts[run_offsets],
        np.diff(run_offsets, append=len(window_starts)),
    )


def _explode_minimizer_runs(
    passages: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        minimizers, first, window_counts = _find_minimizer_runs(words, passages)
        stop = first + window_counts - 1 + passages.min_words
        hashes = {
            "sample": minimizers.view(np.int64),
            "wording": words.run_hashes(first, stop).view(np.int64),
        }
        yield pa.record_batch(hashes | _build_span_columns(chunk, words, first, stop))


def _explode_windows(
    passages: PassageDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window for the minimizer runs that begin at a document's `starts` offsets."""
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        starts = chunk["starts"]
        _, run_starts, window_counts = _find_minimizer_runs(words, passages)
        selected_keys = (
            offsets_to_run_ids(counts_to_offsets(starts.value_lengths().to_numpy()))
            << 32
            | starts.flatten().to_numpy()
        )
        is_selected = np.isin(
            words.text_of(run_starts) << 32
            | words.spans(run_starts, run_starts + 1)[0],
            selected_keys,
        )
        first = ranges(run_starts[is_selected], window_counts[is_selected])
        stop = first + passages.min_words
        hashes = {"component": words.run_hashes(first, stop).view(np.int64)}
        yield pa.record_batch(hashes | _build_span_columns(chunk, words, first, stop))
