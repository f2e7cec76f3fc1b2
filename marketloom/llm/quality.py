"""Text quality scoring by k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

The features are a text's words, word shapes and word repetition. The TF-IDF vectors are projected
onto the top singular vectors of the labelled examples.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from marketloom.llm.corpus import select_texts
from marketloom.llm.text import (
    BY_WHITESPACE,
    Words,
    chunk_batches,
    offsets_to_run_ids,
    slice_by_bytes,
)
from marketloom.llm.tfidf import (
    compute_idf,
    term_counts,
    l2_normalise_rows,
    compute_tfidf,
)
from marketloom.operators.lookups import Lookup

# Character classes for a word's first and last byte. Non-ASCII bytes count as lowercase, unmatched bytes as symbols.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:]",
    rb"[!?]",
    rb"[\"'()]",
    rb"(?s).",
)
_CLASS_OF_BYTE = np.argmax(
    [
        [bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES]
        for byte in range(256)
    ],
    1,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES)
_WORD_LENGTH_BUCKETS = np.searchsorted([1, 3, 6, 12, 20], np.arange(22))
_NUM_WORD_TERMS = 512
# A word shape combines two byte classes, one of six length buckets and one of three repetition levels.
_NUM_SHAPE_TERMS = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * 6 * 3
_NUM_SIZE_TERMS = 16
NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + _NUM_SIZE_TERMS
_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the labelled examples as unit vectors in that space."""

    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column) -> Column:
        """Score each text from 0 to 1 as the mean label of its nearest neighbours, weighted by cosine similarity.

        All examples tied with the k-th neighbour are included. A text with no similar example gets the
        overall mean label, or 0.5 if the model has no examples.
        """
        broadcast_model = SparkContext.getOrCreate().broadcast(vars(self))

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = QualityModel(**broadcast_model.value)
            for batch in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            model.vote(count_terms(batch[rows]))
                            for rows in slice_by_bytes(batch)
                        ]
                    )
                )

        return quality_score(text)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Score texts from their term counts, using a brute-force neighbour search in blocks of rows."""
        scores = np.full(len(counts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        vectors = l2_normalise_rows(compute_tfidf(counts, self.idf) @ self.directions)
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            row_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = similarities[row_idx, example_idx].astype(np.float64)
            positive, total = (
                np.bincount(row_idx, w, len(similarities))
                for w in (weights * self.labels[example_idx], weights)
            )
            np.divide(
                positive,
                total,
                out=scores[start : start + _BLOCK_ROWS],
                where=total > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 64,
    neighbours: int = 9,
) -> QualityModel:
    """Fit the model on the documents whose `quality` in `labels` is 1 (good) or 0.

    At most `max_examples` documents are sampled by id hash, which bounds the data collected and broadcast.
    Null labels and labels with no matching document are ignored. If an id has multiple labels they are
    averaged, and if it has multiple texts only one is used.
    """
    docs = select_texts(docs)
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    features = (
        Lookup.store(sampled_labels)
        .join(docs)
        .mapInArrow(_with_term_counts, "doc_id long, label double, counts binary")
    )
    sample = (
        features.groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float32).reshape(
        -1, NUM_TERMS
    )
    idf = compute_idf(np.count_nonzero(counts, axis=0), len(counts))
    vectors = compute_tfidf(counts, idf)
    components = np.ascontiguousarray(
        np.linalg.eigh(vectors.T @ vectors).eigenvectors[:, -dimensions:]
    )
    return QualityModel(
        idf,
        components,
        l2_normalise_rows(vectors @ components),
        sample["label"].to_numpy(),
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and the `score` of the full text for every row of `docs`, without a shuffle.

    Null texts are scored as empty. Ids are passed through, so they may be null or duplicated. Other
    columns are ignored, and empty input gives an empty result.
    """
    return select_texts(docs).select("doc_id", model.score(col("text")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter `docs` to rows scoring at least `threshold`, keeping all columns. Empty input gives an empty result."""
    return docs.where(model.score(col("text")) >= threshold)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the term counts of each text as a matrix with `NUM_TERMS` columns."""
    words = Words(texts, BY_WHITESPACE)
    text_ids = offsets_to_run_ids(words.bounds)
    class_pairs = (
        _CLASS_OF_BYTE[words.data[words.starts]] * _NUM_BYTE_CLASSES
        + _CLASS_OF_BYTE[words.data[words.ends - 1]]
    )
    length_buckets = _WORD_LENGTH_BUCKETS.take(words.ends - words.starts, mode="clip")
    shapes = (class_pairs * 6 + length_buckets) * 3 + _repetition_levels(
        words, text_ids
    )
    size_buckets = np.minimum(
        np.log2(np.diff(words.bounds) + 1).astype(int), _NUM_SIZE_TERMS - 1
    )
    feature_blocks = (
        term_counts(
            text_ids,
            words.hashes.view(np.int64) % _NUM_WORD_TERMS,
            (len(texts), _NUM_WORD_TERMS),
        ),
        term_counts(text_ids, shapes, (len(texts), _NUM_SHAPE_TERMS)),
        np.eye(_NUM_SIZE_TERMS)[size_buckets],
    )
    return np.concatenate(feature_blocks, axis=1, dtype=np.float32)


def _repetition_levels(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return a level per word: 2 if it equals the previous word, else 1 if it equals the one before that, else 0."""
    levels = np.zeros(len(words), np.int64)
    for lag, level in ((2, 1), (1, 2)):
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        levels[lag:][is_repeat] = level
    return levels


def _with_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        counts = pa.array(
            [row.tobytes() for row in count_terms(chunk["text"])], pa.binary()
        )
        yield chunk.select(["doc_id", "label"]).append_column("counts", counts)
