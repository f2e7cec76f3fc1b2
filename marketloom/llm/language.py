"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a TF-IDF vector of the byte bigrams and trigrams in its lower-cased words.
Training examples are clustered per language, so that different registers and scripts get separate centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, pmod, row_number, xxhash64

from marketloom.llm.corpus import select_texts
from marketloom.llm.text import (
    BY_PUNCTUATION_LOWER,
    SPACE,
    counts_to_offsets,
    chunk_batches,
    concat_texts,
    offsets_to_run_ids,
)
from marketloom.llm.tfidf import (
    SPARSE_COUNTS_SCHEMA,
    as_dense,
    as_sparse,
    compute_idf,
    term_counts,
    l2_normalise_rows,
    compute_tfidf,
)
from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
_TERM_BITS = 12
NUM_TERMS = 1 << _TERM_BITS
_LETTERS_ONLY = BY_PUNCTUATION_LOWER.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalised centroids, each with its language and the minimum cosine similarity to accept a prediction."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosines: np.ndarray

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        thresholds = np.append(self.least_cosines, np.inf)
        for chunk in chunk_batches(batches):
            cosines = np.full((len(chunk), len(labels)), -1.0)
            cosines[:, :-1] = (
                compute_tfidf(count_terms(chunk["text"]), self.idf) @ self.centroids.T
            )
            has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            nearest = np.where(has_letter, cosines.argmax(axis=1), len(self.languages))
            score = cosines[np.arange(len(chunk)), nearest].clip(0, 1)
            columns = {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(nearest),
                "score": score,
            }
            yield pa.record_batch(columns | {"rejected": score < thresholds[nearest]})


def fit_language_model(
    examples: DataFrame,
    per_language: int = 2000,
    max_examples: int = 200_000,
    centroids: int = 4,
    reject_share: float = 0.01,
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows, ignoring those with a null in these columns or no letters.

    Samples at most `per_language` rows per language and `max_examples` in total, by a hash of doc_id.
    Each language is clustered separately in a single task. A centroid's rejection threshold is the
    `reject_share` quantile of its training examples' cosine similarities.
    """
    labels = examples.select("doc_id", "lang").dropna().distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("doc_id")))
    ranked = (
        _downsample_by_language(labels, per_language)
        .withColumn("rank", rank)
        .where(col("rank") <= per_language)
    )
    sample_ids = Lookup.store(
        ranked.orderBy("rank", "lang").limit(max_examples).select("doc_id", "lang")
    )
    texts = (
        sample_ids.join(select_texts(examples))
        .groupBy("doc_id", "lang")
        .agg(F.max("text").alias("text"))
    )
    valid_texts = texts.where(col("text").rlike(r"\p{L}"))
    sample = materialize(
        valid_texts.mapInArrow(
            _compute_sparse_counts, f"doc_id long, lang string, {SPARSE_COUNTS_SCHEMA}"
        )
    )

    doc_freqs = np.zeros(NUM_TERMS)
    for term, count in (
        sample.select(explode("terms").alias("term")).groupBy("term").count().collect()
    ):
        doc_freqs[term] = count
    idf = compute_idf(doc_freqs, sample.count())
    clusters = sample.groupBy("lang").applyInArrow(
        lambda group: _fit_centroids(group, idf, centroids, reject_share),
        "lang string, cluster long, centroid array<float>, least_cosine double",
    )
    cluster_table = clusters.toArrow().sort_by(
        [("lang", "ascending"), ("cluster", "ascending")]
    )
    vectors = (
        cluster_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_TERMS)
    )
    return LanguageModel(
        idf,
        cluster_table["lang"].to_pylist(),
        vectors,
        cluster_table["least_cosine"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and rejected for each row of `docs`, without a shuffle.

    `lang_pred` is the language of the centroid nearest to the full text, with ties broken alphabetically,
    and `score` is the cosine similarity. `rejected` is true if the score is below that centroid's threshold.
    Null texts and texts without letters are rejected as 'und' with score 0, as is every text if the model
    has no languages. IDs are passed through, so they may be null or duplicated. Other columns are ignored,
    and empty input returns an empty result.
    """
    return select_texts(docs).mapInArrow(
        model.predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def count_terms(column: pa.Array) -> np.ndarray:
    """Count each text's hashed byte bigrams and trigrams, returning a matrix with `NUM_TERMS` columns."""
    raw, offsets = concat_texts(pc.utf8_lower(column))
    data = np.frombuffer(b" " + raw.translate(_LETTERS_ONLY) + b"  ", np.uint8)
    is_letter = data[1:-2] != SPACE
    # Keep only trigrams centred on a letter, so that none spans two words or texts.
    trigrams = np.ndarray(len(raw), "<u4", data, strides=(1,))[is_letter] & 0xFFFFFF
    text_indices = offsets_to_run_ids(
        counts_to_offsets(np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64))
    )
    hashed = (
        (ngrams * _HASH_MULTIPLIER) >> (32 - _TERM_BITS)
        for ngrams in (trigrams, trigrams >> 8)
    )
    return sum(
        term_counts(text_indices, terms, (len(column), NUM_TERMS)) for terms in hashed
    )


def _downsample_by_language(labels: DataFrame, per_language: int) -> DataFrame:
    """Sample about twice `per_language` rows per language, so frequent languages don't skew the ranking window."""
    language_counts = Lookup.store(
        labels.groupBy("lang").agg(F.count("*").alias("size"))
    )
    return language_counts.join_skewed(labels).where(
        pmod(xxhash64("doc_id", "lang"), "size") < 2 * per_language + 20
    )


def _compute_sparse_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        counts = as_sparse(count_terms(chunk["text"]))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "lang": chunk["lang"]} | counts
        )


def _fit_centroids(
    examples: pa.Table, idf: np.ndarray, max_centroids: int, reject_share: float
) -> pa.Table:
    """Run spherical k-means on one language's examples until convergence."""
    vectors = compute_tfidf(as_dense(examples.sort_by("doc_id"), NUM_TERMS), idf)
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:max_centroids]
    ]
    objective = -1.0
    while True:
        cosines = vectors @ centroids.T
        nearest, max_cosines = cosines.argmax(axis=1), cosines.max(axis=1)
        cluster_ids = np.unique(nearest)
        if max_cosines.sum() <= objective:
            break
        centroids = l2_normalise_rows(
            (nearest == cluster_ids[:, None]).astype(np.float32) @ vectors
        )
        objective = max_cosines.sum()
    return pa.table(
        {
            "lang": examples["lang"][: len(cluster_ids)],
            "cluster": cluster_ids,
            "centroid": pa.array(list(centroids[cluster_ids]), pa.list_(pa.float32())),
            "least_cosine": [
                _rejection_threshold(vectors[nearest == cluster], reject_share)
                for cluster in cluster_ids
            ],
        }
    )


def _rejection_threshold(members: np.ndarray, reject_share: float) -> float:
    """Return the `reject_share` quantile of member-to-centroid cosines, using leave-one-out to simulate unseen text."""
    leave_one_out_centroids = l2_normalise_rows(members.sum(axis=0) - members)
    return float(
        np.quantile(
            np.einsum("ij,ij->i", members, leave_one_out_centroids), reject_share
        )
    )
