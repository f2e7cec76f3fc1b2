"""TF-IDF vectorisation over a fixed number of hashed term features."""

import numpy as np
import pyarrow as pa

# Sparse representation of one document: term indices and their frequencies.
SPARSE_COUNTS_SCHEMA = "terms array<int>, counts array<int>"


def term_counts(
    row_indices: np.ndarray, terms: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a document-term count matrix of the given shape from (row, term) index pairs."""
    return np.bincount(
        row_indices * shape[1] + terms, minlength=shape[0] * shape[1]
    ).reshape(shape)


def as_sparse(counts: np.ndarray) -> dict[str, pa.Array]:
    """Convert a dense count matrix to `SPARSE_COUNTS_SCHEMA` columns."""
    row_indices, terms = np.nonzero(counts)
    offsets = np.searchsorted(row_indices, np.arange(len(counts) + 1)).astype(np.int32)
    columns = {"terms": terms, "counts": counts[row_indices, terms]}
    return {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in columns.items()
    }


def as_dense(table: pa.Table, num_features: int) -> np.ndarray:
    """Convert `SPARSE_COUNTS_SCHEMA` columns to a dense count matrix."""
    terms = table["terms"].combine_chunks()
    values = table["counts"].combine_chunks()
    counts = np.zeros((len(table), num_features), np.float32)
    counts[terms.value_parent_indices().to_numpy(), terms.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )
    return counts


def compute_idf(doc_freq: np.ndarray, documents: int) -> np.ndarray:
    """Compute smoothed IDF from per-term document frequencies and the total number of `documents`."""
    return (1 + np.log((1 + documents) / (1 + doc_freq))).astype(np.float32)


def l2_normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row so that dot products equal cosine similarities. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)


def compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalised TF-IDF vectors.

    Square-root scaling dampens frequent terms and gives the same vector when a text is repeated.
    """
    return l2_normalise_rows(np.sqrt(counts, dtype=np.float32) * idf)
