"""Text embeddings and their cosine similarity to a small set of search phrases."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from marketloom.functions.columns import aggregate
from marketloom.functions.numbers import finite_or_null
from marketloom.functions.vectors import as_lists, as_matrix
from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import collect_if_small, materialize

# Adds a `vector` column for the named text column, which is null if the text cannot be encoded.
Encoder = Callable[[DataFrame, str], DataFrame]

WORD_VECTOR_SIZE = 64
_MAX_BROADCAST_WORDS = 100_000
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches a sequence of ASCII letters, split at camelCase boundaries.
_WORD_PATTERN = "[A-Z]++[a-z]*+|[a-z]++"


def ascii_lower(text_expr: str) -> str:
    """Return a SQL expression that lowercases ASCII letters and leaves other characters unchanged."""
    return f"translate({text_expr}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def tokenize_sql(text_expr: str) -> str:
    """Return a SQL expression that splits text into words, preserving case."""
    return f"regexp_extract_all({text_expr}, '{_WORD_PATTERN}', 0)"


def _filter_valid_vectors(word_vectors: DataFrame, size: int) -> DataFrame:
    return word_vectors.where(
        f"size(vector) = {size} AND forall(vector, x -> {finite_or_null('x')} IS NOT NULL)"
    )


def with_word_vectors(
    texts: DataFrame, word_vectors: DataFrame, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Explode `text` into one row per `word` and left-join its `vector`. A text with no words keeps one row."""
    exploded = texts.selectExpr("*", f"explode_outer({tokenize_sql('text')}) AS word")
    tokens = exploded.selectExpr("*", f"{ascii_lower('word')} AS token")
    return Lookup.measure(_filter_valid_vectors(word_vectors, size)).join_skewed(
        tokens, "left"
    )


def average_word_vectors(
    texts: DataFrame, word_vectors: DataFrame, size: int = WORD_VECTOR_SIZE
) -> DataFrame:
    """Add the `known_tokens` count and their mean `vector` to rows with distinct `text`, for any vocabulary size."""
    token_vectors = with_word_vectors(texts, word_vectors, size)
    mean_sql = f"array({', '.join(f'avg(vector[{i}])' for i in range(size))})"
    return aggregate(
        token_vectors,
        texts.columns,
        known_tokens="int(count(vector))",
        vector=f"if(count(vector) > 0, {mean_sql}, NULL)",
    )


def stored_vector_encoder(embeddings: DataFrame) -> Encoder:
    """Return an encoder that looks up texts in a stored (text, vector) table and fails on a missing text."""
    lookup = Lookup.measure(embeddings.selectExpr("text", "vector", "true AS is_held"))

    def encode(df: DataFrame, column: str) -> DataFrame:
        joined = lookup.named(column, "vector", "is_held").join_skewed(df, "left")
        error_sql = (
            f"raise_error(concat('no vector is stored for the text: ', {column}))"
        )
        vector_sql = f"if(is_held OR {column} IS NULL, vector, {error_sql}) AS vector"
        return joined.selectExpr("* EXCEPT (vector, is_held)", vector_sql)

    return encode


def distinct_text_encoder(embed: Callable[[DataFrame], DataFrame]) -> Encoder:
    """Return an encoder that embeds each distinct text once. `embed` must add a `vector` for the `text` column."""

    def encode(df: DataFrame, column: str) -> DataFrame:
        texts = df.selectExpr(f"{column} AS text").where("text IS NOT NULL").distinct()
        return stored_vector_encoder(materialize(embed(texts)))(df, column)

    return encode


def word_vector_encoder(
    word_vectors: DataFrame,
    size: int = WORD_VECTOR_SIZE,
    max_broadcast_words: int = _MAX_BROADCAST_WORDS,
) -> Encoder:
    """Return an encoder that sums in-vocabulary word vectors. The sum has the same direction as the mean.

    A vocabulary of up to `max_broadcast_words` is broadcast to avoid shuffling the texts. A
    larger one is joined to the distinct texts instead.
    """
    vocabulary = collect_if_small(
        _filter_valid_vectors(word_vectors, size), max_broadcast_words
    )
    if vocabulary is None:
        return distinct_text_encoder(
            lambda texts: _means_to_sums(
                average_word_vectors(texts, word_vectors, size), "text"
            )
        )
    broadcast_vocabulary = word_vectors.sparkSession.sparkContext.broadcast(
        (vocabulary["token"].combine_chunks(), as_matrix(vocabulary["vector"], size))
    )

    @arrow_udf("array<double>")
    def summed_vector(word_lists: pa.Array) -> pa.Array:
        tokens, vectors = broadcast_vocabulary.value
        token_ids = pc.index_in(pc.ascii_lower(word_lists.flatten()), tokens)
        row_indices = (
            pc.list_parent_indices(word_lists).filter(token_ids.is_valid()).to_numpy()
        )
        token_ids = token_ids.drop_null().to_numpy()
        sums = np.column_stack(
            [
                np.bincount(row_indices, component[token_ids], len(word_lists))
                for component in vectors.T
            ]
        )
        return as_lists(
            sums.astype(float),
            missing=np.bincount(row_indices, minlength=len(word_lists)) == 0,
        )

    return lambda df, column: df.withColumn(
        "vector", summed_vector(expr(tokenize_sql(column)))
    )


def label_reusing_encoder(
    label_embeddings: DataFrame, word_vectors: DataFrame
) -> Encoder:
    """Return a `word_vector_encoder` that reuses label embeddings from a (label, known_tokens, vector) table.

    The line's remaining word vectors are added to the label's. Labels not in the table are encoded from scratch.
    """
    base_encoder = word_vector_encoder(word_vectors)
    label_lookup = Lookup.measure(_means_to_sums(label_embeddings, "label"))

    def encode(df: DataFrame, column: str) -> DataFrame:
        if column != "line_text":
            return base_encoder(df, column)
        joined = label_lookup.named("label", "label_vector").join_skewed(df, "left")
        strip_label_sql = "overlay(line_text, '', instr(line_text, 'label=') + length('label='), length(label))"
        encoded = base_encoder(
            joined.selectExpr(
                "*", f"if(label_vector IS NULL, line_text, {strip_label_sql}) AS rest"
            ),
            "rest",
        )
        sum_sql = "coalesce(zip_with(vector, label_vector, (a, b) -> a + b), vector, label_vector)"
        return encoded.selectExpr(
            "* EXCEPT (rest, vector, label_vector)", f"{sum_sql} AS vector"
        )

    return encode


def _means_to_sums(means: DataFrame, key: str) -> DataFrame:
    return means.selectExpr(key, "transform(vector, x -> x * known_tokens) AS vector")


def encode_phrases(
    spark: SparkSession, phrases: Sequence[str], encoder: Encoder
) -> np.ndarray:
    """Encode a small set of search phrases as matrix rows. Phrases that cannot be encoded get a zero vector."""
    phrase_data = {
        "phrase_no": np.arange(len(phrases)),
        "phrase": pa.array(phrases, pa.string()),
    }
    phrases_df = spark.createDataFrame(pa.table(phrase_data))
    encoded = (
        encoder(phrases_df.coalesce(1), "phrase")
        .select("phrase_no", "vector")
        .toArrow()
    )
    return as_matrix(encoded.sort_by("phrase_no")["vector"])


def cosine_similarity_matrix(
    vectors: np.ndarray, phrase_vectors: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of every vector to every phrase, or 0 where either vector is zero."""

    def l2_normalise(matrix: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms == 0, 1, norms)

    if not (vectors.size and phrase_vectors.size):
        return np.zeros((len(vectors), len(phrase_vectors)))
    return l2_normalise(vectors) @ l2_normalise(phrase_vectors).T


def cosine_similarity_column(phrase_vectors: np.ndarray) -> Column:
    """Return a column of cosine similarities between `vector` and each phrase, with 0 where either is null or zero."""

    @arrow_udf("array<double>")
    def phrase_cosines(vectors: pa.Array) -> pa.Array:
        return as_lists(cosine_similarity_matrix(as_matrix(vectors), phrase_vectors))

    return phrase_cosines("vector")
