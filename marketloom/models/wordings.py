"""A text encoder trained on statement lines that handles out-of-vocabulary and misspelt words.

Each text is represented as a set of subwords: words, word bigrams, and character bigrams and trigrams
(following Bojanowski et al., 2017), hashed into a fixed number of features. An embedding has two parts.
The first, trained on manually labelled lines, holds the class probabilities for each concept and for
no concept. The second has a lower weight and distinguishes texts that the labels do not cover: it is an
IDF-weighted sketch of the spelling, with IDF fitted on all lines. The first part does not use IDF,
because the rare subwords introduced by a typo would dominate the other features.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, unwrap_udt

from marketloom.functions.columns import aggregate, repartition_for_expansion
from marketloom.functions.vectors import as_lists, as_matrix
from marketloom.operators.embeddings import Encoder, distinct_text_encoder
from marketloom.sources.scratch import cached, create_local_df, materialize
from marketloom.sources.tables import Table

NUM_HASH_FEATURES = 1 << 14
_SPELLING_VECTOR_SIZE = 64
_SPELLING_WEIGHT = 0.3
# Sample weight of a search phrase, relative to one labelled example of its concept.
_PHRASE_WEIGHT = 5
_MISSPELT_COPIES = 2
_REG_PARAM = 1e-5
_CASES_PER_TASK = 20_000
# Matches a sequence of Unicode letters, split at camelCase boundaries.
_WORD_PATTERN = r"\p{Lu}++[\p{L}&&\P{Lu}]*+|[\p{L}&&\P{Lu}]++"
_MODEL_SCHEMA = "term int, intercept double, weights array<double>"


@dataclass(frozen=True)
class WordingModel:
    """Per-feature IDF (`rarity`) and per-class weights and intercepts. Size depends only on feature and class counts."""

    rarity: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, lines: DataFrame, concepts: DataFrame, iterations: int = 40
    ) -> "WordingModel":
        """Fit on all (line_text, label, reviewed) rows and the concept phrases. Either table may be empty.

        A `reviewed` value that matches no concept maps to the 'no concept' class. Reviewed lines are
        augmented with their `label` text alone, to avoid overfitting to company-specific descriptions,
        and with character deletions, to avoid overfitting to whole words.
        """
        concept_names = concepts.selectExpr("sort_array(collect_set(concept))").first()[
            0
        ]
        texts = lines.selectExpr(
            "explode(array(line_text, if(reviewed IS NULL, NULL, label))) AS text",
            "reviewed",
        )
        tokenized = texts.where("text IS NOT NULL").selectExpr(
            _words("text"), "reviewed"
        )
        # Companies repeat the same wordings every quarter, so log-scale the weight of duplicates.
        wordings = aggregate(
            tokenized, ["words", "reviewed"], weight="1 + ln(count(*))"
        )
        phrases = concepts.selectExpr(_words("phrase"), "concept", f"{_PHRASE_WEIGHT}D")
        examples = materialize(_augment_with_misspellings(wordings.union(phrases)))
        example_count, labelled_count = examples.selectExpr(
            "count(*)", "count(reviewed)"
        ).first()
        if not example_count:
            return cls(
                np.ones(NUM_HASH_FEATURES),
                np.zeros((1, NUM_HASH_FEATURES)),
                np.zeros(1),
            )

        with cached(_hash_subwords(repartition_for_expansion(examples))) as hashed:
            idf = IDF(inputCol="present").fit(hashed).idf.toArray()
            if not concept_names:
                return cls(idf, np.zeros((1, NUM_HASH_FEATURES)), np.zeros(1))
            normalised = Normalizer(inputCol="present", outputCol="features").transform(
                hashed
            )
            label_column = array_position(lit(concept_names), col("reviewed")).alias(
                "label"
            )
            train_df = normalised.where("reviewed IS NOT NULL").select(
                "features", label_column, "weight"
            )
            regression = LogisticRegression(
                family="multinomial",
                weightCol="weight",
                regParam=_REG_PARAM,
                standardization=False,
                maxIter=iterations,
            ).fit(train_df.coalesce(labelled_count // _CASES_PER_TASK + 1))
        # Clip the intercepts, since training on a single class gives an infinite intercept.
        return cls(
            idf,
            regression.coefficientMatrix.toArray(),
            regression.interceptVector.toArray().clip(-50, 50),
        )

    @classmethod
    def load(cls, table: Table) -> "WordingModel":
        saved = table.read().toArrow().sort_by("term")
        idf, *weights = as_matrix(saved["weights"], NUM_HASH_FEATURES)
        return cls(idf, np.array(weights), saved["intercept"].to_numpy()[1:])

    def save(self, table: Table) -> None:
        """Save the IDF weights as term 0, followed by one term per class."""
        terms = enumerate(zip([0.0, *self.intercepts], [self.rarity, *self.weights]))
        rows = [
            {"term": term, "intercept": bias, "weights": weights.tolist()}
            for term, (bias, weights) in terms
        ]
        table.replace(create_local_df(table.spark, rows, _MODEL_SCHEMA))

    def embed(self, texts: DataFrame) -> DataFrame:
        """Add a `vector` embedding column. Its values are finite and depend only on the row's `text`."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_lists(self._vectors(batch["slots"]).astype(np.float32))
                yield batch.drop_columns("slots").append_column("vector", vectors)

        hashed = _hash_subwords(
            repartition_for_expansion(texts).selectExpr(
                "*", _words("coalesce(text, '')")
            )
        )
        with_indices = hashed.select(
            *texts.columns, unwrap_udt("present")["indices"].alias("slots")
        )
        return with_indices.mapInArrow(
            encode_batches, f"{texts.schema.toDDL()}, vector array<float>"
        )

    @property
    def encoder(self) -> Encoder:
        return distinct_text_encoder(self.embed)

    def _vectors(self, bucket_lists: pa.ListArray) -> np.ndarray:
        num_rows = len(bucket_lists)
        row_indices = pc.list_parent_indices(bucket_lists).to_numpy()
        buckets = bucket_lists.flatten().to_numpy()
        norms = np.sqrt(np.bincount(row_indices, minlength=num_rows).clip(1))
        logits = np.column_stack(
            [
                np.bincount(row_indices, coefs[buckets], num_rows) / norms
                for coefs in self.weights
            ]
        )
        logits += self.intercepts
        signs = 1 - 2 * (buckets // _SPELLING_VECTOR_SIZE % 2)
        flat_indices = (
            row_indices * _SPELLING_VECTOR_SIZE + buckets % _SPELLING_VECTOR_SIZE
        )
        spelling = np.bincount(
            flat_indices, self.rarity[buckets] * signs, num_rows * _SPELLING_VECTOR_SIZE
        ).reshape(-1, _SPELLING_VECTOR_SIZE)
        return np.hstack(
            [
                _l2_normalise(np.exp(logits - logits.max(axis=1, keepdims=True))),
                _SPELLING_WEIGHT * _l2_normalise(spelling),
            ]
        )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _words(text_expr: str) -> str:
    return f"transform(regexp_extract_all({text_expr}, r'{_WORD_PATTERN}', 0), word -> concat('<', lower(word), '>')) AS words"


def _augment_with_misspellings(wordings: DataFrame) -> DataFrame:
    """Add copies of labelled rows with a letter deleted from most long words. Their weights sum to the original's."""
    delete_pos_sql = "2 + pmod(hash(words, copy, word), length(word) - 2)"
    misspelt_sql = f"if(length(word) > 6 AND pmod(hash(word, copy, words), 3) > 0, overlay(word, '', {delete_pos_sql}, 1), word)"
    copies = wordings.selectExpr(
        "*",
        f"explode(sequence(0, if(reviewed IS NULL, 0, {_MISSPELT_COPIES}))) AS copy",
    )
    return copies.selectExpr(
        f"if(copy = 0, words, transform(words, word -> {misspelt_sql})) AS words",
        "reviewed",
        f"if(copy = 0, weight, weight / {_MISSPELT_COPIES}) AS weight",
    )


def _hash_subwords(tokenized: DataFrame) -> DataFrame:
    """Replace `words` with `present`, a sparse binary vector of its hashed subwords."""

    def char_ngrams_sql(n: int) -> str:
        starts_sql = f"sequence(1, greatest(length(word) - {n - 1}, 1))"
        return f"flatten(transform(words, word -> transform({starts_sql}, start -> substr(word, start, {n}))))"

    word_bigrams_sql = "transform(words, (word, place) -> concat(word, coalesce(get(words, place + 1), '')))"
    with_subwords = tokenized.selectExpr(
        "*",
        f"concat(words, {word_bigrams_sql}, {char_ngrams_sql(2)}, {char_ngrams_sql(3)}) AS subwords",
    )
    hashing_tf = HashingTF(
        inputCol="subwords",
        outputCol="present",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(with_subwords).drop("words", "subwords")
