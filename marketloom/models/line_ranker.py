"""Train a ranker on manually labelled filings to predict which shortlisted line contains a concept.

A candidate's features are its tokens, rank, similarity and whether it has a value, each crossed with
the concept. Features are hashed into a fixed number of buckets, so the model doesn't grow with the data.
"""

from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate
from marketloom.functions.numbers import ratio
from marketloom.models.linear import count_labels
from marketloom.operators.embeddings import ascii_lower, tokenize_sql
from marketloom.operators.resolution import LOOKUP_COLUMNS, Resolver, resolve_by_rule
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import Store

# None means there was no usable training data; selection then falls back to the top-ranked candidate.
Ranker = LogisticRegressionModel | None

_NUM_HASH_FEATURES = 2**15
_MODEL_NAME = "line_ranker"


def _with_feature_tokens(candidates: DataFrame) -> DataFrame:
    tokens_sql = ascii_lower(f"concat_ws(' ', {tokenize_sql('line_text')})")
    base_features = candidates.selectExpr(
        "*",
        f"array_distinct(split({tokens_sql}, ' ')) AS tokens",
        """array(concat('#place', place), concat('#similarity', floor(similarity * 20)),
                 if(trim(value_text) != '', '#value', '#blank')) AS traits""",
    )
    feature_cross_sql = (
        "transform(concat(tokens, traits), cue -> concat(concept, ' ', cue))"
    )
    return base_features.selectExpr(
        *candidates.columns, f"concat(traits, {feature_cross_sql}) AS cues"
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="cues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(df)


def fit_ranker(candidates: DataFrame, max_iterations: int = 30) -> Ranker:
    """Fit a ranker on candidates with a non-null `reviewed`. Return None unless both classes are present."""
    labelled = _with_feature_tokens(
        candidates.where("reviewed IS NOT NULL")
    ).selectExpr("cues", "int(reviewed = concept) AS label")
    # Companies reuse the same wording each quarter, so aggregate duplicate examples into one weighted row.
    training_data = materialize(
        aggregate(labelled, ["cues", "label"], copies="count(*)")
    )
    if not all(count_labels(training_data)):
        return None
    estimator = LogisticRegression(
        weightCol="copies", regParam=1e-4, standardization=False, maxIter=max_iterations
    )
    return estimator.fit(_hash_features(training_data))


def select_best_lines(candidates: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the highest-scoring candidate and its `confidence` for each filing and concept."""
    if ranker is None:
        scored = candidates.selectExpr(
            "*", "if(place = 1, greatest(least(similarity, 1D), 0D), 0D) AS confidence"
        )
    else:
        predictions = ranker.transform(
            _hash_features(_with_feature_tokens(candidates))
        ).withColumn("chances", vector_to_array("probability"))
        # Round off floating-point noise, which depends on the order in which gradients were summed.
        scored = predictions.selectExpr(
            *candidates.columns, "rint(chances[1] * 1e6) / 1e6 AS confidence"
        )
    best_lines = aggregate(
        scored,
        LOOKUP_COLUMNS,
        line="max_by(struct(line_no, place, confidence, label, value_text, reviewed), struct(confidence, -place))",
        first_is_right="bool_or(place = 1 AND reviewed <=> concept)",
    )
    return best_lines.selectExpr(*LOOKUP_COLUMNS, "line.*", "first_is_right")


def ranker_resolver(ranker: Ranker) -> Resolver:
    """Build a resolver that extracts each value from the line selected by the ranker."""
    return lambda candidates: resolve_by_rule(select_best_lines(candidates, ranker))


def evaluate_selected_lines(
    selected_lines: DataFrame, eval_cases: DataFrame
) -> DataFrame:
    """Compute the accuracy of the selected lines and the top-ranked baseline on the (filing, concept) `eval_cases`."""
    return selected_lines.join(
        eval_cases, ["filing_id", "statement", "concept"], "left_semi"
    ).selectExpr(
        "count(*) AS cases",
        f"{ratio('count_if(reviewed = concept)', 'count(*)')} AS accuracy",
        f"{ratio('count_if(first_is_right)', 'count(*)')} AS first_place_accuracy",
    )


def save_ranker(store: Store, ranker: Ranker) -> None:
    """Save a newly fitted ranker to a new directory, then record it as current along with its convergence status."""
    metadata = {"folder": None}
    if ranker is not None:
        iterations = ranker.summary.totalIterations
        losses = ranker.summary.objectiveHistory
        metadata = {
            "folder": f"{_MODEL_NAME}/{uuid4().hex}",
            "converged": iterations < ranker.getMaxIter(),
            "iterations": iterations,
            "last_losses": losses[-2:],
        }
        ranker.save(f"{store.path}/{metadata['folder']}")
    store.report(_MODEL_NAME, [metadata])


def load_ranker(store: Store) -> Ranker:
    model_dir = store.last_report(_MODEL_NAME)[0]["folder"]
    return (
        None
        if model_dir is None
        else LogisticRegressionModel.load(f"{store.path}/{model_dir}")
    )
