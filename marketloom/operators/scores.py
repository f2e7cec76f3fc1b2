"""Deduplication and validation of external model scores, which may be redelivered or voided."""

from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate

# Also rejects NaN, which Spark orders above every number.
IS_VALID_SQL = "coalesce(pred_prob BETWEEN 0 AND 1, false)"
PREDICTED_CLASS_SQL = "int(pred_prob > 0.5)"
SCORE_KEY = ["model_name", "ticker", "date"]


def get_latest_scores(raw_scores: DataFrame) -> DataFrame:
    """Return the latest score per model, ticker and date, valid or not, using map-side aggregation."""
    return aggregate(
        raw_scores,
        SCORE_KEY,
        pred_prob="max_by(pred_prob, scored_at)",
        scored_at="max(scored_at)",
    )


def get_valid_scores(raw_scores: DataFrame) -> DataFrame:
    """Return the latest scores that are valid probabilities. A voided score never falls back to an earlier one."""
    return get_latest_scores(raw_scores).where(IS_VALID_SQL).drop("scored_at")
