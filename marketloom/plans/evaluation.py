"""Label generation and evaluation of model scores for classification and stock selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import estimate_num_tasks
from marketloom.functions.rolling import Formulas, Rolling
from marketloom.functions.windows import compute_with_windows
from marketloom.operators import indicators, metrics, strategy
from marketloom.operators.bars import BAR_KEY, get_latest_bars_by_ticker
from marketloom.operators.labels import estimate_medians, label_by_median
from marketloom.operators.scores import (
    IS_VALID_SQL,
    PREDICTED_CLASS_SQL,
    get_latest_scores,
    get_valid_scores,
)
from marketloom.plans.technicals import with_risk_free_rate
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import Store

_MODEL_KEY = ["model_name"]


def _load_bars(inputs: Inputs) -> DataFrame:
    """Load all bars for per-ticker windows, scaling the partition count to keep task size bounded."""
    quotes = inputs["daily_quotes"]
    return get_latest_bars_by_ticker(
        quotes, estimate_num_tasks(inputs.spark, quotes.count())
    )


def _compute_returns(inputs: Inputs) -> DataFrame:
    return compute_with_windows(_load_bars(inputs), indicators.ticker_returns).drop(
        "return"
    )


def _filter_to_scored_dates(bars: DataFrame, inputs: Inputs) -> DataFrame:
    """Filter bars to dates that have a score, keeping all tickers because each counts towards the median."""
    # Only distinct dates are broadcast, so the size is bounded by the number of calendar days.
    return bars.join(
        broadcast(inputs["model_scores"].select("date").distinct()), "date", "left_semi"
    )


def _label_scored_dates(bars: DataFrame, inputs: Inputs) -> DataFrame:
    return label_by_median(materialize(_filter_to_scored_dates(bars, inputs)))


def _scores_with_returns(inputs: Inputs) -> DataFrame:
    return get_valid_scores(inputs["model_scores"]).join(
        _filter_to_scored_dates(_compute_returns(inputs), inputs), BAR_KEY
    )


def _scores_with_labels(inputs: Inputs) -> DataFrame:
    return get_valid_scores(inputs["model_scores"]).join(
        _label_scored_dates(_compute_returns(inputs), inputs), BAR_KEY
    )


def build_labelled_bars(inputs: Inputs, drop_unlabelled: bool = False) -> DataFrame:
    return label_by_median(
        materialize(_compute_returns(inputs).drop("return3d")), drop_unlabelled
    )


def median_labels(
    spark: SparkSession, data_dir: str, drop_unlabelled: bool = False
) -> DataFrame:
    """Label each bar by whether its three-bar forward return exceeds that date's cross-sectional median."""
    return build_labelled_bars(Inputs(spark, data_dir), drop_unlabelled)


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each date's median (the label threshold) in one pass, with a relative rank error of 0.001."""
    return estimate_medians(_compute_returns(Inputs(spark, data_dir)))


def prediction_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each valid score to its bar's risk-free rate, returns and label, and report excluded score counts."""
    inputs = Inputs(spark, data_dir)
    panel = with_risk_free_rate(_load_bars(inputs), inputs)
    bars = compute_with_windows(
        panel, indicators.forward_filled_rate, indicators.ticker_returns
    ).drop("return")
    scores = get_latest_scores(inputs["model_scores"]).join(
        _label_scored_dates(bars, inputs), BAR_KEY, "left"
    )
    predictions = materialize(
        scores.selectExpr(
            *_MODEL_KEY,
            *BAR_KEY,
            "risk_free_rate",
            "return3d",
            "future_3d_return",
            "label",
            "pred_prob",
            f"{PREDICTED_CLASS_SQL} AS pred_class",
            f"CASE WHEN NOT {IS_VALID_SQL} THEN 'invalid' WHEN label IS NULL THEN 'no_bar' ELSE 'used' END AS fate",
        )
    )
    Store(spark, out_dir).report(
        "delivered_scores", aggregate(predictions, ["fate"], scores="count(*)")
    )
    return predictions.where("fate = 'used'").drop("fate")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics, including class and score AUC."""
    return metrics.ScoreCurves(
        _scores_with_labels(Inputs(spark, data_dir)), _MODEL_KEY
    ).metrics()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve from all of its scores."""
    return metrics.ScoreCurves(
        _scores_with_labels(Inputs(spark, data_dir)), _MODEL_KEY
    ).roc_points()


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve without sorting its scores."""
    return metrics.estimate_auc(
        _scores_with_labels(Inputs(spark, data_dir)), _MODEL_KEY
    )


def top_picks(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Select the top k tickers by score for each model and date."""
    scores = materialize(_scores_with_labels(Inputs(spark, data_dir)))
    group_keys = [*_MODEL_KEY, "date"]
    picks = strategy.top_k(scores, _MODEL_KEY, k).join(
        aggregate(scores, group_keys, candidates="count(*)"), group_keys
    )
    return picks.selectExpr(
        *group_keys,
        "place",
        "ticker",
        "pred_prob",
        "label",
        "return3d",
        "future_3d_return",
        "candidates",
    )


def daily_strategy_returns(
    spark: SparkSession, data_dir: str, basis: str = "trailing"
) -> DataFrame:
    """Compute daily and cumulative excess returns of each model's top pick over the equal-weight benchmark."""
    scores = _scores_with_returns(Inputs(spark, data_dir))
    daily_returns = strategy.compare_daily(
        scores, _MODEL_KEY, outcome=strategy.RETURN_BASES[basis]
    )
    return strategy.accumulate_excess(
        daily_returns.drop("ticker", "pred_prob"), _MODEL_KEY
    )


def excess_return_by_k(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = strategy.PORTFOLIO_SIZES
) -> DataFrame:
    """Compute total excess return per model and portfolio size, for both trailing and forward returns."""
    scores = materialize(_scores_with_returns(Inputs(spark, data_dir)))
    return strategy.compare_portfolio_sizes(scores, _MODEL_KEY, sizes)


def _monthly_momentum(w: Rolling) -> Formulas:
    return {"pm_1m": w.change(w["adj_close"], indicators.MONTH)}


def momentum_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline returns from holding each date's top ticker by one-month momentum for three bars."""
    bars = _load_bars(Inputs(spark, data_dir))
    candidates = compute_with_windows(
        bars, _monthly_momentum, indicators.ticker_returns
    ).where("pm_1m IS NOT NULL")
    return strategy.compare_daily(
        candidates, [], score="pm_1m", outcome="future_3d_return"
    )
