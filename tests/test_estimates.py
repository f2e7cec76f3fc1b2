"""Check the error bounds of approximate queries against exact results."""

import numpy as np
import pytest

from marketloom.operators.features import FEATURES
from marketloom.plans import evaluation, evaluation_sql, technicals, technicals_sql
from tests.comparing import connect, rows


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, tolerance: float
) -> None:
    epsilon = 1e-8 * np.abs(values).mean()
    assert (values < estimate - epsilon).mean() <= quantile + tolerance
    assert (values <= estimate + epsilon).mean() >= quantile - tolerance


def test_feature_quantiles(spark, small_market):
    indicators_pdf = connect(small_market).sql(technicals_sql.INDICATOR_TABLE).df()
    indicators_by_year = dict(iter(indicators_pdf.groupby(indicators_pdf.date.dt.year)))
    profiles = technicals.approx_feature_quantiles(spark, small_market).collect()
    assert len(profiles) == len(indicators_by_year) * len(FEATURES)
    for profile in profiles:
        column = indicators_by_year[profile.year][profile.feature]
        assert (profile.value_count, profile.null_count) == (
            column.count(),
            column.isna().sum(),
        )
        for quantile, estimate in (
            (0.01, profile.p01),
            (0.5, profile.p50),
            (0.99, profile.p99),
        ):
            if profile.value_count:
                assert_within_rank_error(
                    estimate, column.dropna().to_numpy(), quantile, 0.002
                )
            else:
                assert estimate is None


def test_daily_medians(spark, small_market):
    returns_sql = f"""SELECT date, list(future_3d_return) FROM ({evaluation_sql.MEDIAN_LABELS})
                  WHERE future_3d_return IS NOT NULL GROUP BY date"""
    returns_by_date = dict(connect(small_market).sql(returns_sql).fetchall())
    estimates = rows(
        evaluation.approx_daily_median(spark, small_market),
        "date",
        "value_count",
        "approx_median",
    )
    assert len(estimates) == len(returns_by_date) > 0
    for trade_date, count, estimate in estimates:
        assert count == len(returns_by_date[trade_date])
        assert_within_rank_error(
            estimate, np.array(returns_by_date[trade_date]), 0.5, 0.001
        )


def test_score_auc(spark, small_market):
    exact_metrics = connect(small_market).sql(
        f"SELECT model_name, tp + fn, fp + tn, score_auc FROM ({evaluation_sql.CLASSIFICATION_METRICS})"
    )
    expected = [
        (*counts, pytest.approx(auc, abs=0.002))
        for *counts, auc in sorted(exact_metrics.fetchall())
    ]
    assert rows(evaluation.approx_score_auc(spark, small_market)) == expected != []
