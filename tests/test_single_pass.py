"""Check that test-split rows and their scaler statistics are computed in a single pass over the bars."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from marketloom.functions.grouped import BarSelection
from marketloom.operators.features import build_model_rows
from marketloom.operators.folds import Folds, WalkForwardConfig
from marketloom.operators.scaling import fit_scalers, train_moments_summarizer
from marketloom.plans import datasets
from marketloom.sources import scratch, tables
from marketloom.sources.inputs import SCHEMAS
from tests import made_up
from tests.comparing import assert_same_rows, connect, rows

DAYS = made_up.weekdays("2021-01-01", "2022-03-01")


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every write to a scratch or stored table."""
    plans = []
    original_writer = scratch.parquet_writer

    def capture_plan(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_writer(df)

    for module in (scratch, tables):
        monkeypatch.setattr(module, "parquet_writer", capture_plan)
    return plans


@pytest.fixture(scope="module")
def folds(frame) -> Folds:
    return Folds.cut(
        frame([(day,) for day in DAYS], "date date"),
        WalkForwardConfig(2022, train=150, validation=10, test=15),
    )


@pytest.fixture(scope="module")
def odd_panel(frame) -> DataFrame:
    # Synthetic edge cases: corrupt values, gaps, ending before or starting in the test period, duplicates, null keys.
    bars = [
        *made_up.random_walk("DAMAGED", DAYS, 0, damage=0.02),
        *made_up.random_walk("GAPPY", DAYS[::2], 1),
        *made_up.random_walk("GONE", DAYS[:120], 2),
        *made_up.random_walk("NEW", DAYS[-5:], 3),
        *made_up.random_walk("TWICE", DAYS, 4) * 2,
        *made_up.random_walk(None, DAYS, 5),
        ("UNDATED", None, *[1.0] * 5, 1, None),
    ]
    market_exprs = [
        "100D + dayofyear(date) AS sp500_close",
        "sin(dayofyear(date)) AS sp500_return",
        "0D AS risk_free_rate",
    ]
    return frame(bars, SCHEMAS["daily_quotes"]).selectExpr("*", *market_exprs)


def test_features_are_computed_once_for_test_sequences(spark, tiny_market, written):
    samples_df = datasets.test_sequences(spark, tiny_market)
    assert sum(plan.count("FlatMapGroupsInArrow") for plan in written) == 1
    assert not any("daily_quotes" in path for path in samples_df.inputFiles())


def test_empty_quotes_produce_no_test_sequences(spark, deliver):
    assert datasets.test_sequences(
        spark, deliver(constituents=[("A", "Energy")])
    ).isEmpty()


def test_summaries_reproduce_train_scalers_and_preserve_test_rows(odd_panel, folds):
    test_selection = BarSelection(folds.only(splits=["test"]).span)
    summarized_df = scratch.materialize(
        build_model_rows(odd_panel, test_selection, train_moments_summarizer(folds))
    )
    full_df = scratch.materialize(build_model_rows(odd_panel, BarSelection(folds.span)))
    for selected_folds in (folds, folds.only([2])):
        assert_same_rows(
            fit_scalers(summarized_df, selected_folds).toArrow(),
            fit_scalers(full_df, selected_folds).toArrow(),
            2,
        )
    actual, expected = (
        df.where(test_selection.period.holds()).drop("summary").collect()
        for df in (summarized_df, full_df)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_summaries_leave_constants_unscaled_and_are_numerically_stable(frame, folds):
    bars = [
        made_up.make_quote(ticker, day, price)
        for ticker, price in (("A", 1e9), ("B", 1e9 + 4))
        for day in DAYS
    ]
    market_exprs = [
        f"0D AS {name}" for name in ("sp500_close", "sp500_return", "risk_free_rate")
    ]
    panel_df = frame(bars, SCHEMAS["daily_quotes"]).selectExpr("*", *market_exprs)
    scalers_df = fit_scalers(
        build_model_rows(
            panel_df, BarSelection(folds.only([]).span), train_moments_summarizer(folds)
        ),
        folds,
    )
    stats_by_feature = {
        row.feature: row[2:] for row in scalers_df.where("fold = 1").collect()
    }
    assert [stats_by_feature[name] for name in ("sma_10", "rsi_14", "beta_60m")] == [
        (300, 1e9 + 2, pytest.approx(2)),
        (300, 100, 1),
        (0, None, None),
    ]


def test_summaries_are_empty_without_bars_or_train_dates(odd_panel, folds):
    empty_df = odd_panel.where(odd_panel.date < date(2000, 1, 1))
    scalers_df = fit_scalers(
        build_model_rows(
            empty_df, BarSelection(folds.span), train_moments_summarizer(folds)
        ),
        folds,
    )
    assert set(rows(scalers_df, "value_count", "mean", "scale")) == {(0, None, None)}
    test_only_folds = folds.only(splits=["test"])
    summarized_df = build_model_rows(
        odd_panel,
        BarSelection(test_only_folds.span),
        train_moments_summarizer(test_only_folds),
    )
    assert summarized_df.selectExpr("inline(summary)").isEmpty()
