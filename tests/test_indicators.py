"""Example-based and property-based tests for the technical indicators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from marketloom.functions.grouped import History
from marketloom.operators import indicators
from marketloom.operators.features import FEATURES, model_features, profile_features
from tests.comparing import connect
from tests.made_up import NAN, make_arrow_table, day, random_walk, weekdays


def evaluate(family, **columns) -> dict[str, np.ndarray]:
    with np.errstate(all="ignore"):
        return family(
            History(
                pa.table(
                    {name: np.array(values, float) for name, values in columns.items()}
                )
            )
        )


def test_ema_starts_at_first_value_and_decays_across_gaps():
    assert_allclose(
        evaluate(
            lambda history: history.smoothed(history["x"], 0.5, 3), x=[1, 2, 3, 4]
        ),
        [NAN, NAN, 2.25, 3.125],
    )
    after_gap = (0.8**2 * 1 + 0.2 * 3) / (0.8**2 + 0.2)
    assert_allclose(
        evaluate(
            lambda history: history.smoothed(history["x"], 0.2), x=[NAN, 1, NAN, 3]
        ),
        [NAN, 1, 1, after_gap],
    )


def test_market_correlation_matches_pearson_over_trailing_year():
    market_returns, idiosyncratic_returns = np.random.default_rng(0).normal(
        0, 0.01, (2, 300)
    )
    returns = 0.5 * market_returns + idiosyncratic_returns
    actual = evaluate(
        indicators.correlations,
        adj_close=np.cumprod(1 + returns),
        sp500_return=market_returns,
    )
    expected = [
        np.corrcoef(returns[stop - 252 : stop], market_returns[stop - 252 : stop])[0, 1]
        for stop in range(253, 301)
    ]
    assert_allclose(actual["corr_12m"], [NAN] * 252 + expected)


def test_rsi_is_100_until_first_loss():
    rsi = evaluate(indicators.relative_strength_index, adj_close=[10] * 13 + [11, 10])[
        "rsi_14"
    ]
    assert_allclose(rsi[12:], [NAN, 100, 100 * 13 / 27])


def test_macd_and_signal_lines_start_on_bars_26_and_34():
    lines = evaluate(indicators.macd, adj_close=range(1, 50))
    assert [np.isnan(line).sum() for line in lines.values()] == [25, 33]


def test_adx_is_100_after_warmup_in_steady_uptrend():
    low = np.insert(np.arange(40.0), 10, NAN)
    adx = evaluate(
        indicators.average_directional_index, low=low, close=low + 1, high=low + 2
    )["adx"]
    assert_allclose(adx, [0] * 10 + [NAN] + [0] * 17 + [100] * 13)


def test_obv_adds_volume_unless_price_decline_is_observed():
    actual = evaluate(
        indicators.on_balance_volume,
        adj_close=[10, 10, 9, NAN, 8, 7],
        volume=[1, 2, 3, 4, NAN, 1],
    )
    assert_allclose(actual["obv"], [1, 3, 0, 4, NAN, 3])


def test_amihud_change_is_minus_one_a_year_after_zero_volume_move():
    prices = [10, 11, 11, *np.linspace(12, 20, 253)]
    actual = evaluate(
        indicators.liquidity,
        adj_close=prices,
        close=prices,
        volume=[5, 0, 0, *[5] * 253],
    )
    assert_allclose(actual["chg_1y_amihud"][253:255], [-1, NAN])


def test_relative_momentum_with_flat_sector():
    sector_close = np.minimum(np.linspace(10, 20, 300), 19)
    actual = evaluate(
        indicators.sector_relative,
        adj_close=np.linspace(5, 9, 300),
        sector_close=sector_close,
    )
    assert_allclose(
        [actual["indrel_pm1m"][-1], actual["indrel_pm_12m1m"][-1]], [NAN, 0]
    )


def test_annual_risk_free_rate_can_be_converted_to_daily():
    columns = {
        "adj_close": [100, 101],
        "sp500_return": [0, 0],
        "risk_free_rate": [0.0504, NAN],
    }
    assert evaluate(indicators.excess_returns, **columns)["excess_return"][
        1
    ] == pytest.approx(-0.0404)
    assert evaluate(lambda history: indicators.excess_returns(history, 252), **columns)[
        "excess_return"
    ][1] == pytest.approx(0.0098)


@settings(max_examples=15, deadline=None, database=None)
@given(st.integers(0, 1000), st.sampled_from([0, 0.0005, 0.05]), st.integers(1, 2300))
def test_features_have_no_lookahead_and_oscillators_stay_in_range(
    spark, seed, corruption_rate, cutoff
):
    quotes = make_arrow_table(
        "daily_quotes",
        random_walk("A", weekdays("2005-01-01", "2014-01-01"), seed, corruption_rate),
    )
    columns = {
        name: quotes[name].to_numpy()
        for name in ("high", "low", "close", "adj_close", "volume")
    }
    columns = {
        name: np.where(np.isfinite(values), values, NAN)
        for name, values in columns.items()
    }
    columns["sp500_return"], columns["risk_free_rate"] = np.random.default_rng(
        seed
    ).normal(0, 0.01, (2, len(quotes)))

    full_features = evaluate(model_features, **columns)
    prefix_features = evaluate(
        model_features, **{name: values[:cutoff] for name, values in columns.items()}
    )
    for name in FEATURES:
        assert_array_equal(prefix_features[name], full_features[name][:cutoff], name)
    for name in ("rsi_14", "rsi_26w", "adx"):
        assert (
            0 <= np.nanmin(full_features[name]) <= np.nanmax(full_features[name]) <= 100
        )


def test_feature_quantiles_are_within_rank_tolerance_and_null_for_all_null_column(
    spark,
):
    row_count = 400_000
    df = spark.range(row_count, numPartitions=5).selectExpr(
        f"DATE '{day(0)}' AS date",
        f"pow(id * 7919 % {row_count}, 2) AS skewed",
        "double(NULL) AS empty",
    )
    profile = {
        row.feature: row for row in profile_features(df, ["skewed", "empty"]).collect()
    }
    assert profile["empty"][2:] == (0, row_count, None, None, None)
    assert profile["skewed"][2:4] == (row_count, 0)
    assert np.sqrt(profile["skewed"][4:]) / row_count == pytest.approx(
        [0.01, 0.5, 0.99], abs=0.002
    )
