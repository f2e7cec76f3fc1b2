"""Test that indicators computed in chunks match a single pass over each ticker."""

import pytest
from marketloom.functions.grouped import compute_per_ticker
from marketloom.operators import indicators
from marketloom.operators.bars import get_latest_bars
from marketloom.plans import technicals
from marketloom.sources.inputs import SCHEMAS
from marketloom.sources.scratch import materialize
from tests.comparing import assert_same_rows, rows
from tests.made_up import at, day, make_quote, random_walk

WINDOWED_INDICATORS = (
    indicators.volatility,
    indicators.stochastics,
    indicators.momentum,
    indicators.moving_averages,
)


@pytest.mark.parametrize(
    "query, families",
    [
        (technicals.intraday_indicators, indicators.RECURSIVE_INDICATORS),
        (technicals.intraday_window_indicators, WINDOWED_INDICATORS),
    ],
)
def test_intraday_indicators_match_equivalent_daily_series(
    spark, frame, deliver, configure, query, families
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    daily_quotes = random_walk(
        "BUSY", [day(offset) for offset in range(3000)], 0, damage=0.01
    )
    snapshots = [
        (ticker, day(i // 1000), *values, at(day(9), i))
        for i, (ticker, _, *values, _) in enumerate(daily_quotes)
    ]
    intraday_df = query(spark, deliver(daily_quotes=snapshots + snapshots[::7]))
    expected_df = compute_per_ticker(
        get_latest_bars(frame(daily_quotes, SCHEMAS["daily_quotes"])), *families
    )
    hours_expr = f"int(timestampdiff(HOUR, TIMESTAMP '{at(day(9), 0)}', fetched_at))"
    actual_df = intraday_df.selectExpr(
        "ticker",
        f"DATE '{day(0)}' + {hours_expr} AS date",
        "* EXCEPT (ticker, date, fetched_at)",
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow(), 2)
    assert query(spark, deliver()).isEmpty()


@pytest.mark.parametrize("tickers", [1, 6])
def test_intraday_window_indicators_use_single_shuffle(
    spark, deliver, configure, monkeypatch, tickers
):
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr("marketloom.operators.lookups.ROWS_PER_SALT", 50)
    snapshots = [
        make_quote(f"T{ticker_no}", day(0), 1.0 + i, hours=i)
        for ticker_no in range(tickers)
        for i in range(200)
    ]
    actual_df = technicals.intraday_window_indicators(
        spark, deliver(daily_quotes=snapshots + snapshots[::9] + snapshots[:1] * 120)
    )
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert any("daily_quotes" in path for path in actual_df.inputFiles())
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    averages = [
        average for *_, average in rows(actual_df, "ticker", "fetched_at", "sma_10")
    ]
    assert averages == ([None] * 9 + [i - 3.5 for i in range(9, 200)]) * tickers
