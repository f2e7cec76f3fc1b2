"""Benchmark series for bars: the market index, sector indices and the risk-free rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketloom.functions.numbers import parse_decimal
from marketloom.functions.rolling import Formulas, Rolling
from marketloom.functions.windows import compute_with_windows
from marketloom.operators.bars import get_latest_bars
from marketloom.settings import MARKET_SYMBOL, PRICE_HISTORY, Period


def build_market_index(
    index_quotes: DataFrame, period: Period = PRICE_HISTORY, symbol: str = MARKET_SYMBOL
) -> DataFrame:
    """Return (date, sp500_close, sp500_return). Returns use the index's trading days, not a ticker's."""
    quotes = index_quotes.where(period.holds_quote()).where(col("symbol") == symbol)
    return compute_with_windows(
        get_latest_bars(quotes.withColumnRenamed("symbol", "ticker")),
        _close_and_return,
        keep=["date"],
    )


def _close_and_return(w: Rolling) -> Formulas:
    return {"sp500_close": w["close"], "sp500_return": w.change(w["close"], 1)}


def build_sector_indices(
    index_quotes: DataFrame, sector_map: DataFrame, period: Period = PRICE_HISTORY
) -> DataFrame:
    """Return (sector, date, sector_close) using the closing prices of each sector's proxy fund."""
    fund_bars = get_latest_bars(index_quotes.where(period.holds_quote()), by="symbol")
    return fund_bars.join(sector_map, "symbol").selectExpr(
        "sector", "date", "close AS sector_close"
    )


def build_risk_free_rates(
    yields: DataFrame, period: Period = PRICE_HISTORY
) -> DataFrame:
    """Return (date, risk_free_rate) with the annual yield as a fraction, or null if none was published."""
    rate_sql = f"{parse_decimal('trim(dgs10)')} / 100"
    return yields.where(period.holds()).selectExpr(
        "date", f"{rate_sql} AS risk_free_rate"
    )


def join_daily_series(bars: DataFrame, series: DataFrame) -> DataFrame:
    """Left-join a daily series to the bars. It has one row per date, so it is small enough to broadcast."""
    return bars.join(broadcast(series), "date", "left")


def join_sector_index(bars: DataFrame, sector_indices: DataFrame) -> DataFrame:
    """Left-join `sector_close` to bars that have a `sector` column.

    The number of sectors is unbounded, so Spark decides whether to broadcast based on the measured
    size. In a shuffle join, the date in the join key distributes large sectors across all tasks.
    """
    return bars.join(sector_indices, ["sector", "date"], "left")
