"""Deduplicate raw quotes into one valid bar per ticker and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.bundles import repartition_bundled
from marketloom.functions.columns import aggregate
from marketloom.functions.numbers import finite_or_null
from marketloom.operators.lookups import find_skewed_keys

BAR_KEY = ["ticker", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUE_COLUMNS]


def get_latest_bars(
    quotes: DataFrame, by: str = "ticker", within: Sequence[str] = (), **totals: str
) -> DataFrame:
    """Return the most recently fetched quote per `by` and date, with non-finite prices set to null.

    Quotes are partially aggregated in each input partition before the shuffle, so frequently polled
    tickers do not cause skew. Using one aggregate per column keeps this a hash aggregation and lets
    Spark prune unused columns; quotes that tie on `fetched_at` are duplicates. `totals` are additional
    SQL aggregates over each bar's quotes. If the input is partitioned by columns derived from `by`,
    pass them as `within` to retain them and avoid another shuffle.
    """
    price_exprs = {
        name: finite_or_null(f"max_by({name}, fetched_at)") for name in PRICE_COLUMNS
    }
    keys = [*within, by, "date"]
    return aggregate(
        quotes,
        keys,
        **price_exprs,
        volume="max_by(volume, fetched_at)",
        fetched_at="max(fetched_at)",
        **totals,
    )


def deduplicate_skewed_tickers(quotes: DataFrame, **totals: str) -> DataFrame:
    """Reduce skewed tickers to one quote per date without changing the result of `get_latest_bars`.

    Every ticker then fits in one task, so a single shuffle by ticker serves both deduplication and
    downstream per-ticker processing. The `totals` aggregates must be safe to apply twice.
    """
    skewed_tickers = find_skewed_keys(quotes, "ticker")
    if not skewed_tickers:
        return quotes
    is_skewed = quotes.ticker.isin(skewed_tickers)
    return quotes.where(~is_skewed.eqNullSafe(True)).unionByName(
        get_latest_bars(quotes.where(is_skewed), **totals)
    )


def get_latest_bars_by_ticker(
    quotes: DataFrame, num_partitions: int, bundled: bool = False
) -> DataFrame:
    """Run `get_latest_bars` after repartitioning by ticker into `num_partitions` partitions.

    Setting `bundled` reduces shuffle disk usage but prevents Spark from pruning unused columns.
    """
    deskewed = deduplicate_skewed_tickers(quotes)
    return get_latest_bars(
        repartition_bundled(deskewed, num_partitions)
        if bundled
        else deskewed.repartition(num_partitions, "ticker")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to `order_by`, partially aggregating before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_row_sql = (
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    )
    columns = [name if name in keys else f"winner.{name}" for name in df.columns]
    return aggregate(df, keys, winner=latest_row_sql).selectExpr(*columns)


def get_latest_landed_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate lines from overlapping quote files, keeping the latest bar per ticker and date."""
    return get_latest_rows(lines, BAR_KEY, ["landed_at", "file_id", "line_no"])
