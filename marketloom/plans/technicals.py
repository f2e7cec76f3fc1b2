"""Technical indicators: compute a single family for all quoted tickers, or build the full indicator table.

A family uses Spark window functions unless it is recursive or needs so many long rolling sums that
a per-ticker pass is several times faster. Both approaches produce the same values.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.chunked import count_chunks, per_chunk
from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import estimate_num_tasks, compute_per_ticker
from marketloom.functions.numbers import finite_or_null
from marketloom.functions.rolling import Family
from marketloom.functions.windows import compute_with_windows
from marketloom.operators import benchmarks, features, indicators
from marketloom.operators.bars import BAR_KEY, PRICE_COLUMNS, get_latest_bars
from marketloom.operators.benchmarks import join_daily_series, join_sector_index
from marketloom.operators.lookups import Lookup, broadcast_if_small, reduce_skewed_keys
from marketloom.plans import prices
from marketloom.settings import PRICE_HISTORY, SEQUENCE_LENGTH, Period
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import ZSTD_OPTIONS, materialize
from marketloom.sources.tables import BY_MONTH, BY_YEAR, Store, Table
from marketloom.sources.ticker_list import read_ticker_list

INDICATORS = "indicators"
# Historical data rarely changes, so it is partitioned by year. Later data arrives daily and is
# partitioned by month, so each incremental load rewrites only one month.
_BY_YEAR_THEN_MONTH = (
    f"if(year(date) <= {PRICE_HISTORY.end.year}, {BY_YEAR}, {BY_MONTH})"
)


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_bars(Inputs(spark, data_dir)["daily_quotes"])


def with_market_index(bars: DataFrame, inputs: Inputs) -> DataFrame:
    return join_daily_series(
        bars, benchmarks.build_market_index(inputs["index_quotes"])
    )


def with_risk_free_rate(bars: DataFrame, inputs: Inputs) -> DataFrame:
    return join_daily_series(
        bars, benchmarks.build_risk_free_rates(inputs["treasury_yields"])
    )


def _with_sector_index(bars: DataFrame, inputs: Inputs) -> DataFrame:
    return join_sector_index(
        bars,
        benchmarks.build_sector_indices(inputs["index_quotes"], inputs["sector_map"]),
    )


def _build_market_panel(inputs: Inputs) -> DataFrame:
    return with_market_index(get_latest_bars(inputs["daily_quotes"]), inputs)


def _build_sector_panel(inputs: Inputs) -> DataFrame:
    bars = get_latest_bars(inputs["daily_quotes"]).join(
        inputs["constituents"], "ticker", "left"
    )
    return _with_sector_index(bars, inputs)


def benchmark_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sector index, the market index and the risk-free rate to every bar."""
    inputs = Inputs(spark, data_dir)
    panel = with_risk_free_rate(
        with_market_index(_build_sector_panel(inputs), inputs), inputs
    )
    passthrough_columns = [
        *BAR_KEY,
        "adj_close",
        "sector",
        "sector_close",
        "sp500_close",
        "sp500_return",
    ]
    return compute_with_windows(
        panel, indicators.forward_filled_rate, keep=passthrough_columns
    )


def returns_and_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every bar's trailing returns and the forward returns used as prediction targets."""
    panel = _build_market_panel(Inputs(spark, data_dir))
    return compute_with_windows(
        panel, indicators.ticker_returns, indicators.auxiliary_targets
    )


def volatility_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of daily returns over windows from one week to two years."""
    return compute_per_ticker(_load_bars(spark, data_dir), indicators.volatility)


def stochastic_oscillators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stochastic oscillators over 14, 20 and 126 bars."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.stochastics)


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes over windows from one week to one year, and their ratios."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.momentum)


def price_level_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with its trailing one-month and one-year highs and lows."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.price_levels)


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages, their ratios and Bollinger bands."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.moving_averages)


def trend_fit_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rolling linear regression to daily returns."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.trend_fit)


def liquidity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute money flow, Amihud's illiquidity and on-balance volume."""
    return compute_with_windows(_load_bars(spark, data_dir), indicators.liquidity)


def rsi_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index over 14 and 182 bars."""
    return compute_per_ticker(
        _load_bars(spark, data_dir), indicators.relative_strength_index
    )


def macd_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD from the 10- and 26-bar exponential moving averages, and its signal line."""
    return compute_per_ticker(_load_bars(spark, data_dir), indicators.macd)


def adx_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trend strength with the 14-bar average directional index."""
    return compute_per_ticker(
        _load_bars(spark, data_dir), indicators.average_directional_index
    )


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday RSI, MACD and ADX, treating each distinct poll of a ticker as one time step.

    The number of polls per ticker is unbounded, so each ticker is split across tasks in proportion to its row count.
    """
    return _compute_per_poll(Inputs(spark, data_dir), *indicators.RECURSIVE_INDICATORS)


def intraday_window_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, stochastics, momentum and moving averages over any number of polls per ticker."""
    families = (
        indicators.volatility,
        indicators.stochastics,
        indicators.momentum,
        indicators.moving_averages,
    )
    return _compute_per_poll(Inputs(spark, data_dir), *families)


def _compute_per_poll(inputs: Inputs, *families: Family) -> DataFrame:
    order_by = ["date", "fetched_at"]
    price_aggs = {name: finite_or_null(f"max({name})") for name in PRICE_COLUMNS}
    key = ["ticker", *order_by]
    quotes = inputs["daily_quotes"].select(*key, *PRICE_COLUMNS)
    # Duplicates of one poll cannot be split across chunks, so pre-aggregate skewed keys before the shuffle.
    preaggregated = reduce_skewed_keys(
        quotes,
        key,
        lambda df: aggregate(df, key, **{p: f"max({p})" for p in PRICE_COLUMNS}),
    )
    # The raw row count is an upper bound on the number of distinct polls and needs no shuffle.
    return per_chunk(
        preaggregated,
        *families,
        order=order_by,
        chunks=count_chunks(quotes),
        **price_aggs,
    )


def sector_relative_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's momentum, volatility and maximum daily return with those of its sector."""
    return compute_per_ticker(
        _build_sector_panel(Inputs(spark, data_dir)), indicators.sector_relative
    )


def market_beta_alpha(
    spark: SparkSession, data_dir: str, rate_periods: int = 1
) -> DataFrame:
    """Compute five-year beta and alpha against the market, and the change in alpha."""
    inputs = Inputs(spark, data_dir)
    family = partial(indicators.beta_alpha, rate_periods=rate_periods)
    return compute_per_ticker(
        with_risk_free_rate(_build_market_panel(inputs), inputs), family
    )


def excess_return_ratios(
    spark: SparkSession, data_dir: str, rate_periods: int = 1
) -> DataFrame:
    """Compute excess returns over the risk-free rate, the Sharpe ratio and strength relative to the market."""
    inputs = Inputs(spark, data_dir)
    family = partial(indicators.excess_returns, rate_periods=rate_periods)
    return compute_per_ticker(
        with_risk_free_rate(_build_market_panel(inputs), inputs), family
    )


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one- and five-year correlations between ticker and market returns."""
    return compute_per_ticker(
        _build_market_panel(Inputs(spark, data_dir)), indicators.correlations
    )


def build_accepted_panel(inputs: Inputs, accepted: Lookup | None = None) -> DataFrame:
    """Join the accepted tickers' bars with the benchmark series needed to compute model features."""
    return with_risk_free_rate(
        with_market_index(
            prices.daily_bars(inputs, accepted, by_ticker=True).drop("sector"), inputs
        ),
        inputs,
    )


def get_indicator_table(store: Store) -> Table:
    # Each task already holds all years for its tickers, so skip rebalancing to avoid shuffling 87 columns.
    return store.table(INDICATORS, _BY_YEAR_THEN_MONTH, rebalance=False, **ZSTD_OPTIONS)


def materialize_indicator_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate_periods: int = 1,
) -> DataFrame:
    """Write the accepted tickers' bars with their benchmarks, five returns and 69 indicators, partitioned by year."""
    return get_indicator_table(Store(spark, out_dir)).replace(
        _compute_indicators_from_inputs(Inputs(spark, data_dir), rate_periods)
    )


def _compute_indicators_from_inputs(inputs: Inputs, rate_periods: int = 1) -> DataFrame:
    accepted = prices.build_accepted_lookup(inputs)
    # Materialize so the size is known at planning time. A broadcast join avoids the second shuffle by ticker.
    sectors = broadcast_if_small(
        materialize(
            benchmarks.build_sector_indices(
                inputs["index_quotes"], inputs["sector_map"]
            )
        )
    )
    bars = join_sector_index(
        prices.daily_bars(inputs, accepted, by_ticker=True), sectors
    )
    panel = with_risk_free_rate(
        with_market_index(
            bars.repartition(prices.count_ticker_tasks(accepted), "ticker"), inputs
        ),
        inputs,
    )
    return features.build_indicator_table(panel, rate_periods)


def ensure_indicators(inputs: Inputs, store: Store) -> Table:
    """Return the indicator table, building it from the raw inputs if it does not exist."""
    table = get_indicator_table(store)
    if not table.exists():
        table.replace(_compute_indicators_from_inputs(inputs))
    return table


def read_indicators(store: Store, period: Period) -> DataFrame:
    """Read the stored indicators for a period, pruning year and month partitions outside it."""
    table = get_indicator_table(store)
    start = period.start.isoformat()
    end = period.end.isoformat()
    partitions = [
        partition
        for partition in table.parts()
        if start[: len(partition)] <= partition <= end
    ]
    return table.read(partitions).where(period.holds())


def read_model_rows_from(
    store: Store, first_day: date, lookback_rows: int = SEQUENCE_LENGTH - 1
) -> DataFrame:
    """Read model rows from `first_day` onward, plus at least `lookback_rows` prior rows per ticker where available.

    Older partitions are scanned only if a ticker has too few rows in the preceding weeks, e.g. after a long gap.
    """
    lookback_start = first_day - timedelta(days=3 * lookback_rows)
    rows = read_indicators(store, Period(lookback_start, date.max))
    counts = aggregate(
        rows,
        ["ticker"],
        before=f"count_if(date < DATE '{first_day}')",
        last_date="max(date)",
    )
    incomplete_tickers = Lookup.store(
        counts.where(
            f"before < {lookback_rows} AND last_date >= DATE '{first_day}'"
        ).select("ticker")
    )
    if incomplete_tickers.count:
        older_rows = incomplete_tickers.join(
            read_indicators(
                store, Period(date.min, lookback_start - timedelta(days=1))
            ),
            "semi",
        )
        ranked = older_rows.selectExpr(
            "*", "row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age"
        )
        rows = rows.unionByName(ranked.where(f"age <= {lookback_rows}").drop("age"))
    return features.to_model_rows(rows)


def store_indicators(
    store: Store, rate_periods: int = 1, stamp: str | None = None
) -> DataFrame:
    """Run the indicator stage: build and write the indicator table from the price stage's tables."""
    bars = store.table(prices.DAILY_BARS).read()
    panel = bars.join(read_ticker_list(store), "ticker", "left_semi")
    panel = join_sector_index(panel, store.table(prices.SECTOR_INDEX).read())
    panel = panel.repartition(estimate_num_tasks(store.spark, bars.count()), "ticker")
    for table_name in (prices.MARKET_INDEX, prices.RISK_FREE_RATE):
        panel = join_daily_series(panel, store.table(table_name).read())
    return get_indicator_table(store).replace(
        features.build_indicator_table(panel, rate_periods), stamp
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 60 forward-filled features of every accepted ticker's bar into one vector."""
    return features.assemble_features(build_accepted_panel(Inputs(spark, data_dir)))


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per ticker when each feature becomes available and how much of it is forward-filled."""
    return features.measure_completeness(build_accepted_panel(Inputs(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by year to detect outliers and drift that call for retraining."""
    return features.profile_features(
        compute_per_ticker(
            build_accepted_panel(Inputs(spark, data_dir)), features.model_features
        )
    )
