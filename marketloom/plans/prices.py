"""Price ingestion: screen constituents for coverage, then write their bars and the benchmark series."""

import hashlib
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import estimate_num_tasks
from marketloom.operators import benchmarks, coverage, keys
from marketloom.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    get_latest_bars_by_ticker,
    get_latest_bars,
)
from marketloom.operators.lookups import Lookup
from marketloom.operators.membership import get_members_as_of
from marketloom.plans.compaction import DeliveredBars
from marketloom.session import run_concurrently
from marketloom.settings import (
    MISSING_DAY_LIMIT,
    PRICE_HISTORY,
    TEST_YEAR,
    WATCHED_TICKER,
    Period,
)
from marketloom.sources.bar_store import bucketed_bars, count_buckets
from marketloom.sources.inputs import REQUIRED_KEYS, SCHEMAS, Inputs, required_columns
from marketloom.sources.member_pages import parse_member_pages
from marketloom.sources.scratch import ZSTD_OPTIONS, create_local_df, materialize
from marketloom.sources.tables import Store, by_bucket
from marketloom.sources.text_records import find_text_files, read_records
from marketloom.sources.ticker_list import write_ticker_list

DAILY_BARS = "daily_bars"
COVERAGE = "coverage"
MARKET_INDEX = "market_index"
SECTOR_INDEX = "sector_index"
RISK_FREE_RATE = "risk_free_rate"
BROKEN_RECORDS = "broken_records"


def screen_ticker_coverage(
    inputs: Inputs,
    history: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
) -> DataFrame:
    masks = coverage.quoted_days(inputs["daily_quotes"], history)
    return coverage.screen_coverage(
        masks, inputs["constituents"], history, missing_day_limit
    )


def build_accepted_lookup(inputs: Inputs, history: Period = PRICE_HISTORY) -> Lookup:
    return Lookup.store(
        coverage.get_accepted_tickers(screen_ticker_coverage(inputs, history))
    )


def count_ticker_tasks(accepted: Lookup, history: Period = PRICE_HISTORY) -> int:
    """Estimate the number of tasks needed to process the accepted tickers' price history."""
    return estimate_num_tasks(
        accepted.table.sparkSession, accepted.count * history.weekdays
    )


def daily_bars(
    inputs: Inputs,
    accepted: Lookup | None = None,
    history: Period = PRICE_HISTORY,
    by_ticker: bool = False,
) -> DataFrame:
    """Return the accepted tickers' bars with their sector.

    Set `by_ticker` to partition the result by ticker and avoid a second shuffle downstream.
    """
    if accepted is None:
        accepted = build_accepted_lookup(inputs, history)
    tasks = count_ticker_tasks(accepted, history) if by_ticker else 0
    return get_ticker_bars(
        inputs["daily_quotes"].where(history.holds_quote()), accepted, tasks
    )


def get_ticker_bars(quotes: DataFrame, tickers: Lookup, tasks: int = 0) -> DataFrame:
    """Return bars for the tickers in a (ticker, sector) lookup, partitioned by ticker if `tasks` is nonzero.

    A lookup small enough to broadcast filters the quotes at the scan. A larger one is joined only
    after the quotes have been deduplicated, to avoid skewed join keys.
    """
    if tickers.is_small:
        quotes = tickers.join(quotes, "semi")
    bars = (
        get_latest_bars_by_ticker(quotes, tasks, bundled=True)
        if tasks
        else get_latest_bars(quotes)
    )
    return tickers.join(bars).selectExpr(*BAR_COLUMNS, "sector")


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
) -> DataFrame:
    """Write and return the bars of constituents with near-complete history.

    Also writes the accepted ticker list, each constituent's coverage status, the three benchmark
    tables and any malformed CSV or JSON records. Each table is fully overwritten, so reruns and
    restarts are idempotent.
    """
    store = Store(spark, out_dir)
    store_prices(Inputs(spark, data_dir), store, history, missing_day_limit)
    return store.table(DAILY_BARS).read()


def store_prices(
    inputs: Inputs,
    store: Store,
    history: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
    stamp: str | None = None,
) -> None:
    """Run the price stage. The bars are written last, so their `stamp` marks the whole stage as complete."""
    quotes = inputs["daily_quotes"]
    accepted, *_ = run_concurrently(
        store.spark,
        lambda: _store_universe(
            quotes, inputs["constituents"], store, history, missing_day_limit
        ),
        lambda: _store_market_index(inputs, store, history),
        lambda: _store_sector_indices(inputs, store, history),
        lambda: _store_risk_free_rates(inputs, store, history),
    )
    if (malformed := inputs.broken_records()) is not None:
        store.table(BROKEN_RECORDS).replace(malformed)
    _store_bars(quotes, accepted, store, history, stamp)


def ingest_quote_feed(
    feed_dir: str,
    constituents: DataFrame,
    store: Store,
    history: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
) -> DataFrame:
    """Write the daily bars and the accepted ticker list from a directory of CSV and JSON quote files.

    Malformed records are quarantined and treated as missing. Returns each constituent's coverage
    status, summary statistics of its stored bars and the total number of quarantined records.
    Tables are fully overwritten, so reruns create no duplicates.
    """
    files = find_text_files(store.spark, feed_dir)
    quotes, malformed = read_records(
        store.spark, files, SCHEMAS["daily_quotes"], required_columns("daily_quotes")
    )
    quarantined_count = store.table(BROKEN_RECORDS).replace(malformed).count()
    bars = _store_bars(
        quotes,
        _store_universe(quotes, constituents, store, history, missing_day_limit),
        store,
        history,
    )
    bar_stats = aggregate(
        bars, ["ticker"], stored_bars="count(*)", mean_adj_close="avg(adj_close)"
    )
    summary = (
        store.table(COVERAGE)
        .read()
        .join(bar_stats, "ticker", "left")
        .fillna(0, "stored_bars")
    )
    return summary.selectExpr(
        "* EXCEPT (sector, last_date)", f"{quarantined_count}L AS quarantined"
    )


def _store_universe(
    quotes: DataFrame,
    constituents: DataFrame,
    store: Store,
    history: Period,
    limit: int,
) -> Lookup:
    tickers = coverage.get_accepted_tickers(
        _store_coverage(quotes, constituents, store, history, limit)
    )
    write_ticker_list(store, tickers)
    return Lookup.measure(tickers)


def _store_bars(
    quotes: DataFrame,
    accepted: Lookup,
    store: Store,
    history: Period,
    stamp: str | None = None,
) -> DataFrame:
    """Write one file per ticker hash bucket, so that reading a single ticker scans only one file."""
    num_buckets = count_buckets(accepted.count * history.weekdays)
    bucket_expr = by_bucket(num_buckets)
    quotes = quotes.where(history.holds_quote())
    if accepted.is_small:
        bars = accepted.join(
            bucketed_bars(accepted.join(quotes, "semi"), num_buckets)
        ).selectExpr(*BAR_COLUMNS, "sector")
    else:
        bars = get_ticker_bars(quotes, accepted).repartitionById(
            num_buckets, expr(f"int({bucket_expr})")
        )
    sorted_bars = bars.sortWithinPartitions(expr(bucket_expr), *BAR_KEY)
    return store.table(
        DAILY_BARS, bucket_expr, rebalance=False, **ZSTD_OPTIONS
    ).replace(sorted_bars, stamp)


def read_ticker_bars(store: Store, ticker: str) -> DataFrame:
    """Read an accepted ticker's stored bars in date order, scanning only its bucket's file."""
    table = store.table(DAILY_BARS)
    ticker_df = create_local_df(store.spark, [{"ticker": ticker}], "ticker string")
    return (
        table.read(table.parts_of(ticker_df))
        .where(col("ticker") == ticker)
        .orderBy("date")
    )


def coverage_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
) -> DataFrame:
    """Count each constituent's missing weekdays and check whether it has enough history."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    screened = _store_coverage(
        inputs["daily_quotes"],
        inputs["constituents"],
        store,
        history,
        missing_day_limit,
    )
    return screened.drop("last_date")


def _store_coverage(
    quotes: DataFrame,
    constituents: DataFrame,
    store: Store,
    history: Period,
    limit: int,
) -> DataFrame:
    masks = coverage.quoted_days(quotes, history)
    screened = store.table(COVERAGE).replace(
        coverage.screen_coverage(masks, constituents, history, limit)
    )
    store.report("universe", coverage.count_universe_tickers(screened))
    return screened


def find_missing_weekdays(
    spark: SparkSession, data_dir: str, history: Period = PRICE_HISTORY
) -> DataFrame:
    """List each constituent's missing weekdays, distinguishing market holidays from gaps to backfill."""
    inputs = Inputs(spark, data_dir)
    masks = materialize(coverage.quoted_days(inputs["daily_quotes"], history))
    return coverage.find_missing_weekdays(masks, inputs["constituents"], history)


def ingest_market_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = PRICE_HISTORY,
) -> DataFrame:
    """Overwrite the market index table with the index's closes and daily returns."""
    return _store_market_index(Inputs(spark, data_dir), Store(spark, out_dir), history)


def _store_market_index(inputs: Inputs, store: Store, history: Period) -> DataFrame:
    return store.table(MARKET_INDEX).replace(
        benchmarks.build_market_index(inputs["index_quotes"], history)
    )


def ingest_sector_indices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = PRICE_HISTORY,
) -> DataFrame:
    """Write each sector fund's closes as that sector's index. Sectors absent from the input are left unchanged."""
    return _store_sector_indices(
        Inputs(spark, data_dir), Store(spark, out_dir), history
    )


def _store_sector_indices(inputs: Inputs, store: Store, history: Period) -> DataFrame:
    sector_map = inputs["sector_map"]
    series = materialize(
        benchmarks.build_sector_indices(inputs["index_quotes"], sector_map, history)
    )
    store.table("sectors_without_quotes").replace(
        sector_map.join(series, "sector", "left_anti")
    )
    # Partition by hash, because a sector name may not be a valid directory name.
    table = store.table(SECTOR_INDEX, part_by="sha1(sector)")
    table.replace_parts(series, table.parts_of(series))
    return table.read()


def read_sector_indices(store: Store, sectors: Iterable[str]) -> DataFrame:
    """Read the stored indices for the given sectors, scanning only their partitions."""
    return store.table(SECTOR_INDEX).read(
        hashlib.sha1(sector.encode()).hexdigest() for sector in sectors
    )


def ingest_risk_free_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Period = PRICE_HISTORY,
) -> DataFrame:
    """Overwrite the risk-free rate table with the ten-year yield as a fraction, leaving gaps unfilled."""
    return _store_risk_free_rates(
        Inputs(spark, data_dir), Store(spark, out_dir), history
    )


def _store_risk_free_rates(inputs: Inputs, store: Store, history: Period) -> DataFrame:
    return store.table(RISK_FREE_RATE).replace(
        benchmarks.build_risk_free_rates(inputs["treasury_yields"], history)
    )


def get_ticker_history(
    spark: SparkSession,
    data_dir: str,
    ticker: str = WATCHED_TICKER,
    out_dir: str | None = None,
) -> DataFrame:
    """Return one ticker's bars in date order, numbered from 0.

    Reads from the bar store if `out_dir` contains one, otherwise from the raw quotes, filtered at the scan.
    """
    if out_dir and (bar_store := DeliveredBars(Store(spark, out_dir))).batches:
        bars = bar_store.read_ticker(ticker)
    else:
        bars = get_latest_bars(
            Inputs(spark, data_dir)["daily_quotes"].where(col("ticker") == ticker)
        )
    return bars.selectExpr(
        *BAR_KEY,
        "row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS bar_no",
        *BAR_VALUE_COLUMNS,
    )


def extract_constituents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract tickers and sectors from saved constituent pages, and record the pages that yield none."""
    return load_member_pages(Inputs(spark, data_dir), Store(spark, out_dir)).selectExpr(
        "page_id", "inline(members)"
    )


def load_member_pages(inputs: Inputs, store: Store) -> DataFrame:
    """Parse and materialize all saved constituent pages. Pages with no members are recorded with the reason."""
    pages = materialize(parse_member_pages(inputs.spread("constituent_pages")))
    store.table("unusable_pages").replace(
        pages.where("reason IS NOT NULL").drop("members")
    )
    return pages


def get_universe_as_of(
    spark: SparkSession, data_dir: str, cutoff: date = date(TEST_YEAR, 1, 1)
) -> DataFrame:
    """Reconstruct each list's membership before `cutoff`, to show the survivorship bias of using current members."""
    inputs = Inputs(spark, data_dir)
    # Materialize so that Spark does not parse each page again when filtering for usable pages.
    pages = materialize(
        parse_member_pages(
            inputs.spread("constituent_pages").where(f"saved_on < DATE '{cutoff}'")
        )
    )
    return get_members_as_of(pages, inputs["constituents"], cutoff)


def check_table_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the input tables' declared columns and required keys, and write the key violations."""
    inputs = Inputs(spark, data_dir)
    tables = {name: inputs.checked(name) for name in REQUIRED_KEYS}
    violations = keys.find_offending_keys(tables, REQUIRED_KEYS)
    return keys.summarize_keys(
        tables, Store(spark, out_dir).table("offending_keys").replace(violations)
    )
