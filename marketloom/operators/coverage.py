"""Track each ticker's quote coverage and check whether it has enough history to be used.

A ticker's dates are stored as bitmasks, one per nine-week block. Masks are merged with bitwise OR, which
deduplicates quotes before the shuffle and cuts the shuffled rows to 1/45 of the distinct ticker-days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.functions.columns import aggregate, repartition_for_expansion
from marketloom.operators.lookups import Lookup
from marketloom.settings import MISSING_DAY_LIMIT, PRICE_HISTORY, Period

_BLOCK_DAYS = 63
_EPOCH_MONDAY = date(2001, 1, 1)
_WEEKDAY_MASK = sum(1 << day for day in range(_BLOCK_DAYS) if day % 7 < 5)
_DAY_OFFSET_SQL = f"pmod(datediff(date, DATE '{_EPOCH_MONDAY}'), {_BLOCK_DAYS})"
_BLOCK_START_SQL = f"date_sub(date, {_DAY_OFFSET_SQL}) AS block"


def _masks(df: DataFrame, keys: list[str]) -> DataFrame:
    bits = df.selectExpr(
        *keys, _BLOCK_START_SQL, f"shiftleft(1L, {_DAY_OFFSET_SQL}) AS days"
    )
    return aggregate(bits, [*keys, "block"], days="bit_or(days)")


def _explode_mask_dates(masks: DataFrame, mask_expr: str) -> DataFrame:
    """Return one row per set bit of `mask_expr`, with its bit position as `day` and its `date`."""
    days = masks.where(f"({mask_expr}) != 0").selectExpr(
        "*", f"explode(sequence(0, {_BLOCK_DAYS - 1})) AS day"
    )
    return days.where(f"getbit({mask_expr}, day) = 1").selectExpr(
        "*", "date_add(block, day) AS date"
    )


def _filter_by_tickers(masks: DataFrame, distinct_tickers: DataFrame) -> DataFrame:
    """Filter with an inner sort-merge join, which keeps the masks distributed, unlike a semi-join or broadcasting them."""
    return repartition_for_expansion(masks, "ticker").join(
        distinct_tickers.select("ticker").hint("merge"), "ticker"
    )


def quoted_days(quotes: DataFrame, period: Period = PRICE_HISTORY) -> DataFrame:
    """Return (ticker, block, days), where bit i of `days` is set if there is a quote i days after `block`."""
    return _masks(quotes.where(period.holds_quote()), ["ticker"])


def merge_coverage_masks(masks: DataFrame) -> DataFrame:
    """Merge the coverage masks from multiple batches of quotes."""
    return aggregate(masks, ["ticker", "block"], days="bit_or(days)")


def screen_coverage(
    masks: DataFrame,
    constituents: DataFrame,
    period: Period = PRICE_HISTORY,
    missing_day_limit: int = MISSING_DAY_LIMIT,
) -> DataFrame:
    """Return every constituent with its bar count, missing weekday count, last date and status."""
    counts = aggregate(
        masks,
        ["ticker"],
        bars="sum(bit_count(days))",
        weekday_bars=f"sum(bit_count(days & {_WEEKDAY_MASK}L))",
        last_date="max(date_add(block, length(bin(days)) - 1))",
    )
    coverage = constituents.join(counts, "ticker", "left").selectExpr(
        "ticker",
        "sector",
        "coalesce(bars, 0) AS bar_count",
        f"{period.weekdays} - coalesce(weekday_bars, 0) AS missing_days",
        "last_date",
    )
    return coverage.selectExpr(
        "*",
        f"""CASE WHEN bar_count = 0 THEN 'no_data'
                 WHEN missing_days < {missing_day_limit} THEN 'accepted'
                 ELSE 'too_many_missing' END AS status""",
    )


def get_accepted_tickers(coverage: DataFrame) -> DataFrame:
    return coverage.where("status = 'accepted'").select("ticker", "sector")


def count_universe_tickers(coverage: DataFrame) -> DataFrame:
    return coverage.selectExpr(
        "count(*) AS listed", "count_if(status = 'accepted') AS accepted"
    )


def bar_keys(masks: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return (ticker, date) for every bar of `tickers`, partitioned by ticker. Only the masks are shuffled."""
    return _explode_mask_dates(_filter_by_tickers(masks, tickers), "days").select(
        "ticker", "date"
    )


def flag_known_bars(bars: DataFrame, masks: DataFrame) -> DataFrame:
    """Flag whether the masks contain each bar's ticker (`is_known_ticker`) and date (`is_known_bar`).

    Each ticker's masks are collected into one row, whose size is bounded by the calendar. The bars, which
    may be very wide, need no shuffle if those rows can be broadcast, and one shuffle otherwise.
    """
    mask_map_sql = "map_from_entries(collect_list(struct(block, days)))"
    tickers = aggregate(
        masks,
        ["ticker"],
        first_block="min(block)",
        last_block="max(block)",
        by_block=mask_map_sql,
    )
    offsets_sql = f"sequence(0, datediff(last_block, first_block), {_BLOCK_DAYS})"
    mask_array_sql = f"transform({offsets_sql}, n -> try_element_at(by_block, date_add(first_block, n))) AS masks"
    mask_sql = f"get(masks, int(floor(datediff(date, first_block) / {_BLOCK_DAYS})))"
    return (
        Lookup.store(tickers.selectExpr("ticker", "first_block", mask_array_sql))
        .join(bars, "left")
        .selectExpr(
            "* EXCEPT (first_block, masks)",
            "masks IS NOT NULL AS is_known_ticker",
            f"getbit(coalesce({mask_sql}, 0), {_DAY_OFFSET_SQL}) = 1 AS is_known_bar",
        )
    )


def get_quoted_dates(masks: DataFrame) -> DataFrame:
    """Return the dates on which at least one ticker has a quote."""
    return _explode_mask_dates(
        aggregate(masks, ["block"], days="bit_or(days)"), "days"
    ).select("date")


def count_tickers_per_date(masks: DataFrame) -> DataFrame:
    """Return each quoted date with its `ticker_count`."""
    return aggregate(
        _explode_mask_dates(masks, "days"), ["date"], ticker_count="count(*)"
    )


def find_missing_weekdays(
    masks: DataFrame, constituents: DataFrame, period: Period = PRICE_HISTORY
) -> DataFrame:
    """Find and classify the missing weekdays of each constituent that has quotes."""
    calendar = masks.sparkSession.range(
        (period.end - period.start).days + 1
    ).selectExpr(f"date_add(DATE '{period.start}', int(id)) AS date")
    required_masks = _masks(calendar.where("weekday(date) < 5"), []).withColumnRenamed(
        "days", "required"
    )
    market_masks = required_masks.join(
        aggregate(masks, ["block"], traded="bit_or(days)"), "block", "left"
    )

    first_block = period.start - timedelta(
        days=(period.start - _EPOCH_MONDAY).days % _BLOCK_DAYS
    )
    tickers = aggregate(
        _filter_by_tickers(masks, constituents),
        ["ticker"],
        quoted="map_from_entries(collect_list(struct(block, days)))",
        first_date="min(date_add(block, bit_count((days & -days) - 1)))",
        last_date="max(date_add(block, length(bin(days)) - 1))",
    )
    blocks = tickers.selectExpr(
        "* EXCEPT (quoted)",
        f"""inline(transform(sequence(DATE '{first_block}', DATE '{period.end}', INTERVAL {_BLOCK_DAYS} DAYS),
                            start -> named_struct('block', start, 'days', coalesce(quoted[start], 0))))""",
    )
    # The market masks have one row per block in the period, so they are safe to broadcast.
    missing = _explode_mask_dates(
        blocks.join(broadcast(market_masks), "block"), "required & ~days"
    )
    return missing.selectExpr(
        "ticker",
        "date",
        """CASE WHEN getbit(coalesce(traded, 0), day) = 0 THEN 'market_closed'
                WHEN date < first_date THEN 'before_first'
                WHEN date > last_date THEN 'after_last'
                ELSE 'gap' END AS kind""",
    )
