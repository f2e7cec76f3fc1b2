"""Streaming jobs that incrementally update indicators from new, late-arriving and corrected bars.

The cost of a batch scales with the data it changes. Each job appends the batch to its bar store and
recomputes only the tickers in the batch, each starting near its own earliest changed bar.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import ResumedHistory
from marketloom.functions.windows import compute_with_windows
from marketloom.operators import indicators
from marketloom.operators.bars import BAR_KEY, get_latest_rows
from marketloom.operators.lookups import Lookup
from marketloom.sources.bar_store import BarStore
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import cached
from marketloom.sources.tables import Store
from marketloom.streaming.bars import get_live_bar_store
from marketloom.streaming.feed import replay

# Longest lookback of any short-window indicator, in bars.
_LOOKBACK_BARS = indicators.MONTH
# Calendar days that comfortably cover `_LOOKBACK_BARS` bars, assuming no gaps in the data.
_LOOKBACK_DAYS = 60
_MIN_DATE = "DATE '0001-01-01'"

_ROLLING_COLUMNS = (
    "return",
    "pm_1m",
    "std_dev_20",
    "stochastic_k",
    "stochastic_d",
    "sma_10",
    "bollinger_upper",
    "bollinger_lower",
)
_RECURSIVE_COLUMNS = ("rsi_14", "rsi_26w", "d10_macd", "d10_macd_signal", "adx", "obv")
_YEAR_END_STATE_SCHEMA = pa.schema(
    {"ticker": pa.string(), "bar_count": pa.int64(), "last_date": pa.date32()}
    | dict.fromkeys(_RECURSIVE_COLUMNS, pa.float64())
    | {"memory": pa.list_(pa.list_(pa.float64()))}
)


class LiveRollingIndicators:
    """Incrementally maintain the short-window indicators for every bar.

    Each batch reads its tickers' bars with a two-month lookback and appends a new `revision` of only the
    affected rows. A ticker's full history is read only if the lookback contains too few prices.
    """

    source = "daily_quotes"

    def __init__(self, store: Store) -> None:
        schema = f"ticker string, date date, {', '.join(f'{name} double' for name in _ROLLING_COLUMNS)}, revision int"
        self.bars = get_live_bar_store(store, "live_rolling_indicators/deliveries")
        self.rows = BarStore(
            store.folder / "live_rolling_indicators/rows", schema, _get_latest_revisions
        )

    def update(self, quotes: DataFrame) -> None:
        self.bars.append(quotes)
        since_expr = f"date_sub(min(date), {_LOOKBACK_DAYS})"
        ranges = aggregate(
            quotes,
            ["ticker"],
            since=since_expr,
            first_change="min(date)",
            last_change="max(date)",
        )
        with cached(ranges), cached(
            self._far_enough_back(Lookup.measure(ranges))
        ) as extended_ranges:
            changes = Lookup.measure(extended_ranges)
            bars = self.bars.read_since(changes, self.bars.count_tasks_since(changes))
            rows = compute_with_windows(
                bars, indicators.short_window_indicators, keep=[*BAR_KEY, "adj_close"]
            )
            until_expr = "max(if(date = last_change, matters_until, NULL)) OVER (PARTITION BY ticker)"
            with_bounds = changes.join(_with_last_affected_date(rows)).selectExpr(
                "*", f"{until_expr} AS revised_until"
            )
            affected_rows = with_bounds.where(
                "date BETWEEN first_change AND revised_until"
            )
            self.rows.append(
                affected_rows.selectExpr(
                    *BAR_KEY, *_ROLLING_COLUMNS, f"{self.bars.batches} AS revision"
                )
            )
        self.bars.tidy()
        self.rows.tidy()

    def result(self) -> DataFrame:
        """Return the latest rows. A revision covers a ticker's entire date range, superseding older rows within it."""
        rows = self.rows.deliveries()
        overlaps = Lookup.store(_find_overlapping_revisions(rows))
        if not overlaps.is_small:
            return self.rows.read().drop("revision")
        is_superseded = expr(
            "ticker = revised AND revision < latest AND date BETWEEN first_day AND last_day"
        )
        return rows.join(broadcast(overlaps.table), is_superseded, "anti").drop(
            "revision"
        )

    def _far_enough_back(self, changes: Lookup) -> DataFrame:
        """Return the changes with `since` set to `_MIN_DATE` for tickers with too few prices in the lookback."""
        history = self.bars.read_since(
            replace(
                changes, table=changes.table.withColumnRenamed("first_change", "until")
            )
        )
        with_counts = changes.table.join(
            aggregate(history, ["ticker"], prices="count(adj_close)"), "ticker", "left"
        )
        since_expr = f"if(prices >= {_LOOKBACK_BARS}, since, {_MIN_DATE}) AS since"
        return with_counts.selectExpr(
            "ticker", since_expr, "first_change", "last_change"
        )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    latest_exprs = {name: f"max_by({name}, revision)" for name in _ROLLING_COLUMNS}
    return aggregate(rows, BAR_KEY, **latest_exprs, revision="max(revision)")


def _find_overlapping_revisions(rows: DataFrame) -> DataFrame:
    """Return (revised, first_day, last_day, latest) for a ticker's revisions starting by an earlier one's end date."""
    ranges = aggregate(
        rows, ["ticker", "revision"], first_day="min(date)", last_day="max(date)"
    )
    prior_window = "OVER (PARTITION BY ticker ORDER BY revision ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = ranges.selectExpr(
        "*",
        "ticker AS revised",
        f"first_day <= max(last_day) {prior_window} AS goes_back",
    )
    return aggregate(
        flagged.where("goes_back"),
        ["revised", "first_day", "last_day"],
        latest="max(revision)",
    )


def _with_last_affected_date(bars: DataFrame) -> DataFrame:
    """Add `matters_until`, the last date a change to each bar can affect, whether or not the bar has a price.

    A bar affects the next `_LOOKBACK_BARS` bars. Forward-filling extends its price's effect as far as the next price's.
    """
    window = "OVER (PARTITION BY ticker ORDER BY date)"
    max_date = "DATE '9999-12-31'"
    with_window_end = bars.selectExpr(
        "*", f"lead(date, {_LOOKBACK_BARS}, {max_date}) {window} AS seen_until"
    )
    last_affected_expr = f"coalesce(lead(if(adj_close IS NULL, NULL, seen_until)) IGNORE NULLS {window}, {max_date})"
    return with_window_end.selectExpr(
        "* EXCEPT (seen_until)", f"{last_affected_expr} AS matters_until"
    )


class LiveRecursiveIndicators:
    """Maintain each ticker's latest full-history indicators by resuming from year-end state snapshots.

    Each batch appends a new `revision` of its tickers' state for every year from that of the ticker's
    earliest changed bar onward. A state's `date` is the first day of its year. Storage is append-only.
    """

    source = "daily_quotes"

    def __init__(self, store: Store) -> None:
        columns = (
            f"{field.name} {field.dataType.simpleString()}"
            for field in from_arrow_schema(_YEAR_END_STATE_SCHEMA)
        )
        schema = f"{', '.join(columns)}, date date, revision int"
        self.bars = get_live_bar_store(store, "live_recursive_indicators/bars")
        self.states = BarStore(
            store.folder / "live_recursive_indicators/states",
            schema,
            _get_latest_states,
        )

    def update(self, quotes: DataFrame) -> None:
        self.bars.append(quotes)
        with cached(
            aggregate(quotes, ["ticker"], since="trunc(min(date), 'year')")
        ) as changed_tickers:
            changes = Lookup.measure(changed_tickers)
            num_partitions = self.bars.count_tasks_since(changes)
            bars = self.bars.read_since(changes, num_partitions).drop(
                "open", "fetched_at"
            )
            initial_states = self._states_before(changes).repartition(
                num_partitions, "ticker"
            )
            cogrouped = bars.groupBy("ticker").cogroup(initial_states.groupBy("ticker"))
            year_end_states = cogrouped.applyInArrow(
                _advance_state, from_arrow_schema(_YEAR_END_STATE_SCHEMA)
            )
            revision_expr = f"{self.bars.batches} AS revision"
            self.states.append(
                year_end_states.selectExpr(
                    "*", "trunc(last_date, 'year') AS date", revision_expr
                )
            )
        self.bars.tidy()
        self.states.tidy()

    def result(self) -> DataFrame:
        # Bars are corrected but never deleted, so no superseded state has a later `last_date` than the current one.
        states = self.states.deliveries().drop("memory", "date")
        return get_latest_rows(states, ["ticker"], ["last_date", "revision"]).drop(
            "revision"
        )

    def _states_before(self, changes: Lookup) -> DataFrame:
        """Return the latest state unaffected by the changes for each changed ticker."""
        all_years = replace(
            changes, table=changes.table.selectExpr("ticker", f"{_MIN_DATE} AS since")
        )
        prior_states = changes.join(self.states.read_since(all_years)).where(
            "last_date < since"
        )
        return get_latest_rows(
            prior_states.select(_YEAR_END_STATE_SCHEMA.names), ["ticker"], ["last_date"]
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return get_latest_rows(states, BAR_KEY, ["revision"])


def _advance_state(bars: pa.Table, start: pa.Table) -> pa.Table:
    """Update one ticker's state from its bars and return a snapshot as of the last bar of each year."""
    if not len(bars):
        return _YEAR_END_STATE_SCHEMA.empty_table()
    (initial,) = start.to_pylist() or [{"bar_count": 0, "memory": []}]
    bars = bars.sort_by("date")
    offsets = np.unique(pc.year(bars["date"]).to_numpy(), return_counts=True)[
        1
    ].cumsum()
    history = ResumedHistory(bars, initial["memory"])
    year_end = bars.take(offsets - 1)
    states = {
        "ticker": year_end["ticker"],
        "bar_count": initial["bar_count"] + offsets,
        "last_date": year_end["date"],
    }
    with np.errstate(all="ignore"):
        for indicator_fn in (
            *indicators.RECURSIVE_INDICATORS,
            indicators.on_balance_volume,
        ):
            states |= {
                name: pa.array(x[offsets - 1], from_pandas=True)
                for name, x in indicator_fn(history).items()
            }
    return pa.table(
        states | {"memory": [history.memory_after(offset) for offset in offsets]},
        _YEAR_END_STATE_SCHEMA,
    )


def stream_rolling_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute short-window indicators from the quote stream, updating them as late bars arrive."""
    return replay(LiveRollingIndicators(Store(spark, out_dir)), Inputs(spark, data_dir))


def stream_recursive_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's latest RSI, MACD, ADX and on-balance volume from the quote stream."""
    return replay(
        LiveRecursiveIndicators(Store(spark, out_dir)), Inputs(spark, data_dir)
    )
