"""Rolling statistics as Spark window expressions that share one partitioning and one sort.

Spark re-aggregates a sliding frame for every row, which makes a five-year window a thousand times
more expensive than a lag. Sums are therefore computed as differences of cumulative sums, and
minima and maxima over long windows are combined from short windows (tiles).
"""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, ln, try_divide, when

from marketloom.functions.columns import named
from marketloom.functions.numbers import finite_or_null
from marketloom.functions.rolling import Family, Rolling

_TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY date"
_OVER_TICKER = f"OVER ({_TICKER_WINDOW_SPEC})"
_TILE_SIZE = 21
_MAX_MAGNITUDE = "1e15"


def _cumulative_window(back: int) -> str:
    return f"OVER ({_TICKER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND {back} PRECEDING)"


def _trailing_window(n: int) -> str:
    return f"OVER ({_TICKER_WINDOW_SPEC} ROWS {n - 1} PRECEDING)"


def _max_helper_layer(sql: str) -> int:
    """Return the highest layer among the helper columns that an expression references."""
    return max(map(int, re.findall(r"\b_layer(\d+)_", sql)), default=0)


def compute_with_windows(
    bars: DataFrame, *families: Family, keep: Sequence[str] = ("ticker", "date")
) -> DataFrame:
    """Return the `keep` columns and each family's columns for every bar, computed entirely in the JVM.

    `bars` must have one row per ticker and date. This bounds each window partition by the number
    of dates, no matter how many times a ticker was delivered.
    """
    planner = _WindowPlanner()
    columns = [
        series.alias(name)
        for family in families
        for name, series in family(planner).items()
    ]
    return planner.add_helpers(bars).select(*keep, *columns)


class _WindowPlanner(Rolling):
    """Registers each distinct expression as a helper column so that it is computed only once.

    Helper columns are added in layers: window inputs, then window expressions, then derived results.
    """

    def __init__(self) -> None:
        self._names: dict[str, str] = {}
        self._columns: dict[str, Column] = {}
        self._inputs: dict[int, dict[str, Column]] = defaultdict(dict)
        self._windows: dict[int, dict[str, str]] = defaultdict(dict)
        self._results: dict[int, dict[str, str]] = defaultdict(dict)

    def add_helpers(self, bars: DataFrame) -> DataFrame:
        for layer in sorted(self._windows):
            bars = bars.withColumns(self._inputs[layer - 1]).selectExpr(
                "*", *named(self._windows[layer])
            )
            bars = bars.selectExpr("*", *named(self._results[layer]))
        return bars

    def __getitem__(self, column: str) -> Column:
        return self._column(f"double({column})")

    def position(self) -> Column:
        return self._column(self._window(f"row_number() {_OVER_TICKER}"))

    def back(self, x: Column, n: int) -> Column:
        return self._column(
            self._window(
                f"{'lag' if n >= 0 else 'lead'}({self._input(x)}, {abs(n)}) {_OVER_TICKER}"
            )
        )

    def filled(self, x: Column, back: int = 0) -> Column:
        return self._column(
            self._window(f"last({self._input(x)}, true) {_cumulative_window(back)}")
        )

    def running_sum(self, x: Column) -> Column:
        return self._column(self._growing_sum(self._input(x), 0))

    def sum(self, x: Column, n: int) -> Column:
        # An outlier must not affect the sum after it leaves the window. Extreme values are therefore
        # summed separately. For the rest, the rounding error of each addition is recovered exactly
        # (Knuth's two-sum) and summed as well.
        value = self._input(x)
        regular = f"if(abs({value}) < {_MAX_MAGNITUDE}, {value}, 0D)"
        extreme = f"if(abs({value}) < {_MAX_MAGNITUDE}, 0D, {finite_or_null(value)})"
        prev_sum = self._growing_sum(regular, 1)
        curr_sum = self._growing_sum(regular, 0)
        delta = f"({curr_sum} - {prev_sum})"
        error = f"({prev_sum} - ({curr_sum} - {delta})) + ({regular} - {delta})"
        parts = (
            f"({self._growing_sum(term, 0)} - {self._growing_sum(term, n)})"
            for term in (regular, error, extreme)
        )
        return self._when_whole(" + ".join(parts), finite_or_null(value), n)

    def min(self, x: Column, n: int) -> Column:
        return self._extreme("min", "least", self._input(x), n)

    def max(self, x: Column, n: int) -> Column:
        return self._extreme("max", "greatest", self._input(x), n)

    def level_deviation(self, x: Column, n: int, sample: bool = True) -> Column:
        value = self._input(x)
        return self._when_whole(
            self._window(
                f"stddev_{'samp' if sample else 'pop'}({value}) {_trailing_window(n)}"
            ),
            value,
            n,
        )

    def ratio(self, numerator: Column, divisor: Column) -> Column:
        return try_divide(numerator, divisor)

    def known(self, x: Column) -> Column:
        return (F.abs(x) < float("inf")).eqNullSafe(True)

    def where(
        self,
        condition: Column,
        then: Column | float,
        otherwise: Column | float | None = None,
    ) -> Column:
        return when(condition, then).otherwise(otherwise)

    def abs(self, x: Column) -> Column:
        return F.abs(x)

    def at_least(self, x: Column, floor: float) -> Column:
        return greatest(x, lit(floor))

    def sqrt(self, x: Column) -> Column:
        return F.sqrt(x)

    def log(self, x: Column) -> Column:
        return ln(x)

    def _growing_sum(self, term: str, back: int) -> str:
        return self._window(f"coalesce(sum({term}) {_cumulative_window(back)}, 0D)")

    def _extreme(self, agg_func: str, combine_func: str, value: str, n: int) -> Column:
        tile = self._window(
            f"{agg_func}({value}) {_trailing_window(min(n, _TILE_SIZE))}"
        )
        if n <= _TILE_SIZE:
            return self._when_whole(tile, value, n)
        offsets = [*range(_TILE_SIZE, n - _TILE_SIZE, _TILE_SIZE), n - _TILE_SIZE]
        lagged_tiles = ", ".join(
            f"lag({tile}, {offset}) {_OVER_TICKER}" for offset in offsets
        )
        return self._when_whole(
            self._window(f"{combine_func}({tile}, {lagged_tiles})"), value, n
        )

    def _when_whole(self, statistic: str, value: str, n: int) -> Column:
        curr_count, lagged_count = (
            self._window(f"count({value}) {_cumulative_window(back)}")
            for back in (0, n)
        )
        sql = f"if({curr_count} - {lagged_count} = {n}, {statistic}, NULL)"
        return self._column(self._name(sql, sql, self._results, _max_helper_layer(sql)))

    def _input(self, x: Column) -> str:
        cache_key = repr(x)
        return self._name(cache_key, x, self._inputs, _max_helper_layer(cache_key))

    def _window(self, sql: str) -> str:
        return self._name(sql, sql, self._windows, _max_helper_layer(sql) + 1)

    def _name(
        self,
        cache_key: str,
        expression: Column | str,
        helpers: dict[int, dict],
        layer: int,
    ) -> str:
        name = self._names.setdefault(cache_key, f"_layer{layer}_{len(self._names)}")
        helpers[layer][name] = expression
        return name

    def _column(self, sql: str) -> Column:
        if sql not in self._columns:
            self._columns[sql] = expr(sql)
        return self._columns[sql]
