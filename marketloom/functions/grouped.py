"""Rolling statistics in one vectorised pass over each ticker's bars.

Use this for recursive formulas, which window functions can't express, or where they are too slow. Stacked
windows take 2-4x as long for a family of many long rolling sums, and 5x as long for the full table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.rolling import Family, Rolling
from marketloom.functions.vectors import as_lists
from marketloom.settings import Period

# With all indicator columns, this many bars take about 200 MB, which a task can sort without spilling.
BARS_PER_TASK = 250_000
_MIN_BARS_PER_TASK = 25_000

# Reduces all of a ticker's rows, sorted by date, to a few summary rows.
Summarize = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class BarSelection:
    """Selects a ticker's bars within `period`, plus its last `and_last` bars regardless of date."""

    period: Period
    and_last: int = 0

    def holds(self, dates: np.ndarray) -> np.ndarray:
        in_period = (dates >= np.datetime64(self.period.start)) & (
            dates <= np.datetime64(self.period.end)
        )
        return in_period | (np.arange(len(dates)) >= len(dates) - self.and_last)


def compute_per_ticker(
    bars: DataFrame,
    *families: Family,
    keep: Sequence[str] = ("ticker", "date"),
    only: BarSelection | None = None,
    summarize: Summarize | None = None,
) -> DataFrame:
    """Compute the indicator families for each bar and return them with the `keep` columns.

    `bars` must have one row per ticker and date, so that the number of dates bounds the group size.
    Spark can't push a filter through this step; pass `only` to filter the output, which is still
    computed from the full history. If given, `summarize` is applied to that full history and its
    result is returned in the `summary` column.
    """

    def compute(group: pa.Table) -> pa.Table:
        history = History(group.sort_by("date"))
        result = evaluate_formulas(history, families, keep)
        selected = (
            result.filter(only.holds(history.bars["date"].to_numpy()))
            if only
            else result
        )
        return _attach_summary(selected, summarize(result)) if summarize else selected

    input_df, schema = prepare_input_and_schema(bars, families, keep)
    if summarize:
        schema = from_arrow_schema(
            compute(to_arrow_schema(input_df.schema).empty_table()).schema
        )
    return input_df.groupBy("ticker").applyInArrow(compute, schema)


def _attach_summary(table: pa.Table, summary: pa.Table) -> pa.Table:
    """Attach `summary` to the first row as a list of structs, adding an all-null row if `table` is empty."""
    if not len(table):
        table = pa.Table.from_pylist([{}], table.schema)
    offsets = [0] + [len(summary)] * len(table)
    records = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in summary.columns], summary.column_names
    )
    return table.append_column("summary", pa.ListArray.from_arrays(offsets, records))


def estimate_num_tasks(spark: SparkSession, bars: int) -> int:
    """Estimate the task count: one per core the bars can saturate, at least two, and enough to cap mean task size.

    Adaptive query execution uses the shuffle size, which is only a tenth of the size once indicators are added.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, bars // _MIN_BARS_PER_TASK
    )
    return max(math.ceil(bars / BARS_PER_TASK), usable_cores, 2)


def prepare_input_and_schema(
    bars: DataFrame, families: Sequence[Family], keep: Sequence[str]
) -> tuple[DataFrame, StructType]:
    """Return the column-pruned input and the output schema, both inferred from a dry run on an empty table."""
    empty_history = History(to_arrow_schema(bars.schema).empty_table())
    schema = from_arrow_schema(evaluate_formulas(empty_history, families, keep).schema)
    return (
        bars.selectExpr(
            *dict.fromkeys(
                ["ticker", "date", *keep, *sorted(empty_history.columns_read)]
            )
        ),
        schema,
    )


def evaluate_formulas(
    history: "History", families: Sequence[Family], keep: Sequence[str]
) -> pa.Table:
    columns = {name: history.bars[name] for name in keep}
    with np.errstate(all="ignore"):
        for family in families:
            columns |= {
                name: _to_arrow_column(values)
                for name, values in family(history).items()
            }
    return pa.table(columns)


def _to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert a formula's result to Arrow. A 2-D result (one vector per bar) becomes an array column."""
    return as_lists(values) if values.ndim == 2 else pa.array(values, from_pandas=True)


class History(Rolling):
    """One ticker's bars as NumPy arrays, with NaN for missing values."""

    def __init__(self, bars: pa.Table) -> None:
        self.bars = bars
        self.columns_read: set[str] = set()

    def __getitem__(self, column: str) -> np.ndarray:
        self.columns_read.add(column)
        return self.bars[column].to_numpy().astype(float, copy=False)

    def position(self) -> np.ndarray:
        return np.arange(1.0, self.bars.num_rows + 1)

    def back(self, x: np.ndarray, n: int) -> np.ndarray:
        padding = np.full(abs(n), np.nan)
        return (
            np.concatenate([padding, x])[: len(x)]
            if n >= 0
            else np.concatenate([x, padding])[-n:]
        )

    def filled(self, x: np.ndarray, back: int = 0) -> np.ndarray:
        last_valid_idx = np.maximum.accumulate(
            np.where(np.isnan(x), 0, np.arange(len(x)))
        )
        return self.back(x[last_valid_idx], back)

    def running_sum(self, x: np.ndarray) -> np.ndarray:
        return np.nancumsum(x)

    def sum(self, x: np.ndarray, n: int) -> np.ndarray:
        return self._window(np.add, x, n)

    def min(self, x: np.ndarray, n: int) -> np.ndarray:
        return self._window(np.minimum, x, n)

    def max(self, x: np.ndarray, n: int) -> np.ndarray:
        return self._window(np.maximum, x, n)

    def level_deviation(self, x: np.ndarray, n: int, sample: bool = True) -> np.ndarray:
        windows = sliding_window_view(np.concatenate([np.full(n, np.nan), x]), n)[1:]
        return (windows - x[:, None]).std(axis=1, ddof=int(sample))

    def ratio(self, numerator: np.ndarray, divisor: np.ndarray) -> np.ndarray:
        return self.where(divisor != 0, numerator / divisor)

    def known(self, x: np.ndarray) -> np.ndarray:
        return np.isfinite(x)

    def where(
        self,
        condition: np.ndarray,
        then: np.ndarray | float,
        otherwise: np.ndarray | float | None = None,
    ) -> np.ndarray:
        return np.where(condition, then, np.nan if otherwise is None else otherwise)

    def abs(self, x: np.ndarray) -> np.ndarray:
        return np.abs(x)

    def at_least(self, x: np.ndarray, floor: float) -> np.ndarray:
        return np.fmax(x, floor)

    def sqrt(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(x)

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.where(x > 0, np.log(x))

    def smoothed(self, x: np.ndarray, alpha: float, min_periods: int = 1) -> np.ndarray:
        """Return the exponential moving average, which is NaN until `min_periods` values have been observed."""
        return (
            pd.Series(x)
            .ewm(alpha=alpha, adjust=False, min_periods=min_periods)
            .mean()
            .to_numpy()
        )

    def wilder_average(self, x: np.ndarray, n: int) -> np.ndarray:
        """Apply Wilder's smoothing, seeded with the mean of the first n valid values. NaNs are skipped and stay NaN."""
        result = np.full(len(x), np.nan)
        valid_idx = np.flatnonzero(~np.isnan(x))
        if len(valid_idx) >= n:
            result[valid_idx[n - 1 :]] = self.smoothed(
                np.append(x[valid_idx[:n]].mean(), x[valid_idx[n:]]), 1 / n
            )
        return result

    def _window(self, operation: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
        return _sliding_reduce(operation, x, n)


class ResumedHistory(History):
    """A history that resumes from saved state after `num_prior_bars` bars.

    Each stateful operation saves to `memory` the values that restore its state when prepended to the
    next batch. Every run must evaluate the same formulas in the same order. Lookahead is limited to
    the current batch.
    """

    def __init__(
        self, bars: pa.Table, memory: Sequence[Sequence[float]], num_prior_bars: int = 0
    ) -> None:
        super().__init__(bars)
        self._plain = History(bars)
        self._seen = num_prior_bars
        self._recalled = iter(memory)
        self.memory: list[np.ndarray] = []
        self._traces: list[tuple[np.ndarray, np.ndarray, Callable]] = []

    def memory_after(self, num_bars: int) -> list[np.ndarray]:
        """Return the `memory` state as of the first `num_bars` bars of this batch."""
        remaining = self.bars.num_rows - num_bars
        return [
            get_state(x[: len(x) - remaining], result[: len(x) - remaining])
            for x, result, get_state in self._traces
        ]

    def position(self) -> np.ndarray:
        return self._seen + self._plain.position()

    def back(self, x: np.ndarray, n: int) -> np.ndarray:
        if n <= 0:
            return self._plain.back(x, n)
        return self._resume(x, lambda x: self._plain.back(x, n), lambda x, _: x[-n:])

    def level_deviation(self, x: np.ndarray, n: int, sample: bool = True) -> np.ndarray:
        return self._resume(
            x, lambda x: self._plain.level_deviation(x, n, sample), lambda x, _: x[-n:]
        )

    def filled(self, x: np.ndarray, back: int = 0) -> np.ndarray:
        filled = self._resume(x, self._plain.filled, lambda _, result: result[-1:])
        return self.back(filled, back) if back else filled

    def running_sum(self, x: np.ndarray) -> np.ndarray:
        return self._resume(x, self._plain.running_sum, lambda _, result: result[-1:])

    def smoothed(self, x: np.ndarray, alpha: float, min_periods: int = 1) -> np.ndarray:
        return self._resume_average(
            x, lambda x: self._plain.smoothed(x, alpha, min_periods), min_periods
        )

    def wilder_average(self, x: np.ndarray, n: int) -> np.ndarray:
        return self._resume_average(x, lambda x: self._plain.wilder_average(x, n), n)

    def _window(self, operation: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
        def reduce_aligned(extended: np.ndarray) -> np.ndarray:
            # Align block boundaries with a full-history pass so that floating-point rounding is identical.
            offset = (self._seen + len(x) - len(extended)) % n
            return _sliding_reduce(
                operation, np.concatenate([np.full(offset, np.nan), extended]), n
            )[offset:]

        return self._resume(x, reduce_aligned, lambda x, _: x[-n:])

    def _resume_average(
        self, x: np.ndarray, average: Callable, min_periods: int
    ) -> np.ndarray:
        def get_state(x: np.ndarray, result: np.ndarray) -> np.ndarray:
            valid_idx = np.flatnonzero(~np.isnan(x))
            if len(valid_idx) < min_periods:
                return x[valid_idx.min(initial=len(x)) :]
            return np.append(
                np.full(min_periods, result[valid_idx[-1]]), x[valid_idx[-1] + 1 :]
            )

        return self._resume(x, average, get_state)

    def _resume(
        self, x: np.ndarray, operation: Callable, get_state: Callable
    ) -> np.ndarray:
        prior_state = next(self._recalled, [])
        extended = np.concatenate([prior_state, x])
        result = operation(extended)
        self.memory.append(get_state(extended, result))
        self._traces.append((extended, result, get_state))
        return result[len(prior_state) :]


def _sliding_reduce(operation: np.ufunc, x: np.ndarray, n: int) -> np.ndarray:
    """Reduce each window of size n by combining one block's suffix with the next block's prefix (van Herk, 1992)."""
    blocks = np.concatenate([x, np.zeros(-len(x) % n)]).reshape(-1, n)
    prefixes = operation.accumulate(blocks, axis=1)
    suffixes = operation.accumulate(blocks[:, ::-1], axis=1)[:, ::-1]
    prefixes[1:, :-1] = operation(suffixes[:-1, 1:], prefixes[1:, :-1])
    prefixes[:1, :-1] = np.nan
    return prefixes.ravel()[: len(x)]
