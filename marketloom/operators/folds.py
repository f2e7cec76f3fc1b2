"""Walk-forward folds: rolling train, validation and test ranges on the trading calendar."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketloom.functions.columns import aggregate, repartition_for_expansion
from marketloom.settings import LABEL_HORIZON, TEST_YEAR, Period

TRAIN = "train"
VALIDATION = "validation"
LOOKBACK = "lookback"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)


@dataclass(frozen=True)
class WalkForwardConfig:
    """Settings for splitting a year into walk-forward folds. All lengths are in trading days."""

    year: int = TEST_YEAR
    train: int = 1020
    validation: int = 160
    test: int = 20
    # Days excluded before the validation and test ranges to prevent label leakage.
    gap: int = LABEL_HORIZON
    # Days before the test range that are used only as input history for the first test rows.
    lookback: int = 14

    def offsets(self) -> dict[str, tuple[int, int]]:
        """Return each range's inclusive start and end offsets from the fold's first test date."""
        validation_start = -self.gap - self.validation
        train_stop = validation_start - self.gap
        return {
            TRAIN: (train_stop - self.train, train_stop - 1),
            VALIDATION: (validation_start, -self.gap - 1),
            LOOKBACK: (-self.lookback, -1),
            TEST: (0, self.test - 1),
        }


def add_day_index(dates: DataFrame) -> DataFrame:
    """Add `day_index` and `next_date` to (date, ticker_count). The input is small, with one row per date."""
    calendar = dates.selectExpr(
        "sort_array(collect_list(struct(date, ticker_count))) AS days"
    )
    return calendar.selectExpr(
        """inline(transform(days, (day, i) -> named_struct(
               'date', day.date, 'day_index', i,
               'ticker_count', day.ticker_count, 'next_date', get(days, i + 1).date)))"""
    )


def build_fold_ranges(dates: DataFrame, config: WalkForwardConfig) -> DataFrame:
    """Build one row per fold and non-empty range from the distinct trading dates."""
    calendar = dates.selectExpr(
        "sort_array(collect_list(date)) AS dates",
        f"int(count_if(date < DATE '{config.year}-01-01')) AS first_start",
        f"int(count_if(date < DATE '{config.year}-12-30')) - 1 AS last_start",
    )
    test_starts = calendar.where("first_start < size(dates)").selectExpr(
        "dates",
        f"posexplode(sequence(first_start, greatest(first_start, last_start), {config.test})) AS (i, start)",
    )
    return _build_ranges_from_test_starts(test_starts, config)


def _build_ranges_from_test_starts(
    test_starts: DataFrame, config: WalkForwardConfig
) -> DataFrame:
    """Build fold ranges from the calendar (`dates`), zero-based fold index (`i`) and first test date index (`start`)."""
    ranges_sql = ", ".join(
        f"struct('{split}' AS split, greatest(start + {start_offset}, 0) AS first, "
        f"least(start + {end_offset}, size(dates) - 1) AS last)"
        for split, (start_offset, end_offset) in config.offsets().items()
    )
    return (
        test_starts.selectExpr("*", f"inline(array({ranges_sql}))")
        .where("first <= last")
        .selectExpr(
            "i + 1 AS fold",
            "split",
            "dates[first] AS start_date",
            "dates[last] AS end_date",
            "last - first + 1 AS date_count",
            f"get(dates, start + {config.test}) AS next_start",
        )
    )


class Folds:
    """A year's fold ranges (at most four per day of the year), kept on the driver to build scan filters."""

    def __init__(self, spark: SparkSession, ranges: pa.Table) -> None:
        self._spark = spark
        self._ranges = ranges

    @classmethod
    def cut(cls, dates: DataFrame, config: WalkForwardConfig) -> "Folds":
        return cls(dates.sparkSession, build_fold_ranges(dates, config).toArrow())

    @classmethod
    def newest(cls, dates: DataFrame, config: WalkForwardConfig) -> "Folds":
        """Build the train and validation ranges of a single fold whose test range starts after the last date."""
        test_start = dates.selectExpr(
            "sort_array(collect_list(date)) AS dates",
            "0 AS i",
            "int(count(*)) AS start",
        )
        return cls(
            dates.sparkSession,
            _build_ranges_from_test_starts(test_start, config).toArrow(),
        ).only(splits=(TRAIN, VALIDATION))

    def only(
        self, folds: Collection[int] | None = None, splits: Collection[str] = SPLITS
    ) -> "Folds":
        """Filter to the given folds and splits. The lookback range counts as part of the test split."""
        is_selected = [
            (folds is None or row["fold"] in folds)
            and (TEST if row["split"] == LOOKBACK else row["split"]) in splits
            for row in self._ranges.to_pylist()
        ]
        return Folds(
            self._spark, self._ranges.filter(pa.array(is_selected, pa.bool_()))
        )

    @property
    def numbers(self) -> list[int]:
        return sorted(set(self._ranges["fold"].to_pylist()))

    @property
    def periods(self) -> list[Period]:
        return [
            Period(row["start_date"], row["end_date"])
            for row in self._ranges.to_pylist()
        ]

    @property
    def span(self) -> Period:
        """The period covering all ranges, or a sentinel non-trading day if there are none."""
        periods = self.periods or [Period(date.max, date.max)]
        return Period(
            min(period.start for period in periods),
            max(period.end for period in periods),
        )

    def ranges(self) -> DataFrame:
        return self._spark.createDataFrame(self._ranges)

    def assign(self, df: DataFrame) -> DataFrame:
        """Join each row to every range that contains its date, adding `fold`, `split` and `is_lookback`."""
        fold_dates = self.ranges().selectExpr(
            "explode(sequence(start_date, end_date)) AS date",
            "fold",
            f"if(split = '{LOOKBACK}', '{TEST}', split) AS split",
            f"split = '{LOOKBACK}' AS is_lookback",
        )
        # Exploding the ranges into dates makes this an equi-join whose broadcast side is bounded
        # by the number of folds times the number of calendar days.
        return df.join(broadcast(fold_dates), "date")


def number_fold_rows(bars: DataFrame, folds: Folds) -> DataFrame:
    """Assign bars to folds and splits, adding a zero-based `row_no` per ticker, fold and split."""
    # Repartition by ticker before the join fans out, so each row is shuffled only once.
    assigned = folds.assign(
        repartition_for_expansion(bars.where(folds.span.holds()), "ticker")
    )
    return assigned.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY ticker, fold, split ORDER BY date) - 1 AS row_no",
    )


def count_label_leaks(
    bars: DataFrame, folds: Folds, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Count the train and validation rows in each fold whose label comes from a bar in the next split.

    The gap between splits is measured in market trading days, but the label horizon is measured in
    the ticker's own bars, so a ticker with missing bars can leak across the gap.
    """
    next_starts = (
        folds.ranges()
        .where(f"split IN ('{VALIDATION}', '{TEST}')")
        .selectExpr(
            "fold",
            f"if(split = '{TEST}', '{VALIDATION}', '{TRAIN}') AS split",
            "start_date AS next_split_start",
        )
    )
    label_dates = bars.selectExpr(
        "ticker",
        "date",
        f"lead(date, {horizon}) OVER (PARTITION BY ticker ORDER BY date) AS label_date",
    )
    assigned = folds.only(splits=(TRAIN, VALIDATION)).assign(label_dates)
    ticker_counts = aggregate(
        assigned.join(broadcast(next_starts), ["fold", "split"], "left"),
        ["fold", "split", "ticker"],
        row_count="count(*)",
        leaks="count_if(label_date >= next_split_start)",
        label_date="max(label_date)",
    )
    return aggregate(
        ticker_counts,
        ["fold", "split"],
        row_count="sum(row_count)",
        leaking_rows="sum(leaks)",
        leaking_tickers="count_if(leaks > 0)",
        latest_label_date="max(label_date)",
    )
