"""Walk-forward datasets: folds, scaled and labelled rows, and model input sequences."""

import json
import math
from collections.abc import Collection
from dataclasses import asdict
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.grouped import BarSelection, Summarize
from marketloom.operators import coverage, sequences
from marketloom.operators.features import (
    TRADE_COLUMNS,
    to_model_rows,
    build_model_rows,
    build_targets,
)
from marketloom.operators.folds import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    Folds,
    WalkForwardConfig,
    count_label_leaks,
    build_fold_ranges,
    add_day_index,
    number_fold_rows,
)
from marketloom.operators.labels import label_by_median
from marketloom.operators.lookups import Lookup
from marketloom.operators.scaling import (
    apply_scalers,
    fit_scalers,
    train_moments_summarizer,
)
from marketloom.operators.sequences import SAMPLE_KEY
from marketloom.plans import prices, technicals
from marketloom.settings import TEST_YEAR, Period
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import ZSTD_OPTIONS, materialize
from marketloom.sources.tables import Store, Table

# Storage key for a set of folds: their year, or the name of a retraining run.
Study = int | str

# Minimum number of trading dates expected in a full year.
_TRADING_DATES_PER_YEAR = 240


class StaleScalersError(RuntimeError):
    """Raised when the stored scalers are not the ones used to scale the stored folds."""


class Universe:
    """The accepted tickers in an input directory, screened once and reused by downstream queries.

    If `out_dir` contains an indicator table, dates and model rows are read from it instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.inputs = Inputs(spark, data_dir)
        self.store = Store(spark, out_dir)
        self.has_indicators = (
            out_dir is not None and technicals.get_indicator_table(self.store).exists()
        )

    @cached_property
    def _masks(self) -> DataFrame:
        return materialize(coverage.quoted_days(self.inputs["daily_quotes"]))

    def tickers(self) -> DataFrame:
        return coverage.get_accepted_tickers(
            coverage.screen_coverage(self._masks, self.inputs["constituents"])
        )

    @cached_property
    def _accepted(self) -> Lookup:
        return Lookup.store(self.tickers())

    @cached_property
    def _panel(self) -> DataFrame:
        return technicals.build_accepted_panel(self.inputs, self._accepted)

    def quoted_days(self) -> DataFrame:
        return self._masks.join(self.tickers(), "ticker", "left_semi")

    def dates(self) -> DataFrame:
        if self.has_indicators:
            return (
                technicals.get_indicator_table(self.store)
                .read()
                .select("date")
                .distinct()
            )
        return coverage.get_quoted_dates(self.quoted_days())

    def folds(self, year: int) -> Folds:
        """Return the year's folds, reusing the walk-forward config of the stored datasets if there is one."""
        config_json = fold_ranges_table(self.store, year).stamp()
        config = (
            WalkForwardConfig(**json.loads(config_json))
            if config_json
            else WalkForwardConfig(year)
        )
        return (
            build_folds_from_store(self.store, config)
            if self.has_indicators
            else Folds.cut(self.dates(), config)
        )

    def bar_keys(self) -> DataFrame:
        return coverage.bar_keys(self._masks, self.tickers())

    def bars(self) -> DataFrame:
        return prices.daily_bars(self.inputs, self._accepted)

    def model_rows(
        self, folds: Folds, num_latest_rows: int = 0, summarize: Summarize | None = None
    ) -> DataFrame:
        """Return the model rows within the folds' date span.

        Without an indicator table, the result can also include each ticker's latest rows and a `summary` of all its rows.
        """
        if self.has_indicators:
            return to_model_rows(technicals.read_indicators(self.store, folds.span))
        return build_model_rows(
            self._panel, BarSelection(folds.span, num_latest_rows), summarize
        )

    def targets(self, folds: Folds) -> DataFrame:
        """Return only `date` and `future_3d_return` for the folds' model rows."""
        if self.has_indicators:
            return self.model_rows(folds).select("date", "future_3d_return")
        return build_targets(self._panel, BarSelection(folds.span))


def build_folds_from_store(store: Store, config: WalkForwardConfig) -> Folds:
    """Build folds from the indicator table's dates, scanning all years only if the nearby ones have too few dates."""
    table = technicals.get_indicator_table(store)
    offsets = config.offsets()
    days_before = -min(start for start, _ in offsets.values())
    days_after = config.test + 1
    first_year = config.year - math.ceil(days_before / _TRADING_DATES_PER_YEAR)
    last_year = config.year + math.ceil(days_after / _TRADING_DATES_PER_YEAR)
    indicators = technicals.read_indicators(
        store, Period(date(first_year, 1, 1), date(last_year, 12, 31))
    )
    dates = indicators.select("date").distinct().toArrow()
    years = [day.year for day in dates["date"].to_pylist()]
    if (
        sum(year < config.year for year in years) < days_before
        or sum(year > config.year for year in years) < days_after
    ):
        dates = table.read().select("date").distinct().toArrow()
    return Folds.cut(store.spark.createDataFrame(dates), config)


def fold_ranges_table(store: Store, study: Study) -> Table:
    return store.table(f"{study}/fold_ranges")


def load_fold_ranges(store: Store, study: Study) -> Folds:
    return Folds(store.spark, fold_ranges_table(store, study).read().toArrow())


def scalers_table(store: Store, study: Study) -> Table:
    return store.table(f"{study}/scalers")


def fold_rows_table(store: Store, study: Study) -> Table:
    # Each row is replicated across about a dozen folds, so skip rebalancing to avoid shuffling the copies.
    return store.table(
        f"{study}/fold_rows", part_by="concat(fold, '-', split)", rebalance=False
    )


def build_scaled_rows(
    model_rows: DataFrame,
    folds: Folds,
    scalers: DataFrame,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Label model rows once, then replicate and scale them per fold. Materialize `model_rows` or `targets` first."""
    labelled = label_by_median(model_rows.where(folds.span.holds()), targets=targets)
    trade_exprs = (
        f"if(split = '{TEST}', `{name}`, NULL) AS `{name}`" for name in TRADE_COLUMNS
    )
    return apply_scalers(folds.assign(labelled), scalers).selectExpr(
        *SAMPLE_KEY, "features", "label", *trade_exprs
    )


def _materialize_model_rows(
    universe: Universe, folds: Folds, summarize: Summarize | None = None
) -> DataFrame:
    """Materialize the folds' model rows. Outside the test dates, trade columns other than `future_3d_return` are null."""
    is_test_date = folds.only(splits=[TEST]).span.holds()
    trade_exprs = (
        f"if({is_test_date}, `{name}`, NULL) AS `{name}`"
        for name in TRADE_COLUMNS
        if name != "future_3d_return"
    )
    passthrough_columns = [
        "future_3d_return",
        "features",
        *(["summary"] if summarize else []),
    ]
    projected = universe.model_rows(folds, summarize=summarize).selectExpr(
        "ticker", "date", *trade_exprs, *passthrough_columns
    )
    return materialize(projected, **ZSTD_OPTIONS)


def _prepare_scaling_inputs(
    universe: Universe, folds: Folds, splits: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized model rows for `splits` and the rows to fit their scalers on.

    Training rows needed only for fitting are not materialized. They are read from the indicator table, or
    else aggregated in the pass that computes the other splits, which scans full ticker histories anyway.
    """
    selected_folds = folds.only(splits=splits)
    if TRAIN in splits or universe.has_indicators:
        model_rows = _materialize_model_rows(universe, selected_folds)
        return model_rows, (
            model_rows
            if TRAIN in splits
            else universe.model_rows(folds.only(splits=[TRAIN]))
        )
    model_rows = _materialize_model_rows(
        universe, selected_folds, train_moments_summarizer(folds)
    )
    return model_rows.drop("summary"), model_rows


def derive_scaled_rows(
    universe: Universe,
    folds: Folds,
    splits: Collection[str] = SPLITS,
    read_once: bool = False,
) -> DataFrame:
    """Compute the scaled rows for `splits` directly from the source data.

    With `read_once`, features are computed a second time instead of being materialized unscaled.
    The result is then partitioned by ticker, unless it comes from an indicator table.
    """
    selected_folds = folds.only(splits=splits)
    if read_once:
        scalers = fit_scalers(universe.model_rows(folds.only(splits=[TRAIN])), folds)
        scalers_and_targets = materialize(
            scalers.unionByName(
                universe.targets(selected_folds), allowMissingColumns=True
            ),
            **ZSTD_OPTIONS,
        )
        scalers = scalers_and_targets.where("fold IS NOT NULL")
        targets = scalers_and_targets.where("fold IS NULL")
        return build_scaled_rows(
            universe.model_rows(selected_folds), selected_folds, scalers, targets
        )
    model_rows, train_rows = _prepare_scaling_inputs(universe, folds, splits)
    # Materialize the scalers first; otherwise the broadcast could time out waiting for the fit.
    return build_scaled_rows(
        model_rows, selected_folds, materialize(fit_scalers(train_rows, folds))
    )


def get_train_validation_rows(
    universe: Universe, year: int, fold: int, read_once: bool = False
) -> DataFrame:
    """Return one fold's scaled training and validation rows."""
    folds = universe.folds(year).only([fold], (TRAIN, VALIDATION))
    return derive_scaled_rows(universe, folds, read_once=read_once).drop(*TRADE_COLUMNS)


def load_scalers(store: Store, study: Study) -> DataFrame:
    """Load the study's scalers after validating that they match its stored folds."""
    _validate_write_stamps(store, study)
    return scalers_table(store, study).read()


def _validate_write_stamps(store: Store, study: Study) -> None:
    """Check that scalers and fold rows share a stamp. They are written in turn, so an interrupted run leaves a mismatch."""
    scalers = scalers_table(store, study)
    rows = fold_rows_table(store, study)
    if scalers.exists() and rows.exists() and scalers.stamp() != rows.stamp():
        raise StaleScalersError(
            f"the scalers and folds of {study} in {store.path} come from different runs; build the datasets again"
        )


def ensure_scalers(
    store: Store, model_rows: DataFrame, folds: Folds, year: int
) -> DataFrame:
    """Return the year's scalers, fitting and storing any missing for `folds`. Existing scalers never change."""
    table = scalers_table(store, year)
    if not table.exists():
        return table.replace(fit_scalers(model_rows, folds), uuid4().hex)
    existing_scalers = load_scalers(store, year)
    missing_folds = folds.only(
        set(folds.numbers)
        - {fold for (fold,) in existing_scalers.select("fold").distinct().collect()}
    )
    if not missing_folds.numbers:
        return existing_scalers
    return table.replace(
        existing_scalers.unionByName(fit_scalers(model_rows, missing_folds)),
        table.stamp(),
    )


def ensure_folds(
    universe: Universe,
    year: int,
    folds: Collection[int] | None,
    splits: Collection[str],
) -> list[int]:
    """Build `splits` for missing folds and return the requested fold numbers now stored. Existing rows never change.

    If `folds` is None, all of the year's folds are requested, regardless of which are already stored.
    """
    store = universe.store
    table = fold_rows_table(universe.store, year)
    partitions = set(table.parts())
    candidate_numbers = list_stored_folds(store, year) if folds is None else folds
    existing_numbers = {
        fold
        for fold in candidate_numbers
        if partitions.intersection(_partition_names([fold], splits))
    }
    if folds and existing_numbers.issuperset(folds):
        return sorted(existing_numbers)
    selected_folds = universe.folds(year).only(folds)
    missing_folds = selected_folds.only(set(selected_folds.numbers) - existing_numbers)
    if missing_folds.numbers or not table.exists():
        model_rows, train_rows = _prepare_scaling_inputs(
            universe, missing_folds, splits
        )
        rows = build_scaled_rows(
            model_rows,
            missing_folds.only(splits=splits),
            ensure_scalers(store, train_rows, missing_folds, year),
        )
        table.replace_parts(rows, [], scalers_table(store, year).stamp())
    return sorted(existing_numbers.union(missing_folds.numbers))


def build_datasets(
    store: Store, config: WalkForwardConfig, stamp: str | None = None
) -> None:
    """Run the dataset stage: split the stored indicator table into folds, overwriting all folds for the year."""
    store_folds(
        store, config.year, build_folds_from_store(store, config), config, stamp
    )


def store_folds(
    store: Store,
    study: Study,
    folds: Folds,
    config: WalkForwardConfig,
    stamp: str | None = None,
) -> None:
    """Build `folds` from the stored indicator table and overwrite the study's date ranges, scalers and rows."""
    stamp = stamp or uuid4().hex
    model_rows = to_model_rows(technicals.read_indicators(store, folds.span))
    scalers = scalers_table(store, study).replace(fit_scalers(model_rows, folds), stamp)
    fold_ranges_table(store, study).replace(folds.ranges(), json.dumps(asdict(config)))
    fold_rows_table(store, study).replace(
        build_scaled_rows(model_rows, folds, scalers), stamp
    )


def _partition_names(folds: Collection[int], splits: Collection[str]) -> list[str]:
    return [f"{fold}-{split}" for fold in folds for split in splits]


def list_stored_folds(store: Store, year: int) -> list[int]:
    return sorted(
        {
            int(partition_name.partition("-")[0])
            for partition_name in fold_rows_table(store, year).parts()
        }
    )


def load_rows(
    store: Store, study: Study, folds: Collection[int], splits: Collection[str]
) -> DataFrame:
    """Load the rows for the given folds and splits, reading only their partitions."""
    _validate_write_stamps(store, study)
    return fold_rows_table(store, study).read(_partition_names(folds, splits))


def load_samples(store: Store, year: int, fold: int, split: str) -> DataFrame:
    """Load one fold and split as samples with `x` (15 steps by 60 features) and `label`."""
    return _to_samples(load_rows(store, year, [fold], [split]).drop(*TRADE_COLUMNS))


def _to_samples(rows: DataFrame, by_ticker: bool = False) -> DataFrame:
    downcast_rows = rows.withColumn("label", rows.label.cast("tinyint"))
    return sequences.build_sequences(downcast_rows, by_ticker=by_ticker).drop(
        "is_whole"
    )


def filter_to_test_year(rows: DataFrame, year: int) -> DataFrame:
    """Keep test rows dated after 1 January of `year`. This drops the first fold's look-back rows."""
    return rows.where(f"date > DATE '{date(year, 1, 1)}'")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the dates on which any accepted ticker has a bar."""
    return add_day_index(
        coverage.count_tickers_per_date(Universe(spark, data_dir).quoted_days())
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Split a year into rolling folds of training, validation, look-back and test dates."""
    return build_fold_ranges(Universe(spark, data_dir).dates(), WalkForwardConfig(year))


def fold_rows(spark: SparkSession, data_dir: str, year: int = TEST_YEAR) -> DataFrame:
    """Assign each bar of the accepted tickers to every fold and split whose date range includes it."""
    universe = Universe(spark, data_dir)
    rows = number_fold_rows(universe.bars(), universe.folds(year))
    return rows.selectExpr(*SAMPLE_KEY, "is_lookback", "row_no", "adj_close")


def label_leakage_check(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Count the training and validation rows whose label horizon overlaps the next split."""
    universe = Universe(spark, data_dir)
    return count_label_leaks(universe.bar_keys(), universe.folds(year))


def scaler_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Fit each feature's mean and scale on every fold's training rows and store them.

    Existing scalers are preserved because trained models may depend on them; `fold_datasets` does a full rebuild.
    """
    universe = Universe(spark, data_dir, out_dir)
    train_folds = universe.folds(year).only(splits=[TRAIN])
    return ensure_scalers(
        universe.store, universe.model_rows(train_folds), train_folds, year
    )


def scaled_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Label the rows of every fold and split, and standardise them with that fold's training statistics."""
    universe = Universe(spark, data_dir, out_dir)
    return derive_scaled_rows(universe, universe.folds(year), read_once=True).drop(
        *TRADE_COLUMNS
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
    fold: int = 1,
) -> DataFrame:
    """Build one fold's 15-step training and validation samples."""
    universe = Universe(spark, data_dir, out_dir)
    return _to_samples(
        get_train_validation_rows(universe, year, fold, read_once=True),
        by_ticker=not universe.has_indicators,
    )


def test_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Build every fold's test samples, including the prices, returns and rate for each sample's date."""
    universe = Universe(spark, data_dir, out_dir)
    rows = derive_scaled_rows(universe, universe.folds(year), [TEST])
    return _to_samples(filter_to_test_year(rows, year)).drop(
        "split", "future_3d_return"
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    year: int = TEST_YEAR,
    fold: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign one fold's samples to shards and batches; `training_batch_tensors` adds their inputs and labels."""
    universe = Universe(spark, data_dir)
    folds = universe.folds(year).only([fold], (TRAIN, VALIDATION))
    return sequences.assign_batches(folds.assign(universe.bar_keys()), seed)


def training_batch_tensors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
    fold: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return one row per batch in a fold, with its samples' inputs and labels."""
    return sequences.build_batch_tensors(
        materialize(
            get_train_validation_rows(Universe(spark, data_dir, out_dir), year, fold)
        ),
        seed,
    )


def fold_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Write the indicator table, build and store a year's folds from it, and return checksums of the stored rows."""
    store = Store(spark, out_dir)
    technicals.materialize_indicator_table(spark, data_dir, store.path)
    build_datasets(store, WalkForwardConfig(year))
    return sequences.compute_record_checksums(fold_rows_table(store, year).read())
