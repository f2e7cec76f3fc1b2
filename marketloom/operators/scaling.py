"""Feature standardisation using statistics fitted only on each fold's training rows."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import Summarize
from marketloom.operators.features import FEATURE_NAMES_SQL, FEATURES
from marketloom.operators.folds import TRAIN, Folds


def _get_train_boundaries(train_folds: Folds) -> list[date]:
    """Return the sorted, distinct start dates and exclusive end dates of the training ranges."""
    return sorted(
        {
            day
            for period in train_folds.periods
            for day in (period.start, period.end + timedelta(days=1))
        }
    )


def train_moments_summarizer(folds: Folds) -> Summarize:
    """Return a function that computes one ticker's moments per training segment and feature, for `fit_scalers`."""
    boundaries = np.array(
        _get_train_boundaries(folds.only(splits=[TRAIN])), "datetime64[D]"
    )
    aggregations = {
        "n": "count",
        "mean": "mean",
        "variance": "variance",
        "low": "min",
        "high": "max",
    }

    def summarize(rows: pa.Table) -> pa.Table:
        bin_indices = np.searchsorted(boundaries, rows["date"].to_numpy(), side="right")
        is_train = (bin_indices > 0) & (bin_indices < len(boundaries))
        columns = {
            "date": boundaries[bin_indices[is_train] - 1].repeat(len(FEATURES)),
            "feature_no": np.tile(
                np.arange(len(FEATURES), dtype=np.int32), is_train.sum()
            ),
            "x": pc.list_flatten(rows["features"].filter(is_train)),
        }
        segments = pa.table(columns).group_by(["date", "feature_no"], use_threads=False)
        moments = segments.aggregate(
            [("x", function) for function in aggregations.values()]
        )
        return moments.rename_columns(
            {f"x_{function}": name for name, function in aggregations.items()}
        )

    return summarize


def _aggregate_segment_moments(rows: DataFrame, train_folds: Folds) -> DataFrame:
    """Aggregate moments by date segment and feature. Output size is bounded by the calendar, not the ticker count."""
    if "summary" in rows.columns:
        # Tickers with equal value counts have equal weight, so unweighted averages can merge them before the shuffle.
        return aggregate(
            rows.selectExpr("inline(summary)").withColumnRenamed("n", "each"),
            ["date", "feature_no", "each"],
            n="sum(each)",
            mean="avg(mean)",
            variance="avg(variance) + var_pop(mean)",
            low="min(low)",
            high="max(high)",
        )
    segment_cases = "".join(
        f", if(date >= DATE '{boundary}', DATE '{boundary}', NULL)"
        for boundary in reversed(_get_train_boundaries(train_folds))
    )
    segmented = rows.where(train_folds.span.holds()).selectExpr(
        f"coalesce(date(NULL){segment_cases}) AS date", "features"
    )
    values = segmented.selectExpr("date", "posexplode(features) AS (feature_no, x)")
    return aggregate(
        values,
        ["date", "feature_no"],
        n="count(x)",
        mean="avg(x)",
        variance="var_pop(x)",
        low="min(x)",
        high="max(x)",
    )


def fit_scalers(rows: DataFrame, folds: Folds) -> DataFrame:
    """Compute the count, mean and scale (population standard deviation, or 1 if constant) per fold and feature.

    Training ranges overlap almost entirely, so each row is aggregated once into a segment between
    consecutive range boundaries, and each fold pools the moments of its segments. If `rows` has a
    `summary` column from `train_moments_summarizer(folds)`, it need not include the training rows.
    """
    train_folds = folds.only(splits=[TRAIN])
    segment_moments = _aggregate_segment_moments(rows, train_folds)
    fold_window = "OVER (PARTITION BY fold, feature_no)"
    with_pooled_mean = train_folds.assign(segment_moments.where("n > 0")).selectExpr(
        "*", f"sum(n * mean) {fold_window} / sum(n) {fold_window} AS pooled_mean"
    )
    pooled_stats = aggregate(
        with_pooled_mean,
        ["fold", "feature_no"],
        value_count="sum(n)",
        mean="max(pooled_mean)",
        scale="if(min(low) = max(high), 1D, sqrt(sum(n * (variance + pow(mean - pooled_mean, 2))) / sum(n)))",
    )
    fold_features = train_folds.ranges().selectExpr(
        "fold", f"posexplode({FEATURE_NAMES_SQL}) AS (feature_no, feature)"
    )
    return fold_features.join(pooled_stats, ["fold", "feature_no"], "left").selectExpr(
        "fold", "feature", "coalesce(value_count, 0) AS value_count", "mean", "scale"
    )


def apply_scalers(rows: DataFrame, scalers: DataFrame) -> DataFrame:
    """Standardise `features` with the scalers for each row's `fold` and cast them to 32-bit floats."""
    scaler_maps = aggregate(
        scalers,
        ["fold"],
        by_name="map_from_entries(collect_list((feature, (mean, scale))))",
    )
    scaler_arrays = scaler_maps.selectExpr(
        "fold",
        f"transform({FEATURE_NAMES_SQL}, name -> by_name[name].mean) AS means",
        f"transform({FEATURE_NAMES_SQL}, name -> nullif(by_name[name].scale, 0)) AS scales",
    )
    z_score_exprs = (
        f"float((get(features, {i}) - get(means, {i})) / get(scales, {i}))"
        for i in range(len(FEATURES))
    )
    # The lambda handles folds without statistics. It also stops Spark codegen from fusing all the
    # expressions into one method, which would be too large to JIT-compile and ten times slower.
    scaled_sql = f"if(means IS NULL, transform(features, x -> float(NULL)), array({', '.join(z_score_exprs)}))"
    # Small enough to broadcast: one row per fold in a year.
    joined = rows.join(broadcast(scaler_arrays), "fold", "left")
    return joined.withColumn("features", expr(scaled_sql)).drop("means", "scales")
