"""Training labels: whether a ticker's three-bar forward return exceeds the daily cross-sectional median."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.functions.columns import aggregate
from marketloom.operators.ordering import compute_daily_medians


def label_by_median(
    bars: DataFrame, drop_unlabelled: bool = False, targets: DataFrame | None = None
) -> DataFrame:
    """Add `cross_sectional_median` and `label`. Scans `bars` three times, so pass a materialized table.

    Returns equal to the median are labelled 0, as are null returns unless `drop_unlabelled` is set.
    Pass the materialized dates and forward returns as `targets` to scan `bars` only once.
    """
    if drop_unlabelled:
        bars = bars.where("future_3d_return IS NOT NULL")
    # Safe to broadcast: there is only one row per date.
    medians = broadcast(
        compute_daily_medians(bars if targets is None else targets, "future_3d_return")
    )
    return bars.join(medians, "date", "left").selectExpr(
        *(f"`{name}`" for name in bars.columns),
        "median AS cross_sectional_median",
        "if(future_3d_return > median, 1, 0) AS label",
    )


def estimate_medians(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median forward return per date in one pass, with a relative rank error of at most 1/`accuracy`."""
    return aggregate(
        bars.where("future_3d_return IS NOT NULL"),
        ["date"],
        value_count="count(*)",
        approx_median=f"percentile_approx(future_3d_return, 0.5, {accuracy})",
    )
