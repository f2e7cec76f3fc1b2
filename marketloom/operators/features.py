"""Build the indicator table and the model features, which are a subset of its columns.

A panel is a table of bars joined with `sp500_close`, `sp500_return` and the raw `risk_free_rate`.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate
from marketloom.functions.grouped import (
    BarSelection,
    History,
    Summarize,
    compute_per_ticker,
)
from marketloom.functions.rolling import Family, Formulas
from marketloom.operators import indicators
from marketloom.operators.bars import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS

# The model's inputs, in the order that saved networks expect them.
FEATURES = (
    "vol_adj_rtn_12m",
    "d130_min_rtn",
    "stochastic_k",
    "stochastic_d",
    "stochastic_k_20",
    "stochastic_d_20",
    "adj_sto_6m_k",
    "adj_sto_6m_d",
    "std_dev_20",
    "stderr_180d",
    "ann_vol_1m",
    "ann_vol_12m",
    "vol_signal_5d",
    "vol_signal_50d",
    "m24_res_rtn_var",
    "d90_cv",
    "d60_cv",
    "vol_style",
    "pm_1m",
    "pm_5d",
    "pm_6m",
    "pm_9m",
    "pm_12m",
    "pm_12m1m",
    "prc_to_260dl",
    "prc_to_52wh",
    "pratio_15_36w",
    "ratio_50_to_200",
    "pm_style",
    "pa52wl20dlag",
    "w39_rtn_lag4w",
    "osc_4to52w_prc",
    "hl_1m",
    "hl_52w",
    "log_unadj_price",
    "rsi_14",
    "rsi_26w",
    "d10_macd",
    "d10_macd_signal",
    "slope_52w",
    "pslope_serr_26w",
    "sma_10",
    "sma_50",
    "sma_200",
    "bollinger_upper",
    "bollinger_middle",
    "bollinger_lower",
    "adx",
    "d5_money_flow",
    "d5_money_flow_vol",
    "amihud",
    "chg_1y_amihud",
    "obv",
    "beta_60m",
    "alpha_60m",
    "alpha_18m_6mchg",
    "alpha_12m_6mchg",
    "alpha_36m_6mchg",
    "rel_pr_str_12m",
    "sharpe_60d",
)
FEATURE_ARRAY_SQL = f"array({', '.join(FEATURES)})"
FEATURE_NAMES_SQL = f"array({', '.join(map(repr, FEATURES))})"

# Unscaled columns included in test rows for evaluating trades.
TRADE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "return",
    "adj_close",
    "sp500_close",
    "sp500_return",
    "risk_free_rate",
    "return3d",
    "future_3d_return",
)
# Panel columns passed through unchanged to the indicator table.
INDICATOR_INPUT_COLUMNS = (
    *BAR_COLUMNS,
    "sector",
    "sector_close",
    "sp500_close",
    "sp500_return",
)


def _mask_non_finite(w: History, formulas: Formulas) -> Formulas:
    return {name: w.where(w.known(values), values) for name, values in formulas.items()}


def _unfilled_features(w: History, rate_periods: int = 1) -> Formulas:
    formulas = indicators.beta_alpha(w, rate_periods) | indicators.excess_returns(
        w, rate_periods
    )
    for family in (
        indicators.volatility,
        indicators.stochastics,
        indicators.momentum,
        indicators.price_levels,
        indicators.moving_averages,
        indicators.trend_fit,
        indicators.liquidity,
        *indicators.RECURSIVE_INDICATORS,
    ):
        formulas |= family(w)
    return _mask_non_finite(w, {name: formulas[name] for name in FEATURES})


def model_features(w: History, rate_periods: int = 1) -> Formulas:
    """Compute all features, then forward-fill each one. Leading missing values are not filled."""
    return {
        name: w.filled(values)
        for name, values in _unfilled_features(w, rate_periods).items()
    }


def feature_vector(w: History) -> Formulas:
    """Pack the features into one array column to keep downstream plans narrow enough for efficient codegen."""
    return {"features": np.column_stack(list(model_features(w).values()))}


def _returns_and_rate(w: History) -> Formulas:
    return _mask_non_finite(
        w,
        indicators.forward_filled_rate(w)
        | indicators.ticker_returns(w)
        | indicators.auxiliary_targets(w),
    )


def indicator_families(rate_periods: int = 1) -> list[Family]:
    """Return the formula families that make up the indicator table."""
    return [
        _returns_and_rate,
        lambda w: model_features(w, rate_periods),
        lambda w: _mask_non_finite(w, indicators.sector_relative(w)),
    ]


def build_indicator_table(panel: DataFrame, rate_periods: int = 1) -> DataFrame:
    """Add all return and indicator columns to a panel, which must also have `sector` and `sector_close`."""
    return with_rate_periods(
        compute_per_ticker(
            panel, *indicator_families(rate_periods), keep=INDICATOR_INPUT_COLUMNS
        ),
        rate_periods,
    )


def with_rate_periods(indicator_table: DataFrame, rate_periods: int) -> DataFrame:
    """Record the `rate_periods` used for excess returns in column metadata, which is persisted with the data."""
    return indicator_table.withMetadata(
        "risk_free_rate", {"rate_periods": rate_periods}
    )


def get_rate_periods(indicator_table: DataFrame) -> int:
    return indicator_table.schema["risk_free_rate"].metadata.get("rate_periods", 1)


def build_model_rows(
    panel: DataFrame, selection: BarSelection, summarize: Summarize | None = None
) -> DataFrame:
    """Build one dataset row per bar with the trade columns, `features` and an optional per-ticker `summary`."""
    passthrough_columns = [*BAR_KEY, *PRICE_COLUMNS, "sp500_close", "sp500_return"]
    model_rows = compute_per_ticker(
        panel,
        _returns_and_rate,
        feature_vector,
        keep=passthrough_columns,
        only=selection,
        summarize=summarize,
    )
    return model_rows.selectExpr(
        *BAR_KEY, *TRADE_COLUMNS, "features", *(["summary"] if summarize else [])
    )


def to_model_rows(indicator_table: DataFrame) -> DataFrame:
    """Project the indicator table to the schema returned by `build_model_rows`."""
    return indicator_table.selectExpr(
        *BAR_KEY, *TRADE_COLUMNS, f"{FEATURE_ARRAY_SQL} AS features"
    )


def build_targets(panel: DataFrame, selection: BarSelection) -> DataFrame:
    """Return the (date, future_3d_return) columns of `build_model_rows` without computing features.

    Both functions read all bar columns, so a plan that uses both shuffles the bars only once.
    """
    returns = compute_per_ticker(
        panel,
        lambda w: _mask_non_finite(w, indicators.ticker_returns(w)),
        keep=BAR_COLUMNS,
        only=selection,
    )
    return returns.select("date", "future_3d_return")


def has_no_nulls(array_expr: str) -> str:
    """Return a SQL predicate that checks a float array for the absence of nulls. The array must not contain NaN.

    For an absent value, `array_contains` returns null if the array has a null element and false
    otherwise. Unlike `exists`, it supports codegen.
    """
    return f"(array_contains({array_expr}, float('nan')) IS NOT NULL)"


def assemble_features(panel: DataFrame) -> DataFrame:
    """Return (ticker, date, features, complete), with the features as 32-bit floats."""
    vectors = compute_per_ticker(panel, feature_vector).selectExpr(
        *BAR_KEY, "CAST(features AS ARRAY<FLOAT>) AS features"
    )
    return vectors.selectExpr("*", f"{has_no_nulls('features')} AS complete")


def _feature_ages(w: History) -> Formulas:
    """Count the bars since each feature's last valid value. An age of -1 marks its first valid value."""
    position = w.position()

    def compute_age(values: np.ndarray) -> np.ndarray:
        valid_position = w.where(w.known(values), position)
        is_first = w.known(values) & ~w.known(w.filled(valid_position, back=1))
        return w.where(is_first, -1.0, position - w.filled(valid_position))

    ages = np.column_stack(
        [compute_age(values) for values in _unfilled_features(w).values()]
    )
    return {
        "position": position,
        "bars": np.full_like(position, len(position)),
        "ages": ages,
    }


def measure_completeness(panel: DataFrame) -> DataFrame:
    """Return the first valid date, leading null count and forward-fill statistics per ticker and feature."""
    ages = compute_per_ticker(panel, _feature_ages).selectExpr(
        "* EXCEPT (ages)", "posexplode(ages) AS (feature_no, age)"
    )
    summary = aggregate(
        ages.where("age != 0 OR position = 1"),
        ["ticker", "feature_no"],
        bars="bigint(max(bars))",
        first_date="min(if(age < 0, date, NULL))",
        leading_nulls="bigint(min(if(age < 0, position - 1, bars)))",
        carried="count_if(age > 0)",
        longest_carry="bigint(greatest(max(age), 0))",
    )
    return summary.selectExpr(
        "ticker",
        f"{FEATURE_NAMES_SQL}[feature_no] AS feature",
        "* EXCEPT (ticker, feature_no)",
    )


def profile_features(
    df: DataFrame, features: Sequence[str] = FEATURES, sketch_size: int = 4096
) -> DataFrame:
    """Compute exact counts and approximate quantiles (rank error about 3/`sketch_size`) per year and feature.

    Each task emits one KLL sketch (Karnin, Lang and Liberty, 2016) per year and feature, so the
    raw values are not shuffled.
    """
    profiles_sql = ", ".join(
        f"struct('{name}' AS feature, kll_sketch_agg_double({name}, {sketch_size}) AS sketch)"
        for name in features
    )
    yearly_profiles = aggregate(
        df.selectExpr("year(date) AS year", *features),
        ["year"],
        bars="count(*)",
        profiles=f"array({profiles_sql})",
    )
    quantile_exprs = (
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, 0.{percentile}D), NULL) AS p{percentile}"
        for percentile in ("01", "50", "99")
    )
    return (
        yearly_profiles.selectExpr("year", "bars", "inline(profiles)")
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS value_count")
        .selectExpr(
            "year",
            "feature",
            "value_count",
            "bars - value_count AS null_count",
            *quantile_exprs,
        )
    )
