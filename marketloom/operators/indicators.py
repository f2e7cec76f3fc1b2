"""Returns and technical indicators, grouped by indicator family.

Each family maps column names to formulas over a single ticker's bars. Column names match those the
saved models were trained with; where a name is misleading, the formula is authoritative.
"""

import math

import numpy as np

from marketloom.functions.grouped import History
from marketloom.functions.rolling import Formulas, Rolling, Series
from marketloom.settings import LABEL_HORIZON

WEEK, MONTH, HALF_YEAR, YEAR = 5, 21, 126, 252
# Maximum look-ahead of any formula, in bars.
LOOK_AHEAD = 1 + WEEK
_MOMENTUM_SPANS = {
    "5d": WEEK,
    "1m": MONTH,
    "6m": HALF_YEAR,
    "9m": 9 * MONTH,
    "12m": YEAR,
}


def _daily_return_series(w: Rolling) -> Series:
    return w.change(w["adj_close"], 1)


def _risk_adjusted_return(w: Rolling, returns: Series, n: int) -> Series:
    return w.ratio(w.mean(returns, n), w.deviation(returns, n))


def ticker_returns(w: Rolling) -> Formulas:
    """Compute trailing returns and the forward return used to evaluate stock picks."""
    return {
        "return": _daily_return_series(w),
        "return3d": w.change(w["adj_close"], LABEL_HORIZON),
        "future_3d_return": w.coming_change(w["adj_close"], LABEL_HORIZON),
    }


def auxiliary_targets(w: Rolling) -> Formulas:
    """Compute the forward market return over the ticker's bars and the one-week return from the next open."""

    def holding_return(entry_price: Series, exit_price: Series) -> Series:
        return w.ratio(exit_price - entry_price, entry_price)

    market_close = w["sp500_close"]
    open_price = w["open"]
    return {
        "future_3d_market_return": holding_return(
            market_close, w.back(market_close, -LABEL_HORIZON)
        ),
        "return_other_strategy": holding_return(
            w.back(open_price, -1), w.back(open_price, -LOOK_AHEAD)
        ),
    }


def forward_filled_rate(w: Rolling) -> Formulas:
    """Forward-fill the risk-free rate over the ticker's bars. Rates on dates without a bar are ignored."""
    return {"risk_free_rate": w.filled(w["risk_free_rate"])}


def volatility(w: Rolling) -> Formulas:
    returns = _daily_return_series(w)

    def annualised_volatility(n: int) -> Series:
        return w.deviation(returns, n) * math.sqrt(YEAR)

    def volatility_to_price(n: int) -> Series:
        return w.ratio(w.deviation(returns, n), w.mean(w["adj_close"], n))

    return {
        "vol_adj_rtn_12m": _risk_adjusted_return(w, returns, YEAR),
        "d130_min_rtn": w.min(returns, 130),
        "std_dev_20": w.deviation(returns, 20),
        "stderr_180d": w.deviation(returns, 180),
        "ann_vol_1m": annualised_volatility(MONTH),
        "ann_vol_12m": annualised_volatility(YEAR),
        "vol_signal_5d": w.deviation(returns, WEEK),
        "vol_signal_50d": w.deviation(returns, 50),
        "m24_res_rtn_var": w.variance(returns, 2 * YEAR),
        "d90_cv": volatility_to_price(90),
        "d60_cv": volatility_to_price(60),
        "vol_style": volatility_to_price(YEAR),
    }


def _stochastic(w: Rolling, name_template: str, n: int) -> Formulas:
    low = w.min(w["low"], n)
    high = w.max(w["high"], n)
    pct_k = w.ratio((w["close"] - low) * 100, high - low)
    return {
        name_template.format("k"): pct_k,
        name_template.format("d"): (w.back(pct_k, 2) + w.back(pct_k, 1) + pct_k) / 3,
    }


def stochastics(w: Rolling) -> Formulas:
    """Compute stochastic oscillators (%K) on unadjusted prices and their three-bar signal lines (%D)."""
    return (
        _stochastic(w, "stochastic_{}", 14)
        | _stochastic(w, "stochastic_{}_20", 20)
        | _stochastic(w, "adj_sto_6m_{}", HALF_YEAR)
    )


def momentum(w: Rolling) -> Formulas:
    price = w["adj_close"]
    changes = {f"pm_{span}": w.change(price, n) for span, n in _MOMENTUM_SPANS.items()}
    return changes | {
        "pm_12m1m": w.ratio(changes["pm_12m"], changes["pm_1m"]),
        "pratio_15_36w": w.ratio(w.back(price, 105), w.back(price, YEAR)),
        "w39_rtn_lag4w": w.change(price, 39 * WEEK, back=MONTH),
        "pm_style": _risk_adjusted_return(w, _daily_return_series(w), YEAR),
    }


def price_levels(w: Rolling) -> Formulas:
    """Compare prices with rolling extremes. Highs and lows stay unadjusted, even against the adjusted close."""
    price = w["adj_close"]
    high = w["high"]
    low = w["low"]
    return {
        "prc_to_260dl": w.ratio(price, w.min(low, 260)),
        "prc_to_52wh": w.ratio(price, w.max(high, YEAR)),
        "pa52wl20dlag": w.ratio(w.back(price, 20), w.min(price, YEAR)),
        "hl_1m": w.max(high, MONTH) - w.min(low, MONTH),
        "hl_52w": w.max(high, YEAR) - w.min(low, YEAR),
        "log_unadj_price": w.log(w["close"]),
    }


def _bollinger_bands(w: Rolling) -> Formulas:
    middle = w.mean(w["adj_close"], 20)
    offset = w.level_deviation(w["adj_close"], 20, sample=False) * 2
    return {
        "bollinger_upper": middle + offset,
        "bollinger_middle": middle,
        "bollinger_lower": middle - offset,
    }


def moving_averages(w: Rolling) -> Formulas:
    averages = {n: w.mean(w["adj_close"], n) for n in (10, 20, 50, 200, YEAR)}
    return {
        "sma_10": averages[10],
        "sma_50": averages[50],
        "sma_200": averages[200],
        "ratio_50_to_200": w.ratio(averages[50], averages[200]),
        "osc_4to52w_prc": w.ratio(averages[20], averages[YEAR]),
    } | _bollinger_bands(w)


def short_window_indicators(w: Rolling) -> Formulas:
    """Compute a subset of indicators with at most a one-month lookback, which makes them cheap to update."""
    bands = _bollinger_bands(w)
    return {
        "return": _daily_return_series(w),
        "pm_1m": w.change(w["adj_close"], MONTH),
        "std_dev_20": w.deviation(_daily_return_series(w), 20),
        **_stochastic(w, "stochastic_{}", 14),
        "sma_10": w.mean(w["adj_close"], 10),
        "bollinger_upper": bands["bollinger_upper"],
        "bollinger_lower": bands["bollinger_lower"],
    }


def trend_fit(w: Rolling) -> Formulas:
    """Fit linear trends to daily returns, giving the one-year slope and the six-month intercept."""
    returns = _daily_return_series(w)
    return {
        "slope_52w": w.slope(returns, YEAR),
        "pslope_serr_26w": w.intercept(returns, HALF_YEAR),
    }


def on_balance_volume(w: Rolling) -> Formulas:
    """Compute cumulative signed volume. Volume is subtracted only when the price is known to have fallen."""
    price, volume = w["adj_close"], w["volume"]
    signed_volume = w.where(price < w.back(price, 1), -volume, volume)
    return {"obv": w.where(w.known(volume), w.running_sum(signed_volume))}


def liquidity(w: Rolling) -> Formulas:
    abs_return = w.abs(_daily_return_series(w))
    volume = w["volume"]
    money_flow = w["close"] * volume
    amihud = w.ratio(abs_return, volume)
    # A nonzero return on zero volume has infinite illiquidity, so any later finite value is a -100% change.
    amihud_year_ago = w.back(
        w.where((volume == 0) & (abs_return > 0), math.inf, amihud), YEAR
    )
    return {
        "d5_money_flow": money_flow,
        "d5_money_flow_vol": w.level_deviation(money_flow, WEEK),
        "amihud": amihud,
        "chg_1y_amihud": w.ratio(amihud, amihud_year_ago) - 1,
    } | on_balance_volume(w)


def sector_relative(w: Rolling) -> Formulas:
    """Compute indicators relative to `sector_close`. Sector windows are based on the ticker's own bars."""
    price, sector = w["adj_close"], w["sector_close"]
    relative_momentum = {
        f"indrel_pm{span}": w.ratio(w.change(price, n), w.change(sector, n))
        for span, n in _MOMENTUM_SPANS.items()
    }
    # A nonzero return against a flat sector has infinite relative momentum; a finite value divided by it is 0.
    moved_while_sector_flat = (w.change(sector, MONTH) == 0) & (
        w.abs(w.change(price, MONTH)) > 0
    )
    relative_momentum_1m = w.where(
        moved_while_sector_flat, math.inf, relative_momentum["indrel_pm1m"]
    )
    payoff = w.ratio(
        w.max(_daily_return_series(w), 30), w.max(w.change(sector, 30), 30)
    )
    return {
        "max_ret_payoff": payoff,
        **relative_momentum,
        "indrel_pm_12m1m": w.ratio(
            relative_momentum["indrel_pm12m"], relative_momentum_1m
        ),
        "indrel_vol_50d": w.ratio(
            w.level_deviation(price, 50), w.level_deviation(sector, 50)
        ),
        "indrel_max_ret": payoff,
    }


def _subtract_risk_free_rate(w: Rolling, rate_periods: int) -> tuple[Series, Series]:
    """Subtract the risk-free rate from the ticker and market returns.

    Saved models expect the unscaled annual rate to be subtracted from the daily return;
    pass `rate_periods=252` to convert it to a daily rate instead.
    """
    rate = w.filled(w["risk_free_rate"]) / rate_periods
    return _daily_return_series(w) - rate, w["sp500_return"] - rate


def excess_returns(w: Rolling, rate_periods: int = 1) -> Formulas:
    ticker_excess, market_excess = _subtract_risk_free_rate(w, rate_periods)
    return {
        "excess_return": ticker_excess,
        "market_excess_return": market_excess,
        "rel_pr_str_12m": w.ratio(
            w.mean(_daily_return_series(w), YEAR), w.mean(market_excess, YEAR)
        ),
        "sharpe_60d": _risk_adjusted_return(w, ticker_excess, 60),
    }


def beta_alpha(w: Rolling, rate_periods: int = 1) -> Formulas:
    """Compute five-year beta and alpha. Each alpha change is the older value minus the value six months ago."""
    n = 5 * YEAR
    covariance = w.covariance(_daily_return_series(w), w["sp500_return"], n)
    variance = w.variance(w["sp500_return"], n)
    beta = w.ratio(covariance, variance)
    ticker_excess, market_excess = _subtract_risk_free_rate(w, rate_periods)
    alpha = w.mean(ticker_excess, n) - beta * w.mean(market_excess, n)
    changes = {
        f"alpha_{months}m_6mchg": w.back(alpha, months * MONTH)
        - w.back(alpha, HALF_YEAR)
        for months in (12, 18, 36)
    }
    return {
        "cov_stock_market": covariance,
        "market_variance": variance,
        "beta_60m": beta,
        "alpha_60m": alpha,
    } | changes


def correlations(w: Rolling) -> Formulas:
    returns = _daily_return_series(w)
    market_returns = w["sp500_return"]
    return {
        f"corr_{months}m": w.correlation(returns, market_returns, months * MONTH)
        for months in (12, 60)
    }


def relative_strength_index(w: History) -> Formulas:
    """Compute Wilder's relative strength index over the full history. Missing price changes count as zero."""
    price = w["adj_close"]
    change = price - w.back(price, 1)

    def rsi(n: int) -> np.ndarray:
        avg_gain, avg_loss = (
            w.smoothed(w.at_least(delta, 0.0), 1 / n, n) for delta in (change, -change)
        )
        return w.where(avg_loss == 0, 100.0, 100 - 100 / (1 + avg_gain / avg_loss))

    return {"rsi_14": rsi(14), "rsi_26w": rsi(182)}


def macd(w: History) -> Formulas:
    """Compute the MACD line (fast EMA minus slow EMA) and its signal line."""

    def ema(x: np.ndarray, span: int) -> np.ndarray:
        return w.smoothed(x, 2 / (span + 1), span)

    macd_line = ema(w["adj_close"], 10) - ema(w["adj_close"], 26)
    return {"d10_macd": macd_line, "d10_macd_signal": ema(macd_line, 9)}


def average_directional_index(w: History, n: int = 14) -> Formulas:
    """Compute Wilder's average directional index (0 during warm-up), skipping bars with a missing price."""
    has_prices = w.known(w["high"]) & w.known(w["low"]) & w.known(w["close"])
    high, low, close = (
        w.where(has_prices, w[name]) for name in ("high", "low", "close")
    )
    up_move = high - w.filled(high, 1)
    down_move = w.filled(low, 1) - low
    prev_close = w.filled(close, 1)

    atr = w.wilder_average(
        np.maximum(high, prev_close) - np.minimum(low, prev_close), n
    )
    plus_dm = w.wilder_average(up_move * ((up_move > down_move) & (up_move > 0)), n)
    minus_dm = w.wilder_average(
        down_move * ((down_move > up_move) & (down_move > 0)), n
    )
    dx = w.where(
        (plus_dm + minus_dm == 0) | (atr == 0),
        0.0,
        100 * w.abs(plus_dm - minus_dm) / (plus_dm + minus_dm),
    )
    return {"adx": w.where(has_prices, np.nan_to_num(w.wilder_average(dx, n)))}


# These indicators depend on their own previous value, which a window frame cannot express.
RECURSIVE_INDICATORS = (relative_strength_index, macd, average_directional_index)
