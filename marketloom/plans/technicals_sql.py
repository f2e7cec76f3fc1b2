"""Reference implementations of the indicator queries in DuckDB SQL, used to verify results in tests.

Window aggregates are evaluated per frame, and recurrences are computed row by row with recursive CTEs.
"""

from marketloom.operators.features import FEATURES
from marketloom.plans.prices_sql import (
    DAILY_BARS,
    LATEST_BARS,
    MARKET_INDEX,
    RISK_FREE_RATES,
    SECTOR_INDICES,
)

_TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def _lag(expr: str, n: int) -> str:
    return f"lag({expr}, {n}) OVER ({_TICKER_WINDOW})"


def _lead(expr: str, n: int) -> str:
    return f"lead({expr}, {n}) OVER ({_TICKER_WINDOW})"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"(({numerator}) / nullif({denominator}, 0))"


def _pct_change(expr: str, n: int) -> str:
    return f"({_safe_divide(expr, _lag(expr, n))} - 1)"


def _rolling_agg(agg_func: str, expr: str, n: int) -> str:
    frame = f"OVER ({_TICKER_WINDOW} ROWS {n - 1} PRECEDING)"
    count_expr = expr.replace(",", " +")
    agg_expr = f"{agg_func}({expr}) {frame}"
    if agg_func.startswith(("stddev", "var")):
        agg_expr = f"if(min({expr}) {frame} = max({expr}) {frame}, 0, {agg_expr})"
    return f"(CASE WHEN count({count_expr}) {frame} = {n} THEN {agg_expr} END)"


def _rolling_mean(expr: str, n: int) -> str:
    return _rolling_agg("avg", expr, n)


def _rolling_stddev(expr: str, n: int) -> str:
    return _rolling_agg("stddev_samp", expr, n)


def _panel(bars_sql: str) -> str:
    """Join bars to their benchmarks; y, s and f are the forward-filled price, sector close and risk-free rate."""
    return f"""
    SELECT *, {_pct_change("y", 1)} AS r FROM (
        SELECT *, sp500_return AS m, row_number() OVER w AS bar_no,
               last_value(adj_close IGNORE NULLS) OVER w AS y,
               last_value(sector_close IGNORE NULLS) OVER w AS s,
               last_value(risk_free_rate IGNORE NULLS) OVER w AS f
        FROM ({bars_sql}) LEFT JOIN ({SECTOR_INDICES}) USING (sector, date)
             LEFT JOIN ({MARKET_INDEX}) USING (date) LEFT JOIN ({RISK_FREE_RATES}) USING (date)
        WINDOW w AS ({_TICKER_WINDOW}))
    """


def _columns(source: str = "panel", /, **exprs: str) -> str:
    return f"""SELECT ticker, date, {", ".join(f'{sql} AS "{name}"' for name, sql in exprs.items())} FROM {source}"""


def _with_panel_cte(query: str) -> str:
    bars_sql = f"SELECT * FROM ({LATEST_BARS}) LEFT JOIN constituents USING (ticker)"
    return f"WITH panel AS MATERIALIZED ({_panel(bars_sql)}) SELECT * FROM ({query})"


_RETURNS = _columns(
    **{"return": "r"},
    return3d=_pct_change("y", 3),
    future_3d_return=f"{_safe_divide(_lead('y', 3), 'y')} - 1",
    future_3d_market_return=_safe_divide(
        f"{_lead('sp500_close', 3)} - sp500_close", "sp500_close"
    ),
    return_other_strategy=_safe_divide(
        f"{_lead('open', 6)} - {_lead('open', 1)}", _lead("open", 1)
    ),
)

_VOLATILITY = _columns(
    vol_adj_rtn_12m=_safe_divide(_rolling_mean("r", 252), _rolling_stddev("r", 252)),
    d130_min_rtn=_rolling_agg("min", "r", 130),
    std_dev_20=_rolling_stddev("r", 20),
    stderr_180d=_rolling_stddev("r", 180),
    ann_vol_1m=f"{_rolling_stddev('r', 21)} * sqrt(252)",
    ann_vol_12m=f"{_rolling_stddev('r', 252)} * sqrt(252)",
    vol_signal_5d=_rolling_stddev("r", 5),
    vol_signal_50d=_rolling_stddev("r", 50),
    m24_res_rtn_var=_rolling_agg("var_samp", "r", 504),
    d90_cv=_safe_divide(_rolling_stddev("r", 90), _rolling_mean("adj_close", 90)),
    d60_cv=_safe_divide(_rolling_stddev("r", 60), _rolling_mean("adj_close", 60)),
    vol_style=_safe_divide(_rolling_stddev("r", 252), _rolling_mean("adj_close", 252)),
)


def _rolling_range(n: int) -> str:
    return f"{_rolling_agg('max', 'high', n)} - {_rolling_agg('min', 'low', n)}"


_STOCHASTIC_LINES = _columns(
    **{
        f"k{n}": _safe_divide(
            f"100 * (close - {_rolling_agg('min', 'low', n)})", _rolling_range(n)
        )
        for n in (14, 20, 126)
    }
)
_STOCHASTICS = _columns(
    f"({_STOCHASTIC_LINES})",
    stochastic_k="k14",
    stochastic_d=_rolling_mean("k14", 3),
    stochastic_k_20="k20",
    stochastic_d_20=_rolling_mean("k20", 3),
    adj_sto_6m_k="k126",
    adj_sto_6m_d=_rolling_mean("k126", 3),
)

_SPANS = {"5d": 5, "1m": 21, "6m": 126, "9m": 189, "12m": 252}

_MOMENTUM = _columns(
    **{f"pm_{span}": _pct_change("y", n) for span, n in _SPANS.items()},
    pm_12m1m="pm_12m / nullif(pm_1m, 0)",
    pratio_15_36w=_safe_divide(_lag("adj_close", 105), _lag("adj_close", 252)),
    w39_rtn_lag4w=f"{_safe_divide(_lag('y', 21), _lag('y', 216))} - 1",
    pm_style=_safe_divide(_rolling_mean("r", 252), _rolling_stddev("r", 252)),
)

_PRICE_LEVELS = _columns(
    prc_to_260dl=_safe_divide("adj_close", _rolling_agg("min", "low", 260)),
    prc_to_52wh=_safe_divide("adj_close", _rolling_agg("max", "high", 252)),
    pa52wl20dlag=_safe_divide(
        _lag("adj_close", 20), _rolling_agg("min", "adj_close", 252)
    ),
    hl_1m=_rolling_range(21),
    hl_52w=_rolling_range(252),
    log_unadj_price="CASE WHEN close > 0 THEN ln(close) END",
)

_MOVING_AVERAGES = _columns(
    **{f"sma_{n}": _rolling_mean("adj_close", n) for n in (10, 50, 200)},
    ratio_50_to_200="sma_50 / nullif(sma_200, 0)",
    osc_4to52w_prc=_safe_divide(
        _rolling_mean("adj_close", 20), _rolling_mean("adj_close", 252)
    ),
    bollinger_upper=f"{_rolling_mean('adj_close', 20)} + 2 * {_rolling_agg('stddev_pop', 'adj_close', 20)}",
    bollinger_middle=_rolling_mean("adj_close", 20),
    bollinger_lower=f"{_rolling_mean('adj_close', 20)} - 2 * {_rolling_agg('stddev_pop', 'adj_close', 20)}",
)

_TREND_FIT = _columns(
    slope_52w=_rolling_agg("regr_slope", "r, bar_no", 252),
    pslope_serr_26w=(
        f"{_rolling_agg('regr_intercept', 'r, bar_no', 126)} + (bar_no - 125) * {_rolling_agg('regr_slope', 'r, bar_no', 126)}"
    ),
)

_LIQUIDITY = _columns(
    f"(SELECT *, abs(r) / nullif(volume, 0) AS impact, adj_close < {_lag('adj_close', 1)} AS fell FROM panel)",
    d5_money_flow="close * volume",
    d5_money_flow_vol=_rolling_stddev("close * volume", 5),
    amihud="impact",
    chg_1y_amihud=f"""CASE WHEN impact IS NOT NULL AND {_lag("volume = 0 AND r != 0", 252)} THEN -1
                           ELSE {_pct_change("impact", 252)} END""",
    obv=f"CASE WHEN volume IS NOT NULL THEN sum(if(fell, -volume, volume)) OVER ({_TICKER_WINDOW})::DOUBLE END",
)

_SECTOR_RELATIVE = _columns(
    f"(SELECT *, {_pct_change('s', 30)} AS s30 FROM panel)",
    max_ret_payoff=_safe_divide(
        _rolling_agg("max", "r", 30), _rolling_agg("max", "s30", 30)
    ),
    **{
        f"indrel_pm{span}": _safe_divide(_pct_change("y", n), _pct_change("s", n))
        for span, n in _SPANS.items()
    },
    indrel_pm_12m1m=f"""CASE WHEN indrel_pm12m IS NOT NULL AND {_pct_change("s", 21)} = 0 AND {_pct_change("y", 21)} != 0
                             THEN 0 ELSE indrel_pm12m / nullif(indrel_pm1m, 0) END""",
    indrel_vol_50d=_safe_divide(
        _rolling_stddev("adj_close", 50), _rolling_stddev("sector_close", 50)
    ),
    indrel_max_ret="max_ret_payoff",
)

_BETA = _columns(
    cov=_rolling_agg("covar_samp", "r, m", 1260),
    var=_rolling_agg("var_samp", "m", 1260),
    beta="cov / nullif(var, 0)",
    alpha=f"{_rolling_mean('r - f', 1260)} - beta * {_rolling_mean('m - f', 1260)}",
)
_BETA_ALPHA = _columns(
    f"({_BETA})",
    cov_stock_market="cov",
    market_variance="var",
    beta_60m="beta",
    alpha_60m="alpha",
    alpha_12m_6mchg=f"{_lag('alpha', 252)} - {_lag('alpha', 126)}",
    alpha_18m_6mchg=f"{_lag('alpha', 378)} - {_lag('alpha', 126)}",
    alpha_36m_6mchg=f"{_lag('alpha', 756)} - {_lag('alpha', 126)}",
)

_EXCESS_RETURNS = _columns(
    excess_return="r - f",
    market_excess_return="m - f",
    rel_pr_str_12m=_safe_divide(_rolling_mean("r", 252), _rolling_mean("m - f", 252)),
    sharpe_60d=_safe_divide(_rolling_mean("r - f", 60), _rolling_stddev("r - f", 60)),
)

_CORRELATIONS = _columns(
    **{
        name: f"CASE WHEN {_rolling_stddev('r', n)} > 0 AND {_rolling_stddev('m', n)} > 0 THEN {_rolling_agg('corr', 'r, m', n)} END"
        for name, n in (("corr_12m", 252), ("corr_60m", 1260))
    }
)


def _rsi(n: int) -> str:
    return f"CASE WHEN bar_no < {n} THEN NULL WHEN l{n} = 0 THEN 100 ELSE 100 - 100 / (1 + g{n} / l{n}) END"


_RSI = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, date, bar_no, coalesce(adj_close - {_lag("adj_close", 1)}, 0) AS move FROM panel),
steps(ticker, date, bar_no, g14, l14, g182, l182) AS (
    SELECT ticker, date, bar_no, 0e0, 0e0, 0e0, 0e0 FROM moves WHERE bar_no = 1
    UNION ALL
    SELECT b.ticker, b.date, b.bar_no,
           g14 + (greatest(move, 0) - g14) / 14, l14 + (greatest(-move, 0) - l14) / 14,
           g182 + (greatest(move, 0) - g182) / 182, l182 + (greatest(-move, 0) - l182) / 182
    FROM steps a JOIN moves b ON b.ticker = a.ticker AND b.bar_no = a.bar_no + 1)
SELECT ticker, date, {_rsi(14)} AS rsi_14, {_rsi(182)} AS rsi_26w FROM steps
"""


def _with_ema(source: str, expr: str, span: int) -> str:
    """Add the exponential moving average of `expr` to the `source` query as `ema<span>`."""
    alpha = f"(2e0 / {span + 1})"
    decay = f"pow(1 - {alpha}, b.bar_no - a.bar_no)"
    return f"""
    WITH RECURSIVE source{span} AS MATERIALIZED ({source}),
    known{span} AS MATERIALIZED (
        SELECT ticker, bar_no, row_number() OVER ({_TICKER_WINDOW}) AS seen, {expr} AS x
        FROM source{span} WHERE {expr} IS NOT NULL),
    steps{span} AS (
        SELECT * FROM known{span} WHERE seen = 1
        UNION ALL
        SELECT b.ticker, b.bar_no, b.seen, ({decay} * a.x + {alpha} * b.x) / ({decay} + {alpha})
        FROM steps{span} a JOIN known{span} b ON b.ticker = a.ticker AND b.seen = a.seen + 1)
    SELECT bars.*, if(seen >= {span}, x, NULL) AS ema{span}
    FROM source{span} bars ASOF LEFT JOIN steps{span} USING (ticker, bar_no)
    """


_FAST_EMA = _with_ema(
    "SELECT ticker, date, bar_no, adj_close FROM panel", "adj_close", 10
)
_FAST_AND_SLOW_EMA = _with_ema(_FAST_EMA, "adj_close", 26)
_MACD = _columns(
    f"({_with_ema(_FAST_AND_SLOW_EMA, 'ema10 - ema26', 9)})",
    d10_macd="ema10 - ema26",
    d10_macd_signal="ema9",
)

_ADX = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT ticker, date, row_number() OVER ({_TICKER_WINDOW}) - 1 AS n,
           greatest(high, {_lag("close", 1)}) - least(low, {_lag("close", 1)}) AS span,
           high - {_lag("high", 1)} AS up, {_lag("low", 1)} - low AS down
    FROM panel WHERE high + low + close IS NOT NULL),
steps(ticker, date, n, tr, p, m, adx) AS (
    SELECT ticker, date, n, 0e0, 0e0, 0e0, 0e0 FROM moves WHERE n = 0
    UNION ALL
    SELECT ticker, date, n, tr2, p2, m2,
           CASE WHEN n < 14 THEN 0 WHEN n <= 27 THEN adx + dx / 14 ELSE (13 * adx + dx) / 14 END
    FROM (SELECT b.ticker, b.date, b.n, adx,
                 tr - if(b.n > 14, tr / 14, 0) + span AS tr2,
                 p - if(b.n > 14, p / 14, 0) + if(up > down AND up > 0, up, 0) AS p2,
                 m - if(b.n > 14, m / 14, 0) + if(down > up AND down > 0, down, 0) AS m2,
                 if(tr2 = 0 OR p2 + m2 = 0, 0, 100 * abs(p2 - m2) / (p2 + m2)) AS dx
          FROM steps a JOIN moves b ON b.ticker = a.ticker AND b.n = a.n + 1))
SELECT ticker, date, if(n < 27, 0, adx) AS adx FROM panel LEFT JOIN steps USING (ticker, date)
"""

BENCHMARK_PANEL = _with_panel_cte(
    "SELECT ticker, date, adj_close, sector, sector_close, sp500_close, sp500_return, f AS risk_free_rate FROM panel"
)
RETURNS_AND_TARGETS = _with_panel_cte(_RETURNS)
VOLATILITY = _with_panel_cte(_VOLATILITY)
STOCHASTICS = _with_panel_cte(_STOCHASTICS)
MOMENTUM = _with_panel_cte(_MOMENTUM)
PRICE_LEVELS = _with_panel_cte(_PRICE_LEVELS)
MOVING_AVERAGES = _with_panel_cte(_MOVING_AVERAGES)
TREND_FIT = _with_panel_cte(_TREND_FIT)
LIQUIDITY = _with_panel_cte(_LIQUIDITY)
SECTOR_RELATIVE = _with_panel_cte(_SECTOR_RELATIVE)
BETA_ALPHA = _with_panel_cte(_BETA_ALPHA)
EXCESS_RETURNS = _with_panel_cte(_EXCESS_RETURNS)
CORRELATIONS = _with_panel_cte(_CORRELATIONS)
RSI = _with_panel_cte(_RSI)
MACD = _with_panel_cte(_MACD)
ADX = _with_panel_cte(_ADX)

_STORED_FAMILIES = (
    _RETURNS,
    _VOLATILITY,
    _STOCHASTICS,
    _MOMENTUM,
    _PRICE_LEVELS,
    _MOVING_AVERAGES,
    _TREND_FIT,
    _LIQUIDITY,
    _SECTOR_RELATIVE,
    _BETA_ALPHA,
    _EXCESS_RETURNS,
    _RSI,
    _MACD,
    _ADX,
)
_UNFILLED_INDICATORS = f"""
WITH panel AS MATERIALIZED ({_panel(DAILY_BARS)})
SELECT * FROM panel {" ".join(f"JOIN ({family}) USING (ticker, date)" for family in _STORED_FAMILIES)}
"""

INDICATOR_TABLE = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume, sector, sector_close, sp500_close, sp500_return,
       f AS risk_free_rate, "return", return3d, future_3d_return, future_3d_market_return, return_other_strategy,
       {", ".join(f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in FEATURES)},
       max_ret_payoff, COLUMNS('^indrel_')
FROM ({_UNFILLED_INDICATORS}) WINDOW w AS ({_TICKER_WINDOW})
"""

FEATURE_LIST = f"[{', '.join(FEATURES)}]"
FEATURE_ROWS = f"unnest({list(FEATURES)}) AS feature, unnest({FEATURE_LIST}) AS x"

FEATURE_VECTORS = f"""
SELECT ticker, date, {FEATURE_LIST}::FLOAT[] AS features, list_count(features) = 60 AS complete
FROM ({INDICATOR_TABLE})
"""

FEATURE_COMPLETENESS = f"""
WITH runs AS (
    SELECT ticker, feature, seen, count(*) AS n, min(date) AS start FROM (
        SELECT *, count(x) OVER (PARTITION BY ticker, feature ORDER BY date) AS seen
        FROM (SELECT ticker, date, {FEATURE_ROWS} FROM ({_UNFILLED_INDICATORS})))
    GROUP BY ALL)
SELECT ticker, feature, sum(n)::BIGINT AS bars, min(start) FILTER (seen > 0) AS first_date,
       sum(if(seen = 0, n, 0))::BIGINT AS leading_nulls, sum(if(seen = 0, 0, n - 1))::BIGINT AS carried,
       max(if(seen = 0, 0, n - 1)) AS longest_carry
FROM runs GROUP BY ticker, feature
"""
