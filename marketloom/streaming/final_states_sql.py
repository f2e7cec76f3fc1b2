"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from marketloom.plans import (
    evaluation_sql,
    fundamentals_sql,
    prices_sql,
    technicals_sql,
)

CURRENT_BARS = prices_sql.LATEST_BARS
CURRENT_FILE_BARS = prices_sql.LATEST_LANDED_BARS
CURRENT_COVERAGE = prices_sql.COVERAGE_WITH_LAST_DATE
CURRENT_MEASURES = fundamentals_sql.LATEST_MEASURES
CURRENT_PICKS = evaluation_sql.TOP_SCORES
CURRENT_ACCURACY = evaluation_sql.MONTHLY_ACCURACY

SHORT_WINDOW_INDICATORS = f"""
SELECT ticker, date, "return", pm_1m, std_dev_20, stochastic_k, stochastic_d, sma_10, bollinger_upper, bollinger_lower
FROM ({technicals_sql.RETURNS_AND_TARGETS})
     JOIN ({technicals_sql.MOMENTUM}) USING (ticker, date)
     JOIN ({technicals_sql.VOLATILITY}) USING (ticker, date)
     JOIN ({technicals_sql.STOCHASTICS}) USING (ticker, date)
     JOIN ({technicals_sql.MOVING_AVERAGES}) USING (ticker, date)
"""

LATEST_RECURSIVE_INDICATORS = f"""
SELECT ticker, count(*) OVER (PARTITION BY ticker) AS bar_count, date AS last_date,
       rsi_14, rsi_26w, d10_macd, d10_macd_signal, adx, obv
FROM ({technicals_sql.RSI})
     JOIN ({technicals_sql.MACD}) USING (ticker, date)
     JOIN ({technicals_sql.ADX}) USING (ticker, date)
     JOIN ({technicals_sql.LIQUIDITY}) USING (ticker, date)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""
