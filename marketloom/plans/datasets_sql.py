"""The fold and sequence queries in plain DuckDB SQL, which the tests compare them with."""

from marketloom.operators.features import FEATURES
from marketloom.plans.prices_sql import DAILY_BARS
from marketloom.plans.technicals_sql import FEATURE_LIST, FEATURE_ROWS, INDICATOR_TABLE

TRADING_CALENDAR = f"""
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS day_index, count(*) AS ticker_count,
       lead(date) OVER (ORDER BY date) AS next_date
FROM ({DAILY_BARS}) GROUP BY date
"""

FOLDS = f"""
WITH calendar AS (SELECT *, lead(date, 20) OVER (ORDER BY date) AS next_start FROM ({TRADING_CALENDAR})),
starts AS (
    SELECT (n // 20 + 1)::INT AS fold, day_index AS p, next_start
    FROM (SELECT *, row_number() OVER (ORDER BY date) - 1 AS n FROM calendar WHERE date >= '2022-01-01')
    WHERE n % 20 = 0 AND (n = 0 OR date < '2022-12-30')),
splits(split, low, high) AS (
    VALUES ('train', -1186, -167), ('validation', -163, -4), ('lookback', -14, -1), ('test', 0, 19))
SELECT fold, split, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS date_count, starts.next_start
FROM starts, splits, calendar WHERE day_index BETWEEN p + low AND p + high GROUP BY ALL
"""

_FOLD_JOIN = f"""
JOIN (SELECT fold, replace(f.split, 'lookback', 'test') AS split, f.split = 'lookback' AS is_lookback,
             start_date, end_date FROM ({FOLDS}) f) ON date BETWEEN start_date AND end_date
"""
_WINDOW_SPEC = "PARTITION BY fold, split, ticker ORDER BY date"

FOLD_ROWS = f"""
SELECT fold, split, ticker, date, is_lookback, (row_number() OVER ({_WINDOW_SPEC}) - 1)::INT AS row_no, adj_close
FROM ({DAILY_BARS}) {_FOLD_JOIN}
"""

LABEL_LEAKS = f"""
WITH bars AS (SELECT *, lead(date, 3) OVER (PARTITION BY ticker ORDER BY date) AS label_date FROM ({DAILY_BARS})),
limits AS (
    SELECT fold, CASE f.split WHEN 'validation' THEN 'train' WHEN 'test' THEN 'validation' END AS split,
           start_date AS limit_date FROM ({FOLDS}) f)
SELECT fold, split, count(*) AS row_count, count(*) FILTER (label_date >= limit_date) AS leaking_rows,
       count(DISTINCT ticker) FILTER (label_date >= limit_date) AS leaking_tickers,
       max(label_date) AS latest_label_date
FROM bars {_FOLD_JOIN} LEFT JOIN limits USING (fold, split) WHERE split != 'test' GROUP BY fold, split
"""

_INDICATORS_CTE = f"WITH indicators AS MATERIALIZED ({INDICATOR_TABLE})"

_SCALERS = f"""
SELECT fold, feature, count(x) AS value_count, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (SELECT fold, {FEATURE_ROWS} FROM indicators {_FOLD_JOIN} WHERE split = 'train') GROUP BY fold, feature
"""

SCALERS = f"{_INDICATORS_CTE} {_SCALERS}"

_TRADE_COLUMNS = 'open, high, low, close, "return", adj_close, sp500_close, sp500_return, risk_free_rate, return3d'

_SCALED_ROWS = f"""
{_INDICATORS_CTE},
scalers AS (
    SELECT fold, list([mean, scale] ORDER BY list_position({list(FEATURES)}, feature)) AS moments
    FROM ({_SCALERS}) GROUP BY fold),
labelled AS (
    SELECT *, if(future_3d_return > median(future_3d_return) OVER (PARTITION BY date), 1, 0) AS label FROM indicators)
SELECT fold, split, ticker, date,
       [((x - moments[i][1]) / moments[i][2])::FLOAT FOR x, i IN {FEATURE_LIST}] AS features, label, {_TRADE_COLUMNS}
FROM labelled {_FOLD_JOIN} LEFT JOIN scalers USING (fold)
"""

SCALED_FEATURES = (
    f"SELECT fold, split, ticker, date, features, label FROM ({_SCALED_ROWS})"
)

_INPUT_WINDOW = f"OVER ({_WINDOW_SPEC} ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)"

TRAINING_SEQUENCES = f"""
SELECT fold, split, ticker, date, list(features) {_INPUT_WINDOW} AS x, label::TINYINT AS label
FROM ({_SCALED_ROWS}) WHERE fold = 1 AND split != 'test' QUALIFY len(x) = 15
"""

TEST_SEQUENCES = f"""
SELECT fold, ticker, date, list(features) {_INPUT_WINDOW} AS x, label::TINYINT AS label, {_TRADE_COLUMNS}
FROM ({_SCALED_ROWS}) WHERE split = 'test' AND date > '2022-01-01' QUALIFY len(x) = 15
"""

DATASET_SUMMARY = f"""
WITH sized AS (
    SELECT * EXCLUDE (features), list_sum([abs(x::DOUBLE) FOR x IN features]) AS total, list_count(features) AS known
    FROM ({SCALED_FEATURES})),
records AS (
    SELECT fold, split, ticker, date, label,
           if(split = 'test', total, sum(total) {_INPUT_WINDOW}) AS record_total,
           if(split = 'test', known, sum(known) {_INPUT_WINDOW}) AS record_known
    FROM sized QUALIFY split = 'test' OR count(*) {_INPUT_WINDOW} = 15)
SELECT fold, split, ticker, count(*) AS records, sum(label)::BIGINT AS positives, min(date) AS first_date,
       max(date) AS last_date, sum(record_total) / nullif(sum(record_known), 0) AS mean_abs
FROM records GROUP BY fold, split, ticker
"""
