"""The label, metric and strategy queries in plain DuckDB SQL, which the tests compare them with."""

from marketloom.plans.prices_sql import LATEST_BARS, RISK_FREE_RATES

_RETURNS = f"""
SELECT ticker, date, rate AS risk_free_rate, y / nullif(lag(y, 3) OVER w, 0) - 1 AS return3d,
       lead(y, 3) OVER w / nullif(y, 0) - 1 AS future_3d_return, y / nullif(lag(y, 21) OVER w, 0) - 1 AS pm_1m
FROM (SELECT ticker, date, last_value(adj_close IGNORE NULLS) OVER v AS y,
             last_value(risk_free_rate IGNORE NULLS) OVER v AS rate
      FROM ({LATEST_BARS}) LEFT JOIN ({RISK_FREE_RATES}) USING (date)
      WINDOW v AS (PARTITION BY ticker ORDER BY date))
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

_LABELLED = f"""
SELECT *, median(future_3d_return) OVER (PARTITION BY date) AS cross_sectional_median,
       if(future_3d_return > cross_sectional_median, 1, 0) AS label
FROM ({_RETURNS})
"""

MEDIAN_LABELS = f"SELECT ticker, date, future_3d_return, cross_sectional_median, label FROM ({_LABELLED})"

_SCORES = """
SELECT * FROM (
    SELECT * EXCLUDE (scored_at) FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY model_name, ticker, date ORDER BY scored_at DESC) = 1)
WHERE isfinite(pred_prob) AND pred_prob BETWEEN 0 AND 1
"""

PREDICTION_FRAME = f"""
SELECT model_name, ticker, date, risk_free_rate, return3d, future_3d_return, label, pred_prob,
       (pred_prob > 0.5)::INT AS pred_class
FROM ({_SCORES}) JOIN ({_LABELLED}) USING (ticker, date)
"""

CLASSIFICATION_METRICS = f"""
SELECT model_name,
       count(*) FILTER (pred_class = 1 AND label = 1) AS tp, count(*) FILTER (pred_class = 1 AND label = 0) AS fp,
       count(*) FILTER (pred_class = 0 AND label = 0) AS tn, count(*) FILTER (pred_class = 0 AND label = 1) AS fn,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce((tp * tn - fp * fn) / nullif(sqrt(1e0 * (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS class_auc,
       (sum(mean_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS score_auc
FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank FROM ({PREDICTION_FRAME})
      WINDOW w AS (PARTITION BY model_name ORDER BY pred_prob))
GROUP BY model_name
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, pred_prob AS threshold, sum(label) AS up, sum(1 - label) AS across
    FROM ({PREDICTION_FRAME}) GROUP BY ALL),
points AS (
    SELECT model_name, threshold, sum(across) OVER down / nullif(sum(across) OVER whole, 0) AS fpr,
           sum(up) OVER down / nullif(sum(up) OVER whole, 0) AS tpr
    FROM steps WINDOW down AS (PARTITION BY model_name ORDER BY threshold DESC), whole AS (PARTITION BY model_name)
    QUALIFY row_number() OVER down = 1 OR lead([up, across]) OVER down IS DISTINCT FROM [up, across])
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no, threshold, fpr, tpr
FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM steps
"""


def _rank_scores_sql(scores: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY model_name, date ORDER BY pred_prob DESC, ticker))::INT AS place,
           count(*) OVER (PARTITION BY model_name, date) AS candidates
    FROM ({scores})
    """


TOP_PICKS = f"""
SELECT model_name, date, place, ticker, pred_prob, label, return3d, future_3d_return, candidates
FROM ({_rank_scores_sql(PREDICTION_FRAME)}) WHERE place = 1
"""

TOP_SCORES = f"SELECT model_name, date, candidates, ticker, pred_prob FROM ({_rank_scores_sql(_SCORES)}) WHERE place = 1"

DAILY_STRATEGY_RETURNS = f"""
SELECT *, 100 * coalesce(sum(excess_return) OVER (PARTITION BY model_name ORDER BY date), 0) AS cumulative_excess_pct
FROM (SELECT model_name, date, candidates, max(return3d) FILTER (place = 1) AS top_return,
             avg(return3d) AS equal_weight_return, top_return - equal_weight_return AS excess_return
      FROM ({_rank_scores_sql(PREDICTION_FRAME)}) GROUP BY model_name, date, candidates)
"""

EXCESS_RETURN_BY_K = f"""
WITH days AS (
    SELECT model_name, k, basis, date, avg(if(basis = 'trailing', return3d, future_3d_return)) AS everyone,
           avg(if(basis = 'trailing', return3d, future_3d_return)) FILTER (place <= k) AS picks
    FROM ({_rank_scores_sql(PREDICTION_FRAME)}), unnest([1, 3, 5, 10, 20]) sizes(k), unnest(['trailing', 'forward']) bases(basis)
    GROUP BY model_name, k, basis, date)
SELECT model_name, k, basis, count(picks) AS date_count, 100 * coalesce(sum(picks), 0) AS top_return_pct,
       100 * coalesce(sum(everyone) FILTER (picks IS NOT NULL), 0) AS equal_weight_return_pct,
       top_return_pct - equal_weight_return_pct AS excess_return_pct
FROM days GROUP BY model_name, k, basis
"""

MOMENTUM_BASELINE = f"""
SELECT date, count(*) OVER day AS candidates, ticker, pm_1m, future_3d_return AS top_return,
       avg(future_3d_return) OVER day AS equal_weight_return, top_return - equal_weight_return AS excess_return
FROM ({_RETURNS}) WHERE pm_1m IS NOT NULL WINDOW day AS (PARTITION BY date)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY pm_1m DESC, ticker) = 1
"""

MONTHLY_ACCURACY = f"""
SELECT model_name, date_trunc('month', date)::DATE AS month_start, count(*) AS scores,
       count(future_3d_return) AS judged,
       count(future_3d_return) FILTER ((pred_prob > 0.5) = (label = 1)) AS correct,
       correct / nullif(judged, 0) AS accuracy
FROM ({_SCORES}) LEFT JOIN ({_LABELLED}) USING (ticker, date) GROUP BY model_name, month_start
"""
