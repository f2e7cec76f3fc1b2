"""The filing and matching queries in plain DuckDB SQL, which the tests compare them with."""

from marketloom.operators.measures import MEASURES
from marketloom.plans.prices_sql import (
    ACCEPTED_TICKERS,
    COVERAGE_SCREEN,
    LATEST_BARS,
    parse_decimal_sql,
    parse_integer_sql,
)

_QUARTERLY_FILINGS = """
SELECT DISTINCT ON (filing_id) *, balance_sheet IS NOT NULL AND income_statement IS NOT NULL AS readable
FROM filings WHERE form = '10-Q' AND filing_date >= '2018-01-01'
"""


def _vectors(texts: str) -> str:
    """(text, known_tokens, vector) for those of the texts that have a known word."""
    return f"""
    SELECT text, max(n)::INT AS known_tokens, list(component ORDER BY i) AS vector FROM (
        SELECT text, i, avg(x::DOUBLE) AS component, count(*) AS n
        FROM (SELECT text, unnest(regexp_extract_all(
                  regexp_replace(text, '([a-z])([A-Z])', '\\1 \\2', 'g'), '[A-Za-z]+')) AS word
              FROM (SELECT DISTINCT * FROM ({texts}) t(text)))
        JOIN (SELECT token, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM word_vectors
              WHERE len(vector) = 64 AND len([v FOR v IN vector IF isfinite(v)]) = 64) ON token = lower(word)
        GROUP BY text, i)
    GROUP BY text
    """


_COSINE_SIMILARITY = """coalesce(list_dot_product(a.vector, b.vector)
    / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0)"""

_SHARE_COUNT_PATTERN = (
    "'(?i)([0-9][0-9,]*) shares (outstanding|issued and outstanding)'"
)


def _amount_sql(concept: str) -> str:
    return f"coalesce(max(amount) FILTER (concept = '{concept}'), 0)"


def _safe_divide_sql(numerator: str, divisor: str) -> str:
    return f"coalesce(({numerator}) / nullif({divisor}, 0), 0)"


_DEBT = f"{_amount_sql('current_debt')} + {_amount_sql('long_term_debt')}"
_CASH_AND_SECURITIES = f"{_amount_sql('current_securities')} + {_amount_sql('noncurrent_securities')} + {_amount_sql('cash')}"
_NOPAT = f"{_amount_sql('operating_income')} * (1 - {_safe_divide_sql(_amount_sql('income_tax'), _amount_sql('pretax_income'))})"

_COMMON_CTES = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({_QUARTERLY_FILINGS}) WHERE readable),
statements AS MATERIALIZED (
    SELECT filing_id, ticker, filing_date, 'balance_sheet' AS statement, balance_sheet.* FROM kept
    UNION ALL SELECT filing_id, ticker, filing_date, 'income_statement', income_statement.* FROM kept),
numbered AS MATERIALIZED (
    SELECT * EXCLUDE (lines), (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
    FROM statements),
headings AS MATERIALIZED (
    SELECT filing_id, statement, (generate_subscripts(headings, 1) - 1)::INT AS column_no, unnest(headings) AS heading
    FROM statements),
description_columns AS MATERIALIZED (
    SELECT headings.*, {_COSINE_SIMILARITY} AS similarity
    FROM headings LEFT JOIN ({_vectors("SELECT heading FROM headings")}) a ON a.text = heading
         LEFT JOIN ({_vectors("SELECT 'concept or details or description'")}) b ON true
    QUALIFY row_number() OVER (PARTITION BY filing_id, statement ORDER BY round(similarity, 9) DESC, column_no) = 1),
described AS MATERIALIZED (
    SELECT filing_id, statement, line_no, line.label, line.reviewed,
           concat('(index=', line_no, ', label=', line.label,
                  '); Description=', line.cells[column_no + 1]) AS line_text,
           CASE WHEN len(headings) > 0 THEN line.cells[1] END AS value_text
    FROM numbered LEFT JOIN description_columns USING (filing_id, statement)),
shortlist AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY filing_id, concept
                                  ORDER BY round(similarity, 9) DESC, line_no))::INT AS place
    FROM (SELECT described.*, concept, phrase, trim(value_text, ' ') AS cell, {_COSINE_SIMILARITY} AS similarity
          FROM described JOIN concepts USING (statement)
               LEFT JOIN ({_vectors("SELECT line_text FROM described")}) a ON a.text = line_text
               LEFT JOIN ({_vectors("SELECT phrase FROM concepts")}) b ON b.text = phrase)
    QUALIFY place <= 3),
valued AS MATERIALIZED (
    SELECT DISTINCT ON (filing_id, concept) * FROM shortlist WHERE cell != '' ORDER BY filing_id, concept, place),
amounts AS MATERIALIZED (
    SELECT filing_id, ticker, concept, line_no, label, reviewed, coalesce({parse_decimal_sql("cell")}, 0) AS amount,
           CASE WHEN line_no IS NULL THEN 'no_line' WHEN {parse_decimal_sql("cell")} IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM (SELECT filing_id, ticker, concept FROM kept, concepts WHERE concept != 'shares_outstanding')
         LEFT JOIN valued USING (filing_id, concept)),
share_answers AS MATERIALIZED (
    SELECT DISTINCT ON (filing_id) * FROM (
        SELECT filing_id, line_no, reviewed, place, 'label' AS source,
               replace(regexp_extract(label, {_SHARE_COUNT_PATTERN}, 1), ',', '') AS answer
        FROM shortlist WHERE concept = 'shares_outstanding' AND regexp_matches(label, {_SHARE_COUNT_PATTERN})
        UNION ALL
        SELECT filing_id, line_no, reviewed, place, 'cell', cell FROM valued WHERE concept = 'shares_outstanding')
    ORDER BY filing_id, source DESC, place),
shares AS MATERIALIZED (
    SELECT filing_id, line_no, reviewed, coalesce({parse_integer_sql("answer")}, 0) AS shares,
           CASE WHEN line_no IS NULL THEN 'no_line' WHEN {parse_integer_sql("answer")} IS NULL THEN 'bad_value'
                ELSE source END AS status
    FROM kept LEFT JOIN share_answers USING (filing_id)),
lookups AS (
    SELECT filing_id, concept, reviewed, status FROM amounts
    UNION ALL SELECT filing_id, 'shares_outstanding', reviewed, status FROM shares),
measures AS MATERIALIZED (
    SELECT filing_id, kept.ticker, filing_date, {_DEBT} AS total_debt,
           {_amount_sql("total_assets")} AS total_assets, {_amount_sql("total_liabilities")} AS total_liabilities,
           {_amount_sql("total_equity")} AS total_equity, total_assets - total_liabilities AS book_value_of_equity,
           {_safe_divide_sql("total_debt", "total_equity")} AS financial_leverage, max(shares.shares) AS shares_outstanding,
           {_amount_sql("eps_basic")} AS eps_basic, {_amount_sql("eps_diluted")} AS eps_diluted,
           {_safe_divide_sql(_NOPAT, f"total_debt + total_equity - ({_CASH_AND_SECURITIES})")} AS roic
    FROM kept JOIN shares USING (filing_id) LEFT JOIN amounts USING (filing_id)
    GROUP BY filing_id, kept.ticker, filing_date)
"""

STATEMENT_LINES = f"""{_COMMON_CTES}
SELECT filing_id, statement, line_no, ticker, filing_date, line.label,
       [{{'heading': h, 'text': (line).cells[i]}} FOR h, i IN coalesce(headings, [])] AS cells
FROM numbered
"""

LABEL_EMBEDDINGS = f"""{_COMMON_CTES}
SELECT label, line_count, coalesce(known_tokens, 0) AS known_tokens, vector
FROM (SELECT line.label, count(*) AS line_count FROM numbered WHERE line.label IS NOT NULL GROUP BY ALL)
     LEFT JOIN ({_vectors("SELECT line.label FROM numbered")}) ON text = label
"""

DESCRIPTION_COLUMNS = f"{_COMMON_CTES} SELECT * FROM description_columns"

LINE_DESCRIPTIONS = f"{_COMMON_CTES} SELECT * EXCLUDE (label, reviewed) FROM described"

CONCEPT_SHORTLIST = f"{_COMMON_CTES} SELECT filing_id, concept, place, line_no, similarity FROM shortlist"

CANDIDATE_CONTEXT = f"""{_COMMON_CTES}
SELECT filing_id, concept,
       'What is the ' || if(concept = 'shares_outstanding', '', 'index of the ') || phrase || '?' AS question,
       string_agg(concat(if(concept = 'shares_outstanding', '', 'index = ' || line_no || ' -> '),
                         'description = ', line_text, '; Value = ', value_text, '.'), chr(10) ORDER BY place) AS context
FROM shortlist GROUP BY filing_id, concept, phrase
"""

CONCEPT_AMOUNTS = (
    f"{_COMMON_CTES} SELECT filing_id, concept, line_no, amount, status FROM amounts"
)

SHARES_OUTSTANDING = f"{_COMMON_CTES} SELECT * EXCLUDE (reviewed) FROM shares"

FILING_MEASURES = f"{_COMMON_CTES} SELECT * FROM measures"

CONCEPT_WORDINGS = rf"""{_COMMON_CTES}
SELECT concept,
       trim(regexp_replace(translate(coalesce(label, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[\s\v\x{{A0}}]+', ' ', 'g'), ' ') AS wording,
       count(*) AS filing_count, count(DISTINCT ticker) AS ticker_count,
       count(*) FILTER (status = 'bad_value') AS bad_values,
       count(*) / sum(count(*)) OVER (PARTITION BY concept) AS share
FROM amounts WHERE line_no IS NOT NULL GROUP BY concept, wording
"""

SHORTLIST_SAVINGS = f"""{_COMMON_CTES}
SELECT concept, count(DISTINCT filing_id) AS questions,
       sum(length(concat(line_text, value_text)))::BIGINT AS shortlist_characters,
       whole AS statement_characters, 1 - shortlist_characters / whole AS saved_share
FROM shortlist JOIN (SELECT statement, sum(length(concat(line_text, value_text)))::BIGINT AS whole
                     FROM described GROUP BY statement) USING (statement)
GROUP BY concept, whole
"""

RESOLVER_ACCURACY = f"""{_COMMON_CTES}
SELECT *, resolved_right / nullif(cases, 0) AS accuracy FROM (
    SELECT concept,
           (SELECT count(DISTINCT filing_id) FROM numbered
            WHERE statement = c.statement AND line.reviewed = c.concept) AS cases,
           (SELECT count(*) FROM shortlist
            WHERE concept = c.concept AND reviewed = concept AND place = 1) AS first_right,
           (SELECT count(DISTINCT filing_id) FROM shortlist
            WHERE concept = c.concept AND reviewed = concept) AS shortlist_right,
           (SELECT count(*) FROM lookups WHERE concept = c.concept AND reviewed = concept) AS resolved_right
    FROM concepts c)
"""

_LOGGED_LOOKUPS = rf"""
SELECT filing_id, concept, line_no, reviewed, coalesce({parse_decimal_sql("cell")}, 0) AS amount,
       coalesce(if(concept = 'shares_outstanding' AND has_line, number, NULL), 0) AS shares,
       CASE WHEN has_line IS NULL THEN 'no_line' WHEN replied_at IS NULL THEN 'not_asked'
            WHEN error IS NOT NULL THEN 'call_failed' WHEN number IS NULL THEN 'bad_reply'
            WHEN concept = 'shares_outstanding' THEN 'ok' WHEN line_no IS NULL THEN 'off_list'
            WHEN {parse_decimal_sql("cell")} IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM (SELECT filing_id, concept FROM kept, concepts)
     LEFT JOIN (SELECT DISTINCT filing_id, concept, true AS has_line FROM shortlist) USING (filing_id, concept)
     LEFT JOIN (SELECT DISTINCT ON (filing_id, concept) *, if(error IS NULL, {parse_integer_sql("bare")}, NULL) AS number
                FROM (SELECT *, regexp_replace(reply, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare FROM model_replies)
                ORDER BY filing_id, concept, replied_at DESC) USING (filing_id, concept)
     LEFT JOIN (SELECT filing_id, concept, line_no::BIGINT AS number, line_no, reviewed, cell
                FROM shortlist WHERE concept != 'shares_outstanding') USING (filing_id, concept, number)
"""

LOGGED_LOOKUPS = f"{_COMMON_CTES} SELECT * EXCLUDE (reviewed) FROM ({_LOGGED_LOOKUPS})"

LOGGED_ACCURACY = f"""
SELECT concept, cases, first_right, shortlist_right, coalesce(hits, 0) AS resolved_right,
       coalesce(hits, 0) / nullif(cases, 0) AS accuracy
FROM ({RESOLVER_ACCURACY})
     LEFT JOIN ({_COMMON_CTES} SELECT concept, count(*) AS hits FROM ({_LOGGED_LOOKUPS}) WHERE reviewed = concept GROUP BY concept)
     USING (concept)
WHERE concept != 'shares_outstanding'
"""


def _latest_measure_sql(measure: str, condition: str = "true") -> str:
    return f"first({measure} ORDER BY filing_date DESC, filing_id DESC) FILTER ({measure} != 0 AND {condition})"


def _measure_as_of_sql(measure: str) -> str:
    following = f"first({measure} ORDER BY filing_date, filing_id DESC) FILTER ({measure} != 0 AND filing_date > date)"
    return f"coalesce({_latest_measure_sql(measure, 'filing_date < date')}, {following}, 0)"


_DAILY_MEASURES = f"""
SELECT ticker, date, {", ".join(f"{_measure_as_of_sql(name)} AS {name}" for name in MEASURES)}
FROM (SELECT * FROM measures SEMI JOIN ({ACCEPTED_TICKERS}) USING (ticker)),
     (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date)
GROUP BY ticker, date
"""

DAILY_MEASURES = f"{_COMMON_CTES} {_DAILY_MEASURES}"

LATEST_MEASURES = f"""{_COMMON_CTES}
SELECT ticker, count(*) AS filing_count, max(filing_date) AS last_filing_date,
       {", ".join(f"coalesce({_latest_measure_sql(name)}, 0) AS {name}" for name in MEASURES)}
FROM measures GROUP BY ticker
"""

BARS_WITH_MEASURES = f"""{_COMMON_CTES}
SELECT bars.ticker, date, adj_close, max(filing_date) AS last_filing_date,
       {", ".join(f"{_latest_measure_sql(name)} AS {name}" for name in MEASURES)}
FROM ({LATEST_BARS}) bars LEFT JOIN measures ON measures.ticker = bars.ticker AND filing_date < date
WHERE date BETWEEN '2019-01-01' AND '2024-12-31' GROUP BY bars.ticker, date, adj_close
"""

AUDIT = f"""{_COMMON_CTES}
SELECT 'prices' AS stage, ticker, NULL::BIGINT AS filing_id, NULL::DATE AS date, NULL::TEXT AS item, status AS reason
FROM ({COVERAGE_SCREEN}) WHERE status != 'accepted'
UNION ALL
SELECT 'filings', ticker, filing_id, filing_date, NULL, if(readable, 'seen', 'unreadable')
FROM ({_QUARTERLY_FILINGS}) SEMI JOIN ({ACCEPTED_TICKERS}) USING (ticker)
UNION ALL
SELECT 'concepts', ticker, filing_id, filing_date, concept, status
FROM lookups JOIN kept USING (filing_id) SEMI JOIN ({ACCEPTED_TICKERS}) USING (ticker)
WHERE status IN ('no_line', 'bad_value')
UNION ALL
SELECT DISTINCT 'fill', ticker, NULL, NULL, item, 'no_value'
FROM (SELECT ticker, unnest({list(MEASURES)}) AS item, unnest([{", ".join(MEASURES)}]) AS x FROM ({_DAILY_MEASURES}))
WHERE x = 0
"""
