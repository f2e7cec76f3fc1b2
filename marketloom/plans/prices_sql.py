"""DuckDB SQL reference implementations of the price and landing queries, used to verify them in tests."""

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
INTEGER_PATTERN = "'[+-]?[0-9]+'"


def parse_decimal_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER_PATTERN}) THEN TRY_CAST({expr} AS BIGINT) END"


_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_VALUE_COLUMNS = "open, high, low, close, adj_close, volume"
_FINITE_PRICES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _PRICE_COLUMNS
)
_IN_HISTORY = "date BETWEEN '2005-01-01' AND '2024-12-30'"

LATEST_BARS = f"""
SELECT ticker, date, {_FINITE_PRICES}, volume, fetched_at FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
"""

_INDEX_CLOSES = f"""
SELECT symbol, date, CASE WHEN isfinite(close) THEN close END AS close FROM index_quotes WHERE {_IN_HISTORY}
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) = 1
"""

_QUOTED_DAYS = f"SELECT DISTINCT ticker, date FROM daily_quotes WHERE {_IN_HISTORY}"

_COVERAGE = f"""
SELECT ticker, sector, count(date) AS bar_count,
       5217 - count(*) FILTER (isodow(date) < 6) AS missing_days, max(date) AS last_date,
       CASE WHEN bar_count = 0 THEN 'no_data' WHEN missing_days < 190 THEN 'accepted'
            ELSE 'too_many_missing' END AS status
FROM constituents LEFT JOIN ({_QUOTED_DAYS}) USING (ticker) GROUP BY ticker, sector
"""

COVERAGE_SCREEN = f"SELECT * EXCLUDE (last_date) FROM ({_COVERAGE})"

COVERAGE_WITH_LAST_DATE = f"SELECT * EXCLUDE (sector) FROM ({_COVERAGE})"

ACCEPTED_TICKERS = f"SELECT ticker, sector FROM ({_COVERAGE}) WHERE status = 'accepted'"

DAILY_BARS = f"""
SELECT ticker, date, {_VALUE_COLUMNS}, sector
FROM ({LATEST_BARS}) JOIN ({ACCEPTED_TICKERS}) USING (ticker) WHERE {_IN_HISTORY}
"""

MISSING_WEEKDAYS = f"""
WITH quoted AS ({_QUOTED_DAYS}),
required AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           unnest(generate_series(DATE '2005-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM quoted SEMI JOIN constituents USING (ticker) GROUP BY ticker)
SELECT ticker, day AS date,
       CASE WHEN day NOT IN (SELECT date FROM quoted) THEN 'market_closed'
            WHEN day < first_date THEN 'before_first' WHEN day > last_date THEN 'after_last'
            ELSE 'gap' END AS kind
FROM required r ANTI JOIN quoted q ON q.ticker = r.ticker AND q.date = r.day WHERE isodow(day) < 6
"""

MARKET_INDEX = f"""
SELECT date, close AS sp500_close, y / nullif(lag(y) OVER (ORDER BY date), 0) - 1 AS sp500_return
FROM (SELECT *, last_value(close IGNORE NULLS) OVER (ORDER BY date) AS y
      FROM ({_INDEX_CLOSES}) WHERE symbol = '^BROAD')
"""

SECTOR_INDICES = f"SELECT sector, date, close AS sector_close FROM sector_map JOIN ({_INDEX_CLOSES}) USING (symbol)"

RISK_FREE_RATES = f"""
SELECT date, {parse_decimal_sql("trim(dgs10, ' ')")} / 100 AS risk_free_rate
FROM treasury_yields WHERE date BETWEEN '2005-01-01' AND '2024-12-31'
"""

TICKER_HISTORY = f"""
SELECT ticker, date, (row_number() OVER (ORDER BY date) - 1)::INT AS bar_no, {_VALUE_COLUMNS}
FROM ({LATEST_BARS}) WHERE ticker = 'ZUVEXA'
"""

_NUMBER_FIELDS = {
    name: f"f[{position}]"
    for position, name in enumerate((*_PRICE_COLUMNS, "volume"), 2)
}

_VALID_LINES = rf"""
WITH files AS (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM quote_files),
lines AS (
    SELECT file_id, ticker, landed_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files WHERE lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'),
fields AS (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM lines WHERE line_no > 1),
typed AS (
    SELECT *, TRY_CAST(f[1] AS DATE) AS date, {parse_integer_sql("f[7]")} AS volume,
           {", ".join(f"{parse_decimal_sql(_NUMBER_FIELDS[name])} AS {name}" for name in _PRICE_COLUMNS)}
    FROM fields WHERE len(f) = 7 AND regexp_full_match(f[1], '\d\d\d\d-\d\d-\d\d'))
SELECT file_id, line_no, ticker, date, {_VALUE_COLUMNS}, landed_at FROM typed
WHERE year(date) > 0
  AND {" AND ".join(f"({name} IS NOT NULL OR {field} IN ('', 'null'))" for name, field in _NUMBER_FIELDS.items())}
"""

QUOTE_FILE_BARS = f"SELECT * EXCLUDE (landed_at) FROM ({_VALID_LINES})"

_LATEST_VALID_LINES = f"""
SELECT * FROM ({_VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
"""

LATEST_LANDED_BARS = (
    f"SELECT ticker, date, {_VALUE_COLUMNS}, file_id FROM ({_LATEST_VALID_LINES})"
)

APPENDED_BARS = f"""
SELECT ticker, date, {_VALUE_COLUMNS}, NULL::BIGINT AS file_id FROM ({LATEST_BARS})
UNION ALL SELECT * FROM ({LATEST_LANDED_BARS}) ANTI JOIN daily_quotes USING (ticker, date)
"""

MERGED_BARS = f"""
WITH stored AS ({LATEST_BARS}),
winners AS (
    SELECT landed.*, if(fetched_at IS NULL, 'inserted', 'replaced') AS outcome
    FROM ({_LATEST_VALID_LINES}) landed LEFT JOIN stored USING (ticker, date)
    WHERE fetched_at IS NULL OR landed_at > fetched_at)
SELECT ticker, date, {_VALUE_COLUMNS}, outcome FROM winners
UNION ALL SELECT ticker, date, {_VALUE_COLUMNS}, 'kept' FROM stored ANTI JOIN winners USING (ticker, date)
"""

BARS_WITH_DELIVERY_COUNTS = f"""
SELECT * FROM ({LATEST_BARS})
JOIN (SELECT ticker, date, count(*) AS deliveries FROM daily_quotes GROUP BY ALL) USING (ticker, date)
"""

LINE_OUTCOMES = rf"""
WITH files AS (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM quote_files),
numbered AS (
    SELECT file_id, ticker, lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume' AS has_header,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS raw_text
    FROM files),
lines AS (SELECT *, trim(split_part(raw_text, ',', 1), ' ') AS day FROM numbered WHERE raw_text != ''),
good AS (
    SELECT file_id, line_no,
           CASE WHEN row_number() OVER newest_first > 1 THEN 'superseded' WHEN fetched_at IS NULL THEN 'inserted'
                WHEN landed_at > fetched_at THEN 'replaced' ELSE 'stale' END AS fate
    FROM ({_VALID_LINES}) LEFT JOIN ({LATEST_BARS}) USING (ticker, date)
    WINDOW newest_first AS (PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_no DESC))
SELECT file_id, line_no, ticker, raw_text,
       CASE WHEN NOT has_header THEN 'bad_header' WHEN line_no = 1 THEN 'header'
            WHEN len(string_split(raw_text, ',')) != 7 THEN 'bad_field_count'
            WHEN (regexp_full_match(day, '\d\d\d\d-\d\d-\d\d') AND year(TRY_CAST(day AS DATE)) > 0) IS NOT TRUE
            THEN 'bad_date' ELSE coalesce(fate, 'bad_number') END AS outcome
FROM lines LEFT JOIN good USING (file_id, line_no)
UNION ALL SELECT file_id, 0, ticker, NULL, 'empty_file' FROM quote_files ANTI JOIN lines USING (file_id)
"""


def _key_check_sql(table: str, *key_columns: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (NOT has_null) AS distinct_keys,
           count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
           row_count - null_key_rows - distinct_keys AS surplus_rows,
           coalesce(max(n) FILTER (NOT has_null), 0) AS max_rows_per_key,
           null_key_rows = 0 AND repeated_keys = 0 AS passed
    FROM (SELECT count(*) AS n, {" OR ".join(f"{column} IS NULL" for column in key_columns)} AS has_null
          FROM {table} GROUP BY {", ".join(key_columns)})
    """


KEY_CHECK = " UNION ALL ".join(
    [
        _key_check_sql("daily_quotes", "ticker", "date"),
        _key_check_sql("index_quotes", "symbol", "date"),
        _key_check_sql("treasury_yields", "date"),
        _key_check_sql("constituents", "ticker"),
        _key_check_sql("filings", "filing_id"),
        _key_check_sql("model_scores", "model_name", "ticker", "date"),
    ]
)
