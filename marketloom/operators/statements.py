"""Flatten quarterly filings into statements and numbered lines."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from marketloom.functions.columns import aggregate, named
from marketloom.operators.lookups import reduce_skewed_keys
from marketloom.settings import FILINGS_START_DATE, QUARTERLY_FORM

STATEMENTS = ("balance_sheet", "income_statement")
STATEMENT_KEY = ["filing_id", "statement"]
FILING_COLUMNS = ["filing_id", "ticker", "filing_date"]
# Sized so that a task can sort its statements in memory with headroom.
STATEMENT_FILINGS_PER_TASK = 8000

# Referencing `headings` enables nested column pruning, so the null check doesn't read the statement's lines.
_IS_READABLE_SQL = " AND ".join(
    f"({name}.headings IS NOT NULL OR {name} IS NOT NULL)" for name in STATEMENTS
)


def _filter_quarterly_filings(filings: DataFrame, start_date: date) -> DataFrame:
    return filings.where(
        f"form = '{QUARTERLY_FORM}' AND filing_date >= DATE '{start_date}'"
    )


def list_filings(
    filings: DataFrame, start_date: date = FILINGS_START_DATE
) -> DataFrame:
    """Return distinct quarterly filings, with `is_readable` true when both statements are present."""
    return (
        _filter_quarterly_filings(filings, start_date)
        .selectExpr(*FILING_COLUMNS, f"{_IS_READABLE_SQL} AS is_readable")
        .distinct()
    )


def get_unreadable_filings(
    filings: DataFrame, start_date: date = FILINGS_START_DATE
) -> DataFrame:
    return (
        list_filings(filings, start_date).where("NOT is_readable").drop("is_readable")
    )


def get_annotated_filings(filings: DataFrame) -> DataFrame:
    """Return filings with at least one manually annotated line."""
    return filings.where(
        " OR ".join(
            f"size(array_compact({name}.lines.reviewed)) > 0" for name in STATEMENTS
        )
    )


def count_statement_tasks(filings: DataFrame) -> int:
    """Derive the task count from the filing count, since file and shuffle sizes understate the work per filing."""
    parallelism = filings.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(filings.count() / STATEMENT_FILINGS_PER_TASK), parallelism, 2)


def _unpivot_statements(
    filings: DataFrame, start_date: date, statement_names: Iterable[str], *fields: str
) -> DataFrame:
    def build_statement_struct(name: str) -> Column:
        field_exprs = named(
            {
                field: f"{name}.{field}" if name in STATEMENTS else "NULL"
                for field in fields
            }
        )
        return struct(lit(name).alias("statement"), *map(expr, field_exprs))

    readable = _filter_quarterly_filings(filings, start_date).where(_IS_READABLE_SQL)
    skew_reduced = reduce_skewed_keys(
        readable,
        ["filing_id"],
        lambda duplicates: duplicates.dropDuplicates(["filing_id"]),
    )
    return skew_reduced.select(
        *FILING_COLUMNS, inline(array(*map(build_statement_struct, statement_names)))
    )


def split_statements(
    filings: DataFrame,
    start_date: date = FILINGS_START_DATE,
    statement_names: Iterable[str] = STATEMENTS,
) -> DataFrame:
    """Return one row per readable quarterly filing and statement, with its `headings` and `lines`.

    Heavily duplicated filings are deduplicated before the shuffle. Unknown statements have null headings and lines.
    """
    statements = _unpivot_statements(
        filings, start_date, statement_names, "headings", "lines"
    )
    return statements.repartition(
        count_statement_tasks(filings), *STATEMENT_KEY
    ).dropDuplicates(STATEMENT_KEY)


def explode_headings(
    filings: DataFrame, start_date: date = FILINGS_START_DATE
) -> DataFrame:
    """Return numbered statement headings without reading any lines. Duplicate filings can yield duplicate rows."""
    statements = _unpivot_statements(filings, start_date, STATEMENTS, "headings")
    return statements.selectExpr(
        *STATEMENT_KEY, "posexplode(headings) AS (column_no, heading)"
    )


def explode_lines(statements: DataFrame) -> DataFrame:
    """Return one row per statement line, with one entry in `cells` for each heading."""
    return statements.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (line_no, line)"
    ).selectExpr(
        *STATEMENT_KEY,
        "line_no",
        "ticker",
        "filing_date",
        "line.label",
        "transform(coalesce(headings, array()), (heading, i) -> struct(heading, get(line.cells, i) AS text)) AS cells",
    )


def estimate_cardinality(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return the line count and HyperLogLog estimates of distinct labels and tickers per statement and year."""

    def approx_distinct_sql(column: str) -> str:
        # Hash the values first because the HLL sketch ignores empty strings.
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {precision_bits}))"

    return aggregate(
        lines.selectExpr("*", "year(filing_date) AS year"),
        ["statement", "year"],
        line_count="count(*)",
        approx_labels=approx_distinct_sql("label"),
        approx_tickers=approx_distinct_sql("ticker"),
    )
