"""Synthetic input data for tests, including invalid values. All tickers and companies are fictional."""

import math
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.sources.inputs import SCHEMAS

NAN, INF = math.nan, math.inf


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 4 January 2021."""
    return date(2021, 1, 4) + timedelta(days=int(offset))


def at(base_date: date, hours: float = 22) -> datetime:
    return datetime.combine(base_date, time(), UTC) + timedelta(hours=hours)


def make_quote(
    ticker: str,
    trade_date: date,
    price: float | None,
    hours: float = 22,
    volume: int | None = 100,
) -> tuple:
    return (
        ticker,
        trade_date,
        price,
        price,
        price,
        price,
        price,
        volume,
        at(trade_date, hours),
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_input_tables(folder: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def weekdays(start: str, stop: str) -> list[date]:
    days = np.arange(start, stop, dtype="datetime64[D]")
    return days[np.is_busday(days)].tolist()


def random_walk(
    ticker: str, days: list[date], seed: int, damage: float = 0.0
) -> list[tuple]:
    """Generate quotes with a month of constant prices. `damage` is the fraction of null or invalid values."""
    rng = np.random.default_rng(seed)
    close = 50 * np.exp(np.cumsum(rng.normal(0, 0.015, len(days))))
    open_gap, high_gap, low_gap = rng.uniform(0, 0.02, (3, len(days)))
    prices = np.column_stack(
        [
            close * (0.99 + open_gap),
            close * (1 + high_gap),
            close * (1 - low_gap),
            close,
            close * 0.9,
        ]
    )
    volumes = rng.integers(1, 10**6, len(days))
    values = [
        [*row, volume]
        for row, volume in zip(prices.round(2).tolist(), volumes.tolist())
    ]
    flat_start = len(days) * 4 // 5
    for row in range(flat_start, min(flat_start + 25, len(days))):
        values[row] = [values[flat_start][3]] * 5 + [1000]
    for row, column in np.argwhere(rng.random((len(days), 6)) < damage):
        invalid_values = [None, 0] if column == 5 else [None, NAN, INF, -INF, 0.0, -1.5]
        values[row][column] = invalid_values[rng.integers(len(invalid_values))]
    return [
        (ticker, trade_date, *row, at(trade_date))
        for trade_date, row in zip(days, values)
    ]


def make_statement(
    *lines: tuple | None, headings: list[str | None] | None = ("2020", "Details")
) -> dict:
    """Build a financial statement from (label, cells) or (label, cells, manually labelled concept) tuples."""
    entries = [
        line and dict(zip(("label", "cells", "reviewed"), line)) for line in lines
    ]
    return {"headings": headings and list(headings), "lines": entries}


def make_filing(
    filing_id: int,
    ticker: str,
    filing_date: date,
    balance: dict | None,
    income: dict | None,
    form="10-Q",
) -> tuple:
    return (
        filing_id,
        ticker,
        form,
        filing_date,
        at(filing_date, filing_id % 7 * 5000),
        balance,
        income,
    )


CONCEPTS = [
    ("total_assets", "balance_sheet", "total assets"),
    ("total_liabilities", "balance_sheet", "total liabilities"),
    ("total_equity", "balance_sheet", "total equity"),
    ("long_term_debt", "balance_sheet", "debt"),
    ("shares_outstanding", "balance_sheet", "common shares outstanding"),
    ("operating_income", "income_statement", "operating income"),
    ("income_tax", "income_statement", "tax"),
    ("pretax_income", "income_statement", "no known word's here"),
    ("cash", "cash_flow", "cash"),
]
_WORDS = "total assets liabilities equity debt common shares outstanding operating income tax cash details description"


def word_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    valid_vectors = [(word, rng.normal(size=64).tolist()) for word in _WORDS.split()]
    return [
        *valid_vectors,
        ("zero", [0.0] * 64),
        ("short", [1.0]),
        ("net", [NAN] * 64),
        ("of", [None] + [1.0] * 63),
    ]


def make_edge_case_filings() -> list[tuple]:
    def make_balance_sheet(
        assets: str | None, shares_label: str = "Common shares"
    ) -> dict:
        return make_statement(
            ("Assets", ["", "heading"], "other"),
            ("Total assets", [assets, "own:TotalAssets"], "total_assets"),
            ("ASSETS,  total", ["1", "own:AssetsTotal"], "total_assets"),
            ("Total liabilities", [" 3e2 ", None], "total_liabilities"),
            ("Équity, total equity", ["-200"], "total_equity"),
            ("Debt, net of tax", [".5", "short", "surplus"], "income_tax"),
            None,
            (None, None),
            (shares_label, ["12.0", "own:CommonShares"], "shares_outstanding"),
        )

    income = make_statement(
        ("Operating income", ["100", ""]),
        ("Tax", ["(56)", "zero"]),
        headings=[None, "zero"],
    )
    oversized_statement = make_statement(
        ("Total assets " * 500, ["1e999"]), ("Common shares", ["+7"])
    )
    empty_statement = {"headings": None, "lines": None}
    share_counts_label = "Common: 5  shares outstanding, ,1,234,567 SHARES Issued and Outstanding, 9 shares outstanding"
    filings = [
        make_filing(
            1,
            "ABLE",
            date(2018, 5, 1),
            make_balance_sheet("500", share_counts_label),
            income,
        ),
        make_filing(2, "ABLE", date(2019, 1, 1), make_balance_sheet("0"), income),
        make_filing(3, "ABLE", date(2020, 3, 2), make_balance_sheet("700"), income),
        make_filing(
            4,
            "ABLE",
            date(2020, 3, 2),
            make_balance_sheet(
                "1,234", "Common 99999999999999999999 shares outstanding"
            ),
            income,
        ),
        make_filing(
            5,
            "ABLE",
            date(2020, 3, 3),
            make_balance_sheet("NaN"),
            make_statement(headings=[]),
        ),
        make_filing(6, "ABLE", date(2025, 2, 1), make_balance_sheet("900"), income),
        make_filing(7, "BAKER", date(2021, 6, 1), oversized_statement, income),
        make_filing(8, "BAKER", date(2022, 6, 1), None, income),
        make_filing(9, "CAST", date(2023, 6, 1), empty_statement, empty_statement),
        make_filing(
            10,
            "CAST",
            date(2023, 9, 1),
            make_statement(("Total assets", ["5"]), ("", ["6"]), headings=None),
            income,
        ),
        make_filing(11, "able", date(2017, 12, 31), make_balance_sheet("1"), income),
        make_filing(12, "able", date(2018, 1, 1), make_balance_sheet(None), income),
        make_filing(
            13, "able", date(2021, 1, 5), make_balance_sheet("2"), income, form="10-K"
        ),
    ]
    return [*filings, *filings[:3] * 4]


def make_edge_case_scores() -> list[tuple]:
    rng = np.random.default_rng(1)
    values = [None, NAN, -0.1, 1.5, 0.0, 1.0, 0.5, 0.5, 0.25, 0.25, 0.75, 0.75, 0.9]
    scores = [
        (
            model,
            ticker,
            trade_date,
            values[rng.integers(len(values))],
            at(trade_date, hours),
        )
        for model in ("coarse", "Coarse")
        for ticker in ("ABLE", "able", "BAKER", "CAST", "ÉLAN", "NONE")
        for trade_date in weekdays("2021-12-15", "2022-02-15")
        for hours in (20, 900)[: rng.integers(1, 3)]
    ]
    singleton_scores = [
        ("lone", "ABLE", date(2024, 12, 31), 0.7, at(day(0))),
        ("void", "ABLE", day(0), NAN, at(day(0))),
    ]
    return [*scores, *scores[:50], *singleton_scores]


def make_edge_case_replies() -> list[tuple]:
    """Build an LLM call log with synthetic replies and errors. None came from a real model."""
    rng = np.random.default_rng(2)
    replies = [
        None,
        "",
        "0",
        "1",
        "1",
        " 3\n",
        "+4",
        "05",
        "-1",
        "3.0",
        "1,234",
        "٣",
        "Line 1.",
        str(2**32),
        "9" * 20,
    ]
    calls = [
        (
            filing_id,
            concept,
            at(day(0), hours),
            replies[rng.integers(len(replies))],
            error,
        )
        for filing_id in range(1, 16)
        for concept, *_ in [*CONCEPTS, ("unknown",)]
        for hours, error in enumerate(
            rng.choice([None] * 5 + ["timeout"], rng.integers(4)).tolist()
        )
    ]
    return [*calls, *calls[::3]]
