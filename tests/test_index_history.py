"""Test point-in-time benchmarks against a worked example and a naive per-day membership lookup."""

from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from marketloom.operators.membership import get_members_on_date
from marketloom.plans import index_history, prices, technicals_sql
from tests.comparing import connect, rows
from tests.made_up import day, make_quote
from tests.test_sources import make_member_page


def test_delisted_member_is_included_until_next_usable_page(spark, deliver, store):
    pages = [
        (1, "main", day(0), make_member_page(("LOSES_TIE", "x"))),
        (
            2,
            "main",
            day(0),
            make_member_page(
                ("KEPT", "x"), ("KEPT", "y"), ("GONE", "x"), ("UNQUOTED", "x")
            ),
        ),
        (3, "main", day(1), None),
        (4, "main", day(2), make_member_page(("KEPT", "x"))),
        (5, "old", day(-900), make_member_page(("GONE", "x"))),
    ]
    closes = {"KEPT": [1.0, 2.0, 2.0, 3.0], "GONE": [4.0, 2.0, 1.0]}
    quotes = [
        make_quote(ticker, day(i), close)
        for ticker in closes
        for i, close in enumerate(closes[ticker])
    ]
    data_dir = deliver(
        constituent_pages=pages, daily_quotes=quotes * 2, constituents=[("KEPT", None)]
    )
    assert rows(index_history.point_in_time_index(spark, data_dir, store.path)) == [
        ("main", day(1), 2, 3, 2, 1, 0.25, 1.0, 75.0),
        ("main", day(2), 2, 3, 2, 1, -0.25, 0.0, 100.0),
        ("main", day(3), 4, 1, 1, 1, 0.5, 0.5, 100.0),
        ("old", day(0), 5, 1, 0, 0, None, None, 0.0),
        *[("old", day(i), 5, 1, 1, 0, -0.5, None, 0.0) for i in (1, 2)],
    ]
    assert rows(
        get_members_on_date(store.table(index_history.MEMBERSHIP).read(), day(3))
    ) == [("main", "KEPT"), ("old", "GONE")]
    assert rows(store.table("unusable_pages").read(), "page_id") == [(3,)]


def test_index_matches_reference_for_every_list_and_date(spark, small_market):
    members_by_page = defaultdict(set)
    pages_by_list = defaultdict(list)
    returns_by_date = defaultdict(dict)
    for page_id, ticker in rows(
        prices.extract_constituents(spark, small_market), "page_id", "ticker"
    ):
        members_by_page[page_id].add(ticker)
    for row in pq.read_table(f"{small_market}/constituent_pages.parquet").to_pylist():
        pages_by_list[row["list_name"]] += [(row["saved_on"], row["page_id"])] * (
            row["page_id"] in members_by_page
        )
    for ticker, trade_date, daily_return, *_ in (
        connect(small_market).sql(technicals_sql.RETURNS_AND_TARGETS).fetchall()
    ):
        returns_by_date[trade_date][ticker] = daily_return
    current_tickers = set(
        pq.read_table(f"{small_market}/constituents.parquet")["ticker"].to_pylist()
    )
    expected = []

    for list_name, pages in sorted(pages_by_list.items()):
        bias = 0
        for trade_date, returns in sorted(returns_by_date.items()):
            page_id = max(
                (page for page in pages if page[0] < trade_date), default=[None]
            )[-1]
            if quoted_tickers := members_by_page[page_id] & returns.keys():
                priced_tickers = {
                    ticker for ticker in quoted_tickers if returns[ticker] is not None
                }
                groups = priced_tickers, priced_tickers & current_tickers
                means = [
                    fmean(returns[ticker] for ticker in group) if group else None
                    for group in groups
                ]
                bias += 100 * (means[1] - means[0]) if groups[1] else 0
                expected.append(
                    (
                        list_name,
                        trade_date,
                        page_id,
                        len(members_by_page[page_id]),
                        *map(len, groups),
                        *means,
                        bias,
                    )
                )
    assert any(row[-1] for row in expected)
    actual = rows(index_history.point_in_time_index(spark, small_market))
    assert actual == [(*row[:6], *map(pytest.approx, row[6:])) for row in expected]
