"""Test resolving amounts from an LLM call log. All replies are synthetic."""

from datetime import date

import pytest

from marketloom import cli
from marketloom.plans import resolvers
from tests import made_up
from tests.comparing import rows
from tests.made_up import at, day, make_filing, make_statement

# Filing ID -> (ordered total_assets calls as (reply, error), expected (line number, amount, status)).
ASSET_REPLY_CASES = {
    1: ([("0", None), (None, "quota"), (" +1\n", None)], (1, 500, "ok")),
    2: ([("1", None), ("1", "cut off")], (None, 0, "call_failed")),
    3: ([], (None, 0, "not_asked")),
    4: ([("1.0", None)], (None, 0, "bad_reply")),
    5: ([(None, None)], (None, 0, "bad_reply")),
    6: ([(str(2**32 + 1), None)], (None, 0, "off_list")),
    7: ([("0", None)], (0, 0, "bad_value")),
    8: ([("2", None)], (2, 40, "ok")),
}


@pytest.fixture
def logged(deliver) -> str:
    balance_sheet = make_statement(
        ("Assets", [""]),
        ("Total assets", ["500"], "total_assets"),
        ("Other assets", ["40"]),
    )
    asset_calls = [
        (filing_id, "total_assets", at(day(0), hours), *call)
        for filing_id, (attempts, _) in ASSET_REPLY_CASES.items()
        for hours, call in enumerate(attempts)
    ]
    other_calls = [
        (1, "shares_outstanding", "5000000000"),
        (1, "income_tax", "0"),
        (99, "total_assets", "1"),
    ]
    return deliver(
        filings=[
            make_filing(
                filing_id,
                f"T{filing_id}",
                date(2020, 3, 2),
                balance_sheet,
                make_statement(),
            )
            for filing_id in ASSET_REPLY_CASES
        ],
        concepts=made_up.CONCEPTS,
        word_vectors=made_up.word_vectors(),
        model_replies=[
            *asset_calls * 2,
            *(
                (*question_key, at(day(0)), reply, None)
                for *question_key, reply in other_calls
            ),
        ],
    )


def test_uses_latest_call_and_assigns_status_to_every_question(spark, logged):
    actual = {
        row[:2]: row[2:]
        for row in rows(resolvers.resolve_from_reply_log(spark, logged))
    }
    assert len(actual) == len(ASSET_REPLY_CASES) * len(made_up.CONCEPTS)
    for filing_id, (_, (line_no, amount, status)) in ASSET_REPLY_CASES.items():
        assert actual[filing_id, "total_assets"] == (line_no, amount, 0, status)
    assert actual[1, "shares_outstanding"] == (None, 0, 5_000_000_000, "ok")
    assert actual[1, "income_tax"] == (None, 0, 0, "no_line")


def test_reply_is_correct_only_if_it_matches_labelled_line(spark, logged):
    accuracy_df = resolvers.evaluate_reply_log_accuracy(spark, logged).where(
        "cases > 0"
    )
    assert rows(accuracy_df, "concept", "cases", "resolved_right", "accuracy") == [
        ("total_assets", 8, 1, 0.125)
    ]


def test_daily_fundamentals_use_reply_log(spark, logged, store, tmp_path):
    (tickers_path := tmp_path / "tickers.json").write_text('["T1", "T2", "T8"]')
    filter_args = [
        "--start",
        "2020-03-03",
        "--end",
        "2020-03-03",
        "--tickers",
        str(tickers_path),
    ]
    cli.main(
        [
            "fundamentals",
            "--data",
            logged,
            "--store",
            store.path,
            *filter_args,
            "--reply-log",
        ]
    )
    daily_df = store.table("daily_fundamentals").read()
    assert rows(daily_df, "ticker", "total_assets") == [
        ("T1", 500),
        ("T2", 0),
        ("T8", 40),
    ]
