"""Test that shortlists are the same whether the concept catalogue is broadcast or partitioned."""

import pytest
from pyspark.sql import DataFrame

from marketloom.operators import matching, shortlists
from marketloom.plans import fundamentals
from marketloom.sources.inputs import Inputs
from tests import made_up
from tests.comparing import assert_same_rows, connect
from tests.made_up import day, make_filing, make_statement


def use_small_blocks(monkeypatch: pytest.MonkeyPatch, lines_per_block: int) -> None:
    monkeypatch.setattr(shortlists, "CONCEPTS_PER_BLOCK", 3)
    monkeypatch.setattr(shortlists, "LINES_PER_BLOCK", lines_per_block)


def test_partitioned_matches_broadcast_for_ties_unknown_words_and_missing_statements(
    spark, deliver, monkeypatch
):
    balance_sheet = make_statement(
        *[("Debt", ["2", ""])] * 4, ("Total assets", ["1", ""]), (None, [])
    )
    concepts = [
        ("assets", "balance_sheet", "total assets"),
        ("tied", "balance_sheet", "debt"),
        ("unknown", "balance_sheet", "qqq"),
        ("lineless", "income_statement", "debt"),
        ("elsewhere", "cash_flows", "debt"),
        ("nowhere", "absent", "debt"),
    ]
    filings = [make_filing(1, "A", day(0), balance_sheet, make_statement())] * 2 + [
        make_filing(2, "B", day(0), make_statement(), make_statement())
    ]
    inputs = Inputs(
        spark,
        deliver(
            filings=filings, concepts=concepts, word_vectors=made_up.word_vectors()
        ),
    )

    def select_keys_first(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "filing_id", "concept", "place", "* EXCEPT (filing_id, concept, place)"
        )

    broadcast_df = fundamentals.candidates(inputs)
    use_small_blocks(monkeypatch, 2)
    matcher = fundamentals.build_line_matcher(inputs)
    partitioned_df = matcher.candidates(inputs["filings"])
    assert partitioned_df.dtypes == broadcast_df.dtypes
    assert_same_rows(
        select_keys_first(partitioned_df).toArrow(),
        select_keys_first(broadcast_df).toArrow(),
        3,
    )
    assert matcher.candidates(inputs["filings"].where("false")).isEmpty()


def test_large_catalogue_phrases_are_not_encoded_via_driver(
    spark, deliver, monkeypatch
):
    encoded_phrases = []
    original_encode = matching.encode_phrases
    monkeypatch.setattr(
        matching,
        "encode_phrases",
        lambda *args: encoded_phrases.extend(args[1]) or original_encode(*args),
    )
    data_dir = deliver(
        filings=[
            make_filing(
                1,
                "A",
                day(0),
                make_statement(("Total assets", ["1", ""]), ("Debt", ["2", ""])),
                make_statement(),
            )
        ],
        concepts=[
            (f"{i:05}", "balance_sheet", ["total assets", "debt"][i % 2])
            for i in range(20_000)
        ],
        word_vectors=made_up.word_vectors(),
    )
    top_ranked_df = fundamentals.concept_shortlist(spark, data_dir).where("place = 1")
    assert tuple(
        top_ranked_df.selectExpr(
            "count(*)", "count_if(line_no = int(concept) % 2)"
        ).first()
    ) == (20_000, 20_000)
    assert encoded_phrases == [matching.DESCRIPTION_PHRASE]
