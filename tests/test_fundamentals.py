"""Tests for financial ratios, daily forward fill, and line item matching with encoders and LLMs."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from marketloom.models import answering, line_ranker, sentences
from marketloom.operators.embeddings import stored_vector_encoder, word_vector_encoder
from marketloom.operators.matching import DESCRIPTION_PHRASE, filter_shortlisted_lines
from marketloom.plans import fundamentals, fundamentals_sql, resolvers
from marketloom.sources.inputs import Inputs
from tests import made_up
from tests.comparing import assert_same_rows, connect, rows
from tests.made_up import day, make_filing, make_statement


def test_stored_vector_encoder_raises_on_unknown_text(frame):
    encoder = stored_vector_encoder(
        frame([("seen", [1.0])], "text string, vector array<double>")
    )
    assert rows(encoder(frame([("seen",), (None,)], "heading string"), "heading")) == [
        (None, None),
        ("seen", [1]),
    ]
    with pytest.raises(
        PySparkException, match="no vector is stored for the text: unseen"
    ):
        encoder(frame([("unseen",)], "heading string"), "heading").collect()


def test_matches_all_concepts_when_count_exceeds_block_size(spark, deliver):
    balance_sheet = make_statement(("Total assets", ["1", ""]), ("Debt", ["2", ""]))
    data_dir = deliver(
        filings=[make_filing(1, "A", day(0), balance_sheet, make_statement())],
        concepts=[
            (f"{i:04}", "balance_sheet", ["total assets", "debt"][i % 2])
            for i in range(1001)
        ],
        word_vectors=made_up.word_vectors(),
    )
    amounts = rows(fundamentals.concept_resolve(spark, data_dir), "concept", "amount")
    assert amounts == [(f"{i:04}", 1 + i % 2) for i in range(1001)]


def test_char_trigrams_tolerate_case_changes_and_misspellings():
    # The misspelling is intentional.
    original, upper, misspelt, unrelated, empty = sentences.char_trigram_model()(
        ["Total assets", "TOTAL  ASSETS:", "Total asets", "Tax charge", "123"]
    )
    assert original @ upper > original @ misspelt > 0.7 > original @ unrelated
    assert not empty.any()


def test_llm_replies_are_validated_and_cached_and_only_failed_calls_are_retried(
    spark, deliver, store, tmp_path
):
    labels = [
        "Total assets",
        "Total liabilities",
        "Total equity",
        "Debt",
        "Common shares",
    ]
    balance_sheet = make_statement(
        *((label, [str(100 + i), ""]) for i, label in enumerate(labels))
    )
    data_dir = deliver(
        filings=[
            make_filing(filing_id, "A", day(0), balance_sheet, make_statement())
            for filing_id in (1, 2)
        ],
        concepts=made_up.CONCEPTS,
        word_vectors=made_up.word_vectors(),
    )

    def run_resolver(log_path: Path, debt_reply: str | None) -> list[tuple]:
        # Stubbed replies; no real model is called.
        replies = {
            "total assets": " 0\n",
            "total liabilities": "-1",
            "total equity": "line two",
            "debt": debt_reply,
        }

        def reply_to(prompt: str) -> str:
            question = prompt.splitlines()[1]
            with log_path.open("a") as log_file:
                log_file.write(f"{question}\n")
            if (
                reply := replies.get(
                    question.removeprefix("What is the index of the ")[:-1], "4200"
                )
            ) is None:
                raise TimeoutError("no answer")
            return reply

        model = answering.LanguageModel(
            "scripted", lambda: reply_to, tasks=2, calls_per_task=2, prompts_per_slice=5
        )
        lookups_df = resolvers.resolve_with_llm(spark, data_dir, store.path, model)
        return rows(lookups_df.where("filing_id = 2").drop("filing_id"))

    expected_common = [
        *(
            (concept, None, 0, 0, "no_line")
            for concept in ("cash", "income_tax", "operating_income", "pretax_income")
        ),
        ("shares_outstanding", None, 0, 4200, "ok"),
        ("total_assets", 0, 100, 0, "ok"),
        ("total_equity", None, 0, 0, "bad_reply"),
        ("total_liabilities", None, 0, 0, "off_list"),
    ]
    assert run_resolver(tmp_path / "first", None) == sorted(
        [("long_term_debt", None, 0, 0, "call_failed"), *expected_common]
    )
    assert set(Counter((tmp_path / "first").read_text().splitlines()).values()) == {1}
    assert run_resolver(tmp_path / "second", "3") == sorted(
        [("long_term_debt", 3, 103, 0, "ok"), *expected_common]
    )
    assert (tmp_path / "second").read_text() == "What is the index of the debt?\n"


def test_llm_dry_run_matches_rule_based_daily_measures(spark, tiny_market, store):
    resolver = answering.model_resolver(answering.DRY_RUN_MODEL, store)
    daily_df = fundamentals.daily_fundamentals(
        spark, tiny_market, store.path, resolver=resolver
    )
    assert_same_rows(
        daily_df.toArrow(),
        connect(tiny_market).sql(fundamentals_sql.DAILY_MEASURES).to_arrow_table(),
        2,
    )
    assert not store.table(fundamentals.FAILED_LOOKUPS).read().isEmpty()


def test_ranker_beats_top_candidate_baseline_on_holdout_without_label_leakage(
    spark, small_market, store, deliver
):
    predictions_df = resolvers.fit_concept_resolver(spark, small_market, store.path)
    table_names = ("filings", "concepts", "word_vectors")
    tables = {
        name: pq.read_table(f"{small_market}/{name}.parquet").to_pylist()
        for name in table_names
    }
    ground_truth = set()
    for holdout_filing in (
        filing
        for filing in tables["filings"]
        if filing["filing_date"] >= date(2023, 1, 1)
    ):
        for statement in filter(
            None, (holdout_filing["balance_sheet"], holdout_filing["income_statement"])
        ):
            for line_no, line in enumerate(statement["lines"] or []):
                ground_truth.add(
                    (holdout_filing["filing_id"], line["reviewed"], line_no)
                )
                line["reviewed"] = "cash"
    holdout_keys = {line[:2] for line in ground_truth}
    hits = [
        row in ground_truth
        for row in rows(predictions_df, "filing_id", "concept", "line_no")
        if row[:2] in holdout_keys
    ]
    (report,) = store.last_report("line_ranker_accuracy")
    assert (report["cases"], report["accuracy"]) == (len(hits), np.mean(hits))
    assert report["accuracy"] > max(0.95, report["first_place_accuracy"])

    columns = ["filing_id", "concept", "line_no", "confidence"]
    shortlist_df = filter_shortlisted_lines(
        fundamentals.candidates(Inputs(spark, small_market))
    )
    assert rows(
        line_ranker.select_best_lines(shortlist_df, line_ranker.load_ranker(store)),
        *columns,
    ) == rows(predictions_df, *columns)
    relabelled_dir = deliver(
        **{
            name: [tuple(row.values()) for row in table]
            for name, table in tables.items()
        }
    )
    assert rows(resolvers.fit_concept_resolver(spark, relabelled_dir)) == rows(
        predictions_df
    )


def test_ranker_measures_are_more_accurate_than_rule_based_measures(
    spark, small_market
):
    conn = connect(small_market)
    labelled_amounts = conn.sql(
        """SELECT DISTINCT filing_id, TRY_CAST(line.cells[1] AS DOUBLE) AS amount
           FROM (SELECT filing_id, unnest(balance_sheet.lines) AS line FROM filings)
           WHERE line.reviewed = 'total_assets' AND isfinite(amount)"""
    )
    ground_truth = dict(labelled_amounts.fetchall())
    rule_amounts = dict(
        conn.sql(
            f"SELECT filing_id, total_assets FROM ({fundamentals_sql.FILING_MEASURES})"
        ).fetchall()
    )
    ranker_amounts = dict(
        rows(
            resolvers.build_ranker_fundamentals(spark, small_market),
            "filing_id",
            "total_assets",
        )
    )

    def compute_accuracy(predicted: dict[int, float]) -> float:
        return np.mean(
            [
                amount == ground_truth[filing_id]
                for filing_id, amount in predicted.items()
                if filing_id in ground_truth
            ]
        )

    assert ranker_amounts.keys() == rule_amounts.keys()
    assert compute_accuracy(ranker_amounts) > max(0.98, compute_accuracy(rule_amounts))
