"""Tests for running pipeline stages from the CLI, individually and as a restartable study."""

import logging

import pyarrow.parquet as pq
import pytest

from marketloom import cli
from tests.comparing import rows
from tests.made_up import day, make_quote


def test_query_command_writes_result_to_new_directory(spark, tiny_market, tmp_path):
    cli.main(
        [
            "query",
            "coverage_screen",
            "--data",
            tiny_market,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 3


def test_append_compact_and_ticker_commands_round_trip_quotes(
    spark, deliver, store, capsys
):
    store_args = ["--store", store.path]
    for price in (1.25, 7.75):
        cli.main(
            [
                "append",
                *store_args,
                "--data",
                deliver(daily_quotes=[make_quote("A", day(0), price)]),
                "--batch",
                "1",
            ]
        )
    cli.main(["compact", *store_args])
    cli.main(["ticker", "A", *store_args])
    superseded_folder, ticker_output = capsys.readouterr().out.split("\n", 1)
    assert superseded_folder.startswith(store.path)
    assert "1.25" in ticker_output and "7.75" not in ticker_output


def test_follow_command_ingests_landing_directory(spark, tiny_market, store, tmp_path):
    scores = pq.read_table(f"{tiny_market}/model_scores.parquet")
    pq.write_to_dataset(scores, tmp_path / "landing")
    cli.main(
        [
            "follow",
            "top-picks",
            "--data",
            tiny_market,
            "--store",
            store.path,
            "--landing",
            f"{tmp_path}/landing",
        ]
    )
    assert not store.table("live_top_picks/picks").read().isEmpty()
