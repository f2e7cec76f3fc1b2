"""Test inference with saved networks against a per-sample reference forward pass."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from marketloom.operators.features import FEATURES, TRADE_COLUMNS
from marketloom.plans import datasets_sql, technicals
from tests.comparing import connect, rows
from tests.equations import reference_forward_pass, tensors_by_fold
from tests.made_up import day

SCALED_SCHEMA = (
    "fold int, split string, ticker string, date date, features array<float>, label int"
)


@pytest.fixture(scope="module")
def networks(small_market) -> dict[int, dict[str, np.ndarray]]:
    return tensors_by_fold(pq.read_table(f"{small_market}/model_weights.parquet"))


@pytest.fixture(scope="module")
def expected(small_market, networks):
    samples_pdf = (
        connect(small_market)
        .sql(f"{datasets_sql.TEST_SEQUENCES} ORDER BY fold, ticker, date")
        .df()
    )
    samples_pdf["pred_prob"] = [
        reference_forward_pass(networks[fold], x)
        for fold, x in zip(samples_pdf.fold, samples_pdf.x)
    ]
    return samples_pdf


def test_read_model_rows_scans_old_partitions_only_for_tickers_with_long_gaps(
    frame, store
):
    dates = {
        "A": [day(i) for i in range(-1200, 1)],
        "B": [*(day(i) for i in range(-1200, -1100)), day(0)],
    }
    columns = [f"0D AS `{name}`" for name in (*TRADE_COLUMNS, *FEATURES)]
    keys_df = frame(
        [(ticker, trade_date) for ticker in dates for trade_date in dates[ticker]],
        "ticker string, date date",
    )
    technicals.get_indicator_table(store).replace(keys_df.selectExpr("*", *columns))
    gap_ticker_df = technicals.read_model_rows_from(store, day(0)).where("ticker = 'B'")
    assert rows(gap_ticker_df, "date") == [
        (trade_date,) for trade_date in dates["B"][-15:]
    ]

    technicals.get_indicator_table(store).replace(
        keys_df.where("ticker = 'A'").selectExpr("*", *columns)
    )
    input_files = technicals.read_model_rows_from(store, day(0)).inputFiles()
    assert {path.split("part=")[1][:4] for path in input_files} == {"2020", "2021"}
