"""Test incremental indicator refresh against a full recompute, and jobs that read stored indicators."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketloom.operators import coverage
from marketloom.operators.features import build_indicator_table
from marketloom.settings import Period
from tests.comparing import connect, rows
from tests.made_up import at, day, weekdays

LANDED_AT = at(date(2025, 2, 1))


@pytest.mark.parametrize("broadcast_bytes, shuffled_joins", [(1 << 20, 0), (0, 1)])
def test_flags_known_bars_with_at_most_one_shuffle_join(
    frame, configure, monkeypatch, broadcast_bytes, shuffled_joins
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("marketloom.operators.lookups.BROADCAST_BYTES", broadcast_bytes)
    known_bars = [("A", day(i)) for i in (0, 1, 62, 63, 400)] + [("B", day(5))]
    schema = "ticker string, date date"
    bars = [(ticker, day(i)) for ticker in "ABC" for i in range(-130, 530)]
    masks = coverage.quoted_days(frame(known_bars, schema), Period(date.min, date.max))
    flagged_df = coverage.flag_known_bars(frame(bars, schema), masks)
    assert (
        flagged_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("SortMergeJoin")
        == shuffled_joins
    )
    assert rows(flagged_df) == [
        (*bar, bar[0] != "C", bar in known_bars) for bar in bars
    ]
