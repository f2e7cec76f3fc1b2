"""Tests for labels, classification metrics and strategy returns, with groups spanning many partitions."""

import numpy as np
import pytest
from marketloom.operators.labels import estimate_medians, label_by_median
from marketloom.operators.ordering import SortedGroups, compute_daily_medians
from marketloom.plans import evaluation
from tests.comparing import connect, rows
from tests.made_up import NAN, at, day, make_quote

SCORED_SCHEMA = "model string, label int, pred_prob double"
RETURNS_SCHEMA = "date date, future_3d_return double"


@pytest.fixture
def many_chunks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_only_returns_strictly_above_median_get_positive_label(frame):
    bars_df = frame(
        [
            (day(0), 0.01),
            (day(0), 0.02),
            (day(0), 0.03),
            (day(0), None),
            (day(1), None),
        ],
        RETURNS_SCHEMA,
    )
    assert rows(label_by_median(bars_df).drop("date")) == [
        (None, None, 0),
        (None, 0.02, 0),
        (0.01, 0.02, 0),
        (0.02, 0.02, 0),
        (0.03, 0.02, 1),
    ]
    assert label_by_median(bars_df, drop_unlabelled=True).count() == 3


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_daily_medians_are_exact_regardless_of_sketch_accuracy_and_group_size(
    frame, accuracy
):
    rng = np.random.default_rng(accuracy)
    groups = [rng.normal(size=size) for size in (*range(1, 130), 60_000, 60_001)]
    groups += [
        np.zeros(5000),
        rng.integers(0, 2, 5000) * 1.0,
        np.repeat([-1.0, 3.0], 500),
    ]
    bars_df = frame(
        [(day(i), value) for i, group in enumerate(groups) for value in group],
        RETURNS_SCHEMA,
    ).repartition(7)
    medians_df = compute_daily_medians(bars_df, "future_3d_return", accuracy)
    assert rows(medians_df) == [
        (day(i), np.median(group)) for i, group in enumerate(groups)
    ]


def test_estimated_medians_are_within_rank_error(frame):
    groups = [
        np.random.default_rng(size).exponential(size=size)
        for size in (1, 2, 3, 10, 99, 700, 50_000)
    ]
    bars_df = frame(
        [(day(i), value) for i, group in enumerate(groups) for value in (*group, None)],
        RETURNS_SCHEMA,
    )
    for (_, count, estimate), group in zip(
        rows(estimate_medians(bars_df.repartition(5))), groups, strict=True
    ):
        assert count == len(group)
        assert max((group < estimate).mean(), (group > estimate).mean()) <= 0.502


def test_running_sums_and_lead_values_cross_chunk_boundaries(frame, many_chunks):
    skewed_df = frame(
        [("hot", i) for i in range(500)] + [("cold", 1)], "key string, n int"
    )
    groups = SortedGroups(skewed_df, ["key"], {"n": False})
    assert groups.rows.where("key = 'hot'").select("chunk").distinct().count() > 4
    actual_df = groups.with_next(
        groups.running_sums(groups.rows, total="n"), "next", "n"
    )
    expected = [
        ("hot", i, sum(range(i, 500)), sum(range(500)), i - 1 if i else None)
        for i in range(500)
    ]
    assert rows(actual_df, "key", "n", "total", "all_total", "next") == [
        ("cold", 1, 1, 1, None),
        *expected,
    ]


def test_reports_invalid_and_unmatched_score_counts(spark, deliver, store):
    raw_scores = [
        ("A", 0.9, 1),
        ("A", NAN, 2),
        ("B", 7.0, 1),
        ("B", 0.6, 2),
        ("NO_BAR", 0.5, 1),
    ]
    data_dir = deliver(
        daily_quotes=[make_quote(ticker, day(0), 1.0) for ticker in "AB"],
        model_scores=[
            ("m", ticker, day(0), score, at(day(0), hour))
            for ticker, score, hour in raw_scores
        ],
    )
    assert rows(
        evaluation.prediction_frame(spark, data_dir, store.path), "ticker", "pred_class"
    ) == [("B", 1)]
    assert {
        row["fate"]: row["scores"] for row in store.last_report("delivered_scores")
    } == {
        "used": 1,
        "invalid": 1,
        "no_bar": 1,
    }
