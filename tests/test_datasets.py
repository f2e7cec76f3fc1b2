"""Tests for walk-forward fold boundaries, feature scaling, sequence building and batching."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from marketloom.operators import sequences
from marketloom.operators.features import FEATURES
from marketloom.operators.folds import (
    Folds,
    WalkForwardConfig,
    count_label_leaks,
    build_fold_ranges,
)
from marketloom.operators.scaling import apply_scalers, fit_scalers
from marketloom.plans import datasets
from marketloom.sources.tables import Table
from tests.comparing import assert_same_rows, rows
from tests.made_up import day

SCALED_SCHEMA = (
    "fold int, split string, ticker string, date date, features array<float>, label int"
)
SHORT_WALK_FORWARD = WalkForwardConfig(
    2022, train=3, validation=2, test=200, gap=3, lookback=1
)


def date_from_year_start(offset: int) -> date:
    return date(2022, 1, 1) + timedelta(days=offset)


@pytest.fixture
def calendar(frame):
    return lambda start, stop: frame(
        [(date_from_year_start(i),) for i in range(start, stop)], "date date"
    )


def test_fold_ranges_have_expected_bounds_and_last_fold_is_truncated(calendar):
    ranges_df = build_fold_ranges(calendar(-1200, 370), WalkForwardConfig())
    assert rows(ranges_df.where("fold = 1"), "start_date", "end_date", "split") == [
        (date_from_year_start(-1186), date_from_year_start(-167), "train"),
        (date_from_year_start(-163), date_from_year_start(-4), "validation"),
        (date_from_year_start(-14), date_from_year_start(-1), "lookback"),
        (date_from_year_start(0), date_from_year_start(19), "test"),
    ]
    assert rows(ranges_df.where("split = 'test'"), "fold", "date_count", "next_start")[
        -1
    ] == (19, 10, None)


def test_short_calendars_yield_fewer_or_no_ranges(calendar):
    assert rows(
        build_fold_ranges(calendar(-2, 5), WalkForwardConfig()), "split", "date_count"
    ) == [("lookback", 2), ("test", 5)]
    assert rows(
        build_fold_ranges(calendar(400, 450), WalkForwardConfig()), "fold", "split"
    ) == [(1, "test")]
    assert build_fold_ranges(calendar(-50, 0), WalkForwardConfig()).isEmpty()


def test_labels_leak_across_gap_only_for_tickers_with_missing_bars(frame, calendar):
    bars = [
        (ticker, date_from_year_start(i))
        for ticker in "AB"
        for i in range(-20, 9)
        if (ticker, i) != ("B", -7)
    ]
    leaks_df = count_label_leaks(
        frame(bars, "ticker string, date date"),
        Folds.cut(calendar(-20, 9), SHORT_WALK_FORWARD),
    )
    assert rows(leaks_df, "split", "row_count", "leaking_rows") == [
        ("train", 6, 1),
        ("validation", 4, 0),
    ]


def test_scalers_fit_on_train_split_only_and_use_unit_scale_for_constants(
    frame, calendar
):
    folds = Folds.cut(calendar(-20, 9), SHORT_WALK_FORWARD)
    values = {-11: 1.0, -10: 2.0, -9: 3.0, -7: 500.0, -5: 600.0, 0: 4.0}
    features_df = frame(
        [
            (
                date_from_year_start(i),
                [x, 0.1, None if i < 0 else 5.0, 1e9 + x, *[0.0] * 56],
            )
            for i, x in values.items()
        ],
        "date date, features array<double>",
    )
    scalers_df = fit_scalers(features_df, folds)
    stats_by_feature = {row.feature: row[2:] for row in scalers_df.collect()}
    expected = [
        (3, 2, 0.8164966),
        (3, 0.1, 1),
        (0, None, None),
        (3, 1e9 + 2, 0.8164966),
    ]
    assert [stats_by_feature[name] for name in FEATURES[:4]] == list(
        map(pytest.approx, expected)
    )
    scaled_test_row = apply_scalers(
        folds.assign(features_df).where("split = 'test'"), scalers_df
    ).first()
    assert scaled_test_row.features[:4] == pytest.approx(
        [2.4494897, 0, None, 2.4494897]
    )


def test_sequences_use_preceding_rows_and_current_label(frame):
    features = [0.0, None, 2.0, 3.0, 4.0, 5.0]
    scaled_rows = [
        (1, "train", "A", day(i * i), [x], i % 2) for i, x in enumerate(features)
    ]
    other_group_rows = [
        (1, *key, day(i), [9.0], 1)
        for key in [("test", "A"), ("train", "B")]
        for i in range(3)
    ]
    samples_df = sequences.build_sequences(
        frame(scaled_rows + other_group_rows, SCALED_SCHEMA), length=3
    )
    assert rows(samples_df, "date", "x", "label", "is_whole") == [
        (day(9), [[0], [None], [2]], 1, False),
        (day(16), [[None], [2], [3]], 0, False),
        (day(25), [[2], [3], [4]], 1, True),
    ]


@pytest.fixture(scope="module")
def long_rows(frame):
    sizes = {("train", "A"): 3000, ("train", "B"): 500, ("train", "C"): 15}
    sizes |= {("validation", "B"): 99, ("validation", "A"): 40}
    return frame(
        [
            (1, *key, day(i), [float(i)], i % 2)
            for key, size in sizes.items()
            for i in range(size)
        ],
        SCALED_SCHEMA,
    )


def test_batches_are_full_contiguous_deterministic_and_shuffled_for_training(long_rows):
    batched_df = sequences.assign_batches(long_rows, seed=1)
    assert rows(batched_df, *sequences.SAMPLE_KEY) == rows(
        sequences.build_sequences(long_rows), *sequences.SAMPLE_KEY
    )

    shards = defaultdict(list)
    for split, shard, batch_no, slot, *sample in rows(
        batched_df, "split", "shard", "batch_no", "slot", "ticker", "date"
    ):
        assert (batch_no, slot) == divmod(len(shards[split, shard]), 64)
        shards[split, shard].append(sample)
    assert list(shards) == [("train", 0), ("train", 1), ("train", 2), ("validation", 0)]
    assert shards["validation", 0] == sorted(shards["validation", 0])
    consecutive_pairs = sum(
        b == [a[0], a[1] + timedelta(days=1)] for a, b in pairwise(shards["train", 0])
    )
    assert consecutive_pairs < len(shards["train", 0]) / 100

    assert rows(sequences.assign_batches(long_rows.repartition(5), seed=1)) == rows(
        batched_df
    )
    assert rows(sequences.assign_batches(long_rows, seed=2)) != rows(batched_df)


def test_batch_tensors_are_ordered_by_slot(long_rows):
    batched_df = sequences.assign_batches(long_rows)
    batches = {
        row[1:4]: row for row in sequences.build_batch_tensors(long_rows).collect()
    }
    for sample in batched_df.collect():
        batch, day_offset = (
            batches[sample.split, sample.shard, sample.batch_no],
            (sample.date - day(0)).days,
        )
        assert batch.x[sample.slot] == [[i] for i in range(day_offset - 15, day_offset)]
        assert batch.labels[sample.slot] == day_offset % 2


def test_sequences_are_built_after_final_shuffle(long_rows):
    plan = (
        sequences.build_batch_tensors(long_rows)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("lag(features") < plan.index("Exchange")


def test_shards_contain_each_sample_once_with_its_lookback_rows(long_rows):
    shard_counts = {(1, "train"): 3, (1, "validation"): 1}
    sharded_df = sequences.assign_shards(
        sequences.flag_samples(long_rows), shard_counts, seed=0
    )
    key_columns = [*sequences.SAMPLE_KEY, "shard"]
    assert rows(sharded_df.where("is_sample"), *key_columns) == rows(
        sequences.assign_batches(long_rows), *key_columns
    )
    row_counts = Counter(rows(sharded_df, "split", "ticker", "run", "row_no"))
    for *run_key, row_no in rows(
        sharded_df.where("is_sample"), "split", "ticker", "run", "row_no"
    ):
        assert all(
            row_counts[*run_key, prior_row_no] == 1
            for prior_row_no in range(row_no - 15, row_no)
        )


def test_shard_count_grows_with_sample_count():
    assert [
        sequences.count_shards(sample_count)
        for sample_count in (0, 3000, 100_000, 2**35)
    ] == [1, 2, 8, 2**20]


def test_stored_folds_prune_partitions_and_match_directly_computed_samples(
    spark, tiny_market, store, monkeypatch
):
    read_dfs, original_read = [], Table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
        )
        datasets.fold_datasets(spark, tiny_market, store.path)
    years = {
        path.split("part=")[1][:4]
        for df in read_dfs
        for path in df.inputFiles()
        if "/indicators/" in path
    }
    assert (min(years), max(years)) == ("2017", "2023")

    loaded_df = datasets.load_samples(store, 2022, 2, "validation")
    assert all("part=2-validation" in path for path in loaded_df.inputFiles())
    computed_df = datasets.training_sequences(spark, tiny_market, fold=2)
    assert_same_rows(
        loaded_df.toArrow(), computed_df.where("split = 'validation'").toArrow(), 4
    )
    assert rows(
        datasets.training_batches(spark, tiny_market, fold=2), *sequences.SAMPLE_KEY
    ) == rows(computed_df, *sequences.SAMPLE_KEY)

    tensors_df = datasets.training_batch_tensors(spark, tiny_market, store.path, fold=2)
    exploded_df = tensors_df.selectExpr(
        "*", "posexplode(arrays_zip(x, labels)) AS (slot, sample)"
    )
    key_columns = ["split", "shard", "batch_no", "slot"]
    expected_df = datasets.training_batches(spark, tiny_market, fold=2).join(
        computed_df, sequences.SAMPLE_KEY
    )
    actual_df = exploded_df.selectExpr(
        *key_columns, "sample.x", "sample.labels AS label"
    )
    assert_same_rows(
        actual_df.toArrow(), expected_df.select(*key_columns, "x", "label").toArrow(), 4
    )
