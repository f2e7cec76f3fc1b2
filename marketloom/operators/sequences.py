"""Sliding-window model samples that pair each row's label with the features of the preceding rows.

Scaled rows have `fold`, `split`, `ticker`, `date`, `features` and `label`. Sequences are fifteen
times larger, so rows are stored and shuffled flat and only expanded where they are consumed.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate, repartition_for_expansion
from marketloom.operators.features import FEATURES, has_no_nulls
from marketloom.operators.folds import TEST, TRAIN
from marketloom.settings import SEQUENCE_LENGTH

SAMPLE_KEY = ["fold", "split", "ticker", "date"]

_WINDOW_SPEC = "PARTITION BY ticker, fold, split ORDER BY date"
_ROW_NO_SQL = f"row_number() OVER ({_WINDOW_SPEC}) - 1 AS row_no"
# Consecutive samples are sharded in runs of this length so that they can share input rows.
_RUN_LENGTH = 64

ShardCounts = Mapping[tuple[int, str], int]


def _input_window_sql(length: int) -> str:
    return f"OVER ({_WINDOW_SPEC} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)"


def flag_samples(rows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `row_no`, `is_sample` (the input window is full) and `is_whole` (it is full and has no null features)."""
    numbered = rows.selectExpr(
        "*",
        _ROW_NO_SQL,
        f"count_if({has_no_nulls('features')}) {_input_window_sql(length)} = {length} AS is_whole",
    )
    return numbered.selectExpr("*", f"row_no >= {length} AS is_sample")


def _lagged_features_sql(window_spec: str, max_lag: int, min_lag: int) -> str:
    """Return SQL for an array of lagged features, from `max_lag` down to `min_lag` inclusive."""
    return f"array({', '.join(f'lag(features, {lag}) OVER ({window_spec})' for lag in range(max_lag, min_lag - 1, -1))})"


def build_sequences(
    rows: DataFrame, length: int = SEQUENCE_LENGTH, by_ticker: bool = False
) -> DataFrame:
    """Build samples, replacing `features` with the sequence `x` (oldest step first) and adding `is_whole`.

    Spark loses track of partitioning after a per-ticker pass. Set `by_ticker` for such input to avoid a shuffle.
    """
    columns = ["x" if name == "features" else f"`{name}`" for name in rows.columns]
    samples = (
        flag_samples(rows, length)
        .selectExpr("*", f"{_lagged_features_sql(_WINDOW_SPEC, length, 1)} AS x")
        .where("is_sample")
    )
    samples = samples.selectExpr(*columns, "is_whole")
    if not by_ticker:
        return samples
    sorted_rows = rows.selectExpr(
        "*", f"{has_no_nulls('features')} AS is_whole"
    ).sortWithinPartitions(SAMPLE_KEY)
    return sorted_rows.mapInArrow(
        lambda batches: _build_sliding_windows(batches, length), samples.schema
    )


def _build_sliding_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield samples from rows sorted by `SAMPLE_KEY`. On input, `is_whole` describes only the row's own features."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        carryover = [rows.slice(max(len(rows) - length, 0))]
        series_keys = np.column_stack(
            [rows[name].dictionary_encode("encode").indices for name in SAMPLE_KEY[:-1]]
        )
        window_starts = np.flatnonzero(
            (series_keys[length:] == series_keys[:-length]).all(axis=1)
        )
        step_indices = window_starts[:, None] + np.arange(length)
        samples = rows.take(window_starts + length)
        offsets = length * np.arange(len(window_starts) + 1, dtype=np.int32)
        x = pa.ListArray.from_arrays(
            offsets, rows["features"].take(step_indices.ravel())
        )
        is_complete = pa.array(
            rows["is_whole"].to_numpy(zero_copy_only=False)[step_indices].all(axis=1)
        )
        samples = samples.set_column(samples.schema.get_field_index("features"), "x", x)
        yield samples.drop_columns("is_whole").append_column("is_whole", is_complete)


def build_next_day_sequences(
    rows: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build next-day sequences for a single fold. The target day has no row yet, so `x` ends with the current row."""
    window_spec = "PARTITION BY ticker ORDER BY date"
    complete_steps_sql = f"count_if({has_no_nulls('features')}) OVER ({window_spec} ROWS {length - 1} PRECEDING)"
    sequences = rows.selectExpr(
        "* EXCEPT (features)",
        f"{_lagged_features_sql(window_spec, length - 1, 0)} AS x",
        f"{complete_steps_sql} = {length} AS is_whole",
        f"row_number() OVER ({window_spec}) AS rows_so_far",
    )
    return sequences.where(f"rows_so_far >= {length}").drop("rows_so_far")


def summarize_steps(samples: DataFrame) -> DataFrame:
    """Replace `x` with `summary`: the last step concatenated with each feature's mean over all steps."""
    sums_sql = "aggregate(x, array_repeat(0D, size(x[0])), (sums, step) -> zip_with(sums, step, (a, b) -> a + b))"
    summary_sql = f"concat(CAST(element_at(x, -1) AS ARRAY<DOUBLE>), transform({sums_sql}, total -> total / size(x)))"
    return samples.selectExpr("* EXCEPT (x)", f"{summary_sql} AS summary")


def get_last_steps(rows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return samples with `is_whole` and only their most recent input step, as `last_step`."""
    flagged_rows = flag_samples(rows, length).selectExpr(
        "*", f"lag(features) OVER ({_WINDOW_SPEC}) AS last_step"
    )
    return flagged_rows.where("is_sample").drop("features", "row_no", "is_sample")


def compute_record_checksums(
    rows: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Compute record checksums per fold, split and ticker. Records are rows in the test split, otherwise samples.

    Avoids building sequences by weighting each row by the number of samples that contain it.
    """
    abs_value_exprs = (
        f"coalesce(abs(double(get(features, {i}))), 0D)" for i in range(len(FEATURES))
    )
    row_stats = rows.selectExpr(
        *SAMPLE_KEY,
        "label",
        f"{' + '.join(abs_value_exprs)} AS magnitude",
        f"if({has_no_nulls('features')}, size(features), size(array_compact(features))) AS known",
    )
    last_row_no_sql = f"count(*) OVER ({_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) - 1"
    sample_count_sql = f"greatest(least(row_no + {length}, last_row_no) - greatest(row_no + 1, {length}) + 1, 0)"
    weighted = row_stats.selectExpr(
        "*", _ROW_NO_SQL, f"{last_row_no_sql} AS last_row_no"
    ).selectExpr(
        "*",
        f"split = '{TEST}' OR row_no >= {length} AS is_record",
        f"if(split = '{TEST}', 1, {sample_count_sql}) AS weight",
    )
    checksums = aggregate(
        weighted,
        ["fold", "split", "ticker"],
        records="count_if(is_record)",
        positives="count_if(is_record AND label = 1)",
        first_date="min(if(is_record, date, NULL))",
        last_date="max(date)",
        mean_abs="try_divide(sum(weight * magnitude), sum(weight * known))",
    )
    return checksums.where("records > 0")


def count_shards(
    num_samples: int,
    preferred_shards: int = 8,
    min_size: int = 1024,
    max_size: int = 32_768,
) -> int:
    """Return `preferred_shards`, adjusted as needed to keep the mean shard size within the limits."""
    return max(
        math.ceil(num_samples / max_size),
        min(preferred_shards, num_samples // min_size),
        1,
    )


def _run_id_sql(row_no_sql: str, length: int) -> str:
    return f"floor(({row_no_sql} - {length}) / {_RUN_LENGTH})"


def _shard_id_sql(shard_counts: ShardCounts, seed: int) -> str:
    """Return SQL that balances shards by assigning each ticker's runs round-robin from a hashed offset."""
    count_cases = "".join(
        f" WHEN fold = {fold} AND split = '{split}' THEN {n}"
        for (fold, split), n in shard_counts.items()
    )
    return f"int(pmod(hash({seed}L, ticker) + run, CASE WHEN false THEN 1{count_cases} END)) AS shard"


def assign_shards(
    flagged_rows: DataFrame,
    shard_counts: ShardCounts,
    seed: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Add `run` and `shard` to the output of `flag_samples`, keeping each sample in the same run as its inputs.

    The last rows of each run are duplicated at the start of the next, where they are not flagged as samples.
    """
    own_run_sql = _run_id_sql("row_no", length)
    last_run_sql = _run_id_sql(f"row_no + {length}", length)
    runs = flagged_rows.selectExpr(
        "*", f"explode(sequence(greatest({own_run_sql}, 0), {last_run_sql})) AS run"
    )
    return runs.selectExpr(
        "* EXCEPT (is_sample, is_whole)",
        f"is_sample AND run = {own_run_sql} AS is_sample",
        f"is_whole AND run = {own_run_sql} AS is_whole",
        _shard_id_sql(shard_counts, seed),
    )


def assign_batches(
    rows: DataFrame, seed: int = 0, batch_size: int = 64, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sample's key with its `shard`, `batch_no` and `slot`. Reads `rows` twice.

    The shard count grows with the sample count, so each shard fits in a task. Training samples are ordered
    by a seeded hash of their key, which is deterministic across retries; other samples by ticker and date.
    """
    samples = rows.selectExpr(*SAMPLE_KEY, _ROW_NO_SQL).where(f"row_no >= {length}")
    runs = samples.selectExpr("*", f"{_run_id_sql('row_no', length)} AS run")
    return _assign_batch_slots(
        runs.selectExpr(
            *SAMPLE_KEY, _shard_id_sql(_compute_shard_counts(rows, length), seed)
        ),
        seed,
        batch_size,
    )


def build_batch_tensors(
    rows: DataFrame, seed: int = 0, batch_size: int = 64, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per batch, as defined by `assign_batches`, with inputs `x` and `labels` in slot order.

    Flat rows are shuffled to their shard before expansion, so sequences are never shuffled. There are at
    least as many tasks as shards, so that tasks can sort their sequences in memory.
    """
    shard_counts = _compute_shard_counts(rows, length)
    sharded = assign_shards(flag_samples(rows, length), shard_counts, seed, length)
    sequence_sql = _lagged_features_sql(
        "PARTITION BY fold, split, shard, ticker, run ORDER BY row_no", length, 1
    )
    repartitioned = repartition_for_expansion(
        sharded, "fold", "split", "shard", at_least=sum(shard_counts.values())
    )
    samples = repartitioned.selectExpr(
        *SAMPLE_KEY, "shard", "label", "is_sample", f"{sequence_sql} AS x"
    ).where("is_sample")
    batch_key = ["fold", "split", "shard", "batch_no"]
    batched_samples = _assign_batch_slots(samples, seed, batch_size)
    batches = aggregate(
        batched_samples, batch_key, samples="sort_array(collect_list((slot, x, label)))"
    )
    return batches.selectExpr(
        *batch_key, "samples.x AS x", "CAST(samples.label AS ARRAY<TINYINT>) AS labels"
    )


def _compute_shard_counts(rows: DataFrame, length: int) -> ShardCounts:
    samples_per_ticker = aggregate(
        rows, ["fold", "split", "ticker"], samples=f"greatest(count(*) - {length}, 0)"
    )
    split_totals = aggregate(
        samples_per_ticker, ["fold", "split"], samples="sum(samples)"
    ).collect()
    return {(row.fold, row.split): count_shards(row.samples) for row in split_totals}


def _assign_batch_slots(samples: DataFrame, seed: int, batch_size: int) -> DataFrame:
    order_sql = (
        f"if(split = '{TRAIN}', xxhash64({seed}L, ticker, date), 0), ticker, date"
    )
    numbered = samples.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY fold, split, shard ORDER BY {order_sql}) - 1 AS place",
    )
    return numbered.selectExpr(
        "* EXCEPT (place)",
        f"int(place DIV {batch_size}) AS batch_no",
        f"place % {batch_size} AS slot",
    )
