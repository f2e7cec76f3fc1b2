"""Repartition by ticker, shuffling compressed columnar batches (bundles) instead of individual rows.

A ticker's quotes compress well column by column, which a row-based shuffle barely exploits.
The savings are largest when the input is already clustered by ticker.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

# Approximate number of rows a task bundles at once. Sorting a whole partition could spill more than bundling saves.
MAX_ROWS_PER_BATCH = 1_000_000


def repartition_bundled(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition `df` by ticker. It must have a `date` column, and each ticker's rows must fit in memory."""
    value_schema = df.drop("ticker").schema.toNullable()
    arrow_schema = to_arrow_schema(value_schema)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= MAX_ROWS_PER_BATCH:
                yield _bundle_by_ticker(pa.Table.from_batches(buffer), arrow_schema)
                buffer, row_count = [], 0
        if row_count:
            yield _bundle_by_ticker(pa.Table.from_batches(buffer), arrow_schema)

    # Use an aggregate UDF: Spark tracks output partitioning through an aggregate, but not through mapInArrow.
    @arrow_udf(ArrayType(value_schema))
    def unbundle(bundles: pa.Array) -> pa.Scalar:
        history = pa.concat_arrays(
            [
                _deserialize_batch(payload.as_buffer(), arrow_schema).to_struct_array()
                for payload in bundles
            ]
        )
        return pa.ListArray.from_arrays([0, len(history)], history)[0]

    shuffled = df.mapInArrow(bundle, "ticker string, bundle binary").repartition(
        num_partitions, "ticker"
    )
    histories = shuffled.groupBy("ticker").agg(unbundle("bundle").alias("history"))
    return histories.selectExpr("ticker", "inline_outer(history)").select(df.columns)


def _bundle_by_ticker(table: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    (sorted_batch,) = (
        table.sort_by([("ticker", "ascending"), ("date", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    runs = pc.run_end_encode(sorted_batch["ticker"])
    columns = sorted_batch.drop_columns("ticker").cast(schema)
    run_ends = runs.run_ends.to_pylist()
    payloads = [
        _serialize_batch(columns[start:end])
        for start, end in zip([0, *run_ends], run_ends)
    ]
    return pa.record_batch(
        {"ticker": runs.values, "bundle": pa.array(payloads, pa.binary())}
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize and compress a batch, delta-encoding temporal columns because only their deltas repeat."""
    encoded = _transform_temporal_columns(
        batch, lambda values: np.diff(values, prepend=0)
    )
    return pa.Codec("zstd", 3).compress(encoded.serialize(), asbytes=True)


def _deserialize_batch(payload: pa.Buffer, schema: pa.Schema) -> pa.RecordBatch:
    return _transform_temporal_columns(
        pa.ipc.read_record_batch(pa.input_stream(payload, "zstd").read(), schema),
        np.cumsum,
    )


def _transform_temporal_columns(
    batch: pa.RecordBatch, func: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Apply `func` to the non-null values of each temporal column, viewed as integers."""

    def transform_column(column: pa.Array) -> pa.Array:
        values = column.view(f"int{column.type.bit_width}")
        non_null = values.drop_null().to_numpy()
        return pc.replace_with_mask(
            values, values.is_valid(), func(non_null).astype(non_null.dtype)
        ).view(column.type)

    columns = [
        transform_column(column) if pa.types.is_temporal(column.type) else column
        for column in batch.columns
    ]
    return pa.record_batch(columns, schema=batch.schema)
