"""Compute document lengths in flat, unindexed token files where a separator id follows each document.

Files are split into blocks that tasks scan independently. Documents that cross block boundaries
are reconstructed with a prefix scan over one summary row per block. Separator positions stay
partitioned by block, so even a single-file corpus is processed in parallel.

Blocks are read with PyArrow, which supports random access. If only Spark can open the files,
it reads each one in full and the content is split into the same blocks.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    try_element_at,
    zeroifnull,
)

from marketloom.operators.lookups import Lookup
from marketloom.sources.scratch import materialize

BLOCKS_PER_SECTION = 4096
_BLOCKS_PER_TASK = 32
_SCANNED_BLOCK_SCHEMA = (
    "path string, file_tokens long, first long, separators array<long>"
)
# URI schemes that Hadoop and PyArrow name differently.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> str:
    """Convert a Spark path or URI to its PyArrow equivalent."""
    if path.startswith("/"):
        return path
    scheme, colon, rest = path.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + quote(rest, safe="%/:@")


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` (as a URI) and `length` of each file in a directory or glob, without reading its content."""
    return _read_whole_files(spark, path).drop("content")


def count_tokens_at(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Run `count_tokens` on a directory or glob, on any file system that Spark can read.

    Falls back to Spark's reader if the executors lack the connector or credentials to use PyArrow.
    Each task then holds a whole file in memory, and Spark raises an error for files over 2 GB.
    """
    files = list_token_files(spark, path)
    if all(
        row.opens
        for row in files.limit(1)
        .mapInArrow(_check_files_readable, "opens boolean")
        .collect()
    ):
        return count_tokens(files, separator, dtype, block_tokens)
    scanned = _read_whole_files(spark, path).mapInArrow(
        partial(_scan_whole_files, separator, dtype, block_tokens),
        _SCANNED_BLOCK_SCHEMA,
    )
    return _blocks_to_documents(_summarise_blocks(scanned), block_tokens)


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document: path, ordinal, start, n_tokens and terminated.

    `files` holds each file's `path`, which must be readable by PyArrow, and its `length` in bytes.
    `dtype` is the NumPy type of a token. `ordinal` and `start` are zero-based within a file. `n_tokens`
    excludes the separator, so it is 0 for an empty document. A document may span any number of blocks.
    Tokens after a file's last separator form a document with `terminated` set to false, and a trailing
    partial token is ignored. Files are deduplicated by path. Rows with a null path or length, empty
    files and empty input produce no rows. Other columns are ignored.
    """
    file_sizes = (
        files.where(col("path").isNotNull())
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    file_token_counts = file_sizes.select(
        "path", expr(f"length div {np.dtype(dtype).itemsize}").alias("file_tokens")
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks = file_token_counts.where("file_tokens > 0").withColumn(
        "first", explode(block_starts)
    )
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    scanned = blocks.repartition(num_partitions).mapInArrow(
        partial(_find_separators, separator, dtype, block_tokens), _SCANNED_BLOCK_SCHEMA
    )
    return _blocks_to_documents(_summarise_blocks(scanned), block_tokens)


def token_totals(counts: DataFrame) -> DataFrame:
    """Aggregate `count_tokens` output per file: document, token and empty-document counts, and maximum length."""
    return counts.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        count_if(col("n_tokens") == 0).alias("n_empty"),
        F.max("n_tokens").alias("longest"),
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path", "length", "content")
    )


def _check_files_readable(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def is_readable(uri: str) -> bool:
        try:
            filesystem, path = FileSystem.from_uri(arrow_uri(uri))
            filesystem.open_input_file(path).close()
        except (OSError, pa.ArrowException):
            return False
        return True

    for batch in batches:
        yield pa.record_batch(
            {"opens": pa.array(map(is_readable, batch["path"].to_pylist()), pa.bool_())}
        )


def _scan_whole_files(
    separator: int, dtype: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data = content.as_buffer()
            tokens = np.frombuffer(data, dtype, data.size // np.dtype(dtype).itemsize)
            for start in range(0, len(tokens), block_tokens):
                positions = start + np.flatnonzero(
                    tokens[start : start + block_tokens] == separator
                )
                block = {"path": [path], "file_tokens": [len(tokens)], "first": [start]}
                yield pa.record_batch(
                    block | {"separators": pa.array([positions], pa.list_(pa.int64()))}
                )


def _find_separators(
    separator: int, dtype: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_bytes = np.dtype(dtype).itemsize
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            filesystem, path = FileSystem.from_uri(arrow_uri(block["path"]))
            count = min(block_tokens, block["file_tokens"] - block["first"])
            with filesystem.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * token_bytes, block["first"] * token_bytes),
                    dtype,
                    count,
                )
            positions = block["first"] + np.flatnonzero(tokens == separator)
            yield batch[i : i + 1].append_column(
                "separators", pa.array([positions], pa.list_(pa.int64()))
            )


def _summarise_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize each block with an id, the number of documents ending in it and the next document's start offset."""
    summary_columns = {
        "block": monotonically_increasing_id(),
        "documents": array_size("separators"),
        "next_start": try_element_at("separators", lit(-1)) + 1,
    }
    return materialize(blocks.withColumns(summary_columns))


def _prefix_scan(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """For each block, count the documents that end earlier in its file and find the current document's start offset.

    The scan has two levels: over blocks within a section, and over section totals within a file.
    """

    def aggregate_preceding(
        order_col: str, *partition_cols: str
    ) -> tuple[Column, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("documents").over(window)), zeroifnull(
            F.max("next_start").over(window)
        )

    section = expr(f"first div {block_tokens * BLOCKS_PER_SECTION}").alias("section")
    summaries = blocks.select(
        "block", "path", section, "first", "documents", "next_start"
    )
    totals = summaries.groupBy("path", "section").agg(
        F.sum("documents").alias("documents"), F.max("next_start").alias("next_start")
    )
    doc_count, start = aggregate_preceding("section", "path")
    sections = totals.select(
        "path",
        "section",
        doc_count.alias("section_documents"),
        start.alias("section_start"),
    )
    doc_count, start = aggregate_preceding("first", "path", "section")
    return summaries.join(sections, ["path", "section"]).select(
        "block",
        (col("section_documents") + doc_count).alias("documents_before"),
        greatest("section_start", start).alias("open_since"),
    )


def _blocks_to_documents(blocks: DataFrame, block_tokens: int) -> DataFrame:
    """Explode each block into the documents that end in it, using the prefix scan for the first one's start offset."""
    is_last_block = f"first + {block_tokens} >= file_tokens"
    ends = expr(
        f"if({is_last_block}, array_append(separators, file_tokens), separators)"
    )
    blocks_with_offsets = (
        Lookup.store(_prefix_scan(blocks, block_tokens))
        .join(blocks)
        .withColumn("ends", ends)
    )
    documents = expr(
        "transform(ends, (e, i) -> struct("
        "documents_before + i AS ordinal, if(i = 0, open_since, ends[i - 1] + 1) AS start, e AS end))"
    )
    return (
        blocks_with_offsets.select("path", "file_tokens", inline(documents))
        .where("start < file_tokens")
        .selectExpr(
            "path",
            "ordinal",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )
