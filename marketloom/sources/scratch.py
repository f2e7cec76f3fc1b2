"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.sources.files import Location

# Writer options for large tables, where the storage savings outweigh the small compression overhead.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_run_folders: dict[tuple[str, str], str] = {}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = (
            Location(spark, checkpoint_dir).new_temporary_folder("marketloom").path
        )
    return f"{_run_folders[run_key]}/{uuid4().hex}"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that skips dictionary encoding for floating-point columns, whose values rarely repeat."""
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true"
        for name, dtype in rows.dtypes
        if dtype in ("string", "date", "int", "tinyint")
    }
    return rows.write.format("parquet").options(
        **{"parquet.enable.dictionary": "false"}, **dictionary_options
    )


def materialize(rows: DataFrame, **writer_options: str) -> DataFrame:
    """Write `rows` to scratch Parquet and read it back, so later steps can prune and reuse it without recomputation."""
    path = scratch_path(rows.sparkSession)
    parquet_writer(rows).save(path, **writer_options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Unlike `materialize`, this leaves no files behind, so it suits streaming."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a small list of rows, such as model weights or training history."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if the row count exceeds `max_rows`."""
    head = rows.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None
