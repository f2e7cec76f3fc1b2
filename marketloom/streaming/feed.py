"""Stream Parquet files from a landing directory, or replay an existing table as a stream."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.inputs import SCHEMAS, Inputs
from marketloom.sources.scratch import scratch_path

# Number of ticker hash buckets in a live table. A few thousand tickers per bucket keeps partition rewrites cheap.
BUCKETS = 8

# The arrival timestamp column of each source table.
_ARRIVAL_TIME_COLUMNS = {
    "daily_quotes": "fetched_at",
    "quote_files": "landed_at",
    "filings": "landed_at",
    "model_scores": "scored_at",
}


class LiveJob(Protocol):
    """A streaming job that incrementally updates its output tables from the `source` table."""

    source: str

    def update(self, batch: DataFrame, /) -> None:
        """Process a micro-batch. Must be idempotent because Spark can replay the last batch after a restart."""

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""


def run_stream(
    spark: SparkSession,
    job: LiveJob,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1000,
    interval: str | None = None,
) -> None:
    """Process the files that have arrived since the last run with this `checkpoint_dir`.

    If a trigger `interval` such as '1 minute' is given, keep polling for new files. There is no watermark:
    state is persisted in tables, so late-arriving data is never dropped.
    """
    reader = spark.readStream.schema(SCHEMAS[job.source]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    _run_streaming_query(job, reader.parquet(landing_dir), checkpoint_dir, interval)


def _run_streaming_query(
    job: LiveJob, stream: DataFrame, checkpoint_dir: str, interval: str | None = None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(lambda batch, _: job.update(batch))
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    ).start().awaitTermination()


def replay(job: LiveJob, inputs: Inputs, num_batches: int = 3) -> DataFrame:
    """Backfill a job by streaming its entire source table in batches split by arrival time."""
    source_df = inputs[job.source]
    arrival_expr = f"unix_micros({_ARRIVAL_TIME_COLUMNS[job.source]})"
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = source_df.selectExpr(f"{arrival_expr} AS arrival").approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_id_expr = " + ".join(
        ["0", *(f"int({arrival_expr} > {boundary!r}D)" for boundary in boundaries)]
    )
    batch_ids = source_df.selectExpr(f"collect_set({batch_id_expr})").first()[0]
    stream = inputs.stream(job.source)
    for batch_id in sorted(batch_ids):
        _run_streaming_query(
            job,
            stream.where(f"{batch_id_expr} = {batch_id}"),
            scratch_path(inputs.spark),
        )
    if not batch_ids:
        job.update(source_df)
    return job.result()
