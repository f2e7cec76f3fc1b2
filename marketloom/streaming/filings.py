"""Streaming extraction of fundamentals from incoming filings."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.matching import LineMatcher
from marketloom.operators.measures import latest_measures
from marketloom.operators.resolution import get_failed_lookups, resolve_by_rule
from marketloom.operators.statements import get_unreadable_filings
from marketloom.plans.fundamentals import filing_measures, build_line_matcher
from marketloom.session import run_concurrently
from marketloom.sources.inputs import Inputs
from marketloom.sources.scratch import cached
from marketloom.sources.tables import Store, by_bucket
from marketloom.streaming.feed import replay


class LiveFundamentals:
    """Store each filing's measures once and maintain the latest known values per ticker.

    Tables are hash-partitioned by ticker into `buckets`, and a micro-batch reprocesses only the affected buckets.
    """

    source = "filings"

    def __init__(self, store: Store, matcher: LineMatcher, buckets: int = 128) -> None:
        partition_expr = by_bucket(buckets)
        self._matcher = matcher
        self._problems = store.table("live_fundamentals/problems", partition_expr)
        self._filings = store.table("live_fundamentals/filings", partition_expr)
        self._latest = store.table("live_fundamentals/latest", partition_expr)

    def update(self, filings: DataFrame) -> None:
        with cached(resolve_by_rule(self._matcher.candidates(filings))) as lookups:
            run_concurrently(
                filings.sparkSession,
                lambda: self._store_measures(filings, lookups),
                lambda: self._store_problems(filings, lookups),
            )

    def result(self) -> DataFrame:
        return self._latest.read()

    def _store_measures(self, filings: DataFrame, lookups: DataFrame) -> None:
        buckets = self._filings.parts_of(filings)
        self._filings.append_new(
            filing_measures(filings, lookups), ["filing_id"], buckets
        )
        self._latest.replace_parts(
            latest_measures(self._filings.read(buckets)), buckets
        )

    def _store_problems(self, filings: DataFrame, lookups: DataFrame) -> None:
        unreadable = get_unreadable_filings(filings).selectExpr(
            "*", "string(NULL) AS concept", "'unreadable' AS reason"
        )
        failures = get_failed_lookups(lookups).unionByName(unreadable)
        self._problems.append_new(
            failures, ["filing_id"], self._problems.parts_of(failures)
        )


def stream_latest_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream filings to update each ticker's latest known measures."""
    inputs = Inputs(spark, data_dir)
    return replay(
        LiveFundamentals(Store(spark, out_dir), build_line_matcher(inputs)), inputs
    )
