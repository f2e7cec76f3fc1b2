"""Streaming jobs that update bars and their coverage from live quotes and incoming quote files."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import coverage
from marketloom.operators.bars import (
    BAR_COLUMNS,
    get_latest_bars,
    get_latest_landed_bars,
)
from marketloom.settings import MISSING_DAY_LIMIT, PRICE_HISTORY, Period
from marketloom.sources.bar_store import BarStore
from marketloom.sources.inputs import SCHEMAS, Inputs
from marketloom.sources.quote_files import (
    LANDED_BAR,
    good_lines,
    parse_quote_files,
    rejected_lines,
)
from marketloom.sources.scratch import cached
from marketloom.sources.tables import Store, by_bucket, by_period_and_bucket
from marketloom.streaming.feed import BUCKETS, replay


def get_live_bar_store(store: Store, name: str) -> BarStore:
    return BarStore(store.folder / name, SCHEMAS["daily_quotes"], get_latest_bars)


class LiveBars:
    """Maintain the latest bar per ticker and date. Each micro-batch appends only its own rows."""

    source = "daily_quotes"

    def __init__(self, store: Store) -> None:
        self.bars = get_live_bar_store(store, "live_deliveries")

    def update(self, quotes: DataFrame) -> None:
        self.bars.append(quotes)
        self.bars.tidy()

    def result(self) -> DataFrame:
        return self.bars.read()


class LiveQuoteFiles:
    """Maintain the latest valid record per ticker and date, and quarantine each rejected file and line once."""

    source = "quote_files"

    def __init__(self, store: Store, buckets: int = BUCKETS) -> None:
        self.bars = BarStore(
            store.folder / "live_quote_files/lines", LANDED_BAR, get_latest_landed_bars
        )
        self._quarantine = store.table(
            "live_quote_files/quarantine", by_bucket(buckets, "file_id")
        )

    def update(self, files: DataFrame) -> None:
        with cached(parse_quote_files(files)) as parsed:
            rejected = rejected_lines(parsed)
            self._quarantine.append_new(
                rejected, ["file_id", "line_no"], self._quarantine.parts_of(rejected)
            )
            self.bars.append(good_lines(parsed))
        self.bars.tidy()

    def result(self) -> DataFrame:
        return self.bars.read().selectExpr(*BAR_COLUMNS, "file_id")


class LiveCoverage:
    """Maintain day counts and coverage status per constituent. State is a bitmask with one bit per ticker and day.

    The first micro-batch of a run screens all constituents because the list may have changed. Later
    micro-batches screen only the tickers they contain.
    """

    source = "daily_quotes"

    def __init__(
        self,
        store: Store,
        constituents: DataFrame,
        history: Period = PRICE_HISTORY,
        missing_day_limit: int = MISSING_DAY_LIMIT,
        buckets: int = BUCKETS,
    ) -> None:
        self._constituents = constituents
        self._history = history
        self._limit = missing_day_limit
        self._masks = store.table(
            "live_coverage/quoted_days",
            by_period_and_bucket("year(block) DIV 5", buckets),
        )
        self._counts = store.table("live_coverage/counts", by_bucket(buckets))
        self._has_screened_all = False

    def update(self, quotes: DataFrame) -> None:
        with cached(coverage.quoted_days(quotes, self._history)) as batch_masks:
            affected_parts = self._masks.merge(
                batch_masks, coverage.merge_coverage_masks, ["ticker", "block"]
            )
            if self._has_screened_all:
                buckets = {part.partition("_")[2] for part in affected_parts}
                masks = self._masks.read(
                    part
                    for part in self._masks.parts()
                    if part.partition("_")[2] in buckets
                )
                tickers = batch_masks.select("ticker").distinct()
                filtered_inputs = (
                    df.join(tickers, "ticker", "semi")
                    for df in (masks, self._constituents)
                )
                self._counts.upsert(self._screen(*filtered_inputs), ["ticker"])
            else:
                self._counts.replace(
                    self._screen(self._masks.read(), self._constituents)
                )
                self._has_screened_all = True

    def result(self) -> DataFrame:
        return self._counts.read()

    def _screen(self, masks: DataFrame, constituents: DataFrame) -> DataFrame:
        return coverage.screen_coverage(
            masks, constituents, self._history, self._limit
        ).drop("sector")


def stream_bars_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream polled quotes, closing bars and corrections into a table of current bars."""
    return replay(LiveBars(Store(spark, out_dir)), Inputs(spark, data_dir))


def stream_quote_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV files and stream them into a table of current bars."""
    return replay(LiveQuoteFiles(Store(spark, out_dir)), Inputs(spark, data_dir))


def stream_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream quotes to update each constituent's missing-day count and acceptance status."""
    inputs = Inputs(spark, data_dir)
    return replay(LiveCoverage(Store(spark, out_dir), inputs["constituents"]), inputs)
