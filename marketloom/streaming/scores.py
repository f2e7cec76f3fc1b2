"""Incrementally update top picks and accuracy from new and revised model scores.

Rescoring can lower or invalidate an earlier score, so scores are persisted and the days or months
affected by a micro-batch are recomputed from the latest ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from marketloom.functions.columns import aggregate
from marketloom.operators.metrics import monthly_accuracy
from marketloom.operators.scores import get_latest_scores, get_valid_scores
from marketloom.operators.strategy import of_pick
from marketloom.plans.evaluation import build_labelled_bars
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import BY_MONTH, BY_YEAR, Store, Table
from marketloom.streaming.feed import replay


def _append_scores(table: Table, batch: DataFrame) -> list[str]:
    """Append the batch's scores and return the affected partitions.

    Readers must deduplicate with `get_latest_scores`. Partitions fragmented by repeated appends are
    compacted, which drops their superseded scores.
    """
    table.append(get_latest_scores(batch))
    if to_compact := table.scattered_parts():
        table.replace_parts(get_latest_scores(table.read(to_compact)), to_compact)
    return table.parts_of(batch)


class LiveTopPicks:
    """Maintain the highest-scoring ticker per model and date."""

    source = "model_scores"

    def __init__(self, store: Store, period: str = BY_MONTH) -> None:
        self._scores = store.table("live_top_picks/scores", period)
        self._picks = store.table("live_top_picks/picks", period)

    def update(self, batch: DataFrame) -> None:
        periods = _append_scores(self._scores, batch)
        # Safe to broadcast because the number of distinct dates is small.
        dates = broadcast(batch.select("date").distinct())
        scores = get_valid_scores(
            self._scores.read(periods).join(dates, "date", "semi")
        )
        picks = aggregate(
            scores,
            ["model_name", "date"],
            candidates="count(*)",
            ticker=of_pick("ticker"),
            pred_prob="max(pred_prob)",
        )
        if self._picks.exists():
            picks = picks.unionByName(
                self._picks.read(periods).join(dates, "date", "anti")
            )
        self._picks.replace_parts(picks, periods)

    def result(self) -> DataFrame:
        return self._picks.read()


class LiveAccuracy:
    """Maintain each model's monthly accuracy against labels computed once at startup."""

    source = "model_scores"

    def __init__(self, store: Store, labels: DataFrame) -> None:
        self._scores = store.table("live_accuracy/scores", BY_MONTH)
        self._months = store.table(
            "live_accuracy/months", "left(string(month_start), 7)"
        )
        self._labels = Store(store.spark).table("labels", BY_YEAR)
        self._labels.replace(
            labels.where("future_3d_return IS NOT NULL").select(
                "ticker", "date", "label"
            )
        )

    def update(self, batch: DataFrame) -> None:
        months = _append_scores(self._scores, batch)
        labels = self._labels.read(month[:4] for month in months).where(
            expr(BY_MONTH).isin(months)
        )
        self._months.replace_parts(
            monthly_accuracy(get_valid_scores(self._scores.read(months)), labels),
            months,
        )

    def result(self) -> DataFrame:
        return self._months.read()


def stream_top_picks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream scores to update each model's daily top pick."""
    return replay(LiveTopPicks(Store(spark, out_dir)), Inputs(spark, data_dir))


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream scores to monitor each model's monthly accuracy, which indicates when it needs retraining."""
    inputs = Inputs(spark, data_dir)
    return replay(
        LiveAccuracy(Store(spark, out_dir), build_labelled_bars(inputs)), inputs
    )
