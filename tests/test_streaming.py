"""Test that streaming tables reach the same final state regardless of arrival order or interruptions."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketloom.plans import evaluation, fundamentals
from marketloom.sources.files import Location
from marketloom.sources.inputs import SCHEMAS, Inputs
from marketloom.sources.scratch import scratch_path
from marketloom.streaming import bars, filings, final_states_sql, indicators, scores
from marketloom.streaming.feed import run_stream, replay
from tests import made_up
from tests.comparing import assert_same_rows, connect, rows
from tests.made_up import NAN, at, day, make_quote

JOBS = {
    "bars": (lambda store, _: bars.LiveBars(store), final_states_sql.CURRENT_BARS),
    "quote_files": (
        lambda store, _: bars.LiveQuoteFiles(store),
        final_states_sql.CURRENT_FILE_BARS,
    ),
    "coverage": (
        lambda store, inputs: bars.LiveCoverage(store, inputs["constituents"]),
        final_states_sql.CURRENT_COVERAGE,
    ),
    "rolling": (
        lambda store, _: indicators.LiveRollingIndicators(store),
        final_states_sql.SHORT_WINDOW_INDICATORS,
    ),
    "recursive": (
        lambda store, _: indicators.LiveRecursiveIndicators(store),
        final_states_sql.LATEST_RECURSIVE_INDICATORS,
    ),
    "fundamentals": (
        lambda store, inputs: filings.LiveFundamentals(
            store, fundamentals.build_line_matcher(inputs)
        ),
        final_states_sql.CURRENT_MEASURES,
    ),
    "picks": (
        lambda store, _: scores.LiveTopPicks(store),
        final_states_sql.CURRENT_PICKS,
    ),
    "accuracy": (
        lambda store, inputs: scores.LiveAccuracy(
            store, evaluation.build_labelled_bars(inputs)
        ),
        final_states_sql.CURRENT_ACCURACY,
    ),
}


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        pytest.param(
            indicators.LiveRollingIndicators,
            final_states_sql.SHORT_WINDOW_INDICATORS,
            id="rolling",
        ),
        pytest.param(
            indicators.LiveRecursiveIndicators,
            final_states_sql.LATEST_RECURSIVE_INDICATORS,
            id="recursive",
        ),
    ],
)
def test_indicators_resume_across_long_gaps_and_apply_late_corrections(
    frame, deliver, store, make_job, sql
):
    def generate_quotes(start: str, stop: str, seed: int) -> list[tuple]:
        return made_up.random_walk(
            "A", made_up.weekdays(start, stop), seed, damage=0.02
        )

    null_price_quotes = [
        make_quote("A", trade_date, None)
        for trade_date in made_up.weekdays("2018-10-01", "2019-01-08")
    ]
    batches = [
        [
            *generate_quotes("2017-06-01", "2018-10-01", 1),
            *null_price_quotes,
            make_quote("B", date(2017, 7, 3), 1.0),
        ],
        [
            *generate_quotes("2021-03-01", "2021-06-01", 2),
            make_quote("B", date(2021, 3, 1), 2.0),
        ],
        [],
        [
            make_quote("A", date(2018, 9, 28), None, hours=9999),
            make_quote("A", date(2018, 12, 29), None),
        ],
        [make_quote("A", date(2020, 2, 3), 99.0)],
    ]
    job = make_job(store)
    for batch_count, batch in enumerate(batches, 1):
        job.update(frame(batch, SCHEMAS[job.source]))
        data_dir = deliver(daily_quotes=sum(batches[:batch_count], []))
        assert_same_rows(
            job.result().toArrow(), connect(data_dir).sql(sql).to_arrow_table(), 2
        )


def test_new_bar_resumes_from_compacted_state_and_appends_one_state_row(
    frame, deliver, store
):
    job = indicators.LiveRecursiveIndicators(store)
    days = made_up.weekdays("2018-01-01", "2021-01-01")
    quotes = [*made_up.random_walk("A", days, 0), *made_up.random_walk("B", days, 1)]
    job.update(frame(quotes, SCHEMAS[job.source]))
    job.states.compact()
    files_before = set(job.states.deliveries().inputFiles())

    # Both tickers start with three yearly state rows. A new bar appends one row; a second-year correction appends two.
    for batch, expected_count in [
        ([make_quote("A", day(0), 90.0)], 7),
        ([make_quote("B", date(2019, 12, 30), 5.0, hours=9999)], 9),
    ]:
        job.update(frame(batch, SCHEMAS[job.source]))
        quotes += batch
        assert job.states.deliveries().count() == expected_count
    assert files_before < set(job.states.deliveries().inputFiles())
    expected = connect(deliver(daily_quotes=quotes)).sql(
        final_states_sql.LATEST_RECURSIVE_INDICATORS
    )
    assert_same_rows(job.result().toArrow(), expected.to_arrow_table(), 1)


def test_batch_appends_rows_without_rewriting_existing_files(spark, frame, store):
    job = bars.LiveBars(store)
    job.update(
        frame([make_quote("A", day(i), 1.0) for i in range(401)], SCHEMAS[job.source])
    )
    files_before = set(job.result().inputFiles())
    job.update(frame([make_quote("A", day(400), 2.0, hours=23)], SCHEMAS[job.source]))
    assert files_before < set(job.result().inputFiles())
    assert (
        spark.read.parquet(*set(job.result().inputFiles()) - files_before).count() == 1
    )
    assert rows(job.result(), "date", "close")[-2:] == [
        (day(399), 1.0),
        (day(400), 2.0),
    ]


@pytest.fixture(scope="module")
def corrected() -> tuple[list[tuple], list[tuple]]:
    """Return two batches: quotes for six tickers and a late correction to one early bar."""
    days = made_up.weekdays("2019-01-01", "2021-06-01")
    quotes = [
        row
        for seed, ticker in enumerate("ABCDEF")
        for row in made_up.random_walk(ticker, days, seed)
    ]
    return quotes, [make_quote("A", days[30], 1.0, hours=9999)]


def test_late_correction_appends_only_affected_rolling_rows(
    frame, deliver, store, corrected
):
    job = indicators.LiveRollingIndicators(store)
    for batch in corrected:
        job.update(frame(batch, SCHEMAS[job.source]))
    assert rows(job.rows.deliveries().where("revision = 2"), "ticker") == [("A",)] * 23
    expected = connect(deliver(daily_quotes=sum(corrected, []))).sql(
        final_states_sql.SHORT_WINDOW_INDICATORS
    )
    assert_same_rows(job.result().toArrow(), expected.to_arrow_table(), 2)


def test_late_correction_recomputes_one_ticker_without_rewriting_existing_files(
    frame, deliver, store, corrected
):
    job = indicators.LiveRecursiveIndicators(store)
    job.update(frame(corrected[0], SCHEMAS[job.source]))
    files_before = set(job.result().inputFiles())

    job.update(frame(corrected[1], SCHEMAS[job.source]))
    assert rows(job.states.deliveries().where("revision = 2"), "ticker") == [("A",)] * 3
    assert files_before < set(job.result().inputFiles())
    expected = connect(deliver(daily_quotes=sum(corrected, []))).sql(
        final_states_sql.LATEST_RECURSIVE_INDICATORS
    )
    assert_same_rows(job.result().toArrow(), expected.to_arrow_table(), 2)


def test_score_batches_append_until_month_partition_is_compacted(
    frame, store, monkeypatch
):
    monkeypatch.setattr("marketloom.sources.tables._MOST_FOLDERS_PER_PART", 3)
    job = scores.LiveTopPicks(store)
    scores_table = store.table("live_top_picks/scores")
    initial_scores = [
        ("m", f"T{i}", day(i % 2), i / 100, at(day(2), 0)) for i in range(100)
    ]
    job.update(frame(initial_scores, SCHEMAS[job.source]))
    files_before = set(scores_table.read().inputFiles())

    correction_df = frame(
        [("m", "T99", day(1), 0.0, at(day(2), 1))], SCHEMAS[job.source]
    )
    job.update(correction_df)
    assert (
        files_before < set(scores_table.read().inputFiles())
        and scores_table.read().count() == 101
    )
    assert rows(job.result(), "candidates", "ticker") == [(50, "T97"), (50, "T98")]

    job.update(correction_df)
    assert scores_table.read().count() == 100
    assert rows(job.result(), "candidates", "ticker") == [(50, "T97"), (50, "T98")]


def test_rolling_indicators_shuffle_once_on_write_and_never_on_read(
    frame, store, corrected, monkeypatch
):
    def count_shuffles(df) -> int:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan[: plan.index("FileScan")].count("Exchange hashpartitioning")

    job = indicators.LiveRollingIndicators(store)
    shuffle_counts = []
    original_append = job.rows.append
    monkeypatch.setattr(
        job.rows,
        "append",
        lambda df: shuffle_counts.append(count_shuffles(df)) or original_append(df),
    )
    for batch in (*corrected, corrected[1]):
        job.update(frame(batch, SCHEMAS[job.source]))
    assert (shuffle_counts, count_shuffles(job.result())) == ([1, 1, 1], 0)
    expected = rows(job.rows.read().drop("revision"))
    assert rows(job.result()) == expected

    monkeypatch.setattr("marketloom.operators.lookups.BROADCAST_BYTES", 0)
    job.update(frame(corrected[1], SCHEMAS[job.source]))
    assert rows(job.result()) == expected


def test_replay_streams_each_record_once_without_copying_table(
    spark, deliver, store, corrected
):
    job = bars.LiveBars(store)
    inputs = Inputs(spark, deliver(daily_quotes=corrected[0]))
    scratch_dir = Location(spark, scratch_path(spark).rpartition("/")[0])
    file_count_before = scratch_dir.count("{*,*/*}/*.parquet")
    replay(job, inputs)
    assert (job.bars.batches, scratch_dir.count("{*,*/*}/*.parquet")) == (
        3,
        file_count_before,
    )
    assert rows(job.bars.deliveries(), "ticker", "date") == rows(
        inputs["daily_quotes"], "ticker", "date"
    )


def test_single_pass_states_match_incremental_yearly_states(spark, monkeypatch):
    yearly_dates = [
        made_up.weekdays(f"{year}-08-01", f"{year + 1}-01-01")
        for year in range(2017, 2021)
    ]
    yearly_quotes = [
        made_up.random_walk("A", days, seed, damage=0.02)
        for seed, days in enumerate(yearly_dates)
    ]
    # Deduplicate by date and drop bars with infinite prices, since infinities never reach the indicator formulas.
    yearly_quotes = [
        {
            row[1]: row for row in quotes if not {made_up.INF, -made_up.INF} & set(row)
        }.values()
        for quotes in yearly_quotes
    ]
    states = [indicators._YEAR_END_STATE_SCHEMA.empty_table()]
    for quotes in yearly_quotes:
        states.append(
            indicators._advance_state(
                made_up.make_arrow_table("daily_quotes", list(quotes)), states[-1]
            )
        )

    history_calls = []
    history_cls = indicators.ResumedHistory
    monkeypatch.setattr(
        indicators,
        "ResumedHistory",
        lambda *args: history_calls.append(args) or history_cls(*args),
    )
    all_quotes = made_up.make_arrow_table(
        "daily_quotes", [row for quotes in yearly_quotes for row in quotes]
    )
    for actual, state in zip(
        indicators._advance_state(all_quotes, states[0]).to_pylist(),
        states[1:],
        strict=True,
    ):
        (expected,) = state.to_pylist()
        assert actual.pop("memory") == [
            pytest.approx(buffer, rel=1e-9, nan_ok=True)
            for buffer in expected.pop("memory")
        ]
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected.items()
            if isinstance(value, float)
        }
        assert actual == expected | approx_floats
    assert len(history_calls) == 1
