"""Check physical plans for scan pruning, shuffle counts and operators that do not scale out."""

import re

import pytest
from pyspark.sql import DataFrame
from marketloom.plans import datasets, evaluation, fundamentals, prices, technicals
from marketloom.sources.inputs import Inputs


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.mark.parametrize(
    "query",
    [
        technicals.stochastic_oscillators,
        technicals.momentum_indicators,
        technicals.price_level_indicators,
        technicals.moving_average_bands,
        technicals.trend_fit_indicators,
        technicals.liquidity_indicators,
    ],
)
def test_indicator_query_deduplicates_quotes_then_sorts_once(spark, tiny_market, query):
    plan = get_executed_plan(query(spark, tiny_market))
    assert "partial_max_by" in plan
    assert (plan.count("Exchange"), plan.count("Sort ")) == (2, 1)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert all(
        int(lookback) <= 21
        for lookback in re.findall(r"RowFrame, -(\d+), currentrow", plan)
    )


def test_scans_push_down_filters_and_prune_columns(spark, tiny_market):
    assert "EqualTo(ticker,ZUVEXA)" in get_executed_plan(
        prices.get_ticker_history(spark, tiny_market)
    )
    read_schema = "ReadSchema: struct<ticker:string,date:date,adj_close:double,fetched_at:timestamp>"
    for query in (technicals.rsi_indicators, technicals.volatility_indicators):
        plan = get_executed_plan(query(spark, tiny_market))
        assert read_schema in plan
        assert (plan.count("Exchange"), plan.count("InArrow")) == (2, 1)
    assert "lines:" not in get_executed_plan(
        fundamentals.description_column(spark, tiny_market)
    )


def test_line_matching_shuffles_only_by_filing_id(spark, tiny_market):
    plan = get_executed_plan(fundamentals.candidate_context(spark, tiny_market))
    # One shuffle each for the headings, the statements and the encoded lines.
    assert (
        re.findall(r"\bExchange (\w+\(?\w*)", plan)
        == ["hashpartitioning(filing_id"] * 3
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_day_mask_expansion_uses_all_partitions_despite_small_shuffle(
    spark, tiny_market, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    for expanded_df in (
        datasets.Universe(spark, tiny_market).bar_keys(),
        prices.find_missing_weekdays(spark, tiny_market),
    ):
        assert expanded_df.rdd.getNumPartitions() == 8


def test_daily_bars_filters_rejected_tickers_before_single_shuffle(spark, tiny_market):
    plan = get_executed_plan(prices.daily_bars(Inputs(spark, tiny_market)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"(?s)Exchange hashpartitioning.*partial_max_by.*BroadcastHashJoin [^\n]*LeftSemi",
        plan,
    )


def test_universe_as_of_does_not_reparse_pages(spark, tiny_market):
    assert not re.search(
        "regexp_extract|Python",
        get_executed_plan(prices.get_universe_as_of(spark, tiny_market)),
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.find_missing_weekdays,
        prices.get_universe_as_of,
        technicals.sector_relative_indicators,
        technicals.market_beta_alpha,
        technicals.feature_completeness,
        fundamentals.bars_with_fundamentals,
        evaluation.median_labels,
        evaluation.daily_strategy_returns,
        evaluation.momentum_baseline,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_udf(
    spark, tiny_market, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        get_executed_plan(query(spark, tiny_market)),
    )
