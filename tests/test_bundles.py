"""Test that bundled repartitioning preserves quotes and requires only one shuffle."""

import re

from marketloom.functions.bundles import repartition_bundled
from marketloom.plans import technicals
from marketloom.sources.inputs import SCHEMAS
from tests.made_up import INF, NAN, day, make_quote, random_walk, weekdays


def test_repartition_bundled_preserves_values_nulls_and_duplicates(frame, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    edge_cases = [
        make_quote(ticker, day(1), price)
        for ticker in (None, "", "A")
        for price in (None, NAN, -INF, -0.0, 1 / 3)
    ]
    quotes = (
        random_walk("A", [day(i) for i in range(60)], 0, damage=0.1)
        + edge_cases * 2
        + [("B", *[None] * 8)]
    )
    quotes_df = frame(
        [*quotes, make_quote("C", day(0), 1.0, volume=2**63 - 1)],
        SCHEMAS["daily_quotes"],
    )
    actual_df = repartition_bundled(quotes_df.repartition(3), 2)
    assert actual_df.dtypes == quotes_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, quotes_df.collect())
    )
    assert repartition_bundled(quotes_df.where("volume < -1"), 2).isEmpty()


def test_feature_vectors_use_single_bundled_shuffle(spark, deliver):
    quotes = random_walk("A", weekdays("2005-01-01", "2024-12-31"), 0)
    vectors_df = technicals.feature_vectors(
        spark, deliver(daily_quotes=quotes, constituents=[("A", None)])
    )
    plan = vectors_df._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(
        "Generate|Exchange|MapInArrow", plan[: plan.index("FileScan")]
    )
    assert operators == ["Generate", "Exchange", "MapInArrow"]
    assert vectors_df.count() == len(quotes)
