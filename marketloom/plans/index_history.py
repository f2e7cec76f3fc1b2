"""Equal-weight benchmarks based on point-in-time index membership."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.grouped import estimate_num_tasks
from marketloom.functions.windows import compute_with_windows
from marketloom.operators import indicators
from marketloom.operators.bars import BAR_KEY, get_latest_bars_by_ticker
from marketloom.operators.lookups import Lookup
from marketloom.operators.membership import (
    compute_equal_weight_returns,
    build_membership_history,
)
from marketloom.plans import prices
from marketloom.sources.inputs import Inputs
from marketloom.sources.tables import Store

MEMBERSHIP = "membership_history"
BENCHMARKS = "list_benchmarks"


def point_in_time_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each index's daily point-in-time equal-weight return and the survivorship bias of using current members.

    Delisted members are included for the period they were listed. Also writes the membership history (read by
    `get_members_on_date`) and the pages without a usable table. Each output table is fully overwritten.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    history = store.table(MEMBERSHIP).replace(
        build_membership_history(prices.load_member_pages(inputs, store))
    )
    quotes = inputs["daily_quotes"]
    num_tasks = estimate_num_tasks(spark, quotes.count())
    bars = Lookup.store(history.select("ticker").distinct()).join(
        get_latest_bars_by_ticker(quotes, num_tasks), "semi"
    )
    returns = compute_with_windows(bars, indicators.ticker_returns).select(
        *BAR_KEY, "return"
    )
    years = quotes.selectExpr("collect_set(year(date))").first()[0]
    return store.table(BENCHMARKS).replace(
        compute_equal_weight_returns(
            history, returns, inputs["constituents"], years, num_tasks
        )
    )
