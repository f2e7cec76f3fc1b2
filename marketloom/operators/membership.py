"""Point-in-time index membership, for comparison with current constituents."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.columns import aggregate, repartition_for_expansion


def get_members_as_of(
    parsed_pages: DataFrame, constituents: DataFrame, cutoff: date
) -> DataFrame:
    """Return the members on each list's latest valid page before `cutoff`, flagging those still listed."""
    valid_pages = parsed_pages.where(f"saved_on < DATE '{cutoff}' AND reason IS NULL")
    latest_pages = aggregate(
        valid_pages,
        ["list_name"],
        saved_on="max(saved_on)",
        members="max_by(members, struct(saved_on, page_id))",
    )
    members = aggregate(
        latest_pages.selectExpr("list_name", "saved_on", "inline(members)"),
        ["list_name", "ticker", "saved_on"],
        sector_then="min_by(sector, row_no)",
    )
    current_members = constituents.selectExpr(
        "ticker", "true AS listed", "sector AS sector_now"
    )
    return members.join(current_members, "ticker", "left").selectExpr(
        "list_name",
        "ticker",
        "saved_on",
        "sector_then",
        "listed IS NOT NULL AS listed_now",
        "sector_now",
    )


def build_membership_history(parsed_pages: DataFrame) -> DataFrame:
    """Return (list_name, page_id, ticker, saved_on, replaced_on) rows, effective for saved_on < date <= replaced_on.

    Pages without members are skipped, and same-day pages are deduplicated by keeping the highest ID. This
    leaves one page per list and date, so each window partition is bounded by the number of dates.
    """
    valid_pages = parsed_pages.where("reason IS NULL")
    end_date_expr = f"lead(saved_on, 1, DATE '{date.max}') OVER (PARTITION BY list_name ORDER BY saved_on) AS replaced_on"
    periods = aggregate(
        valid_pages, ["list_name", "saved_on"], page_id="max(page_id)"
    ).selectExpr("*", end_date_expr)
    return periods.join(
        valid_pages.selectExpr("page_id", "array_distinct(members.ticker) AS tickers"),
        "page_id",
    ).selectExpr(
        "list_name", "page_id", "explode(tickers) AS ticker", "saved_on", "replaced_on"
    )


def get_members_on_date(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each list's members on `as_of_date`, given the output of `build_membership_history`."""
    return history.where(_is_effective_on(f"DATE '{as_of_date}'")).select(
        "list_name", "ticker"
    )


def _is_effective_on(date_expr: str) -> str:
    return f"saved_on < {date_expr} AND {date_expr} <= replaced_on"


def compute_equal_weight_returns(
    history: DataFrame,
    returns: DataFrame,
    constituents: DataFrame,
    years: Collection[int],
    min_partitions: int = 1,
) -> DataFrame:
    """Compute mean returns of point-in-time and surviving members, and cumulative survivorship bias, per list and date.

    `years` lists the years covered by `returns`. Including the year in the join key matches each bar only to pages
    effective that year, and spreads a ticker that is on every list across partitions (at least `min_partitions` in total).
    """
    years_expr = f"filter(CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>), year -> year BETWEEN first AND last)"
    periods = history.selectExpr(
        "*", "year(saved_on) AS first", "year(replaced_on) AS last"
    )
    flagged_returns = returns.join(
        constituents.selectExpr("ticker", "true AS survives"), "ticker", "left"
    )
    sides = flagged_returns.selectExpr("*", "year(date) AS year"), periods.selectExpr(
        "*", f"explode({years_expr}) AS year"
    )
    bars, members = (
        repartition_for_expansion(side, "ticker", "year", at_least=min_partitions)
        for side in sides
    )
    # Force a sort-merge join: the history's files can be small enough to broadcast even when its rows don't fit in a task.
    member_returns = bars.join(members.hint("merge"), ["ticker", "year"])
    daily_returns = aggregate(
        member_returns.where(_is_effective_on("date")),
        ["list_name", "date", "page_id"],
        priced_count="count(return)",
        survivor_count="count(if(survives, return, NULL))",
        index_return="avg(return)",
        survivor_return="avg(if(survives, return, NULL))",
    )
    bias_expr = (
        "if(survivor_count IN (0, priced_count), 0D, survivor_return - index_return)"
    )
    return daily_returns.join(
        aggregate(history, ["page_id"], member_count="count(*)"), "page_id"
    ).selectExpr(
        *("list_name", "date", "page_id", "member_count", *daily_returns.columns[3:]),
        f"100 * sum({bias_expr}) OVER (PARTITION BY list_name ORDER BY date) AS cumulative_bias_pct",
    )
