"""Helpers for projections, aggregations and repartitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def named(expressions: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of column aliases to SQL expressions."""
    return [f"{sql} AS `{name}`" for name, sql in expressions.items()]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute one column per keyword argument, given as a SQL aggregate expression."""
    return rows.groupBy(*keys).agg(*map(expr, named(measures)))


def repartition_for_expansion(
    rows: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition by `keys` into `spark.sql.shuffle.partitions` or `at_least` partitions, whichever is larger.

    Adaptive query execution coalesces partitions by shuffle size, which leaves too few tasks
    when the next step greatly increases the row count.
    """
    return rows.repartition(
        max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_least),
        *keys,
    )
