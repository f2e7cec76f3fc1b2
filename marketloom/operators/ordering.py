"""Exact order statistics for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc

from marketloom.functions.columns import aggregate, named
from marketloom.sources.scratch import materialize


def compute_daily_medians(
    rows: DataFrame, value_expr: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the exact median of each date's non-null values as (date, median). Scans `rows` twice.

    A quantile sketch first bounds the median. Values outside the bounds only need to be counted,
    and duplicate values are aggregated before the shuffle, so the task that ranks a date receives
    at most about 8/`accuracy` of its values.
    """
    values = rows.selectExpr("date", f"{value_expr} AS value").where(
        "value IS NOT NULL"
    )
    margin = 3 / accuracy
    bounds = aggregate(
        values,
        ["date"],
        bracket=f"percentile_approx(value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})",
    )
    # Safe to broadcast: there is only one row per date.
    bucketed = values.join(broadcast(bounds), "date").selectExpr(
        "date",
        "CASE WHEN value < bracket[0] THEN -1 WHEN value > bracket[1] THEN 1 ELSE 0 END AS side",
        "if(value BETWEEN bracket[0] AND bracket[1], value, NULL) AS value",
    )
    window_spec = "PARTITION BY date ORDER BY side, value"
    ranked = aggregate(
        bucketed, ["date", "side", "value"], copies="count(*)"
    ).selectExpr(
        "*",
        f"sum(copies) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS reached",
        f"sum(copies) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )
    lower, upper = (
        f"min_by(value, if(2 * reached {op} total, reached, NULL))"
        for op in (">=", ">")
    )
    error_expr = "raise_error('the sketch failed to bracket the median')"
    return aggregate(
        ranked, ["date"], median=f"coalesce(({lower} + {upper}) / 2, {error_expr})"
    )


class SortedGroups:
    """Range-partitions groups into ordered chunks, so that window calculations over a group run in parallel.

    `order` maps each sort column to whether it is ascending, and must uniquely order the rows in a group.
    Chunks are materialized because sampled range boundaries may change when lost partitions are recomputed.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Mapping[str, bool]
    ) -> None:
        self._keys = list(keys)
        self._order = ", ".join(
            f"{name} {'ASC' if ascending else 'DESC'}"
            for name, ascending in order.items()
        )
        range_cols = [
            *keys,
            *(
                asc(name) if ascending else desc(name)
                for name, ascending in order.items()
            ),
        ]
        self.rows = materialize(
            rows.repartitionByRange(*range_cols).selectExpr(
                "*", "spark_partition_id() AS chunk"
            )
        )

    def running_sums(self, rows: DataFrame, /, **terms: str) -> DataFrame:
        """Add each term's running sum as `<name>` and its group total as `all_<name>`."""
        chunk_key = [*self._keys, "chunk"]
        subtotals = aggregate(
            rows, chunk_key, **{name: f"sum({sql})" for name, sql in terms.items()}
        )
        offsets = subtotals.selectExpr(
            *chunk_key,
            *named(
                {
                    f"before_{name}": f"sum({name}) OVER ({self._over_chunks}) - {name}"
                    for name in terms
                }
            ),
            *named(
                {
                    f"all_{name}": f"sum({name}) OVER (PARTITION BY {', '.join(self._keys)})"
                    for name in terms
                }
            ),
        )
        chunk_running_sums = {
            f"inside_{name}": f"sum({sql}) OVER ({self._inside_chunk} ROWS UNBOUNDED PRECEDING)"
            for name, sql in terms.items()
        }
        return (
            rows.selectExpr("*", *named(chunk_running_sums))
            .join(offsets, chunk_key)
            .selectExpr(
                *rows.columns,
                *named({name: f"before_{name} + inside_{name}" for name in terms}),
                *(f"all_{name}" for name in terms),
            )
        )

    def with_next(self, rows: DataFrame, output_col: str, value_expr: str) -> DataFrame:
        """Add the next row's `value_expr` as `output_col`, or null for the last row in a group.

        `rows` must contain every row of the groups, and `value_expr` must not evaluate to null.
        """
        chunk_key = [*self._keys, "chunk"]
        ranked = self.rows.selectExpr(
            *chunk_key,
            f"{value_expr} AS head",
            f"row_number() OVER ({self._inside_chunk}) AS place",
        )
        next_heads = ranked.where("place = 1").selectExpr(
            *chunk_key, f"lead(head) OVER ({self._over_chunks}) AS next_head"
        )
        return (
            rows.selectExpr(
                "*", f"lead({value_expr}) OVER ({self._inside_chunk}) AS next_inside"
            )
            .join(next_heads, chunk_key)
            .selectExpr(
                *rows.columns, f"coalesce(next_inside, next_head) AS {output_col}"
            )
        )

    @property
    def _over_chunks(self) -> str:
        return f"PARTITION BY {', '.join(self._keys)} ORDER BY chunk"

    @property
    def _inside_chunk(self) -> str:
        return f"PARTITION BY {', '.join(self._keys)}, chunk ORDER BY {self._order}"
