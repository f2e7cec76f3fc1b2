"""Split conversations into bounded-length segments, so even a heavily skewed conversation spans many tasks.

A segment is a row with conv_id, a 0-based index `stretch` and a `path` of `TURN_DTYPE` records. The first
record is its *prefix hash*, a digest of all earlier turns, so two paths share a prefix exactly as far as
their conversations do. A full segment is always followed by another, which may be empty.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)

from marketloom.functions.columns import aggregate
from marketloom.operators.lookups import Lookup
from marketloom.operators.ordering import SortedGroups
from marketloom.sources.scratch import materialize

TURN_DTYPE = np.dtype([("digest", "S16"), ("tokens", ">u4")])

_STEP_SQL = "struct(turn, record) AS step"
_RECORDS_SQL = "unhex(array_join(transform(sort_array(collect_list(step)), step -> hex(step.record)), ''))"


def split_into_segments(
    turns: DataFrame,
    conversations: DataFrame | None,
    tokens: Column | None,
    segment_length: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-segment conversations, and the segments of those with at least `segment_length` turns, if any."""
    short_convs, long_convs = split_by_length(
        materialize(_encode_turns(turns, tokens)), ["turn", "record"], segment_length
    )
    steps = short_convs.selectExpr("conv_id", "0L AS stretch", _STEP_SQL)
    if conversations is not None:
        first_segments = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS stretch"
        ).where("conv_id IS NOT NULL")
        steps = steps.unionByName(first_segments, allowMissingColumns=True)
    if long_convs is None:
        return (
            _prepend_prefix_hash(
                aggregate(steps, ["conv_id", "stretch"], records=_RECORDS_SQL)
            ),
            None,
        )

    steps = steps.union(
        long_convs.selectExpr("conv_id", f"(place - 1) DIV {segment_length}", _STEP_SQL)
    )
    next_segments = long_convs.where(f"place % {segment_length} = 0").selectExpr(
        "conv_id", f"place DIV {segment_length} AS stretch"
    )
    steps = steps.unionByName(next_segments, allowMissingColumns=True)
    segments = materialize(
        aggregate(steps, ["conv_id", "stretch"], records=_RECORDS_SQL)
    )
    is_short_conv = expr(
        f"stretch = 0 AND length(records) < {segment_length * TURN_DTYPE.itemsize}"
    )
    return _prepend_prefix_hash(segments.where(is_short_conv)), materialize(
        _with_prefix_hashes(segments.where(~is_short_conv))
    )


def split_by_length(
    turns: DataFrame, order_by: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized `turns` into conversations with fewer than `threshold` turns and the rest, if any.

    The rest get a 1-based row number `place`, ascending by `order_by` with nulls first. It is computed
    in sorted chunks across many tasks.
    """
    long_conv_ids = Lookup.store(
        turns.groupBy("conv_id")
        .count()
        .where(col("count") >= threshold)
        .select("conv_id")
    )
    if not long_conv_ids.count:
        return turns, None
    # A unique row id breaks ties, so even a large run of duplicate rows can be spread across chunks.
    with_row_ids = long_conv_ids.join_skewed(
        turns.withColumn("copy", monotonically_increasing_id()), "semi"
    )
    groups = SortedGroups(
        with_row_ids, ["conv_id"], dict.fromkeys([*order_by, "copy"], True)
    )
    numbered = groups.running_sums(groups.rows, place="1").select(
        *turns.columns, "place"
    )
    return long_conv_ids.join_skewed(turns, "anti"), materialize(numbered)


def with_suffix_sums(segments: DataFrame, **terms: str) -> DataFrame:
    """Return the segments with each SQL expression in `terms` summed over the conversation's later segments."""
    groups = SortedGroups(segments, ["conv_id"], {"stretch": True})
    summed = groups.running_sums(groups.rows, **terms)
    return summed.selectExpr(
        "conv_id",
        "stretch",
        "path",
        *(f"all_{name} - {name} AS {name}" for name in terms),
    )


def _encode_turns(turns: DataFrame, tokens: Column | None) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    token_count = octet_length(text) if tokens is None else zeroifnull(tokens)
    record = _encode_record(concat_ws(":", octet_length(role), role, text), token_count)
    encoded = turns.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", record.alias("record")
    )
    return encoded.where("conv_id IS NOT NULL")


def _encode_record(content: Column, tokens: Column) -> Column:
    return unhex(concat(sha2(content, 256).substr(1, 32), lpad(F.hex(tokens), 8, "0")))


def _with_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Derive prefix hashes from the sum of earlier segments' digests. Unlike a hash chain, this is a prefix scan."""
    digest = "sha2(concat(binary(concat(stretch, ':')), records), 256)"
    high, low = (
        f"CAST(conv(substr({digest}, {start}, 16), 16, 10) AS DECIMAL(20))"
        for start in (1, 17)
    )
    hashed = segments.selectExpr("*", f"{high} AS high", f"{low} AS low")
    groups = SortedGroups(hashed, ["conv_id"], {"stretch": True})
    return _prepend_prefix_hash(
        groups.running_sums(groups.rows, highs="high", lows="low"),
        "highs - high",
        "lows - low",
    )


def _prepend_prefix_hash(
    segments: DataFrame, high: str = "0", low: str = "0"
) -> DataFrame:
    prefix_hash = _encode_record(
        expr(f"concat_ws(':', stretch, {high}, {low})"), lit(0)
    )
    return segments.select(
        "conv_id", "stretch", concat(prefix_hash, "records").alias("path")
    )
