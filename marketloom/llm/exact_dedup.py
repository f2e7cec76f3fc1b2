"""Sort-based exact deduplication using only Spark SQL functions.

Normalised texts are range-partitioned on sampled boundaries. Each range is sorted, spilling to disk if
needed, so that duplicates are adjacent, and every text is compared in full with the previous one.
Equality is never decided by a hash.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lag,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    row_number,
    rpad,
    sha2,
    split,
    struct,
    substring,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from marketloom.llm.corpus import deduplicate_by_id, select_texts, exclude_ids
from marketloom.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]

# Ranges are assigned to tasks by hash, so using several per task balances the load.
_RANGES_PER_TASK = 8
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 8
_PREFIX_BYTES = 12
# Number of hex digits in a sort key that depend only on the text: its prefix and its hash.
_TEXT_KEY_DIGITS = 2 * _PREFIX_BYTES + 16


def find_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, and mark each group's smallest or largest id as kept.

    Returns one row per input row: doc_id, keep_id, group_size, kept and text_sha256 (of the
    normalised text). Null text is treated as empty. Exactly one row per group is kept, even with duplicate
    rows; a null id is kept only if the group has no non-null id. Texts of any length are compared in full.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    rows = select_texts(docs).select(
        "doc_id", _normalise_text(col("text")).alias("content")
    )
    runs = materialize(_group_within_ranges(rows, _sample_range_boundaries(docs), keep))
    joined = runs.join(
        broadcast(_merge_boundary_groups(runs, keep)), ["range", "run"], "left"
    )
    return joined.select(
        "doc_id",
        coalesce("best.keep_id", "keep_id").alias("keep_id"),
        coalesce("total_size", "run_size").alias("group_size"),
        (col("leads") & (coalesce("best.range", "range") == col("range"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Keep one full row per distinct normalised text. See `deduplicate_by_id` for null and duplicate ids."""
    unique_id_docs = deduplicate_by_id(docs)
    return exclude_ids(
        unique_id_docs, find_exact_duplicates(unique_id_docs, keep).where(~col("kept"))
    )


def _normalise_text(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return (
        when(is_ascii, lower(text))
        .otherwise(translate(text, ascii_uppercase, ascii_lowercase))
        .cast("binary")
    )


def _sort_key(content: Column) -> Column:
    """Build a compact sort key, salted with the id's hash so that a frequent text is spread across ranges."""
    prefix = rpad(F.hex(substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0")
    return concat(
        prefix,
        *(
            lpad(F.hex(xxhash64(column)), 16, "0")
            for column in (content, col("doc_id"))
        ),
    )


def _sample_range_boundaries(docs: DataFrame) -> list[str]:
    """Sample sort keys that split the rows into similarly sized ranges. The range count bounds the sample size."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _RANGES_PER_TASK, _MAX_RANGES) * _SAMPLES_PER_RANGE
    )
    sample = select_texts(docs).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    keys = sorted(
        key
        for (key,) in sample.select(_sort_key(_normalise_text(col("text")))).collect()
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _find_range(key: Column, boundaries: list[str]) -> Column:
    """Binary search for the key's `range`. `divided` flags text that matches a boundary and so may span ranges."""
    boundary_array = split(lit(",".join(boundaries)), ",")
    steps = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length() or 1))]
    )

    def make_state(
        index: Column, may_span_ranges: Column, search_key: Column
    ) -> Column:
        return struct(
            index.alias("range"),
            may_span_ranges.alias("divided"),
            search_key.alias("key"),
        )

    def update_state(acc: Column, step: Column) -> Column:
        boundary = try_element_at(boundary_array, acc["range"] + step)
        same_text = boundary.substr(1, _TEXT_KEY_DIGITS).eqNullSafe(
            acc["key"].substr(1, _TEXT_KEY_DIGITS)
        )
        increment = when(boundary <= acc["key"], step).otherwise(0)
        return make_state(
            acc["range"] + increment, acc["divided"] | same_text, acc["key"]
        )

    return aggregate(steps, make_state(lit(0), lit(False), key), update_state)


def _keep_order(doc_id: str, keep: KeepPolicy) -> Column:
    """Return a sort expression that puts the id to keep first and null ids last."""
    sort_value = col(doc_id) if keep == "smallest" else bitwise_not(doc_id)
    return struct(isnull(doc_id).alias("missing"), sort_value.alias("ordered"))


def _group_within_ranges(
    rows: DataFrame, boundaries: list[str], keep: KeepPolicy
) -> DataFrame:
    """Assign each row to a run of equal texts in its range. Shuffles once; only the first sort includes all texts."""
    with_range = rows.withColumn(
        "place", _find_range(_sort_key(col("content")), boundaries)
    )
    content_window = Window.partitionBy("range").orderBy(
        "content", _keep_order("doc_id", keep)
    )
    with_run_start = with_range.select(
        "doc_id", "content", "place.range", "place.divided"
    ).select(
        "*",
        row_number().over(content_window).alias("position"),
        (~col("content").eqNullSafe(lag("content").over(content_window))).alias(
            "leads"
        ),
    )
    pruned = with_run_start.withColumns(
        {
            "digest": when(col("leads"), sha2("content", 256)),
            "content": when(col("leads") & col("divided"), col("content")),
        }
    )
    with_run_id = pruned.withColumn(
        "run", count_if("leads").over(Window.partitionBy("range").orderBy("position"))
    )
    run_window = Window.partitionBy("range", "run")
    return with_run_id.select(
        *("doc_id", "range", "run", "leads", "content"),
        F.max(when(col("leads"), col("doc_id"))).over(run_window).alias("keep_id"),
        count("*").over(run_window).alias("run_size"),
        F.max("digest").over(run_window).alias("text_sha256"),
    )


def _merge_boundary_groups(runs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Return the runs at range boundaries (two per boundary), each with the `best` run and total size for its text."""
    priority = struct(
        _keep_order("keep_id", keep).alias("preference"), "range", "keep_id"
    )
    groups = runs.where(col("content").isNotNull()).groupBy("content")
    merged = groups.agg(
        F.min(priority).alias("best"),
        F.sum("run_size").alias("total_size"),
        collect_list(struct("range", "run")).alias("runs"),
    )
    return merged.select(inline("runs"), "best", "total_size")
