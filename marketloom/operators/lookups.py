"""Joins with lookup tables of unbounded size: broadcast joins if a size check passes, shuffle joins otherwise."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from marketloom.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
# Target rows per key for one shuffle join task, and the expected number of those rows in a sample.
ROWS_PER_SALT = 50_000
_SAMPLED_ROWS_PER_SALT = 50
# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_SALTED_KEYS = 100_000


@dataclass(frozen=True)
class Lookup:
    """A materialized table, uniquely keyed by its first column, with its row count and estimated size."""

    table: DataFrame
    count: int
    size: int

    @classmethod
    def store(cls, rows: DataFrame) -> "Lookup":
        """Create a lookup by materializing `rows` to shared storage."""
        # An `Observation` would save a job, but in Spark 4.1 it leaves the session unable to apply MLlib models.
        return cls.measure(materialize(rows))

    @classmethod
    def measure(cls, materialized: DataFrame) -> "Lookup":
        """Create a lookup from an already materialized DataFrame."""
        return cls(
            materialized, *materialized.agg(*_size_aggregates(materialized)).first()
        )

    @property
    def key(self) -> str:
        return self.table.columns[0]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_BYTES

    def named(self, *columns: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with the lookup table, assuming the join key is not skewed."""
        return rows.join(
            broadcast(self.table) if self.is_small else self.table, self.key, how
        )

    def join_skewed(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with the lookup table, salting skewed keys if a shuffle is needed."""
        if self.is_small:
            return self.join(rows, how)
        salt_counts = broadcast(materialize(_estimate_salt_counts(rows, self.key)))
        hashed_rows = rows.selectExpr("*", "xxhash64(*) AS salt").join(
            salt_counts, self.key, "left"
        )
        replicated_lookup = self.table.join(salt_counts, self.key, "left").selectExpr(
            "* EXCEPT (salts)", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
        )
        salted_rows = hashed_rows.selectExpr(
            "* EXCEPT (salt, salts)", "pmod(salt, coalesce(salts, 1)) AS salt"
        )
        return salted_rows.join(replicated_lookup, [self.key, "salt"], how).drop("salt")


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size allows. Works with any join key."""
    return (
        broadcast(materialized)
        if Lookup.measure(materialized).is_small
        else materialized
    )


def with_group_min_max(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add the per-key minimum and maximum of `value_col` as `least` and `greatest`. Keys must not be null.

    Rows are shuffled once, whereas an aggregate and a join would shuffle them twice. Rows with skewed
    keys, detected by sampling, are not shuffled at all: their few aggregates are broadcast instead.
    """
    skewed_keys = Lookup.store(_estimate_salt_counts(rows, key).select(key))
    window = Window.partitionBy(key)
    aggregates = {"least": F.min(value_col), "greatest": F.max(value_col)}
    unskewed_rows = skewed_keys.join(rows, "anti") if skewed_keys.count else rows
    unskewed_result = unskewed_rows.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if not skewed_keys.count:
        return unskewed_result
    skewed_ranges = (
        skewed_keys.join(rows, "semi")
        .groupBy(key)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return unskewed_result.unionByName(rows.join(broadcast(skewed_ranges), key))


def find_skewed_keys(rows: DataFrame, key: str) -> list:
    """Return a bounded list of keys estimated, from a sample, to have too many rows for one task."""
    return [row[key] for row in _estimate_salt_counts(rows, key).collect()]


def reduce_skewed_keys(
    rows: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to rows with skewed keys, leaving all other rows unchanged.

    The result can then be shuffled by `key` directly and reduced in tasks of a chosen size.
    """
    key_hash = xxhash64(*key)
    skewed_hashes = find_skewed_keys(rows.select(key_hash.alias("digest")), "digest")
    if not skewed_hashes:
        return rows
    return rows.where(~key_hash.isin(skewed_hashes)).unionByName(
        reduce_fn(rows.where(key_hash.isin(skewed_hashes)))
    )


def _estimate_salt_counts(rows: DataFrame, key: str) -> DataFrame:
    """Estimate the number of salt buckets (`salts`) for up to `_MAX_SALTED_KEYS` skewed keys."""
    sampled = rows.select(key).sample(
        min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT), seed=0
    )
    salt_counts = sampled.groupBy(key).agg(
        expr(f"ceil(count(*) / {_SAMPLED_ROWS_PER_SALT}) AS salts")
    )
    return salt_counts.where("salts > 1").orderBy(desc("salts")).limit(_MAX_SALTED_KEYS)


def _size_aggregates(rows: DataFrame) -> list[Column]:
    """Build aggregate expressions for the row count and the approximate hash table size in bytes."""
    size_exprs = [f"{32 + 8 * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"{48 if 'struct' in dtype else 8}L * coalesce(array_size(`{name}`), 0)"
            )
    return [
        expr("count(*) AS count"),
        expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS size"),
    ]
