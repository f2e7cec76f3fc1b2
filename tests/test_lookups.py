"""Test that lookups return the same rows with broadcast and shuffle joins."""

import pytest

from marketloom.operators import lookups
from marketloom.operators.lookups import Lookup, with_group_min_max
from tests.comparing import rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup_df = spark.range(0, 50, 2, 1).selectExpr("id AS key", "string(id) AS name")
    skewed_df = spark.range(0, 900, 1, 2).selectExpr(
        "if(id % 3 = 0, nullif(id % 50, 7), 4) AS key", "id"
    )
    lookup = Lookup.store(lookup_df)
    assert (lookup.count, lookup.is_small) == (25, True)

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", lookup.size - 1)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    joined_df = lookup.join_skewed(skewed_df, how).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = rows(joined_df)
    assert [row[:-1] for row in actual] == rows(skewed_df.join(lookup_df, "key", how))
    assert how == "anti" or len({row[-1] for row in actual if row[0] == 4}) > 3


@pytest.mark.parametrize("rows_per_salt", [50, 50_000])
def test_adds_group_min_max_to_every_row_with_and_without_skew(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", rows_per_salt)
    df = spark.range(0, 300, 1, 2).selectExpr("id", "if(id < 200, 0, id DIV 2) AS key")
    assert rows(with_group_min_max(df, "key", "id"), "id", "least", "greatest") == [
        (i, 0, 199) if i < 200 else (i, i - i % 2, i - i % 2 + 1) for i in range(300)
    ]
