"""Tests that table writes are atomic and ingestion jobs are safe to rerun."""

import pytest
from pyspark.errors import PySparkException
from marketloom.plans import prices
from marketloom.sources.tables import SchemaMismatch
from tests.comparing import rows
from tests.made_up import at, day, make_quote

KEY_VALUE_SCHEMA = "k int, v string"


def test_partitions_are_overwritten_cleared_and_read_independently(frame, store):
    store.table("t", part_by="k % 3").replace(
        frame([(0, "a"), (1, "b"), (2, "c"), (3, "d")], KEY_VALUE_SCHEMA)
    )
    table = store.table("t")
    table.replace_parts(frame([("e", 4)], "v string, k int"), [0, 1])
    assert rows(table.read()) == [(2, "c"), (4, "e")]
    assert all("part=1" in path for path in table.read([1, 7]).inputFiles())
    assert table.read([]).columns == ["k", "v"]


def test_failed_write_leaves_table_unchanged(spark, frame, store):
    table = store.table("t")
    table.replace(frame([(1, "kept")], KEY_VALUE_SCHEMA))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('stop'), 'new') AS v"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(table.read()) == [(1, "kept")]
    (orphaned_dir,) = table.unused_folders()
    assert not any(orphaned_dir in path for path in table.read().inputFiles())


def test_superseded_partition_is_listed_as_unused_while_siblings_stay_active(
    frame, store
):
    table = store.table("t", part_by="k % 3")
    table.replace(frame([(k, "old") for k in range(6)], KEY_VALUE_SCHEMA))
    table.upsert(frame([(1, "new"), (7, "new")], KEY_VALUE_SCHEMA), ["k"])
    assert rows(table.read([1])) == [(1, "new"), (4, "old"), (7, "new")]
    (superseded_dir,) = table.unused_folders()
    assert superseded_dir.endswith("/part=1")
    assert not any(superseded_dir in path for path in table.read().inputFiles())


def test_merge_resolves_only_changed_keys(frame, store):
    table = store.table("t")
    table.replace(frame([(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    table.merge(
        frame([(2, "c")], KEY_VALUE_SCHEMA),
        lambda merged_df: merged_df.selectExpr("max(k) AS k", "string(count(*)) AS v"),
        ["k"],
    )
    assert rows(table.read()) == [(1, "a"), (2, "2")]


def test_concurrent_write_fails_later_commit(frame, store):
    table = store.table("t")
    table.replace(frame([(1, "a")], KEY_VALUE_SCHEMA))

    def commit_concurrent_write(merged_df):
        store.table("t").append(frame([(2, "b")], KEY_VALUE_SCHEMA))
        return merged_df

    with pytest.raises(FileExistsError):
        table.merge(frame([(3, "c")], KEY_VALUE_SCHEMA), commit_concurrent_write)
    assert rows(table.read()) == [(1, "a"), (2, "b")]


def test_append_new_skips_existing_keys_and_compacts_directories(
    frame, store, monkeypatch
):
    monkeypatch.setattr("marketloom.sources.tables._MOST_FOLDERS_PER_PART", 2)
    table = store.table("t")
    for batch in range(3):
        table.append_new(
            frame(
                [(k, f"first seen in {batch}") for k in range(batch + 1)],
                KEY_VALUE_SCHEMA,
            ),
            ["k"],
        )
    assert rows(table.read()) == [(k, f"first seen in {k}") for k in range(3)]
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize(
    "schema", ["k bigint, v string", "k int, w string", "k int, v string, extra int"]
)
def test_append_rejects_schema_mismatch(frame, store, schema):
    store.table("t").replace(frame([], KEY_VALUE_SCHEMA))
    with pytest.raises(SchemaMismatch):
        store.table("t").append(frame([], schema))


def test_sector_ingestion_overwrites_only_sectors_in_batch(spark, deliver, store):
    sector_map = [("Fuels", "F"), ("Ores/Metals", "O")]
    initial_quotes = [
        make_quote("F", day(0), 1.0),
        make_quote("F", day(1), 2.0),
        make_quote("O", day(0), 3.0),
    ]
    prices.ingest_sector_indices(
        spark, deliver(sector_map=sector_map, index_quotes=initial_quotes), store.path
    )
    second_batch_dir = deliver(
        sector_map=sector_map, index_quotes=[make_quote("F", day(2), 4.0)]
    )

    stored_df = prices.ingest_sector_indices(spark, second_batch_dir, store.path)
    assert rows(stored_df) == [("Fuels", day(2), 4.0), ("Ores/Metals", day(0), 3.0)]
    assert rows(prices.read_sector_indices(store, ["Ores/Metals"])) == [
        ("Ores/Metals", day(0), 3.0)
    ]
    assert rows(store.table("sectors_without_quotes").read()) == [("Ores/Metals", "O")]


def test_corrupt_yields_file_leaves_stored_rates_unchanged(
    spark, deliver, store, tmp_path
):
    prices.ingest_risk_free_rates(
        spark, deliver(treasury_yields=[(day(0), "2")]), store.path
    )
    # Synthetic content that is deliberately not valid Parquet.
    (tmp_path / "treasury_yields.parquet").write_text("service unavailable")
    with pytest.raises(Exception, match="treasury_yields"):
        prices.ingest_risk_free_rates(spark, str(tmp_path), store.path)
    assert rows(store.table(prices.RISK_FREE_RATE).read()) == [(day(0), 0.02)]
