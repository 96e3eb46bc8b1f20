"""Tests for the keyed store: last-write-wins upserts and delta-only writes for small batches."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.faults import counting_writes, list_data_files, staging, stopping_at
from tests.tables import make_df
from wagelake import schemas
from wagelake.metering import metered
from wagelake.schemas import INT, TEXT
from wagelake.sinks import keyed
from wagelake.sinks import store as store_module
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import Warehouse

SCHEMA = schemas.schema(id=INT, version=INT)


def rows(spark, versions: dict[int, int]):
    return make_df(
        spark,
        [{"id": key, "version": version} for key, version in versions.items()],
        SCHEMA,
    )


def read_verified_rows(warehouse) -> dict[int, int]:
    """Return the version for each ID, asserting that IDs are unique and store, warehouse and SQL reads agree."""
    store = warehouse.store("items", SCHEMA, ["id"])
    sources = (store.read(), warehouse.read("items"), warehouse.spark.table(store.name))
    store_rows, *other_results = (
        sorted(source.select("id", "version").collect()) for source in sources
    )
    assert other_results == [store_rows, store_rows] and len(dict(store_rows)) == len(
        store_rows
    )
    return dict(store_rows)


@pytest.fixture
def store(spark, warehouse):
    store = warehouse.store("items", SCHEMA, ["id"])
    store.put(rows(spark, dict.fromkeys(range(1_000), 0)))
    return store


def test_small_batch_writes_delta_and_large_batch_triggers_compaction(
    spark, warehouse, store
):
    base_files = list_data_files(store)
    rows_written = []
    for version in (1, 2):
        with counting_writes(warehouse, rows_written):
            store.put(
                rows(spark, dict.fromkeys(range(0, 1_000, 100), version)),
                version=["version"],
            )
    assert rows_written == [10, 10] and base_files < list_data_files(store)

    store.put(rows(spark, dict.fromkeys(range(500, 1_100), 3)))
    assert {delta for delta, _ in store.versions.partitions()} == {"0"}
    assert read_verified_rows(warehouse) == {
        key: 3 if key >= 500 else 2 * (key % 100 == 0) for key in range(1_100)
    }


def test_out_of_order_batches_keep_highest_version_per_key(
    spark, warehouse, store, monkeypatch, both_plans
):
    monkeypatch.setattr(store_module, "_MOST_DELTAS", 2)
    rng, expected = random.Random(3), dict.fromkeys(range(1_000), 0)
    for version in (4, 2, 5, 5, 1):
        batch = dict.fromkeys(rng.sample(range(980, 1_020), 20), version)
        store.put(rows(spark, batch), version=["version"])
        expected |= {key: max(version, expected.get(key, 0)) for key in batch}
    assert read_verified_rows(warehouse) == expected
    assert len({delta for delta, _ in store.versions.partitions()}) <= 3


def test_recovers_from_interrupted_compaction_and_delete_removes_all_versions(
    spark, warehouse, store
):
    store.put(rows(spark, {7: 1, 8: 1}))
    with stopping_at(PartitionedTable, "drop_partitions"):
        store.put(rows(spark, dict.fromkeys(range(8, 900), 2)))
    assert [read_verified_rows(warehouse)[key] for key in (7, 8)] == [1, 2]

    store = warehouse.store("items", SCHEMA, ["id"])
    store.put(rows(spark, {7: 3}))
    store.delete(make_df(spark, [{"id": 7}], "id int"))
    assert (
        store.versions.read().filter("id = 7").count() == 0
        and len(read_verified_rows(warehouse)) == 999
    )


ITEMS_SCHEMA = schemas.schema(PK=TEXT, SK=TEXT, version=INT)


def items(spark, count: int, version: int, sort_key: str = "PROFILE"):
    partition_key = F.concat(F.lit("EMP#"), "id").alias("PK")
    return spark.range(count).select(
        partition_key, F.lit(sort_key).alias("SK"), F.lit(version).alias("version")
    )


def test_base_and_deltas_are_merged_without_shuffle(
    spark, warehouse, large_input_plans
):
    store = warehouse.store("items", ITEMS_SCHEMA, ["PK", "SK"])
    store.put(items(spark, 1_000, 0).union(items(spark, 50, 0, "NOTE")))
    store.put(items(spark, 200, 1))
    store.put(items(spark, 100, 2))
    for merged_df in (store.read(), warehouse.read("items"), spark.table(store.name)):
        plan = merged_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("Bucketed: true") == 3
        assert dict(merged_df.groupBy("version").count().collect()) == {
            0: 850,
            1: 100,
            2: 100,
        }


def test_reader_with_separate_catalog_sees_later_writes(spark, warehouse, store):
    reader = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_reader")
    for version, size in ((1, 10), (2, 20), (3, 900)):
        store.put(rows(spark, dict.fromkeys(range(size), version)))
        assert dict(reader.read("items").groupBy("version").count().collect()) == {
            0: 1_000 - size,
            version: size,
        }


def test_bloom_filters_skip_all_rows_for_missing_keys(spark, warehouse):
    store = warehouse.store("items", ITEMS_SCHEMA, ["PK", "SK"])
    store.put(items(spark, 20_000, 0))
    for file in list_data_files(store):
        bloom_cols = duckdb.sql(
            f"SELECT path_in_schema FROM parquet_metadata('{file}') WHERE bloom_filter_length > 0"
        )
        assert bloom_cols.fetchall() == [("PK",)]
    result_df = store.read(items(spark, 20, 0).select(F.concat("PK", F.lit("x"))))
    with metered(spark) as usage:
        assert result_df.collect() == []
    assert usage.rows_read == 0


@pytest.mark.parametrize("most_pushed", [2, 1_000])
def test_key_pushdown_and_join_return_same_rows(
    spark, warehouse, monkeypatch, most_pushed
):
    monkeypatch.setattr(keyed, "MOST_PUSHED_KEYS", most_pushed)
    edge_keys = ["", " ", "it's \\ 100%", "${x}", "É\n", "9" * 5_000]
    store = warehouse.store("items", ITEMS_SCHEMA, ["PK", "SK"])
    store.put(items(spark, 100, 0))
    store.put(
        make_df(
            spark,
            [{"PK": pk, "SK": "PROFILE", "version": 1} for pk in (*edge_keys, "EMP#7")],
            ITEMS_SCHEMA,
        )
    )
    keys = make_df(
        spark,
        [{"PK": pk} for pk in (*edge_keys, None, "EMP#7", "EMP#7", "EMP#8", "nobody")],
        "PK string",
    )
    for result_df in (store.read(keys), warehouse.read("items", keys)):
        result_df = result_df.join(keys, "PK", "left_semi").select("PK", "version")
        assert sorted(result_df.collect()) == sorted(
            [*((pk, 1) for pk in edge_keys), ("EMP#7", 1), ("EMP#8", 0)]
        )


def test_alternating_writers_with_separate_catalogs_do_not_lose_updates(
    spark, warehouse, store
):
    other_writer = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_other")
    other_writer.store("items", SCHEMA, ["id"]).put(rows(spark, {0: 1}))
    store.put(rows(spark, dict.fromkeys(range(1, 900), 2)))
    assert [read_verified_rows(warehouse)[key] for key in (0, 1, 999)] == [1, 2, 0]


def test_large_batch_upsert_avoids_window_over_stored_rows(
    spark, warehouse, store, large_input_plans
):
    with staging(plans := {}):
        store.put(rows(spark, dict.fromkeys(range(100, 1_100), 1)))
    assert "Window" not in plans["items_versions"]
    assert read_verified_rows(warehouse) == {
        key: int(key >= 100) for key in range(1_100)
    }


def test_detects_exceeded_pushdown_limit_without_scanning_all_keys(spark, store):
    keys = spark.range(0, 400_000, numPartitions=8).select(F.col("id").cast("int"))
    with metered(spark) as usage:
        assert keyed.fetch_by_keys(store.layout, store.folder, keys) is None
    assert usage.rows_read <= 50_000
