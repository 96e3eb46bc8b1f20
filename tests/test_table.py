"""Tests for partition swaps and upserts, including overwrite scope and crash recovery."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.faults import SimulatedCrash, list_data_files, get_local_path, stopping_at
from tests.tables import make_df
from wagelake import schemas
from wagelake.files import Folder
from wagelake.metering import metered
from wagelake.schemas import INT, TEXT
from wagelake.sinks.layout import Layout
from wagelake.sinks.merge import delete_keys, upsert
from wagelake.sinks.table import EmptyBatchError, PartitionedTable, StageError
from wagelake.sinks.warehouse import Warehouse

SCHEMA = schemas.schema(id=INT, version=INT, year=INT, dept=TEXT)
LAYOUT = Layout(SCHEMA, ("year", "dept"))
INITIAL_ROWS = [(1, 1, 2024, "a"), (2, 1, 2024, "b"), (3, 1, None, "a")]


def rows(spark, *values):
    return make_df(spark, [dict(zip(SCHEMA.names, row)) for row in values], SCHEMA)


def read_verified_rows(table) -> list[tuple]:
    """Return the table's rows after asserting that reads by path and by catalog name match."""
    path_rows, catalog_rows = (
        sorted(map(tuple, df.select(*SCHEMA.names).collect()), key=str)
        for df in (table.read(), table.spark.table(table.name))
    )
    assert path_rows == catalog_rows
    return path_rows


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("staff", LAYOUT)
    table.write(rows(spark, *INITIAL_ROWS))
    return table


def test_replace_overwrites_only_partitions_in_batch(spark, table):
    untouched_files = list_data_files(table, "year=2024/dept=b")
    table.replace(rows(spark, (4, 1, 2024, "a"), (5, 1, None, "a"), (6, 1, 2025, "c")))
    assert [row[0] for row in read_verified_rows(table)] == [2, 4, 5, 6]
    assert list_data_files(table, "year=2024/dept=b") == untouched_files
    assert table.leftover_stages() == []


def test_replace_rejects_empty_or_incomplete_batch(spark, table):
    files = list_data_files(table)
    with pytest.raises(EmptyBatchError):
        table.replace(rows(spark))
    with pytest.raises(StageError):
        table.replace(rows(spark, (4, 1, 2024, "a")), expected_rows=2)
    assert list_data_files(table) == files


@pytest.mark.parametrize(
    "dept", ["007", "a/b=c", "it's \\ 100%", "{x} ${y}", "É", None]
)
def test_replace_drops_empty_partitions_with_special_values(spark, table, dept):
    table.replace(rows(spark, (9, 1, None, dept)))
    assert table.read([(None, dept)]).select("id", "dept").collect() == [(9, dept)]
    table.replace(rows(spark), within=[(None, dept)])
    assert read_verified_rows(table) == INITIAL_ROWS
    assert (None, dept) not in table.partitions()


def test_drop_partitions_clears_directories_at_any_depth_and_keeps_siblings(
    spark, warehouse
):
    table = warehouse.table("deep", Layout(SCHEMA, ("year", "version", "dept")))
    retained_rows = [(1, 1, 2024, "a"), (2, None, 2024, "a")]
    dropped_rows = [
        (3, 1, 2024, "b"),
        (4, 2, 2024, "a"),
        (5, 2, 2024, None),
        (6, 1, 2025, "a"),
        (7, None, 2024, "b"),
    ]
    table.write(rows(spark, *retained_rows, *dropped_rows))
    initial_revision = table.revision()
    assert table.revision() == initial_revision

    table.drop_partitions(table.partitions_of(rows(spark, *dropped_rows)))
    assert (
        read_verified_rows(table) == retained_rows and len(list_data_files(table)) == 2
    )
    assert table.revision() != initial_revision


@pytest.mark.parametrize("step", ["_empty", "_move_in", "drop_partitions"])
def test_interrupted_swap_completes_on_reopen(spark, warehouse, table, step):
    updated_df = table.read().filter(F.col("id") != 2).withColumn("version", F.lit(2))
    with stopping_at(PartitionedTable, step):
        table.replace(updated_df, within=table.partitions())
    with pytest.raises(StageError, match="half swapped"):
        table.replace(rows(spark, INITIAL_ROWS[0]))

    table = warehouse.table("staff", LAYOUT)
    assert read_verified_rows(table) == [(1, 2, 2024, "a"), (3, 2, None, "a")]
    table.replace(rows(spark, (1, 3, 2024, "a")))
    assert read_verified_rows(warehouse.table("staff", LAYOUT))[0] == (1, 3, 2024, "a")


def test_batch_is_validated_and_published_with_single_write(spark, warehouse):
    table = warehouse.table("staff", Layout(SCHEMA, ("dept", "year")))
    with pytest.raises(StageError):
        table.replace(rows(spark, *INITIAL_ROWS), expected_rows=2)
    assert not list_data_files(table)

    batch = [
        *INITIAL_ROWS,
        *(
            (n, 1, 2025, dept)
            for n, dept in enumerate(["007", "a/b=c:d", "100% É", None], 4)
        ),
    ]
    for _ in ("into an empty table", "over stored rows"):
        with metered(spark) as usage:
            written_partitions = table.replace(
                rows(spark, *batch), expected_rows=len(batch)
            )
        assert usage.rows_written == len(batch)
        assert (
            read_verified_rows(table) == batch
            and table.partitions() == written_partitions
            and table.leftover_stages() == []
        )


def test_partially_published_first_batch_completes_on_reopen(spark, warehouse):
    table = warehouse.table("staff", LAYOUT)
    original_move = Folder.move

    def move_then_crash(source, name, target, new_name):
        original_move(source, name, target, new_name)
        raise SimulatedCrash

    with mock.patch.object(Folder, "move", move_then_crash), pytest.raises(
        SimulatedCrash
    ):
        table.replace(rows(spark, *INITIAL_ROWS))
    assert table.read().count() == 2

    table = warehouse.table("staff", LAYOUT)
    assert (
        read_verified_rows(table) == INITIAL_ROWS and len(list_data_files(table)) == 3
    )
    assert not list_data_files(table, "_stages")


def test_partition_lost_during_swap_is_restored_from_staging(warehouse, table):
    files = list_data_files(table)
    with stopping_at(PartitionedTable, "_empty"):
        table.replace(table.read())
    for file in files:
        file.unlink()
    assert read_verified_rows(warehouse.table("staff", LAYOUT)) == INITIAL_ROWS


def test_read_does_not_trigger_swap_recovery(spark, warehouse, table):
    with stopping_at(PartitionedTable, "_empty"):
        table.replace(rows(spark, (4, 1, 2024, "a")))
    files = list_data_files(table)
    assert sorted(row.id for row in warehouse.read("staff").collect()) == [1, 2, 3]
    assert list_data_files(table) == files
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")


def test_new_catalog_discovers_existing_table_and_layout(spark, warehouse, table):
    other_warehouse = Warehouse(
        spark, warehouse.root.path, f"{warehouse.database}_again"
    )
    assert (
        read_verified_rows(other_warehouse.table("staff", Layout(SCHEMA, ("dept",))))
        == INITIAL_ROWS
    )


def test_conflicting_table_name_is_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="different table"):
        PartitionedTable(spark, table.name, str(tmp_path), LAYOUT)


def test_upsert_moves_rows_across_partitions_and_preserves_other_rows(
    spark, table, both_plans
):
    batch_df = rows(spark, (2, 2, 2024, "a"), (4, 2, 2024, "a"))
    untouched_files = list_data_files(table, "year=__HIVE_DEFAULT_PARTITION__")
    for _ in range(2):
        upsert(table, batch_df, ["id"], found_in=table.read())
        assert read_verified_rows(table) == [
            INITIAL_ROWS[0],
            (2, 2, 2024, "a"),
            INITIAL_ROWS[2],
            (4, 2, 2024, "a"),
        ]
    assert list_data_files(table, "year=__HIVE_DEFAULT_PARTITION__") == untouched_files
    assert not list((get_local_path(table) / "year=2024/dept=b").glob("part-*"))


def test_upsert_ignores_stale_versions(spark, table):
    batch_df = rows(spark, (1, 0, 2020, "z"), (2, 5, 2024, "b"))
    upsert(table, batch_df, ["id"], version=["version"], found_in=table.read())
    assert read_verified_rows(table) == [
        INITIAL_ROWS[0],
        (2, 5, 2024, "b"),
        INITIAL_ROWS[2],
    ]


def test_keyed_table_accesses_only_matching_buckets(spark, warehouse):
    table = warehouse.import_keyed(
        "keyed", rows(spark, *((n, 1, 2024, "a") for n in range(50))), "id"
    )
    files = list_data_files(table)
    upsert(table, rows(spark, (7, 2, 2024, "a")), ["id"])
    assert len(files - list_data_files(table)) == 1
    for file in list_data_files(table):
        keys = pq.ParquetFile(file).read()["id"].to_pylist()
        assert keys == sorted(keys)
    bucket_rows = warehouse.read(
        "keyed", make_df(spark, [{"key": 7}], "key int")
    ).collect()
    assert (
        7 in [row.id for row in bucket_rows]
        and len({row.bucket for row in bucket_rows}) == 1
    )

    delete_keys(table, make_df(spark, [{"id": 8}, {"id": 99}], "id int"))
    assert {row[0]: row[1] for row in read_verified_rows(table)} == {
        n: 1 for n in range(50) if n != 8
    } | {7: 2}


def test_partition_changes_avoid_full_table_listing(spark, warehouse, table):
    (sample_file,) = list_data_files(table, "year=2024/dept=a")
    for year in range(100):
        for dept in range(100):
            partition_dir = get_local_path(table) / f"year={year}" / f"dept={dept}"
            partition_dir.mkdir(parents=True)
            (partition_dir / sample_file.name).hardlink_to(sample_file)
    spark.catalog.recoverPartitions(table.name)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    sql_patch = mock.patch.object(spark, "sql", wraps=spark.sql)

    with sql_patch as sql_spy, mock.patch.object(
        type(spark.catalog), "recoverPartitions", side_effect=SimulatedCrash
    ):
        table = warehouse.table("staff", LAYOUT)
        upsert(table, rows(spark, (7, 1, 5, "5"), (8, 1, 6, "new")), ["id"])
        table.drop_partitions([("9", "9")])
    assert files_discovered.getCount() - initial_count < 10
    assert not any(
        re.match(rf"SHOW|INSERT OVERWRITE {table.name}\b", call.args[0])
        for call in sql_spy.call_args_list
    )
    changed_df = table.read_where(table.lies_in([("5", "5"), ("6", "new"), ("9", "9")]))
    assert sorted(changed_df.collect()) == [
        (1, 1, 5, "5"),
        (7, 1, 5, "5"),
        (8, 1, 6, "new"),
    ]
    assert len(table.partitions()) == 10_003


def test_partition_predicate_supports_metastore_pushdown(spark, table):
    filtered_df = table.read_where(
        table.lies_in([("2024", "a"), ("2024", "b"), ("2025", "c")])
    )
    filters = (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .apply(0)
        .partitionFilters()
    )
    # Call Spark's Hive partition filter conversion directly; it does not need a running metastore.
    hive = spark._jvm.org.apache.hadoop.hive
    hive_table = hive.ql.metadata.Table("default", "staff")
    hive_table.setPartCols(
        [
            hive.metastore.api.FieldSchema(*key, "")
            for key in (("year", "int"), ("dept", "string"))
        ]
    )
    hive_filter = (
        spark._jvm.org.apache.spark.sql.hive.client.Shim_v2_3().convertFilters(
            hive_table, filters
        )
    )
    assert (
        hive_filter
        == '((year = 2024 and (dept) in ("a", "b")) or (year = 2025 and dept = "c"))'
    )

    for partitions, expected_ids in (
        ([], []),
        ([(None, "a")], [3]),
        ([("2024", None), ("2024", "b")], [2]),
    ):
        flags_df = table.read().select("id", table.lies_in(partitions))
        assert dict(flags_df.collect()) == {
            row_id: row_id in expected_ids for row_id in (1, 2, 3)
        }


def test_added_columns_are_null_in_existing_rows_and_visible_in_all_catalogs(
    spark, warehouse, table
):
    other_warehouse = Warehouse(
        spark, warehouse.root.path, f"{warehouse.database}_again"
    )
    other_warehouse.table("staff", LAYOUT)
    files = list_data_files(table)
    table.add_columns(schemas.schema(VERSION=TEXT, note=TEXT))
    for opened_table in (table, other_warehouse.table("staff", LAYOUT)):
        assert (
            spark.table(opened_table.name).select("version", "note").collect()
            == [(1, None)] * 3
        )
    assert list_data_files(table) == files
