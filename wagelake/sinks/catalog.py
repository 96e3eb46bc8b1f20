"""Register the warehouse's sources in its catalog, along with the source-to-lake reconciliation view.

The warehouse records where its sources are located, but nothing about their contents. Each is registered as
a view directly over its files. External tables are unsuitable because a session caches a table's file listing
and would return stale counts after a file is corrected.
"""

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from wagelake.files import Folder, Notes
from wagelake.sinks.lake import LAKE
from wagelake.sinks.warehouse import LAKE_TABLE, PROFILE_TABLE, Warehouse
from wagelake.sources.tables import Source

log = logging.getLogger(__name__)

RECONCILIATION_VIEW = "v_etl_reconciliation"
EXPORT = "raw_employees"
UPDATES = "employee_updates"


def get_registered_sources(warehouse: Warehouse) -> dict[str, Source]:
    return {
        entry["table"]: Source(**entry)
        for entry in json.loads(_source_metadata(warehouse).last() or "[]")
    }


def publish_sources(warehouse: Warehouse, sources: Iterable[Source]) -> None:
    """Register ``sources`` with the warehouse for this and future sessions. No data is copied or loaded.

    Lookup tables not in ``sources`` are left unchanged. A new export unregisters the previous export's updates.
    """
    spark = warehouse.spark
    existing_sources = get_registered_sources(warehouse)
    new_sources = {}
    for source in sources:
        if source.format != "table":
            new_sources[source.table] = replace(
                source, location=Folder(spark, source.location).path
            )
        elif (table := spark.catalog.getTable(source.location)).isTemporary:
            log.warning(
                "%s ends with this session, so the catalog cannot refer to it",
                source.location,
            )
        else:
            new_sources[source.table] = replace(
                source, location=".".join([table.catalog, *table.namespace, table.name])
            )
    merged_sources = {
        name: source
        for name, source in existing_sources.items()
        if name != UPDATES or EXPORT not in new_sources
    } | new_sources
    changed = merged_sources != existing_sources
    if EXPORT in merged_sources and (
        changed or not spark.catalog.tableExists(_qualified_view_name(warehouse))
    ):
        _register(warehouse, merged_sources)
    if changed:
        _source_metadata(warehouse).add(
            json.dumps([asdict(source) for source in merged_sources.values()])
        )


def open_catalog(warehouse: Warehouse) -> DataFrame:
    """Offer the sources, both sinks and ``v_etl_reconciliation`` by name in this session; return that view."""
    sources = get_registered_sources(warehouse)
    if EXPORT not in sources:
        raise FileNotFoundError(
            f"{warehouse.root.path} does not know its source; name it with the catalog command"
        )
    _register(warehouse, sources)
    if warehouse.has(PROFILE_TABLE):
        warehouse.existing_store(PROFILE_TABLE, repair=False)
    # Another session may have added partitions since this one registered the lake.
    warehouse.spark.catalog.recoverPartitions(f"{warehouse.database}.{LAKE_TABLE}")
    return warehouse.spark.table(_qualified_view_name(warehouse))


def source_rows(warehouse: Warehouse) -> int:
    """Count the rows currently in the export and its updates, regardless of how often they were loaded or rejected."""
    return open_catalog(warehouse).filter(f"data_source = '{EXPORT}'").first().row_count


def _register(warehouse: Warehouse, sources: dict[str, Source]) -> None:
    spark = warehouse.spark
    database = warehouse.database
    for name, source in sources.items():
        # No view is needed if the source is already a table with this name in this database.
        if (
            source.location
            != f"{spark.catalog.currentCatalog()}.{database.lower()}.{name}"
        ):
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS {source.query(spark)}"
            )
    source_rows_sql = " UNION ALL ".join(
        f"SELECT 1 FROM {database}.{name}"
        for name in (EXPORT, UPDATES)
        if name in sources
    )
    spark.sql(
        f"""CREATE OR REPLACE VIEW {_qualified_view_name(warehouse)} AS
        SELECT '{EXPORT}' AS data_source, count(*) AS row_count FROM ({source_rows_sql})
        UNION ALL SELECT 'employees_parquet', count(*) FROM {warehouse.table(LAKE_TABLE, LAKE, repair=False).name}"""
    )


def _qualified_view_name(warehouse: Warehouse) -> str:
    return f"{warehouse.database}.{RECONCILIATION_VIEW}"


def _source_metadata(warehouse: Warehouse) -> Notes:
    return warehouse.root.notes("_sources")
