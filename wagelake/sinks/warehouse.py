"""The root directory and catalog database that contain all tables of a deployment."""

import re
import uuid
from collections.abc import Sequence
from datetime import datetime
from itertools import count, takewhile
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.files import Folder
from wagelake.functions.dates import utc_now
from wagelake.functions.statements import sql_text
from wagelake.operators.profiles import PROFILE
from wagelake.operators.skew import input_bytes
from wagelake.scratch import create_scratch_folder, register_release_callback
from wagelake.sinks import index, keyed, lake, records
from wagelake.sinks.history import LEDGER_LAYOUT, History, versions_layout
from wagelake.sinks.layout import SEGMENT, Layout
from wagelake.sinks.store import KeyedStore, fetch_current, store_layout
from wagelake.sinks.table import STAGING_DIR, PartitionedTable

LAKE_TABLE = "employees"
LAKE_INDEX_TABLE = "employee_places"
PROFILE_TABLE = "profiles"
QUARANTINE_TABLE = "quarantine"
REFUSED_TABLE = "refused_deliveries"
UNREADABLE_TABLE = "unreadable_lines"
LEDGER_TABLE = "delivery_ledger"
VERSION_TABLE = "delivery_versions"
METRIC_TABLE = "metrics"
PROFILE_KEYS = ("PK", "SK")

# ``LastRun`` is the number of the delivery that wrote an item, and null after a full load.
STORED_PROFILE = schemas.schema(PROFILE, LastRun=schemas.INT)

DEFAULT_BUCKETS = 64
# Each bucket is sorted or hashed by a single task, and its rows expand to over 10x their Parquet input size.
_BYTES_PER_BUCKET = 12 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 16384


class Warehouse:
    """A collection of tables, each created on first use. ``buckets`` is the bucket count for keyed tables.

    Every access reopens the table, which first completes any interrupted swap. Only the writer may
    do that, so jobs that can run concurrently with the writer must use ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "workforce",
        buckets: int = DEFAULT_BUCKETS,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.root = Folder(spark, root).create()
        self.database = database
        self.buckets = buckets
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(self.root.path)}"
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, sized_for: DataFrame | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, with a bucket count based on ``sized_for``."""
        estimated_buckets = (
            0 if sized_for is None else input_bytes(sized_for) // _BYTES_PER_BUCKET
        )
        buckets = min(max(estimated_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
        database = f"scratch_{uuid.uuid4().hex}"
        register_release_callback(
            spark, lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        )
        return cls(spark, create_scratch_folder(spark, "warehouse"), database, buckets)

    @property
    def lake(self) -> PartitionedTable:
        return self.table(LAKE_TABLE, lake.LAKE)

    @property
    def lake_index(self) -> index.LakeIndex:
        return index.LakeIndex(
            self.lake, self.store(LAKE_INDEX_TABLE, index.ENTRY, [index.KEY])
        )

    @property
    def profiles(self) -> KeyedStore:
        return self.store(PROFILE_TABLE, STORED_PROFILE, PROFILE_KEYS)

    @property
    def quarantine(self) -> PartitionedTable:
        return self.table(QUARANTINE_TABLE, records.QUARANTINE)

    @property
    def refused(self) -> PartitionedTable:
        """Deliveries rejected in full by the data quality gate."""
        return self.table(REFUSED_TABLE, records.REJECTED)

    @property
    def unreadable(self) -> PartitionedTable:
        """Malformed CSV lines that did not match the declared schema."""
        return self.table(UNREADABLE_TABLE, records.UNREADABLE)

    @property
    def history(self) -> History:
        return History(
            self.table(LEDGER_TABLE, LEDGER_LAYOUT),
            self.table(VERSION_TABLE, versions_layout(self.buckets)),
        )

    @property
    def outcomes(self) -> PartitionedTable:
        return self.table("rule_outcomes", records.OUTCOMES)

    @property
    def metrics(self) -> PartitionedTable:
        return self.table(METRIC_TABLE, records.METRICS)

    def table(
        self, name: str, layout: Layout, *, repair: bool = True
    ) -> PartitionedTable:
        """Open a table, creating it with ``layout`` if it does not exist."""
        return PartitionedTable(
            self.spark,
            f"{self.database}.{name}",
            self._folder(name).path,
            layout,
            repair,
        )

    def store(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedStore:
        """Open a store that is unique on ``keys``, creating it with ``schema`` if it does not exist."""
        layout = store_layout(schema, keys, self.buckets)
        return KeyedStore(
            self.spark, f"{self.database}.{name}", self._folder(name).path, layout
        )

    def has(self, name: str) -> bool:
        return Layout.load(self._folder(name)) is not None

    def existing(self, name: str, *, repair: bool = True) -> PartitionedTable:
        """Open a table that must already exist."""
        return self.table(name, self.layout(name), repair=repair)

    def existing_store(self, name: str, *, repair: bool = True) -> KeyedStore:
        return KeyedStore(
            self.spark,
            f"{self.database}.{name}",
            self._folder(name).path,
            self.layout(name),
            repair,
        )

    def files_of(self, name: str) -> PartitionedTable:
        """Open the existing physical table behind ``name``. For a keyed store, it includes superseded rows."""
        return (
            self.existing_store(name).versions
            if self.layout(name).unique_by
            else self.existing(name)
        )

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read an existing table's current rows without creating or repairing any files.

        Given a single-column ``keys_df``, a keyed table's scan is pruned to a small superset of the matching rows.
        """
        folder = self._folder(name)
        layout = self.layout(name)
        if not layout.unique_by:
            return (
                layout.read(folder).drop(SEGMENT)
                if keys_df is None
                else keyed.read_candidate_rows(layout, folder, keys_df)
            )
        if keys_df is not None:
            return fetch_current(layout, folder, keys_df) or self.read(name).filter(
                keyed.build_bucket_predicate(layout, keys_df)
            )
        return self.existing_store(name, repair=False).read()

    def import_lake(self, rows: DataFrame) -> PartitionedTable:
        """Create the lake table from existing lake rows, using their schema."""
        table = self.table(LAKE_TABLE, lake.lake_layout(rows.schema))
        table.write(lake.with_partition_columns(rows))
        return table

    def import_keyed(self, name: str, rows: DataFrame, key: str) -> PartitionedTable:
        """Create a keyed table from existing rows."""
        table = self.table(name, Layout.keyed(rows.schema, key, self.buckets))
        table.write(rows)
        return table

    def switch(self, name: str, folder: str, layout: Layout) -> PartitionedTable:
        """Point a table to another directory in the warehouse and delete the data at its previous location."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")
        self.root.write_text(f"_{name}.move-{len(self._moves(name)):06}", folder)
        table = self.table(name, layout)
        self.empty_retired(name)
        return table

    def empty_retired(self, name: str) -> None:
        """Drop all partitions at a table's previous locations."""
        previous_locations = [name, *map(self.root.read_text, self._moves(name))][:-1]
        for folder in map(self.root.child, previous_locations):
            layout = Layout.load(folder)
            if layout and layout.below(folder):
                temp_name = self.passing_name()
                retired_table = PartitionedTable(
                    self.spark, temp_name, folder.path, layout, repair=False
                )
                try:
                    retired_table.drop_partitions(retired_table.partitions())
                finally:
                    self.spark.sql(f"DROP TABLE {temp_name}")

    def stray_folders(self, name: str) -> list[Folder]:
        """List a table's staging and inactive directories, where interrupted runs may have left orphaned data."""
        current_dir_name = self._folder(name).name
        table_dirs = [
            self.root.child(entry)
            for entry in self.root.names()
            if entry.partition("-")[0] == name
        ]
        staging_dirs = [
            folder.child(STAGING_DIR).child(entry)
            for folder in table_dirs
            for entry in folder.child(STAGING_DIR).names()
        ]
        return [
            folder for folder in table_dirs if folder.name != current_dir_name
        ] + staging_dirs

    def passing_name(self) -> str:
        """Generate a unique name for a table that a job registers temporarily."""
        return f"{self.database}.passing_{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def started_at(self, run: str) -> datetime:
        """Return the time of a run's first attempt, persisting it so that retries use the same timestamp."""
        runs_dir = self.root.child("_runs").create()
        file_name = f"run-{quote(run, safe='')}"
        if not runs_dir.holds(file_name):
            runs_dir.write_text(file_name, utc_now().isoformat())
        return datetime.fromisoformat(runs_dir.read_text(file_name))

    def layout(self, name: str) -> Layout:
        """Load the layout of a table that must already exist."""
        layout = Layout.load(self._folder(name))
        if layout is None:
            raise FileNotFoundError(f"{self.root.path} holds no table named {name}")
        return layout

    def _folder(self, name: str) -> Folder:
        pointer_files = self._moves(name)
        return self.root.child(
            self.root.read_text(pointer_files[-1]) if pointer_files else name
        )

    def _moves(self, name: str) -> list[str]:
        """List the pointer files that record a table's location changes, oldest first."""
        return list(
            takewhile(
                self.root.holds, (f"_{name}.move-{number:06}" for number in count())
            )
        )
