"""Batch load: enrich, validate and publish an export.

Step order affects the results. Rows with a null id are dropped first. The maximum salary per title
includes rows that are rejected later. The quality gate precedes all sink writes, and only the lake is masked.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal, utc_now
from wagelake.functions.privacy import MASKED_COLUMNS
from wagelake.metering import metered
from wagelake.operators import rules
from wagelake.operators.columns import conform_to_schema, drop_null_keys
from wagelake.operators.enrich import filter_accepted, enrich, filter_rejected
from wagelake.operators.profiles import PROFILE, to_store_items, to_profile_items
from wagelake.operators.versions import ARRIVAL_ORDER, get_latest_records
from wagelake.scratch import Scratch
from wagelake.sinks import catalog, records
from wagelake.sinks.lake import PARTITION_COLUMNS, as_lake_rows
from wagelake.sinks.requests import SUPPRESSED_COLUMN, with_suppression_flag
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.table import EmptyBatchError
from wagelake.sinks.warehouse import STORED_PROFILE, VERSION_TABLE, Warehouse
from wagelake.sources.tables import FILE, UNREADABLE, Source, read_table

log = logging.getLogger(__name__)

QUARANTINE, PROFILES, LAKE = ALL_SINKS = ("quarantine", "profiles", "lake")

REPLACE, MERGE, REBUILD = MODES = ("replace", "merge", "rebuild")

# The context under which loads store their quality gate outcomes.
GATE_CONTEXT = "employee_load"

_EXPORTS = ("raw_employees", "raw_departments", "raw_managers")


@dataclass(frozen=True)
class Inputs:
    """The three input exports of a load. ``sources`` optionally gives their locations for catalog registration."""

    employees: DataFrame
    departments: DataFrame
    managers: DataFrame
    sources: Sequence[Source] = ()

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        employees: Source,
        departments: Source,
        managers: Source,
    ) -> "Inputs":
        dfs = employees.scan(spark), departments.read(spark), managers.read(spark)
        return cls(*dfs, (employees, departments, managers))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        employees: str,
        departments: str,
        managers: str,
        input_format: str,
    ) -> "Inputs":
        """Read the three exports from their locations, using their declared schemas."""
        export_locations = zip(_EXPORTS, (employees, departments, managers))
        return cls.of(
            spark,
            *(
                Source(name, location, input_format)
                for name, location in export_locations
            ),
        )

    @classmethod
    def from_directory(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls.of(
            spark, *(Source.in_directory(data_dir, name) for name in _EXPORTS)
        )


@dataclass(frozen=True)
class LoadReport:
    run: str
    published: int
    quarantined: int
    unreadable: int = 0
    withheld: int = 0


def run_load(
    inputs: Inputs,
    warehouse: Warehouse,
    run: str,
    *,
    mode: str = REPLACE,
    sinks: Collection[str] = ALL_SINKS,
    extra_rules: Sequence[rules.Rule] = (),
    drop_null_ids: bool = True,
    number: int | None = None,
) -> LoadReport:
    """Load one export. Reruns are idempotent, including after an interruption.

    Raises ``GateError`` before any sink is written if a rule fails, and ``EmptyBatchError`` after
    the quarantine is written if no rows are left to publish. If ``drop_null_ids`` is false, rows with a
    null id count against the quality gate and are quarantined. Every run emits ``numSucceededTasks``, and
    failures also emit ``numFailedTasks``. Published rows are tagged with ``number``. Malformed CSV lines are
    saved and counted regardless of the gate's outcome, and their parseable fields are still processed as a row.
    Rows for people erased from the warehouse are validated with the rest, but never written.

    ``mode`` controls what happens to employees missing from the export. ``replace`` removes them from the
    lake partitions that receive rows, which suits a full export. ``merge`` keeps them, as a partial
    export requires. ``rebuild`` removes them from the entire lake and the profile store. The inputs are
    registered as catalog sources, unless the mode is ``merge`` and sources are already registered.

    In a warehouse with delivery history, the load is ordered after all existing deliveries, and rolling back
    a later delivery restores the load's rows. A rebuild also retires the earlier deliveries.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {MODES}")
    started_at = warehouse.started_at(run)
    audit_columns = {
        "run": F.lit(run),
        "last_run": F.lit(number),
        "LastRun": F.lit(number),
        "written_at": timestamp_literal(started_at),
    }
    with monitored(warehouse, run), Scratch(warehouse.spark) as scratch:
        # Open the store before the quality gate, so a rejected first load still leaves a store to verify.
        store = warehouse.profiles if PROFILES in sinks else None
        if LAKE in sinks and (
            mode != MERGE or not catalog.get_registered_sources(warehouse)
        ):
            catalog.publish_sources(warehouse, inputs.sources)
        employees_df, malformed_count = inputs.employees, 0
        if UNREADABLE in employees_df.columns:
            scanned_df, scan_metrics = scratch.keep_and_measure(
                employees_df, lines=F.count(UNREADABLE)
            )
            employees_df, malformed_count = (
                scanned_df.select(*schemas.EMPLOYEE.names),
                scan_metrics["lines"],
            )
            quarantine_malformed_lines(warehouse, scanned_df, run, malformed_count)
        if drop_null_ids:
            employees_df = drop_null_keys(employees_df)
        is_not_suppressed = ~F.col(SUPPRESSED_COLUMN)
        enriched_df, counts = scratch.keep_and_measure(
            enrich(
                with_suppression_flag(employees_df, warehouse),
                inputs.departments,
                inputs.managers,
            ),
            published=F.count_if(is_not_suppressed & F.col("reason").isNull()),
            quarantined=F.count_if(is_not_suppressed & F.col("reason").isNotNull()),
            withheld=F.count_if(SUPPRESSED_COLUMN),
        )
        enriched_df = enriched_df.withColumns(audit_columns)
        report = LoadReport(run, unreadable=malformed_count, **counts)

        ruleset = [*rules.default_load_rules(), *extra_rules]
        outcomes_df = rules.evaluate_rules(enriched_df, ruleset).withColumn(
            "run", F.lit(run)
        )
        stored_outcomes_df = records.write_outcomes(
            warehouse.outcomes, outcomes_df, GATE_CONTEXT
        )
        rules.enforce_quality_gate(stored_outcomes_df.filter(F.col("run") == run))

        enriched_df = enriched_df.filter(is_not_suppressed)
        if QUARANTINE in sinks:
            quarantine_runs(
                warehouse,
                filter_rejected(enriched_df),
                {run: report.quarantined},
                started_at,
            )
        if PROFILES in sinks or LAKE in sinks:
            if not report.published:
                raise EmptyBatchError(f"Run {run} has no rows to publish")
            with _record_in_history(warehouse, filter_accepted(enriched_df), mode):
                _publish(
                    warehouse,
                    filter_accepted(enriched_df),
                    report.published,
                    mode,
                    store,
                    LAKE in sinks,
                )
    return report


def _publish(
    warehouse: Warehouse,
    rows: DataFrame,
    count: int,
    mode: str,
    store: KeyedStore | None,
    write_to_lake: bool,
) -> None:
    if store:
        profiles_df = conform_to_schema(to_profile_items(rows), STORED_PROFILE)
        if mode == REBUILD:
            store.reset(profiles_df, expected_rows=count)
        else:
            store.put(profiles_df)
    if write_to_lake and mode == MERGE:
        index = warehouse.lake_index
        index.merge(
            as_lake_rows(rows, None, index.lake.layout, masked=False),
            mask=MASKED_COLUMNS,
        )
    elif write_to_lake:
        lake = warehouse.lake
        partitions_to_replace = lake.partitions() if mode == REBUILD else None
        lake.replace(
            as_lake_rows(rows, None, lake.layout),
            within=partitions_to_replace,
            expected_rows=count,
        )


@contextmanager
def _record_in_history(
    warehouse: Warehouse, rows: DataFrame, mode: str
) -> Iterator[None]:
    """Record the rows published by the block in the delivery version history, if there is one."""
    if not (
        warehouse.has(VERSION_TABLE) and (history := warehouse.history).has_begun()
    ):
        yield
        return
    previous_entries = history.entries().values()
    history.add_load(rows)
    yield
    if mode == REBUILD:
        history.retire(previous_entries)


@contextmanager
def monitored(
    warehouse: Warehouse, run: str, count_tasks: bool = True
) -> Iterator[None]:
    """Emit the block's succeeded task count, plus one failed task if it raises.

    A quality gate failure or empty batch is the run's outcome, so a rerun overwrites its metrics. Any other
    error is specific to one attempt and may clear on retry, so its metrics are recorded under a unique name.
    """

    def emit_task_metrics(run_name: str, timestamp: datetime, failed: bool) -> None:
        points = [
            (records.SUCCEEDED_TASKS, run_name, usage.succeeded_tasks),
            (records.FAILED_TASKS, run_name, 1),
        ]
        records.write_metric_points(
            warehouse.metrics, points if failed else points[:1], timestamp
        )

    try:
        with metered(warehouse.spark) as usage:
            yield
    except (rules.GateError, EmptyBatchError):
        emit_task_metrics(run, warehouse.started_at(run), failed=True)
        raise
    except Exception:
        now = utc_now()
        try:
            emit_task_metrics(f"{run}-stopped-{now:%Y%m%dT%H%M%S%f}", now, failed=True)
        except Exception:
            log.exception("Could not record the failure of run %s", run)
        raise
    if count_tasks:
        emit_task_metrics(run, warehouse.started_at(run), failed=False)


def quarantine_runs(
    warehouse: Warehouse,
    rows: DataFrame,
    counts_by_run: dict[str, int],
    timestamp: datetime,
) -> None:
    """Quarantine the rejected rows of the given runs, and emit each run's count if it is nonzero."""
    records.write_quarantine(warehouse.quarantine, rows, counts_by_run, timestamp)
    if nonzero_counts := {run: count for run, count in counts_by_run.items() if count}:
        records.write_metric(
            warehouse.metrics, records.QUARANTINED_ROWS, nonzero_counts, timestamp
        )


def quarantine_malformed_lines(
    warehouse: Warehouse, scanned_df: DataFrame, run: str, count: int
) -> None:
    """Quarantine a scan's malformed lines. Lines without a parseable id are written to no other table."""
    reason = F.when(F.col("employeeid").isNull(), "unreadable_id").otherwise(
        "malformed"
    )
    malformed_df = with_suppression_flag(
        scanned_df.filter(F.col(UNREADABLE).isNotNull()), warehouse
    )
    malformed_df = malformed_df.filter(~F.col(SUPPRESSED_COLUMN)).withColumn(
        "reason", reason
    )
    write_malformed_lines(
        warehouse,
        malformed_df.withColumnsRenamed({FILE: "file_name", UNREADABLE: "line"}),
        run,
        count,
    )


def write_malformed_lines(
    warehouse: Warehouse, lines: DataFrame, run: str, count: int
) -> None:
    """Write a run's malformed lines with their ``file_name`` and ``reason``, and emit ``count`` if nonzero."""
    started_at = warehouse.started_at(run)
    tagged_df = lines.withColumns(
        {"kept_at": timestamp_literal(started_at), "run": F.lit(run)}
    )
    records.write_run_partitions(warehouse.unreadable, tagged_df, {run: count})
    if count:
        records.write_metric(
            warehouse.metrics, records.UNREADABLE_LINES, {run: count}, started_at
        )


def try_run_load(inputs: Inputs, warehouse: Warehouse, run: str, **options) -> bool:
    """Call ``run_load``, logging a rejected or empty export instead of raising. Return whether the gate passed."""
    try:
        run_load(inputs, warehouse, run, **options)
    except rules.GateError as error:
        log.warning("Run %s was refused: %s", run, error)
        return False
    except EmptyBatchError as error:
        log.warning("%s", error)
    return True


def employee_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into empty sinks and return the lake, which is empty if the quality gate fails."""
    inputs = Inputs.from_directory(spark, data_dir)
    warehouse = Warehouse.scratch(spark, inputs.employees)
    try_run_load(inputs, warehouse, "export")
    return warehouse.lake.read().select(*schemas.ENRICHED.names, *PARTITION_COLUMNS)


def profile_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the existing profile store and return all of its items."""
    inputs = Inputs.from_directory(spark, data_dir)
    warehouse = Warehouse.scratch(spark, inputs.employees)
    warehouse.profiles.reset(
        conform_to_schema(read_table(spark, data_dir, "profile_items"), STORED_PROFILE)
    )
    try_run_load(inputs, warehouse, "export", sinks=[PROFILES])
    return warehouse.profiles.read().select(*PROFILE.names)


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export's rejected rows and return them with their rejection reason."""
    warehouse = Warehouse.scratch(spark)
    try_run_load(
        Inputs.from_directory(spark, data_dir), warehouse, "export", sinks=[QUARANTINE]
    )
    return warehouse.quarantine.read().select(
        "employeeid",
        "lastname",
        "email",
        "deptid",
        "departmentname",
        "salary",
        "hiredate",
        "comparatio",
        "requiresreview",
        "_quarantine_reason",
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the unvalidated change log into the existing store, with last-write-wins semantics per key."""
    items_df = read_table(spark, data_dir, "profile_items")
    store_schema = schemas.schema(items_df.schema, last_line_id=schemas.LONG)
    store = Warehouse.scratch(spark, items_df).store(
        "items", store_schema, ["pk", "sk"]
    )
    store.reset(conform_to_schema(items_df, store_schema))

    updates_df = drop_null_keys(read_table(spark, data_dir, "employee_updates"))
    latest_df = get_latest_records(
        updates_df, ["employeeid"], ARRIVAL_ORDER
    ).withColumnRenamed("line_id", "last_line_id")
    with Scratch(spark) as scratch:
        store.put(
            scratch.keep(
                conform_to_schema(
                    to_store_items(conform_to_schema(latest_df, store_schema)),
                    store_schema,
                )
            )
        )
    return store.read().select(
        "pk",
        "sk",
        "employeeid",
        "lastname",
        "deptid",
        "jobtitle",
        "salary",
        "last_line_id",
    )


def enrich_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all updates as one unvalidated batch, showing why a row would be rejected."""
    inputs = Inputs.from_directory(spark, data_dir)
    updates_df = read_table(spark, data_dir, "employee_updates")
    return enrich(updates_df, inputs.departments, inputs.managers).select(
        "line_id",
        "employeeid",
        "departmentname",
        "managername",
        "highesttitlesalary",
        "comparatio",
        "requiresreview",
        "reason",
    )
