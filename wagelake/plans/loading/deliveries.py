"""Incremental loads: each job processes new or modified deliveries, and a bad delivery can be rolled back.

Each delivery is a run with its own quality gate, maximum salary per title and quarantine. A delivery that fails
its gate is quarantined without blocking the others. All deliveries in a job are validated together and merged
once, and a later delivery always takes precedence, so the result is the same as loading them sequentially.

A delivery that gains a file, or is corrected in place, is reprocessed in full. Its previously published rows
are rolled back first (``sinks.history``), so the sinks do not depend on how files were batched into jobs.
Source files may still contain erased employees. Their rows count towards validation but are never written.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal
from wagelake.functions.privacy import MASKED_COLUMNS
from wagelake.operators import rules
from wagelake.operators.columns import conform_to_schema, drop_null_keys
from wagelake.operators.enrich import filter_accepted, enrich, filter_rejected
from wagelake.operators.profiles import to_profile_items
from wagelake.plans.loading.batch import (
    ALL_SINKS,
    GATE_CONTEXT,
    LAKE,
    PROFILES,
    QUARANTINE,
    quarantine_malformed_lines,
    monitored,
    quarantine_runs,
)
from wagelake.plans.upkeep.repair import to_enriched_rows
from wagelake.scratch import Scratch, materialize
from wagelake.sinks import catalog, records
from wagelake.sinks.history import (
    DELIVERY_TURN,
    EMPTY,
    PLACE,
    PUBLISHED,
    REFUSED,
    REMOVED,
    RESTORED,
    SEALED,
    TURN,
    WITHDRAWN,
    WRITTEN,
    LedgerEntry,
    new_edition_id,
    next_start,
)
from wagelake.sinks.lake import PARTITION_COLUMNS, as_lake_rows
from wagelake.sinks.requests import SUPPRESSED_COLUMN, with_suppression_flag
from wagelake.sinks.warehouse import PROFILE_TABLE, STORED_PROFILE, Warehouse
from wagelake.sources.arrivals import SourceSnapshot, run_name
from wagelake.sources.tables import FILE, UNREADABLE, Source, read_table

log = logging.getLogger(__name__)

_ACTIONS = schemas.schema(employeeid=schemas.LONG, action=schemas.TEXT)


def ingest(
    warehouse: Warehouse,
    sources: Sequence[Source],
    departments: Source,
    managers: Source,
    sinks: Collection[str] = ALL_SINKS,
) -> dict[str, str]:
    """Incrementally load an export and its updates, and return the outcome of each processed run.

    Progress is committed only after all sinks are written, and a job with no new data is a no-op.
    A delivery consists of its rows in the source files at processing time. Deleting a file does not trigger
    reprocessing, so retain the files of any delivery that may still receive more. The first job seeds the history
    with the existing profiles as the earliest versions.
    """
    history = warehouse.history
    with Scratch(warehouse.spark) as scratch:
        with monitored(warehouse, "ingest", count_tasks=False):
            catalog.publish_sources(warehouse, [*sources, departments, managers])
            snapshot = SourceSnapshot(warehouse, sources, scratch)
            if not history.has_begun() and warehouse.has(PROFILE_TABLE):
                existing_df = drop_null_keys(
                    to_enriched_rows(warehouse.profiles.read())
                )
                history.adopt(
                    existing_df.withColumn(
                        "written_at",
                        timestamp_literal(warehouse.started_at(snapshot.name)),
                    )
                )
        entries = history.entries()
        if not snapshot.pending and not history.fallen(entries.values()):
            return {}

        with monitored(warehouse, snapshot.name):
            raw_df, unreadable = snapshot.read()
            quarantine_malformed_lines(warehouse, raw_df, snapshot.name, unreadable)
            if attempts := _create_new_attempts(snapshot, entries):
                lookups = (
                    source.read(warehouse.spark) for source in (departments, managers)
                )
                attempts = _process_deliveries(
                    warehouse, attempts, snapshot, *lookups, sinks, scratch
                )
            entries |= attempts
            if changes_df := history.decide(
                entries.values(),
                scratch,
                [entry.edition for entry in attempts.values()],
            ):
                _write_sinks(warehouse, changes_df, sinks)
            history.record(attempts.values())
            history.drop_fallen(entries.values())
            snapshot.commit()
    return {
        run: entry.outcome
        for run, entry in sorted(attempts.items(), key=lambda item: item[1].order)
    }


def withdraw(
    warehouse: Warehouse, delivery: int | None, sinks: Collection[str] = ALL_SINKS
) -> DataFrame:
    """Roll back a delivery as if it had never been loaded, without replaying other deliveries.

    Returns each ``employeeid`` that it had published, with the ``action``: superseded by a later delivery,
    restored from an earlier one, or removed. The result is empty unless the delivery is published or its rollback
    was interrupted. Later jobs skip the delivery unless its rows change. The source and the quarantine are not
    modified. Raises ``ValueError`` if the delivery is sealed.
    """
    history = warehouse.history
    entries = history.entries()
    entry = entries.get(run_name(delivery))
    if entry and entry.outcome == SEALED:
        raise ValueError(
            f"{entry.run} is sealed; take its rows out of the source and rebuild"
        )
    if entry and entry.outcome == PUBLISHED:
        entries[entry.run] = replace(
            entry, outcome=WITHDRAWN, start=next_start(entries.values())
        )
        history.record([entries[entry.run]])
    if not entry or entry.edition not in history.fallen(entries.values()):
        log.warning("Delivery %s has no published rows to withdraw", delivery)
        return conform_to_schema(warehouse.spark.range(0), _ACTIONS)

    with Scratch(warehouse.spark) as scratch:
        changes_df = history.decide(entries.values(), scratch)
        _write_sinks(warehouse, changes_df, sinks)
        history.drop_fallen(entries.values())
        return materialize(
            changes_df.filter(F.array_contains("editions", entry.edition)).select(
                *_ACTIONS.names
            )
        )


def seal(
    warehouse: Warehouse, max_delivery: int, sinks: Collection[str] = ALL_SINKS
) -> list[str]:
    """Compact deliveries up to ``max_delivery``, and the loads between them, to each employee's latest version.

    Returns the sealed runs, or an empty list if fewer than two qualify. Sealed runs cannot be rolled back.
    A correction to one is still merged, overwriting its own and earlier rows, and rolling back a later delivery
    restores the same rows as before. The sinks change only if an interrupted job left a pending rollback.
    """
    history = warehouse.history
    if not history.has_begun():
        return []
    entries = history.entries().values()
    with Scratch(warehouse.spark) as scratch:
        if changes_df := history.decide(entries, scratch):
            _write_sinks(warehouse, changes_df, sinks)
            history.drop_fallen(entries)
        eligible_entries = [
            entry
            for entry in entries
            if entry.outcome == PUBLISHED and entry.order <= max_delivery
        ]
        if len(eligible_entries) < 2:
            return []
        history.merge(eligible_entries)
    return [
        entry.run
        for entry in sorted(
            eligible_entries, key=lambda entry: (entry.order, entry.start)
        )
    ]


def load_new_deliveries(
    warehouse: Warehouse,
    data_dir: str,
    sinks: Collection[str] = ALL_SINKS,
    *,
    file_format: str = "parquet",
    tables: Sequence[str] = (catalog.EXPORT, catalog.UPDATES),
) -> dict[str, str]:
    """Run ``ingest`` on a data directory. Employee ``tables`` use ``file_format``; lookups are always Parquet."""
    lookups = (
        Source.in_directory(data_dir, name)
        for name in ("raw_departments", "raw_managers")
    )
    return ingest(
        warehouse,
        [Source.in_directory(data_dir, name, file_format) for name in tables],
        *lookups,
        sinks,
    )


def _create_new_attempts(
    snapshot: SourceSnapshot, entries: Mapping[str, LedgerEntry]
) -> dict[str, LedgerEntry]:
    """Create a ledger entry for each delivery whose fingerprint differs from its previous attempt."""
    attempts = {}
    job_number = next_start(entries.values())
    for run, delivery, fingerprint in snapshot.deliveries():
        previous = entries.get(run)
        if fingerprint != (previous and previous.fingerprint):
            attempt = previous.attempt + 1 if previous else 1
            attempts[run] = LedgerEntry(
                run,
                delivery,
                fingerprint,
                attempt,
                None,
                new_edition_id(run),
                job_number,
            )
    return attempts


def _process_deliveries(
    warehouse: Warehouse,
    attempts: Mapping[str, LedgerEntry],
    snapshot: SourceSnapshot,
    departments: DataFrame,
    managers: DataFrame,
    sinks: Collection[str],
    scratch: Scratch,
) -> dict[str, LedgerEntry]:
    """Validate deliveries, quarantine rejects, add accepted rows to the history, and return entries with outcomes."""
    started_at = warehouse.started_at(snapshot.name)
    rows = with_suppression_flag(
        snapshot.rows_of(attempts).drop(FILE, UNREADABLE), warehouse
    )
    enriched_df = scratch.keep(
        enrich(drop_null_keys(rows), departments, managers, by=["run"])
    )
    is_valid = F.col("reason").isNull()
    not_suppressed = ~F.col(SUPPRESSED_COLUMN)
    count_exprs = F.count_if(is_valid).alias("clean"), F.count_if(
        not_suppressed & ~is_valid
    ).alias("rejects")
    counts = {
        row.run: row for row in enriched_df.groupBy("run").agg(*count_exprs).collect()
    }
    attempts_in_source = {
        run: entry for run, entry in attempts.items() if entry.fingerprint
    }
    passed_runs = _evaluate_quality_gate(
        warehouse, enriched_df, attempts_in_source, counts.keys()
    )

    def get_outcome(run: str) -> str:
        if run not in passed_runs:
            return REFUSED if run in attempts_in_source else REMOVED
        return PUBLISHED if run in counts and counts[run].clean else EMPTY

    evaluated_attempts = {
        run: replace(entry, outcome=get_outcome(run)) for run, entry in attempts.items()
    }
    _quarantine_refused_deliveries(
        warehouse, rows.filter(not_suppressed), evaluated_attempts, started_at
    )
    passed_df = enriched_df.filter(not_suppressed & F.col("run").isin(passed_runs))
    if QUARANTINE in sinks:
        reject_counts = {
            run: counts[run].rejects if run in passed_runs and run in counts else 0
            for run in attempts
        }
        quarantine_runs(
            warehouse, filter_rejected(passed_df), reject_counts, started_at
        )
    edition = _map_by_run({run: entry.edition for run, entry in attempts.items()})
    audit_columns = {
        "last_run": F.col("delivery"),
        "written_at": timestamp_literal(started_at),
        "edition": edition,
    }
    order_columns = {PLACE: F.col("delivery"), TURN: F.lit(DELIVERY_TURN)}
    warehouse.history.add(
        filter_accepted(passed_df).withColumns(audit_columns | order_columns)
    )
    return evaluated_attempts


def _evaluate_quality_gate(
    warehouse: Warehouse,
    rows: DataFrame,
    entries: Mapping[str, LedgerEntry],
    runs_with_ids: Collection[str],
) -> set[str]:
    """Record each attempt's quality gate outcome, and return the runs that passed."""
    if not entries:
        return set()
    outcomes_df = rules.evaluate_rules(rows, rules.default_load_rules(), by=["run"])
    for run in entries.keys() - set(runs_with_ids):
        empty_run_outcomes_df = rules.evaluate_rules(
            rows.limit(0), rules.default_load_rules()
        )
        outcomes_df = outcomes_df.unionByName(
            empty_run_outcomes_df.withColumn("run", F.lit(run))
        )

    attempt_names = {run: entry.attempt_name for run, entry in entries.items()}
    stored_df = records.write_outcomes(
        warehouse.outcomes,
        outcomes_df.withColumn("run", _map_by_run(attempt_names)),
        GATE_CONTEXT,
    )
    gate_results = dict(
        stored_df.filter(F.col("run").isin(list(attempt_names.values())))
        .select("run", "gate_passed")
        .collect()
    )
    return {run for run, attempt in attempt_names.items() if gate_results[attempt]}


def _quarantine_refused_deliveries(
    warehouse: Warehouse,
    rows: DataFrame,
    attempts: Mapping[str, LedgerEntry],
    started_at: datetime,
) -> None:
    """Quarantine refused deliveries in full, and record a failure metric for each refused or empty attempt."""
    refused_runs = {run for run, entry in attempts.items() if entry.outcome == REFUSED}
    refused_df = rows.filter(F.col("run").isin(refused_runs)).withColumn(
        "refused_at", timestamp_literal(started_at)
    )
    records.write_run_partitions(
        warehouse.refused, refused_df, {run: run in refused_runs for run in attempts}
    )
    failure_counts = {
        entry.attempt_name: 1
        for entry in attempts.values()
        if entry.outcome in (REFUSED, EMPTY)
    }
    records.write_metric(
        warehouse.metrics, records.FAILED_TASKS, failure_counts, started_at
    )


def _map_by_run(values: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("run")
    ]


def _write_sinks(
    warehouse: Warehouse, changes_df: DataFrame, sinks: Collection[str]
) -> None:
    upserts_df = changes_df.filter(F.col("action").isin(WRITTEN, RESTORED))
    deletes_df = changes_df.filter(F.col("action") == REMOVED)
    deletes_df = None if deletes_df.isEmpty() else deletes_df
    if PROFILES in sinks:
        store = warehouse.profiles
        store.put(
            conform_to_schema(
                to_profile_items(upserts_df).withColumnRenamed("last_run", "LastRun"),
                STORED_PROFILE,
            )
        )
        if deletes_df is not None:
            store.delete(to_profile_items(deletes_df).select(*store.layout.unique_by))
    if LAKE in sinks:
        index = warehouse.lake_index
        index.merge(
            as_lake_rows(upserts_df, None, index.lake.layout, masked=False),
            removed=deletes_df,
            mask=MASKED_COLUMNS,
        )


def _load_in_two_phases(
    spark: SparkSession, data_dir: str, sinks: Collection[str]
) -> Warehouse:
    """Load the export into a scratch warehouse, then load the deliveries incrementally."""
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, catalog.EXPORT))
    load_new_deliveries(warehouse, data_dir, sinks, tables=[catalog.EXPORT])
    load_new_deliveries(warehouse, data_dir, sinks)
    return warehouse


def incremental_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, as run 0, and then the deliveries into an empty profile store, and return the store."""
    output_columns = (
        "JobTitle",
        "Salary",
        "CompaRatio",
        "HighestTitleSalary",
        "RequiresReview",
    )
    store = _load_in_two_phases(spark, data_dir, [QUARANTINE, PROFILES]).profiles
    return store.read().select(
        F.col("EmployeeID").alias("employeeid"),
        F.zeroifnull("LastRun").alias("last_run"),
        *(F.col(name).alias(name.lower()) for name in output_columns),
    )


def incremental_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export, as run 0, and then the deliveries into an empty lake, and return the lake."""
    lake = _load_in_two_phases(spark, data_dir, [QUARANTINE, LAKE]).lake
    last_run = F.zeroifnull("last_run").alias("last_run")
    return lake.read().select(
        "employeeid", last_run, *PARTITION_COLUMNS, "salary", "managername", "lastname"
    )


def delivery_rollback(
    spark: SparkSession, data_dir: str, delivery: int = 2
) -> DataFrame:
    """Load the export and all deliveries, roll back one delivery, and return the result for each of its employees."""
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, catalog.EXPORT))
    load_new_deliveries(warehouse, data_dir)
    actions_df = withdraw(warehouse, delivery)
    lake_df = warehouse.lake.read().join(actions_df, "employeeid", "left_semi")
    return actions_df.join(lake_df, "employeeid", "left").select(
        "employeeid",
        "action",
        F.col("last_run").alias("delivery"),
        "salary",
        "dept",
        "year",
        "month",
    )
