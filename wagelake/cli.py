"""The command line: ``python -m wagelake COMMAND``, or ``spark-submit`` with ``__main__.py``.

The exit code is 0 on success, 1 if a job was refused or failed, and 2 if a reconciliation or a
verification did not pass.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wagelake import schemas
from wagelake.functions.dates import utc_now
from wagelake.operators.rules import GateError
from wagelake.plans.loading import conforming, deliveries
from wagelake.plans.loading.batch import MODES, REPLACE, Inputs, run_load
from wagelake.plans.loading.landing import load_folder
from wagelake.plans.loading.reload import REFUSED, load_changed_files
from wagelake.plans.loading.replay import replay
from wagelake.plans.monitoring.alarms import alarm_windows, find_breaches
from wagelake.plans.monitoring.dashboard import roll_up
from wagelake.plans.monitoring.runs import load_and_monitor
from wagelake.plans.quality import reconciliation, verification
from wagelake.plans.reports import metered
from wagelake.plans.reports.headline import LAKE_REPORTS
from wagelake.plans.serving.profiles import lookup_profiles
from wagelake.plans.upkeep import (
    erasure,
    expiry,
    lake,
    privacy,
    quarantine,
    suppression,
)
from wagelake.plans.upkeep.refresh import refresh_dimensions
from wagelake.plans.upkeep.repair import find_profiles_missing_from_lake, repair_lake
from wagelake.plans.upkeep.strays import StrayDataError
from wagelake.queries import QUERIES
from wagelake.scratch import release_scratch
from wagelake.session import local_session, session_builder
from wagelake.sinks.catalog import (
    EXPORT,
    UPDATES,
    open_catalog,
    publish_sources,
    source_rows,
)
from wagelake.sinks.table import EmptyBatchError, StageError
from wagelake.sinks.warehouse import (
    DEFAULT_BUCKETS,
    LAKE_TABLE,
    METRIC_TABLE,
    PROFILE_TABLE,
    QUARANTINE_TABLE,
    Warehouse,
)
from wagelake.sources.arrivals import run_name
from wagelake.sources.landing import read_lines
from wagelake.sources.tables import (
    FILE_FORMATS,
    INPUT_FORMATS,
    LINES,
    Source,
    read_input,
    read_table,
    stream_table,
)
from wagelake.streaming import lookups, metrics, notifications, payroll

log = logging.getLogger("wagelake")

# Errors whose message says all that an operator needs, without a stack trace.
_HANDLED_ERRORS = (
    GateError,
    EmptyBatchError,
    StageError,
    StrayDataError,
    FileNotFoundError,
    ValueError,
    AnalysisException,
)

# Each streaming job, with the input table that it follows.
STREAMS = {
    job.name: (job, table)
    for job, table in (
        (metrics.MetricRollup, "metric_points"),
        (metrics.AlarmEpisodes, "metric_points"),
        (notifications.AlarmNotifier, "metric_points"),
        (metrics.ReconciliationWatch, "metric_points"),
        (lookups.LookupResponder, "lookup_requests"),
        (lookups.LookupSessions, "lookup_requests"),
        (payroll.DepartmentPayroll, "employee_updates"),
    )
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one export: gate, quarantine, profile store and lake."""
    inputs = Inputs.read(
        spark, args.employees, args.departments, args.managers, args.format
    )
    print(run_load(inputs, _open_warehouse(spark, args), args.run, mode=args.mode))


def load_landing(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a folder of raw CSV files, and account for every line."""
    ledger = load_folder(
        args.folder,
        *_build_lookup_sources(args),
        _open_warehouse(spark, args),
        args.run,
        args.mode,
    )
    if args.output:
        ledger.write.parquet(args.output)
    outcomes = _count_outcomes(ledger)
    print(outcomes)
    return 0 if "published" in outcomes else 1


def conform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite drifted CSV files into the declared layout, and keep the lines that cannot be read."""
    lines = read_lines(spark, args.folder)
    judged = conforming.conform_files(
        lines, _open_warehouse(spark, args), args.run, args.release_to
    )
    _write_or_show(conforming.count_outcomes_by_file(judged), args)


def reload(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the CSV files of a folder that are new or have been corrected in place."""
    outcome = load_changed_files(
        _open_warehouse(spark, args),
        Source(EXPORT, args.folder, "csv"),
        *_build_lookup_sources(args),
    )
    print(outcome)
    return int(outcome == REFUSED)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the deliveries that are new or have been modified, each as a whole."""
    print(
        deliveries.load_new_deliveries(
            _open_warehouse(spark, args), args.data_dir, file_format=args.file_format
        )
    )


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a published delivery back out of both sinks."""
    warehouse = _open_warehouse(spark, args)
    if run_name(args.delivery) not in warehouse.history.entries():
        raise ValueError(
            f"{warehouse.root.path} has never taken a delivery {args.delivery}"
        )
    _write_or_show(deliveries.withdraw(warehouse, args.delivery), args)


def seal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the superseded versions of all deliveries up to one. They can then no longer be withdrawn."""
    print(f"Sealed {deliveries.seal(_open_warehouse(spark, args), args.delivery)}")


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer the sources, the sinks and the reconciliation view by name, without loading."""
    warehouse = _open_warehouse(spark, args)
    employees = (
        Source(EXPORT, args.folder, LINES)
        if args.folder
        else Source(EXPORT, args.employees, args.format)
    )
    publish_sources(
        warehouse,
        [
            source
            for source in (employees, *_build_lookup_sources(args))
            if source.location
        ],
    )
    view = open_catalog(warehouse)
    _write_or_show(spark.sql(args.sql) if args.sql else view, args)


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the export and the deliveries one by one, and list each run's alarms."""
    inputs = Inputs.from_directory(spark, args.data_dir)
    updates = read_table(spark, args.data_dir, "employee_updates")
    warehouse = _open_warehouse(spark, args)
    publish_sources(
        warehouse, [*inputs.sources, Source.in_directory(args.data_dir, UPDATES)]
    )
    _write_or_show(
        load_and_monitor(inputs, updates, warehouse).orderBy("delivery"), args
    )


def verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the release checklist on a published warehouse, or one of its checks."""
    warehouse = _open_warehouse(spark, args)
    # This refuses a folder that holds no lake, before a check can make an empty one there.
    warehouse.read(LAKE_TABLE)
    result = (
        verification.CHECKS[args.only](warehouse)
        if args.only
        else verification.verify(warehouse, args.threshold)
    )
    _write_or_show(result, args)
    failed = "passed" in result.columns and not result.filter("NOT passed").isEmpty()
    return reconciliation.MISMATCH_EXIT_CODE if failed else 0


def screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a data directory's source without the people who asked to be erased."""
    print(
        suppression.apply_suppression_to_directory(
            spark, args.data_dir, args.release_to
        ).withheld
    )
    read_table(spark, args.data_dir, "raw_departments").write.parquet(
        f"{args.release_to}/raw_departments.parquet"
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild both sinks from the export and all updates, then reconcile."""
    inputs = Inputs.from_directory(spark, args.data_dir)
    updates = read_table(spark, args.data_dir, "employee_updates")
    result = replay(inputs, updates, _open_warehouse(spark, args), args.run)
    print(result.asDict())
    return result.exit_code


def reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare the row count of the warehouse's source, or of another export, with the profile store's."""
    warehouse = _open_warehouse(spark, args)
    items = warehouse.read(PROFILE_TABLE)
    source = (
        Source(EXPORT, args.employees, args.format).read(spark)
        if args.employees
        else source_rows(warehouse)
    )
    result = reconciliation.reconcile(
        source, items, warehouse, args.run, args.threshold
    ).first()
    print(result.asDict())
    return result.exit_code


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the pending erasure requests."""
    warehouse = _open_warehouse(spark, args)
    if args.requests:
        requests = read_input(
            spark, args.requests, schemas.TABLES["erasure_requests"], args.format
        )
        erasure.register_erasure_requests(warehouse, requests)
    print(f"Erased {erasure.process_erasure_requests(warehouse)} people")


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove quarantined rows, refused deliveries and unreadable lines that are past their retention."""
    report = expiry.expire_rejected(
        _open_warehouse(spark, args), args.as_of or utc_now(), args.days
    )
    _write_or_show(report.orderBy("store", "run_name"), args)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring both sinks up to date with today's pay bands and manager statuses."""
    print(
        refresh_dimensions(
            _open_warehouse(spark, args),
            *(source.read(spark) for source in _build_lookup_sources(args)),
        )
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore from the profile store the rows that the lake has lost."""
    warehouse = _open_warehouse(spark, args)
    report = repair_lake(warehouse)
    print(
        f"Restored {report.restored} rows to {len(report.partitions)} partitions; absent: {report.still_absent}"
    )
    if args.output:
        _write_or_show(
            find_profiles_missing_from_lake(warehouse).select(
                "PK", "employeeid", "reason"
            ),
            args,
        )


def remediate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the quarantined employees who now pass as an export for a merging load."""
    records = _open_warehouse(spark, args).read(QUARANTINE_TABLE)
    print(
        _count_outcomes(
            quarantine.remediate_from(records, args.data_dir, args.release_to)
        )
    )


def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove stale copies of employees from the lake."""
    print(
        f"Removed copies of {lake.deduplicate(_open_warehouse(spark, args).lake).count()} employees"
    )


def remask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hash any clear-text names and addresses in the lake."""
    print(
        f"Rewrote {len(privacy.remask_warehouse(_open_warehouse(spark, args)))} partitions"
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the lake into few large files under other partition columns."""
    print(lake.compact(_open_warehouse(spark, args), args.partition_by).folder.path)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good."""
    job_class, table = STREAMS[args.job]
    warehouse = _open_warehouse(spark, args)
    if job_class is payroll.DepartmentPayroll:
        job = job_class(
            warehouse, lambda: read_table(spark, args.data_dir, "raw_departments")
        )
    else:
        job = job_class(warehouse)
    job.start(stream_table(spark, args.data_dir, table), args.every).awaitTermination()
    if args.output:
        _write_or_show(job.result(), args)


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the status and the JSON profile for some employee ids."""
    for answer in lookup_profiles(_open_warehouse(spark, args), args.ids).collect():
        print(answer.status, answer.body)


def alarms(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the alarm breaches among the metrics that loads and reconciliations have emitted."""
    _write_or_show(
        find_breaches(alarm_windows(_open_warehouse(spark, args).read(METRIC_TABLE))),
        args,
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard report on the published lake."""
    _write_or_show(
        LAKE_REPORTS[args.name](_open_warehouse(spark, args).read(LAKE_TABLE)), args
    )


def reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save all standard reports on the published lake, and record the bytes that each scanned."""
    metered.run_reports(
        _open_warehouse(spark, args), args.output, args.workgroup
    ).show()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum the warehouse's succeeded tasks, failed tasks and scanned bytes by five minutes."""
    _write_or_show(
        roll_up(_open_warehouse(spark, args).read(METRIC_TABLE)).orderBy(
            "window_start", "metric", "dimension"
        ),
        args,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a data directory."""
    function = QUERIES[args.name]
    _write_or_show(
        function(spark, args.data_dir, **_parse_parameters(function, args.set)), args
    )


def _parse_parameters(function: Callable, settings: Sequence[str]) -> dict:
    """``NAME=VALUE`` texts as arguments, each in the type of its parameter's default."""
    _, _, *parameters = inspect.signature(function).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    values = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{function.__name__} takes {list(defaults)}, not {name!r}"
            )
        default = defaults[name]
        if isinstance(default, tuple):
            values[name] = tuple(map(type(default[0]), text.split(",")))
        else:
            values[name] = text if default is None else type(default)(text)
    return values


def _count_outcomes(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("outcome").count().orderBy("outcome").collect())


def _build_lookup_sources(args: argparse.Namespace) -> tuple[Source, Source]:
    return Source("raw_departments", args.departments, args.format), Source(
        "raw_managers", args.managers, args.format
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database, args.buckets)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wagelake", description="Workforce and compensation data jobs."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the queries.")

    options = {
        "--warehouse": {"required": True, "help": "the folder that holds the tables"},
        "--database": {"default": "workforce", "help": "their database in the catalog"},
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "for new keyed tables",
        },
        "--run": {
            "required": True,
            "help": "the run's name; reuse it to retry the run",
        },
        "--mode": {
            "choices": MODES,
            "default": REPLACE,
            "help": "use merge for a partial export",
        },
        "--data-dir": {"required": True, "help": "a folder of input tables"},
        "--employees": {"required": True},
        "--departments": {"required": True},
        "--managers": {"required": True},
        "--format": {
            "choices": INPUT_FORMATS,
            "default": "parquet",
            "help": "of those inputs",
        },
        "--folder": {"required": True, "help": "the landing folder"},
        "--output": {"help": "a new folder for the result, as Parquet"},
        "--threshold": {"type": float, "default": reconciliation.DEFAULT_THRESHOLD},
        "--requests": {"help": "erasure requests to file first"},
        "--as-of": {"help": "a UTC time; now by default"},
        "--days": {"type": int, "default": quarantine.RETENTION_DAYS},
        "--partition-by": {"nargs": "+", "default": ["year", "dept"]},
        "--release-to": {
            "required": True,
            "help": "a new folder for the released rows",
        },
        "--set": {
            "nargs": "+",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "its parameters",
        },
        "--only": {"choices": verification.CHECKS, "help": "show this check alone"},
        "--file-format": {
            "choices": FILE_FORMATS,
            "default": "parquet",
            "help": "of the export and the updates",
        },
        "--sql": {"help": "a query to run once the tables are there"},
        "--workgroup": {
            "default": metered.DEFAULT_WORKGROUP,
            "help": "whom the scanned bytes are charged to",
        },
        "--every": {"help": 'keep running, at an interval such as "1 minute"'},
    }

    def add(action, *flags: str, **required: bool) -> argparse.ArgumentParser:
        """``required`` overrides that setting of some of the flags."""
        command = commands.add_parser(
            action.__name__.replace("_", "-"), help=_get_doc_summary(action)
        )
        command.set_defaults(action=action)
        for flag in flags:
            argument = command.add_argument(flag, **options[flag])
            argument.required = required.get(argument.dest, argument.required)
        return command

    tables = ("--warehouse", "--database", "--buckets")
    lookup_inputs = ("--departments", "--managers", "--format")
    add(load, *tables, "--run", "--mode", "--employees", *lookup_inputs)
    add(
        load_landing, *tables, "--run", "--mode", "--folder", *lookup_inputs, "--output"
    )
    add(reload, *tables, "--folder", *lookup_inputs)
    add(conform, *tables, "--run", "--folder", "--release-to", "--output")
    add(ingest, *tables, "--data-dir", "--file-format")
    add(withdraw, *tables, "--output").add_argument("delivery", type=int)
    add(seal, *tables).add_argument("delivery", type=int)
    optional = dict.fromkeys(("employees", "folder", "departments", "managers"), False)
    add(
        catalog,
        *tables,
        "--employees",
        "--folder",
        *lookup_inputs,
        "--sql",
        "--output",
        **optional,
    )
    add(monitor, *tables, "--data-dir", "--output")
    add(verify, *tables, "--only", "--threshold", "--output")
    add(screen, "--data-dir", "--release-to")
    add(rebuild, *tables, "--run", "--data-dir")
    add(
        reconcile,
        *tables,
        "--run",
        "--employees",
        "--format",
        "--threshold",
        employees=False,
    )
    add(erase, *tables, "--requests", "--format")
    add(expire, *tables, "--as-of", "--days", "--output")
    add(refresh, *tables, *lookup_inputs)
    add(repair, *tables, "--output")
    add(remediate, *tables, "--data-dir", "--release-to")
    add(deduplicate, *tables)
    add(remask, *tables)
    add(compact, *tables, "--partition-by")
    add(stream, *tables, "--data-dir", "--every", "--output").add_argument(
        "job", choices=STREAMS
    )
    add(lookup, *tables).add_argument("ids", nargs="+")
    add(alarms, *tables, "--output")
    add(report, *tables, "--output").add_argument("name", choices=LAKE_REPORTS)
    add(reports, *tables, "--output", "--workgroup", output=True)
    add(dashboard, *tables, "--output")
    add(query, "--data-dir", "--output", "--set").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code."""
    try:
        return args.action(spark, args) or 0
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1


def main(argv: Sequence[str] | None = None) -> int:
    try:
        args = build_parser().parse_args(argv)
    except SystemExit as stop:
        # The parser's own code for a usage error is 2, which here means a mismatch.
        return 1 if stop.code else 0
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:30}{_get_doc_summary(function)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else session_builder().getOrCreate()
    try:
        return run(spark, args)
    finally:
        release_scratch(spark)
