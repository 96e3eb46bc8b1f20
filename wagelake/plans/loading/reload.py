"""Incrementally load a landing folder whose files may be corrected in place."""

import logging

from pyspark.sql import functions as F

from wagelake.plans.loading.batch import MERGE, Inputs, try_run_load
from wagelake.scratch import Scratch
from wagelake.sinks import catalog
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.bookmark import Bookmark
from wagelake.sources.tables import Source

log = logging.getLogger(__name__)

NOTHING_NEW = "nothing_new"
COMMITTED = "committed"
REFUSED = "refused"


def load_changed_files(
    warehouse: Warehouse, employees: Source, departments: Source, managers: Source
) -> str:
    """Merge the full contents of the ``employees`` files that are new or modified since they were committed.

    Each job that finds such files is a run, ``landing-N``, with its own quality gate, quarantine and malformed
    lines, and tags its rows with N. The bookmark advances only after both sinks are written. A refused run
    commits nothing, so the next job retries its files. A file must not change while it is being read.
    """
    spark = warehouse.spark
    bookmark = Bookmark(warehouse, "landing")
    with Scratch(spark) as scratch:
        pending_files_df, metrics = scratch.keep_and_measure(
            bookmark.pending(employees.files(spark)), files=F.count("*")
        )
        if not metrics["files"]:
            return NOTHING_NEW
        run_number = bookmark.next_start()
        log.info("Start %d takes %d files", run_number, metrics["files"])

        catalog.publish_sources(warehouse, [employees, departments, managers])
        inputs = Inputs(
            employees.scan_files(pending_files_df),
            departments.read(spark),
            managers.read(spark),
        )
        passed = try_run_load(
            inputs, warehouse, f"landing-{run_number}", mode=MERGE, number=run_number
        )
        bookmark.record(pending_files_df, run_number, committed=passed)
    return COMMITTED if passed else REFUSED
