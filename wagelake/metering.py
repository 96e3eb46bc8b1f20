"""Collect Spark task and I/O metrics for a block of code.

Jobs are identified by a job tag, which excludes other threads' jobs and leaves the caller's job group
unchanged. Metrics come from the driver's in-memory status store. It retains the last 1,000 jobs and
stages by default, so a block that runs more is undercounted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Reader options required for an accurate ``bytes_read``. Vectored reads bypass Hadoop's counters.
READ_METRICS_OPTIONS = {"parquet.hadoop.vectored.io.enabled": "false"}


@dataclass
class Usage:
    succeeded_tasks: int = 0
    bytes_read: int = 0
    rows_read: int = 0
    rows_written: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[Usage]:
    """Yield a ``Usage`` that is populated when the block exits, even on an exception. Blocks may be nested."""
    tag = f"metered-{uuid.uuid4().hex}"
    usage = Usage()
    spark.sparkContext.addJobTag(tag)
    try:
        yield usage
    finally:
        spark.sparkContext.removeJobTag(tag)
        for attempt in _stage_attempts(spark, tag):
            usage.succeeded_tasks += attempt.numCompleteTasks()
            usage.bytes_read += attempt.inputBytes()
            usage.rows_read += attempt.inputRecords()
            usage.rows_written += attempt.outputRecords()


def _stage_attempts(spark: SparkSession, tag: str) -> Iterator:
    """Yield each stage attempt of the tagged jobs, deduplicating stages shared between jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    # The status store is updated asynchronously, so wait for the listener bus to drain.
    jvm_context.listenerBus().waitUntilEmpty(60_000)
    jobs = filter(
        None, map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    )
    status_store = jvm_context.statusStore()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        attempts = status_store.stageData(stage_id, False, [], False, no_quantiles)
        yield from map(attempts.apply, range(attempts.size()))
