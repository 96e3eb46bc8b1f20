"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a DataFrame there truncates its lineage in a way that survives executor loss. It also gives
the planner accurate size statistics, so a later join only broadcasts the DataFrame if it is actually small.
"""

import itertools
import re
import tempfile
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wagelake.files import ScratchFolder

# Writer options for Parquet files that only these jobs read. Small row groups let a file be split across many tasks.
COMPRESSED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")

_application_folders: dict[str, ScratchFolder] = {}
_release_callbacks: dict[str, list[Callable[[], object]]] = {}
_active_scratch: ContextVar["Scratch | None"] = ContextVar("open_scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = ScratchFolder(
            spark, shared_folder(spark), "wagelake"
        )
    return _application_folders[app_id].path


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch data created by this application. DataFrames that read it become invalid.

    Scratch tables contain personal data, so call this once the results have been used or saved.
    """
    app_id = spark.sparkContext.applicationId
    for callback in _release_callbacks.pop(app_id, []):
        callback()
    folder = _application_folders.pop(app_id, None)
    if folder:
        folder.remove()


def register_release_callback(
    spark: SparkSession, callback: Callable[[], object]
) -> None:
    """Register a callback that ``release_scratch`` runs to clean up a resource referencing scratch data."""
    _release_callbacks.setdefault(spark.sparkContext.applicationId, []).append(callback)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for output that must stay readable until ``release_scratch``."""
    return ScratchFolder(spark, _get_application_folder(spark), label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that is valid until ``release_scratch``."""
    return Scratch(rows.sparkSession).keep(rows)


def materialize_for_step(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but inside a ``with Scratch`` block the table is deleted when the block exits."""
    return (_active_scratch.get() or Scratch(rows.sparkSession)).keep(rows)


class Scratch:
    """Temporary tables for one job step, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ScratchFolder(spark, _get_application_folder(spark), "step")
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        self._token = _active_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _active_scratch.reset(self._token)
        self.release()

    def release(self) -> None:
        """Delete the tables immediately. DataFrames that read them become invalid."""
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and return a DataFrame that reads them back."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.options(**COMPRESSED_WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``keep``, but also compute the aggregate ``metrics`` in the same pass over the rows."""
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
        return self.keep(rows.observe(observation, *metric_exprs)), observation.get
