"""Detect new and modified deliveries using only the landed files and the bookmark.

A delivery consists of all its rows across the landed files. It may span many files, and a file may contain many
deliveries. The bookmark stores a row count and an order-independent checksum per file and delivery. Change
detection therefore reads only new and modified files, and rewriting a file does not reprocess deliveries
whose rows are unchanged.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from wagelake import schemas
from wagelake.schemas import INT, LONG, TEXT
from wagelake.scratch import Scratch
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.bookmark import Bookmark
from wagelake.sources.tables import FILE, UNREADABLE, Source

EXPORT_RUN, _UPDATES_RUN = "export", "updates-"

_RUN_SUMMARY_SCHEMA = schemas.schema(
    run=TEXT, delivery=INT, rows=LONG, checksum=DecimalType(38, 0)
)


def run_name(delivery: int | None) -> str:
    return EXPORT_RUN if delivery is None else f"{_UPDATES_RUN}{delivery}"


class SourceSnapshot:
    """A snapshot of the files in ``sources``. ``pending`` counts the new and modified files; call ``read`` first."""

    def __init__(
        self, warehouse: Warehouse, sources: Sequence[Source], scratch: Scratch
    ):
        self._sources, self._scratch = sources, scratch
        self._bookmark = Bookmark(
            warehouse, "delivery", parts=ArrayType(_RUN_SUMMARY_SCHEMA)
        )
        files_df = reduce(
            DataFrame.union, (source.files(warehouse.spark) for source in sources)
        )
        processed_df = self._bookmark.taken().select(
            "path", F.struct("size", "modified").alias("stamp"), "parts"
        )
        is_pending = ~F.col("stamp").eqNullSafe(F.struct("size", "modified"))
        self._files, metrics = scratch.keep_and_measure(
            files_df.join(processed_df, "path", "left").withColumn(
                "pending", is_pending
            ),
            pending=F.count_if("pending"),
        )
        self.pending: int = metrics["pending"]
        # A retry of an interrupted job reuses the same number.
        self._number = self._bookmark.next_start()
        self.name = f"ingest-{self._number}"
        self._landed = self._tallied = None

    def read(self) -> tuple[DataFrame, int]:
        """Scan the pending files once and return their rows and the number of malformed lines."""
        pending_df = self._files.filter("pending").select("path", "size", "modified")
        self._landed, metrics = self._scratch.keep_and_measure(
            self._scan(pending_df), unreadable=F.count(UNREADABLE)
        )
        summaries = self._landed.filter(F.col("run").isNotNull()).groupBy(
            F.col(FILE).alias("path"), "run", "delivery"
        )
        summaries = summaries.agg(
            F.count("*").alias("rows"), F.sum(_row_hash()).alias("checksum")
        )
        by_file_df = summaries.groupBy("path").agg(
            F.collect_list(F.struct(*_RUN_SUMMARY_SCHEMA.names)).alias("parts")
        )
        self._tallied = self._scratch.keep(pending_df.join(by_file_df, "path", "left"))
        return self._landed, metrics["unreadable"]

    def deliveries(self) -> list[Row]:
        """Return ``run``, ``delivery`` and ``fingerprint`` for each delivery that is or was in a pending file.

        The fingerprint covers all current files. It is None if they contain no rows for the delivery.
        """
        previous_df = self._files.select(
            F.inline("parts"), ~F.col("pending"), "pending"
        )
        summaries_df = previous_df.union(
            self._tallied.select(F.inline("parts"), F.lit(True), F.lit(True))
        )
        totals = (
            F.sum(F.when(F.col("current"), F.col(name))).cast("string")
            for name in ("rows", "checksum")
        )
        fingerprint = F.nullif(F.concat_ws(":", *totals), F.lit("")).alias(
            "fingerprint"
        )
        by_run = summaries_df.toDF(
            *_RUN_SUMMARY_SCHEMA.names, "current", "touched"
        ).groupBy("run", "delivery")
        return (
            by_run.agg(fingerprint, F.bool_or("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
            .collect()
        )

    def rows_of(self, runs: Collection[str]) -> DataFrame:
        """Return all rows of the given deliveries, from both pending and previously processed files."""
        run_filter = F.col("run").isin(list(runs))
        new_df = self._landed.filter(run_filter)
        processed_files_df = self._files.filter(
            ~F.col("pending") & F.arrays_overlap("parts.run", F.lit(list(runs)))
        )
        return (
            new_df
            if processed_files_df.isEmpty()
            else new_df.union(
                self._scratch.keep(self._scan(processed_files_df).filter(run_filter))
            )
        )

    def commit(self) -> None:
        self._bookmark.record(self._tallied, self._number, committed=True)

    def _scan(self, files_df: DataFrame) -> DataFrame:
        """Read the given files from all sources. ``run`` is null for updates whose delivery cannot be parsed."""

        def scan_source(source: Source) -> DataFrame:
            if "delivery" in source.schema.names:
                delivery = F.col("delivery")
                run = F.concat(F.lit(_UPDATES_RUN), F.col("delivery").cast("string"))
            else:
                delivery = F.lit(None).cast("int")
                run = F.lit(EXPORT_RUN)
            columns = [*schemas.EMPLOYEE.names, FILE, UNREADABLE]
            return source.scan_files(files_df).select(
                *columns, delivery.alias("delivery"), run.alias("run")
            )

        return reduce(DataFrame.union, map(scan_source, self._sources))


def _row_hash() -> Column:
    """Hash the employee columns with a null indicator for each, because Spark's hash skips nulls."""
    columns = schemas.EMPLOYEE.names
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns)).cast(
        "decimal(28,0)"
    )
