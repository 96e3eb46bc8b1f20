"""Streaming state that is appended per micro-batch and merged on read.

Each micro-batch appends only its own entries, so the cost of an append does not grow with the state.
A replayed micro-batch overwrites its own partitions. Earlier batches are compacted in tiers, sixteen at
a time, so write amplification is logarithmic and the partition count stays low.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal
from wagelake.operators.joins import join_on
from wagelake.sinks.layout import Layout
from wagelake.sinks.warehouse import Warehouse

# An inclusive (start, end) range in epoch seconds.
TimeRange = tuple[int, int]

_FOLDED_AT_ONCE = 16
_MOST_PERIODS = 32
_EPOCH = date(1970, 1, 1)
_DAY = 24 * 3600


def epoch_second(time_col: str) -> Column:
    return F.timestamp_diff("SECOND", timestamp_literal(str(_EPOCH)), F.col(time_col))


def get_covering_time_ranges(
    rows: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> list[TimeRange]:
    """Return time ranges that cover the rows' timestamps, padded by ``before`` and ``after`` seconds.

    Collects one min/max pair per non-empty ten-minute bucket, then merges the closest ranges to cap
    their number. Merging can make a read return extra rows but never miss any.
    """
    seconds = epoch_second(time_col)
    bounds = (
        rows.groupBy(F.floor(seconds / 600))
        .agg(F.min(seconds), F.max(seconds))
        .collect()
    )
    bounds = sorted((start - before, end + after) for _, start, end in bounds)
    gaps = sorted(
        (current[0] - previous[1] for previous, current in zip(bounds, bounds[1:])),
        reverse=True,
    )
    merge_threshold = max(gaps[_MOST_PERIODS - 1 :] + [0])
    time_ranges: list[TimeRange] = []
    for start, end in bounds:
        if time_ranges and start - time_ranges[-1][1] <= merge_threshold:
            start = time_ranges.pop()[0]
        time_ranges.append((start, end))
    return time_ranges


def in_time_ranges(time_ranges: Sequence[TimeRange], column: Column) -> Column:
    return reduce(
        operator.or_,
        (column.between(*time_range) for time_range in time_ranges),
        F.lit(False),
    )


class Journal:
    """A log of entries with ``schema``, partitioned by micro-batch and by the date of the non-null ``time_col``.

    ``merges`` maps each measure column to its SQL aggregate (sum, min or max); all other columns are
    grouping keys. The catalog then exposes the merged rows as the view ``name`` and the raw entries as
    ``name_entries``. Without ``merges``, entries are not aggregated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        time_col: str,
        merges: Mapping[str, str] | None = None,
    ):
        self.columns = schema.names
        self.time = time_col
        self.merges = merges or {}
        self.keys = [column for column in schema.names if column not in self.merges]
        table_schema = schemas.schema(
            schema, epoch_second=schemas.LONG, batch_id=schemas.LONG, day=schemas.DATE
        )
        self.table = warehouse.table(
            f"{name}_entries" if merges else name,
            Layout(table_schema, ("batch_id", "day")),
        )
        if merges:
            view = f"{warehouse.database}.{name}"
            warehouse.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {view} AS {self._combining(self.table.name)}"
            )

    def append(self, entries: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's entries. Call this for every micro-batch, even an empty one, so compaction runs."""
        self._fold_earlier(batch_id)
        self.table.write(self._filed(entries, batch_id))

    def read(
        self,
        time_ranges: Sequence[TimeRange] | None = None,
        *,
        before_batch: int | None = None,
    ) -> DataFrame:
        """Read all rows, or only those in ``time_ranges``, pruning partitions and files outside them."""
        predicate = (
            F.lit(True) if before_batch is None else F.col("batch_id") < before_batch
        )
        if time_ranges is not None:
            date_ranges = [
                (_epoch_seconds_to_date(start), _epoch_seconds_to_date(end))
                for start, end in time_ranges
            ]
            predicate &= in_time_ranges(date_ranges, F.col("day")) & in_time_ranges(
                time_ranges, F.col("epoch_second")
            )
        return self._combined(self.table.read_where(predicate))

    def unseen(self, rows: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Deduplicate rows on ``keys`` against earlier micro-batches. Equal keys must have equal timestamps."""
        existing_df = self.read(
            get_covering_time_ranges(rows, self.time), before_batch=batch_id
        )
        return join_on(rows, existing_df.select(*keys), keys, "left_anti")

    def _combining(self, source: str) -> str:
        select_exprs = (
            f"{self.merges[c]}(`{c}`) AS `{c}`" if c in self.merges else f"`{c}`"
            for c in self.columns
        )
        return f"SELECT {', '.join(select_exprs)} FROM {source} GROUP BY {', '.join(f'`{key}`' for key in self.keys)}"

    def _combined(self, entries: DataFrame) -> DataFrame:
        if not self.merges:
            return entries.select(*self.columns)
        return entries.sparkSession.sql(self._combining("{entries}"), entries=entries)

    def _filed(self, entries: DataFrame, batch_id: int) -> DataFrame:
        pruning_columns = {
            "epoch_second": epoch_second(self.time),
            "day": F.col(self.time).cast("date"),
        }
        return entries.select(*self.columns).withColumns(
            pruning_columns | {"batch_id": F.lit(batch_id)}
        )

    def _fold_earlier(self, batch_id: int) -> None:
        num_batches = 1
        while batch_id and batch_id % (num_batches * _FOLDED_AT_ONCE) == 0:
            num_batches *= _FOLDED_AT_ONCE
        if num_batches == 1:
            return
        partitions_to_compact = {
            p
            for p in self.table.partitions()
            if batch_id - num_batches <= int(p[0]) < batch_id
        }
        if len({batch for batch, _ in partitions_to_compact}) > 1:
            entries = self.table.read_where(
                F.col("batch_id").between(batch_id - num_batches, batch_id - 1)
            )
            self.table.replace(
                self._filed(self._combined(entries), batch_id - 1),
                within=partitions_to_compact,
            )


class RetractableJournal(Journal):
    """A journal that supports retractions: entries have weight +1 or -1, and rows that sum to zero are dropped."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, time_col: str
    ):
        super().__init__(
            warehouse,
            name,
            schemas.schema(schema, weight=schemas.LONG),
            time_col,
            {"weight": "sum"},
        )

    def revision(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the entries that retract ``old`` and insert ``new``. Rows present in both cancel out."""
        retractions, inserts = (
            df.select(*self.keys, F.lit(weight).alias("weight"))
            for df, weight in ((old, -1), (new, 1))
        )
        return self._combined(retractions.union(inserts))

    def _combining(self, source: str) -> str:
        return f"{super()._combining(source)} HAVING sum(weight) <> 0"


def _epoch_seconds_to_date(seconds: int) -> date:
    return _EPOCH + timedelta(days=seconds // _DAY)
