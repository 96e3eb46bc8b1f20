"""Track which landed files have been processed, so that new and modified files can be detected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wagelake import schemas
from wagelake.operators.columns import conform_to_schema
from wagelake.operators.versions import get_latest_records
from wagelake.schemas import BOOLEAN, INT, LONG, TEXT
from wagelake.sinks.layout import Layout
from wagelake.sinks.warehouse import Warehouse

_FILE_SIGNATURE_COLUMNS = ["size", "modified"]


class Bookmark:
    """Tracks the input files of each numbered job execution (``start``) and whether it was committed.

    ``extra_columns`` defines additional per-file metadata that the job stores.
    """

    def __init__(self, warehouse: Warehouse, name: str, **extra_columns: DataType):
        schema = schemas.schema(
            path=TEXT,
            size=LONG,
            modified=LONG,
            **extra_columns,
            committed=BOOLEAN,
            start=INT,
        )
        self.table = warehouse.table(f"{name}_bookmark", Layout(schema, ("start",)))

    def next_start(self) -> int:
        """Return the next execution number. An interrupted execution is not recorded, so a retry reuses its number."""
        return (
            max(
                (
                    int(number)
                    for (number,) in self.table.layout.below(self.table.folder)
                ),
                default=0,
            )
            + 1
        )

    def taken(self) -> DataFrame:
        """Return the latest committed record for each file."""
        return get_latest_records(
            self.table.read().filter("committed"), ["path"], ["start"]
        ).drop("committed", "start")

    def pending(self, files_df: DataFrame) -> DataFrame:
        """Return the files that were never committed, or whose size or modification time has since changed."""
        return files_df.join(
            self.taken(), ["path", *_FILE_SIGNATURE_COLUMNS], "left_anti"
        )

    def record(
        self, files_df: DataFrame, execution_number: int, *, committed: bool
    ) -> None:
        status_columns = {
            "committed": F.lit(committed),
            "start": F.lit(execution_number),
        }
        self.table.write(
            conform_to_schema(
                files_df.withColumns(status_columns), self.table.layout.schema
            )
        )
