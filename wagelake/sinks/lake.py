"""The analytical lake: pseudonymized employee records partitioned by hire year, hire month and department."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal
from wagelake.operators.columns import conform_to_schema, pseudonymize
from wagelake.sinks.layout import Layout

PARTITION_COLUMNS = ("year", "month", "dept")


def lake_layout(data_schema: StructType) -> Layout:
    partition_types = {"year": schemas.INT, "month": schemas.INT, "dept": schemas.TEXT}
    return Layout(
        schemas.schema(data_schema, **partition_types),
        PARTITION_COLUMNS,
        segmented=True,
    )


# ``last_run`` is the number of the delivery that wrote a row, and null after a full load.
LAKE = lake_layout(
    schemas.schema(schemas.ENRICHED, last_run=schemas.INT, written_at=schemas.TIMESTAMP)
)


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``dept``. Rows without a hire date get a null year and month."""
    return df.withColumns(
        {
            "year": F.year("hiredate"),
            "month": F.month("hiredate"),
            "dept": F.col("deptid"),
        }
    )


def as_lake_rows(
    enriched_df: DataFrame,
    written_at: datetime | None,
    layout: Layout = LAKE,
    *,
    masked: bool = True
) -> DataFrame:
    """Mask PII and add the partition columns and write timestamp. If ``written_at`` is None, rows keep their own.

    Use ``masked=False`` only for a merge that applies the masking itself.
    """
    timestamped_df = (
        enriched_df.withColumn("written_at", timestamp_literal(written_at))
        if written_at
        else enriched_df
    )
    return conform_to_schema(
        with_partition_columns(
            pseudonymize(timestamped_df) if masked else timestamped_df
        ),
        layout.schema,
    )
