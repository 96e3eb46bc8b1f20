"""Gap-based sessionization of time intervals, used for lookup sessions and alarm episodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.dates import seconds_interval


def with_session_start(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``started_at``, the start of the session that each interval belongs to.

    An interval continues a session if it starts at most ``gap_seconds`` after the previous one ended.
    Intervals should correspond to fixed time windows, so the row count per key is bounded by the time range.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    is_same_session = F.col(start_col) <= F.lag(end_col).over(
        window_spec
    ) + seconds_interval(gap_seconds)
    marked_df = df.withColumn(
        "started_at", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    return marked_df.withColumn("started_at", F.max("started_at").over(window_spec))
