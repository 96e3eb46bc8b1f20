"""Date and time helpers. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelake.functions.text import to_column


def parse_leading_date(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, returning null if it is missing or invalid.

    A plain cast is too lenient: it also accepts ``2019`` and ``2019-7`` as dates.
    """
    return F.regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | str) -> Column:
    """Return a timestamp literal that is unaffected by the session or system time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def period_start(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Truncate a timestamp to the start of its tumbling window of ``period_seconds``.

    Windows are aligned to midnight, so ``period_seconds`` should divide a day evenly.
    """
    timestamp = to_column(timestamp)
    second_of_day = (
        F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.floor(F.second(timestamp))
    )
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + seconds_interval(second_of_day - second_of_day % period_seconds)
