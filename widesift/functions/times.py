"""Day and hour truncation for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval


def truncate_to_day(timestamp: Column) -> Column:
    """Return the date part of the timestamp."""
    return timestamp.cast("date")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in
    a daylight saving time gap.
    """
    midnight = truncate_to_day(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
