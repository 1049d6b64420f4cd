"""Date and duration expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, substring, when

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def parse_date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    return when(
        text.rlike(_DATE_PREFIX_PATTERN), substring(text, 1, 10).try_cast("date")
    )


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return fractional milliseconds between TIMESTAMP_NTZ values, or null if ``end < start``."""
    return when(
        end >= start, ((end - start).cast("decimal(18,6)") * 1000).cast("double")
    )


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would apply the session time zone."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))
