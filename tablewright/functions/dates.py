"""Date and timestamp expressions that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col

SUNDAY, THURSDAY, SATURDAY = 1, 5, 7

# Reject year 0000, which is not a valid calendar year even though a cast accepts it.
_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(value: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse the leading ``YYYY-MM-DD`` date of a string or timestamp, or return null if invalid.

    If a ``pattern`` such as ``MM/dd/yyyy`` is given, parse the whole string in that format instead.
    """
    text = col(value).cast("string")
    if pattern is not None:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DAY), F.substring(text, 1, 10)).try_cast("date")


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(col(value).cast("date"), "month")


def start_of_day(date_str: str) -> Column:
    """Return midnight on a ``YYYY-MM-DD`` date as a timestamp without time zone."""
    return F.lit(date_str).cast("timestamp_ntz")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to UTC time, as a timestamp without time zone."""
    return start_of_day("1970-01-01") + col(seconds) * F.expr("INTERVAL 1 SECOND")
