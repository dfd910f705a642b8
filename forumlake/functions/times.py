"""Time arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

Spark's `from_unixtime`, `date_trunc` and `timestampdiff` depend on the session time zone and shift around daylight
saving transitions. These helpers do not, so results are the same in any session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

from forumlake.functions import ColumnOrName, to_column
from forumlake.functions.numbers import floor_quotient

NANOS_PER_SECOND = 10**9
_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def duration(value: timedelta) -> Column:
    """Build an interval literal from a timedelta."""
    return expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    # Casting an interval truncates toward zero, so measure from year 1 to keep it non-negative.
    seconds_since_year_one = (to_column(timestamp) - moment(datetime.min)).cast(
        "bigint"
    )
    return seconds_since_year_one - (_EPOCH - datetime.min) // timedelta(seconds=1)


def epoch_nanos(value: datetime) -> int:
    """Convert a datetime to epoch nanoseconds, treating naive values as UTC."""
    aware_value = value if value.tzinfo else value.replace(tzinfo=UTC)
    return (
        (aware_value - _EPOCH.replace(tzinfo=UTC)) // timedelta(microseconds=1) * 1000
    )


def timestamp_to_nanos(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch nanoseconds."""
    seconds = (to_column(timestamp) - moment(_EPOCH)).cast("decimal(18,6)")
    return (seconds * NANOS_PER_SECOND).cast("bigint")


def nanos_to_timestamp(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return moment(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * floor_quotient(nanos, 1000)


def nanos_to_whole_second(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to the whole-second timestamp used in the bronze history table.

    The division uses double precision, so a value within about 100 ns of the next second rounds up to that second.
    """
    seconds = (to_column(nanos).cast("double") / float(NANOS_PER_SECOND)).cast("bigint")
    return moment(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds
