"""UTC time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Options for Spark's text formats, which would otherwise truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# The platform's timestamp format: 'Mon Mar 04 09:15:02 +0000 2024'.
WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
_MINUTE_SECOND_PATTERN = "[0-5][0-9]"
_CREATED_AT_PATTERN = (
    rf"\A(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) [0-9]{{2}} "
    rf"{_HOUR_PATTERN}:{_MINUTE_SECOND_PATTERN}:{_MINUTE_SECOND_PATTERN} [+-]{_HOUR_PATTERN}{_MINUTE_SECOND_PATTERN} (?!0000)[0-9]{{4}}\z"
)


def time_bucket_index(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned bucket that contains `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket that contains `timestamp`."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def parse_created_at(created_at: Column) -> Column:
    """Parse a `created_at` string as a timestamp. Return null for an invalid format or date."""

    def int_at(position: int, length: int = 2) -> Column:
        return F.substring(created_at, position, length).try_cast("int")

    month = F.find_in_set(F.substring(created_at, 5, 3), F.lit(",".join(MONTHS)))
    wall_clock = F.try_make_timestamp(
        int_at(27, 4),
        month,
        int_at(9),
        int_at(12),
        int_at(15),
        int_at(18),
        F.lit("UTC"),
    )
    offset_sign = F.when(F.substring(created_at, 21, 1) == "-", -1).otherwise(1)
    offset = offset_sign * (int_at(22) * HOUR + int_at(24) * MINUTE)
    timestamp = F.timestamp_seconds(F.unix_seconds(wall_clock) - offset)
    return F.when(created_at.rlike(_CREATED_AT_PATTERN), timestamp)
