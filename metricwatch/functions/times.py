"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?\z"


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def floor_micros(micros: Column, seconds: int) -> Column:
    """Round epoch microseconds down to a multiple of ``seconds``."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS))


def ceil_micros(micros: Column, seconds: int) -> Column:
    """Round epoch microseconds up to a multiple of ``seconds``."""
    return micros + F.pmod(-micros, F.lit(seconds * MICROS))


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_micros(floor_micros(F.unix_micros(time), seconds))


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_micros(ceil_micros(F.unix_micros(time), seconds))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def grid_between(first: Column, last: Column, seconds: int) -> Column:
    """Return the multiples of ``seconds`` in [first, last], all in epoch microseconds, or null if there are none."""
    start = ceil_micros(first, seconds)
    return F.when(
        start <= last, F.sequence(start, last, F.lit(seconds * MICROS).cast("bigint"))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(time, DAY)) / DAY).cast("int")
    )


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    day = utc_date(time)
    return F.date_sub(day, F.weekday(day))


def format_utc(time: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC; ``date_format`` only supports the session time zone."""
    return F.to_csv(F.struct(time), {"timestampFormat": pattern, "timeZone": "UTC"})


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, allowing a 'T' separator and fractional seconds; null if invalid."""
    return F.when(
        text.rlike(_ISO_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
