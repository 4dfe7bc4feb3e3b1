"""Time arithmetic that is independent of the session time zone.

Trade times are wall-clock values (TIMESTAMP_NTZ). `timestampdiff` and `date_trunc` convert them
through the session time zone, which shifts values that fall in a daylight saving gap, so this
module uses subtraction. Feed times are instants, so their local date needs an explicit time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(seconds: float) -> int:
    """Convert a duration in seconds to whole microseconds."""
    return round(seconds * SECOND)


def micros_between(start: str, end: str) -> Column:
    """Return `end - start` in microseconds. Integer math is much faster than a decimal cast."""
    interval = f"(({end}) - ({start}))"
    seconds = f"CAST({interval} AS BIGINT)"
    fraction = f"({interval} - CAST({seconds} AS INTERVAL SECOND))"
    return F.expr(f"{seconds} * {SECOND} + CAST({fraction} * {SECOND} AS BIGINT)")


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return micros_between(start, end) / SECOND


def ntz_to_micros(timestamp_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 1970-01-01 00:00."""
    return micros_between(_NTZ_EPOCH, timestamp_ntz)


def micros_to_ntz(micros: str) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ; the inverse of `ntz_to_micros`."""
    return F.expr(f"{_NTZ_EPOCH} + INTERVAL 1 MICROSECOND * ({micros})")


def floor_div(value: str, width: int) -> Column:
    """Return the bucket index of a non-null value. Flooring keeps pre-1970 buckets equally wide."""
    return F.expr(_floor_div_sql(value, width))


def explode_buckets(low: str, high: str, width: int) -> Column:
    """Generate one row for each bucket that overlaps the range from `low` to `high`."""
    return F.expr(
        f"explode(sequence({_floor_div_sql(low, width)}, {_floor_div_sql(high, width)}))"
    )


def time_bucket(timestamp_ntz: str, seconds: float) -> Column:
    """Return the start of the tumbling window containing a TIMESTAMP_NTZ, or null if it is null."""
    # Spark drops rows whose window time is null, so coalesce to a placeholder.
    bucket = F.window(
        F.expr(f"coalesce({timestamp_ntz}, {_NTZ_EPOCH})"), f"{seconds} seconds"
    )
    return F.when(F.expr(f"{timestamp_ntz} IS NOT NULL"), bucket.start)


def floor_timestamp(timestamp: str, width: int) -> Column:
    """Floor a timestamp to a multiple of `width` microseconds."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {width}L))")


def local_hour(timestamp: str, zone: str) -> Column:
    """Truncate a timestamp to the hour in `zone`, allowing for fractional-hour UTC offsets."""
    micros_past_hour = f"pmod({_local_micros_sql(timestamp, zone)}, {HOUR}L)"
    return F.expr(f"timestamp_micros(unix_micros({timestamp}) - {micros_past_hour})")


def local_date(timestamp: str, zone: str) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    return F.expr(_local_date_sql(timestamp, zone))


def day_key(timestamp: str, zone: str) -> Column:
    """Return the calendar date of a timestamp in `zone` as a yyyyMMdd integer."""
    return F.expr(f"int(replace(string({_local_date_sql(timestamp, zone)}), '-', ''))")


def _floor_div_sql(value: str, width: int) -> str:
    # Make the column non-nullable so downstream joins don't add a null check that re-evaluates it.
    return f"coalesce((({value}) - pmod({value}, {width}L)) div {width}L, 0)"


def _local_micros_sql(timestamp: str, zone: str) -> str:
    return f"unix_micros(from_utc_timestamp({timestamp}, '{zone}'))"


def _local_date_sql(timestamp: str, zone: str) -> str:
    seconds = f"unix_seconds(from_utc_timestamp({timestamp}, '{zone}'))"
    return f"date_from_unix_date(CAST(floor({seconds} / {DAY // SECOND}) AS INT))"
