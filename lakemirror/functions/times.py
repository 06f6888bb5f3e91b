"""UTC calendar arithmetic on timestamps. Results never depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def _floor_div(dividend: str, divisor: int) -> str:
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def epoch_micros(moment: datetime) -> int:
    return (moment - _EPOCH) // timedelta(microseconds=1)


def now_micros() -> int:
    return epoch_micros(datetime.now(UTC))


def instant(moment: datetime) -> str:
    """Convert a timezone-aware datetime to a SQL timestamp literal."""
    return f"timestamp_micros({epoch_micros(moment)})"


def utc_day(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(int({_floor_div(f'unix_seconds({timestamp})', _SECONDS_PER_DAY)}))"
    )


def utc_week(timestamp: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def floor_to_interval(timestamp: str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of `seconds` since the Unix epoch."""
    return expr(
        f"timestamp_seconds({_floor_div(f'unix_seconds({timestamp})', seconds)} * {seconds})"
    )


def next_interval_boundary(timestamp: str, seconds: int) -> Column:
    """Return the first multiple of `seconds` since the Unix epoch that is strictly after the timestamp."""
    return expr(
        f"timestamp_seconds(({_floor_div(f'unix_seconds({timestamp})', seconds)} + 1) * {seconds})"
    )


def micros_between(start: str, end: str) -> Column:
    return expr(f"unix_micros({end}) - unix_micros({start})")


def millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    return expr(_floor_div(f"unix_micros({end}) - unix_micros({start})", 1000))
