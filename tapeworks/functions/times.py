"""UTC time arithmetic.

All calculations use epoch microseconds, because ``date_trunc``, ``to_date`` and interval addition
depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tapeworks.market import ONE_DAY, ONE_HOUR, ONE_MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def as_utc(dt: datetime | None) -> datetime:
    """Return a timezone-aware datetime, treating a naive ``dt`` as UTC and None as now."""
    if dt is None:
        return datetime.now(UTC)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert ``dt`` to a timestamp literal, interpreting it with :func:`as_utc`."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - _EPOCH)))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of its period of length ``interval``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def floor_minute(time: Column | str) -> Column:
    """Truncate ``time`` to the minute."""
    return floor_time(time, ONE_MINUTE)


def floor_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the UTC hour."""
    return floor_time(time, ONE_HOUR)


def period_number(time: Column | str, interval: timedelta) -> Column:
    """Count the whole periods of length ``interval`` between the epoch and ``time``."""
    return call_function(
        "div", unix_micros(floor_time(time, interval)), lit(to_micros(interval))
    )


def period_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp for a period ``index`` from :func:`period_number`."""
    return timestamp_micros(index.cast("long") * to_micros(interval))


def add_periods(
    time: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Add ``periods * interval`` to ``time``."""
    return timestamp_micros(
        unix_micros(time) + lit(to_micros(interval)).cast("long") * periods
    )


def time_range(start: Column | str, end: Column | str, interval: timedelta) -> Column:
    """Return an array of timestamps ``interval`` apart in ``[start, end)``, or null if empty."""
    first = unix_micros(start)
    last = unix_micros(end) - 1
    epoch_micros = sequence(first, last, lit(to_micros(interval)))
    return when(first <= last, transform(epoch_micros, lambda x: timestamp_micros(x)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_number(time, ONE_DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return pmod(period_number(time, ONE_HOUR), lit(24)).cast("int")


def lookback_bounds(
    as_of: Column, interval: timedelta, length: Column | int, skip: int = 0
) -> tuple[Column, Column]:
    """Return the bounds ``[start, end)`` of ``length`` completed periods before ``as_of``.

    The latest ``skip`` completed periods are excluded, since their bars may still be open.
    """
    end = add_periods(floor_time(as_of, interval), -interval, skip)
    return add_periods(end, -interval, length), end
