"""Timestamp arithmetic in UTC.

Spark's date functions and intervals use the session time zone. These helpers use epoch
microseconds instead, so results do not depend on the time zone or daylight saving time.
"""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# How long a subdivision's schedule stays fresh.
REFRESH_INTERVAL = timedelta(weeks=1)

# Default run timestamp, fixed so that runs are reproducible. The CLI passes the current time
# instead.
DEFAULT_CLOCK = datetime(2024, 1, 31, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

logger = logging.getLogger(__name__)


def resolve_run_time(now: datetime | None) -> datetime:
    """Return ``now`` if given; otherwise log a warning and return the fixed ``DEFAULT_CLOCK``."""
    if now is None:
        logger.warning(
            "No clock was given, so this run takes it to be %s.", DEFAULT_CLOCK
        )
    return now or DEFAULT_CLOCK


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def instant(moment: datetime) -> Column:
    """Convert ``moment`` to a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by exactly ``offset``."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def count_whole_intervals(microseconds: Column, interval: timedelta) -> Column:
    """Return the floor of ``microseconds / interval``, using exact integer arithmetic."""
    interval_micros = F.lit(to_micros(interval))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, interval_micros), interval_micros
    )


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``time``, counting buckets of size ``width`` from the epoch."""
    return count_whole_intervals(F.unix_micros(time), width)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return F.trunc(utc_date(time), "week")


def is_refresh_due(
    refreshed_at: Column, now: Column, interval: timedelta = REFRESH_INTERVAL
) -> Column:
    """Check whether a subdivision's last refresh is null or strictly older than ``interval``."""
    return refreshed_at.isNull() | (refreshed_at < shift_timestamp(now, -interval))


def naive_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a timezone-naive value to a timestamp, interpreting it as UTC."""
    epoch_seconds = (
        timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("decimal(18, 6)")
    return F.timestamp_seconds(epoch_seconds)


def artifact_name(time: Column | str) -> Column:
    """Build a failed page's file name from ``time``: ``dom-error-20240205-070809-000123Z.html``."""
    micros_of_day = F.pmod(F.unix_micros(time), F.lit(to_micros(DAY)))
    return F.format_string(
        "dom-error-%s-%02d%02d%02d-%06dZ.html",
        F.replace(utc_date(time).cast("string"), F.lit("-")),
        count_whole_intervals(micros_of_day, HOUR),
        count_whole_intervals(micros_of_day, timedelta(minutes=1)) % 60,
        count_whole_intervals(micros_of_day, timedelta(seconds=1)) % 60,
        micros_of_day % 1_000_000,
    )
