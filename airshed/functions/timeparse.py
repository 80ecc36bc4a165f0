"""Time parsing for measurement timestamps.

Measurement times arrive as text such as ``2025-03-10T00:00:00.713Z``.  Only
that exact shape is accepted; the trailing ``Z`` is taken to mean UTC, so the
result never depends on the session time zone, and milliseconds are dropped.
Anything else (no milliseconds, an explicit offset, junk, empty text) parses
to NULL rather than failing the job, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss.SSSZ with exactly three fraction digits and a literal Z.
UTC_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch_seconds(text: Column) -> Column:
    """Whole epoch seconds of a ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text, else NULL.

    The pattern decides on the shape and its ``Z`` makes the cast read UTC; the
    cast rejects impossible calendar values (30 February, hour 24) with NULL
    and is several times as fast as parsing by a format.
    """
    return F.when(text.rlike(UTC_MILLIS_PATTERN), F.unix_seconds(text.try_cast("timestamp")))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP (an instant; shown in the session zone)."""
    return F.timestamp_seconds(seconds)


def hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding ``seconds``, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hour_number(seconds: Column) -> Column:
    """Hours since the epoch, ``floor(t / 3600)``."""
    return F.floor(seconds / SECONDS_PER_HOUR).cast("long")


def utc_day(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def day_number(seconds: Column) -> Column:
    """Days since the epoch, ``floor(t / 86400)``."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("long")
