"""Time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (no zone conversion, whatever the session zone)."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, read off its wall-clock fields.

    ``timestamp_diff`` and casts to TIMESTAMP go through the session time
    zone; this stays zone-free, so day counts never shift across a DST change.
    """
    seconds = F.extract(F.lit("SECOND"), ts)  # seconds with their microsecond fraction
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def elapsed_micros(start: Column, end: Column) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (not calendar days)."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_fractional_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` with fractions, at microsecond precision."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions kept; negative when ``end`` precedes ``start``."""
    return elapsed_micros(start, end) / F.lit(1e6)


def add_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic on the first day of a month."""
    total = ts.year * 12 + (ts.month - 1) + months
    return ts.replace(year=total // 12, month=total % 12 + 1)


def cutoff_of(latest: dt.datetime, months_back: int = 1) -> dt.datetime:
    """The snapshot cutoff: ``latest`` truncated to its month, less ``months_back`` months, less one day.

    The result is the midnight that starts the last day of an earlier month.
    """
    month_start = latest.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return add_months(month_start, -months_back) - dt.timedelta(days=1)


def horizon_end(cutoff: dt.datetime, days: int = 45) -> dt.datetime:
    """End of the label window: ``days`` periods of 24 hours after the cutoff."""
    return cutoff + dt.timedelta(days=days)
