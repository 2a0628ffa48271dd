"""UTC time columns that do not depend on the session time zone.

Days and hours are computed from the instant's microseconds since the epoch,
so a job gives the same ``log_date`` whatever ``spark.sql.session.timeZone``
says.  The arithmetic stays in generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (floor)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Two-digit UTC hour (00 to 23) of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    hour = F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_start(day: dt.date | str) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``; used for range filters that reach the scan."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    micros = int((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))
