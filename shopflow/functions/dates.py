"""Date parsing and age arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_date(text: Column | str) -> Column:
    """Date of text that is exactly a valid ``yyyy-MM-dd``; null otherwise."""
    col = _col(text)
    return F.when(col.rlike(ISO_DATE), col.try_cast("date"))


def has_datetime_prefix(text: Column | str) -> Column:
    """True when text starts with a valid ``yyyy-MM-dd HH:mm:ss``."""
    col = _col(text)
    head = F.substring(col, 1, 19)
    return F.coalesce(col.rlike(ISO_DATETIME_PREFIX) & head.try_cast("timestamp_ntz").isNotNull(),
                      F.lit(False))


def age_in_365_day_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole 365-day years from birthday to as_of, truncated toward zero."""
    days = F.datediff(_col(as_of), _col(birthday))
    return (days / F.lit(365)).cast("int")
