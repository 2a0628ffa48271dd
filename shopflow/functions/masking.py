"""Masking of personal data in orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eleven ASCII digits: keep three, hide four, keep four.
PHONE_PATTERN = r"([0-9]{3})[0-9]{4}([0-9]{4})"
PHONE_REPLACEMENT = "$1****$2"
NAME_STARS = "***"


def mask_name(name: Column | str) -> Column:
    """First character (code point) of the name followed by three stars; null stays null."""
    col = F.col(name) if isinstance(name, str) else name
    return F.concat(F.substring(col, 1, 1), F.lit(NAME_STARS))


def mask_phone(phone: Column | str) -> Column:
    """Star the middle four digits of every non-overlapping run of eleven digits."""
    col = F.col(phone) if isinstance(phone, str) else phone
    return F.regexp_replace(col, PHONE_PATTERN, PHONE_REPLACEMENT)
