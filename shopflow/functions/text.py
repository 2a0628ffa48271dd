"""Tokens for keyword search over product names.

Text is lower-cased, then split into single Han characters and maximal runs of
other letters and digits; everything else separates.  Product names mix
Chinese and Latin text without spaces, so splitting on white space would not
find ``手机`` inside ``云岚Play手机``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column | str) -> Column:
    """Array of tokens, left to right with repeats; null for null text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
