"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a lambda, a plain column expression is computed again for every array element; a
    lambda variable is not.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space; none for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def covered_positions(runs: Column) -> Column:
    """How many positions the runs cover together; ``runs`` holds (start, size) structs by ascending start."""
    return F.aggregate(
        runs, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda seen, run: F.struct(
            (seen["total"] + F.greatest(F.lit(0), run["start"] + run["size"] - F.greatest(seen["end"], run["start"])))
            .alias("total"),
            F.greatest(seen["end"], run["start"] + run["size"]).alias("end")),
        lambda seen: seen["total"])
