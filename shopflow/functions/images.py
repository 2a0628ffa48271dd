"""Access to change-feed row images.

A row image is ``array<struct<name, value>>`` listing every column of the
changed row with its text value.  When a column name repeats in one image the
last occurrence wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_value(image: Column | str, name: str) -> Column:
    """Text value of column ``name`` in the image (last occurrence), null when absent."""
    col = F.col(image) if isinstance(image, str) else image
    matches = F.filter(col, lambda e: e["name"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def image_entries(image: Column | str) -> Column:
    """The image without earlier duplicates of a name and without unnamed entries."""
    col = F.col(image) if isinstance(image, str) else image
    return F.filter(
        col,
        lambda e, i: e["name"].isNotNull()
        & ~F.exists(F.slice(col, i + 2, F.greatest(F.size(col), F.lit(1))),
                    lambda later: later["name"] == e["name"]),
    )


def image_payload(image: Column | str) -> Column:
    """JSON object of column name to text value; SQL NULL becomes JSON null."""
    return F.to_json(F.map_from_entries(image_entries(image)))
