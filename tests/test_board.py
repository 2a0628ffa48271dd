"""The chain from raw logs and changes to the day board: batch result, restarts, topics and copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shopflow.sources.sinks import drop_taken, mark_taken
from tests.compare import diff


@pytest.mark.parametrize("positions", [[0, 1, 7, 8, 32767, 32768, 10**12], [-1, -32768, 5]])
def test_taken_positions_are_left_out_by_other_batches_only(spark, scratch, positions):
    part = F.lit("a")
    rows = spark.createDataFrame([(p,) for p in positions], "position long")
    mark_taken(rows, f"{scratch}/taken", part, "position", 1)
    more = rows.unionAll(rows.select(F.col("position") + 2))
    left = {r.position for r in drop_taken(more, f"{scratch}/taken", part, "position", 2).collect()}
    assert left == {p + 2 for p in positions} - set(positions)
    assert drop_taken(more, f"{scratch}/taken", part, "position", 1).count() == 2 * len(positions)
