"""Text tables are stored compressed and read back as they were."""

from __future__ import annotations

from shopflow.sources.sinks import write_partitions


def test_text_is_stored_compressed(spark, tmp_path):
    path = str(tmp_path / "lines")
    write_partitions(spark.createDataFrame([("one", 1), ("two", 2)], "value string, part int"), path, ["part"], fmt="text")
    assert {file.suffix for file in (tmp_path / "lines").glob("part=*/part-*")} == {".gz"}
    assert sorted(tuple(row) for row in spark.read.text(path).collect()) == [("one", 1), ("two", 2)]
