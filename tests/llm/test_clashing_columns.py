"""Filters keep tables whose columns have the names that the filters use themselves.  All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.llm import decontamination, line_dedup, quality, similarity_join

CLASHING = ("place", "repeat_starts", "hit", "later_id", "n_removed_lines", "component_id", "key", "body", "doc")


def test_filters_keep_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, f"{text}\na\nb\nc"), (2, f"{text}\na\nb\nc"), (3, "x\na\nb\nc"), (4, " ".join(f"other{i}" for i in range(70)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(7).alias(name) for name in CLASHING])
    items = spark.createDataFrame([(1, " ".join(f"other{i}" for i in range(12)))], "item_id long, text string")

    def ids(table):
        assert table.columns == docs.columns and table.where("key <> 7").count() == 0
        return sorted(r.doc_id for r in table.collect())

    assert ids(decontamination.remove_contaminated(docs, items)) == [1, 2, 3]
    assert ids(similarity_join.keep_one_per_component(docs)) == [1, 3, 4]
    assert ids(quality.keep_good_documents(docs)) == [1, 2, 4]
    cut = line_dedup.remove_repeated_lines(docs)
    assert sorted(cut.columns) == sorted(docs.columns)
    assert {r.doc_id: r.n_removed_lines for r in cut.collect()} == {1: 0, 2: 4, 3: 3, 4: 0}
