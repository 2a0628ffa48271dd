"""The shingles of all texts are counted, not those of some."""

from __future__ import annotations

from shopflow.llm import similarity_join as join


def test_every_text_counts(spark):
    bodies = [f"word{n} a b c d e f" for n in range(200)] + [None, ""]
    counts = join._count_shingles(spark.createDataFrame([(body,) for body in bodies], "body string").repartition(3))
    assert counts.sum() == sum(len(join.shingle_set(body)) for body in bodies)
    assert counts[join._cells(join.shingle_set("a b c d e"))[0]] >= 200
