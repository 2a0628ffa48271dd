"""Line deduplication by overlapping windows of three lines.

Three consecutive lines form a window.  A window that occurs again, in the same or another
document, stays where it occurs first (by document id, then position) and loses its lines
everywhere else.  Overlapping windows merge, so a long repeated passage goes as a whole.
Single repeated lines, such as headings, stay.

A window without any word is never a repeat, nor is one that overlaps its own first occurrence.
Texts of fewer than three lines and null texts stay as they are.  Rows that repeat both id and
text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import SPACES, bind

WINDOW_LINES = 3


def _window_hashes(lines: Column) -> Column:
    """Two independent 64-bit hashes per window; null for a window without words."""
    def hashes(i: Column) -> Column:
        window = [F.get(lines, i + k) for k in range(WINDOW_LINES)]
        return F.when(F.btrim(F.concat(*window), F.lit(SPACES)) != "", F.struct(
            F.xxhash64(*window).alias("a"), F.xxhash64(*reversed(window)).alias("b")))

    return F.when(F.size(lines) >= WINDOW_LINES,
                  F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), hashes))


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with later occurrences: ``doc_id``, ``text_hash`` and the ascending ``starts`` of their windows."""
    windows = (
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                    F.posexplode(bind(F.split(text, "\n"), _window_hashes)).alias("start", "hash"))
        .where("hash is not null").select(F.struct("doc_id", "text_hash", "start").alias("place"), "hash.a", "hash.b"))
    first = windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    apart = (~F.col("place.doc_id").eqNullSafe(F.col("first.doc_id"))
             | (F.col("place.text_hash") != F.col("first.text_hash"))
             | (F.col("place.start") >= F.col("first.start") + WINDOW_LINES))
    return (
        windows.join(first, ["a", "b"]).where(apart)
        .groupBy("place.doc_id", "place.text_hash").agg(F.sort_array(F.collect_set("place.start")).alias("starts")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated lines cut from the text, and ``n_removed_lines`` as a last column, which replaces one of that name.

    A document of which every line is a repeat keeps its row with an empty text.
    """
    repeats = find_repeats(docs, doc_id, text).select(
        F.struct("doc_id", "text_hash").alias("place"), F.col("starts").alias("repeat_starts"))
    key = F.struct(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"))

    starts = repeats["repeat_starts"]

    def kept(lines: Column, starts: Column) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + WINDOW_LINES - 1))))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        return F.transform(left, lambda i: F.get(lines, i))

    lines_left = bind(F.split(docs[text], "\n"), lambda lines: kept(lines, starts))
    joined = docs.join(repeats, key.eqNullSafe(repeats["place"]), "left")
    return joined.select(
        *[F.when(starts.isNull(), docs[c]).otherwise(F.array_join(lines_left, "\n")).alias(c)
          if c == text else docs[c] for c in docs.columns if c != "n_removed_lines"],
        F.when(starts.isNull(), 0)
        .otherwise(F.size(F.split(docs[text], "\n")) - F.size(lines_left)).cast("long").alias("n_removed_lines"))
