"""Benchmark decontamination: find and remove training text that repeats test items.

Every run of ten consecutive words of a test item is a window; an item of fewer words is one
window of its own length.  The distinct windows are broadcast as the hash side of a join, and the
word windows of the documents probe it.  The join compares the whole window text, so a hit is
never a hash collision.

To spare most documents the full scan, a first pass probes only every sixth run of five words:
any ten-word window holds one of them whole.  A document without such a run has no window.

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.  A null text has no
words, and an item without words has no window.  Rows that repeat both id and text count as one
document; rows that repeat only the id are judged apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import bind, covered_positions, lower_ascii
from shopflow.session import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_CHARS = 100_000_000


def normal_words(text: Column) -> Column:
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


def _count_words(text: Column) -> Column:
    """The number of ``normal_words``, without lower-casing the text."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.size(F.filter(parts, lambda word: word != "")).cast("long")


def _windows(words: Column, size: int, step: int = 1) -> Column:
    """Every ``step``-th run of ``size`` words, joined by spaces; null if there are fewer words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(step)),
        lambda i: F.array_join(F.slice(words, i, size), " ")))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of the test items: ``window``, its ``size`` in words, and ``item_ids``."""
    sizes = range(1, WINDOW_WORDS)
    short = F.coalesce(*[F.when(F.size("words") == size, _windows(F.col("words"), size)) for size in sizes])
    return (
        items.select(F.col(item_id).alias("item_id"), normal_words(F.col(text)).alias("words"))
        .select("item_id", F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("size"),
                F.explode(F.coalesce(_windows(F.col("words"), WINDOW_WORDS), short)).alias("window"))
        .groupBy("window", "size").agg(F.collect_set("item_id").alias("item_ids")))


def _same_document(left: str, right: str) -> Column:
    """Whether two (id, text hash) structs name the same document; null ids equal each other."""
    return F.col(left).eqNullSafe(F.col(right))


def find_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with test windows: the struct ``hit`` (doc_id, text_hash), ``n_hit`` words and the ``item_ids``.

    The windows are broadcast while their text stays below ``MAX_BROADCAST_CHARS``; beyond it
    Spark plans the joins by its own size estimates.
    """
    windows = materialize(benchmark_windows(items), "benchmark-windows")
    stats = windows.agg(F.sum(F.length("window")), F.collect_set("size")).first()
    sizes = sorted(stats[1]) or [WINDOW_WORDS]
    spread = F.broadcast if (stats[0] or 0) <= MAX_BROADCAST_CHARS else (lambda table: table)
    texts = docs.select(F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc"),
                        F.col(text).alias("body"))

    def suspects(size: int) -> DataFrame:
        part = (size + 1) // 2
        parts = windows.where(F.col("size") == size).select(
            F.explode(bind(F.split("window", " "), lambda w: _windows(w, part))).alias("part")).distinct()
        runs = bind(normal_words(F.col("body")), lambda w: _windows(w, part, size - part + 1))
        return texts.select("doc", F.explode(runs).alias("part")).join(spread(parts), "part", "left_semi").select("doc")

    def scan(size: int) -> DataFrame:
        found = bind(normal_words(F.col("body")), lambda w: _windows(w, size))
        return suspected.select("doc", F.lit(size).alias("size"), F.posexplode(found).alias("start", "window"))

    suspect = reduce(DataFrame.unionAll, map(suspects, sizes)).distinct().withColumnRenamed("doc", "suspect")
    suspected = texts.join(suspect, _same_document("doc", "suspect"), "left_semi")
    scanned = reduce(DataFrame.unionAll, map(scan, sizes))
    found = scanned.join(spread(windows), ["window", "size"])
    return (
        found.groupBy(F.col("doc").alias("hit"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("runs"),
             F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .select("hit", covered_positions(F.col("runs")).alias("n_hit"), "item_ids"))


def judge_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its word count, hit words and the test items it repeats (null if none)."""
    counted = docs.select(
        F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc"),
        _count_words(F.col(text)).alias("n_words"))
    return counted.join(find_hits(docs, items, doc_id, text), _same_document("doc", "hit"), "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), "item_ids")


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any test window, with all their columns."""
    key = F.struct(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_hash"))
    hits = find_hits(docs, items, doc_id, text)
    return docs.join(hits, key.eqNullSafe(hits["hit"]), "left_anti")
