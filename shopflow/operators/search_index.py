"""A stored inverted index over the product names of each day's sale rows.

For every word of a day the index lists the rows that hold it, with how often it occurs there and the length of
the name.  It is partitioned by day and by a hash of the word, so a search reads the entries of its keyword's
words and one row of totals, not the day's sales.  Hits and scores are those of ``search.rank_hits``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import tokens
from shopflow.operators.search import K1, B, keyword_tokens
from shopflow.sources.sinks import write_partitions

WORD_PARTS = 32
HIT_COLUMNS = ["order_id", "order_detail_id", "sku_name"]


def _word_part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_PARTS)).cast("int")


def write_search_index(sales: DataFrame, path: str) -> None:
    """Index all days in ``sales`` under ``path``; a day that was indexed before is replaced."""
    words = sales.select("dt", *HIT_COLUMNS, F.coalesce(tokens("sku_name"), F.array().cast("array<string>")).alias("words"))
    totals = words.groupBy("dt").agg(F.count("*").alias("n_rows"), F.avg(F.size("words").cast("double")).alias("mean_length"))
    entries = words.select("*", F.explode(F.array_distinct("words")).alias("word")).select(
        "dt", "word", *HIT_COLUMNS, F.size("words").alias("length"),
        F.size(F.filter("words", lambda w: w == F.col("word"))).alias("times"))
    # Every part of an indexed day gets at least this entry, which replaces what the part held before.
    marks = totals.select("dt", F.explode(F.sequence(F.lit(0), F.lit(WORD_PARTS - 1))).alias("part"))
    write_partitions(entries.withColumn("part", _word_part("word")).unionByName(marks, allowMissingColumns=True),
                     f"{path}/words", ["dt", "part"])
    write_partitions(totals, f"{path}/days", ["dt"])


def find_hits(spark: SparkSession, path: str, day: dt.date, keyword: str | None) -> DataFrame:
    """The day's rows that share a word with the keyword, with their BM25 score."""
    asked = spark.range(1).select(keyword_tokens(keyword).alias("words"))
    parts = asked.select(F.explode("words").alias("word")).select("word", _word_part("word")).collect()
    on_day = F.col("dt") == F.lit(day)
    total = spark.read.parquet(f"{path}/days").where(on_day).first()
    n_rows, mean_length = (float(total["n_rows"]), total["mean_length"]) if total else (0.0, 1.0)
    entries = spark.read.parquet(f"{path}/words").where(
        on_day & F.col("part").isin([p for _, p in parts]) & F.col("word").isin([w for w, _ in parts]))
    frequency = entries.groupBy("word").agg(F.count("*").cast("double").alias("df"))
    weight = F.log(1 + (n_rows - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("times") + K1 * (1 - B + B * F.col("length") / mean_length)
    # One row per word of the keyword, so the frequencies are always small.
    return (entries.join(F.broadcast(frequency), "word").groupBy(*HIT_COLUMNS)
            .agg(F.round(F.sum(weight * F.col("times") * (K1 + 1) / norm), 6).alias("score")))
