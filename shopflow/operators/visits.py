"""Visits: a device's activity, split where it pauses for longer than thirty minutes.

Actions in the same half hour always belong to one visit, so they are summed up first.  What is then
put in order is one row per device and half hour, however busy the device is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.funnel import VIEW

PAUSE_MS = 30 * 60 * 1000


def device_visits(launches: DataFrame, events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per visit: when it began and ended, what was done, by how many accounts, and how many items were viewed.

    A pause of exactly ``pause_ms`` does not end a visit.
    """
    viewed = F.when(F.col("event_id") == VIEW, F.col("item_id"))
    actions = launches.select("mid", "uid", "ts", F.lit(1).alias("launch"), F.lit(None).cast("string").alias("item")).unionAll(
        events.select("mid", "uid", "ts", F.lit(0), viewed))
    blocks = actions.groupBy("mid", F.floor(F.col("ts") / pause_ms).alias("block")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum("launch").alias("launches"), F.count("*").alias("actions"),
        F.collect_set("uid").alias("uids"), F.collect_set("item").alias("items"))
    in_time = Window.partitionBy("mid").orderBy("block")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause_ms, F.lit(True)).cast("int")
    numbered = blocks.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_time))

    def distinct(column: str) -> F.Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("long")

    return numbered.groupBy("mid", "visit").agg(
        F.timestamp_millis(F.min("first")).alias("visit_start"), F.timestamp_millis(F.max("last")).alias("visit_end"),
        F.sum("launches").alias("launches"), (F.sum("actions") - F.sum("launches")).alias("events"),
        distinct("uids").alias("accounts"), distinct("items").alias("items_viewed")).drop("visit")
