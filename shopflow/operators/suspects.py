"""Orders that accounts named in coupon-abuse alerts placed around or soon after the alert.

An account can have many alerts and many orders, so they are not joined.  Each order asks twice on its account's
time line how many alerts there were: up to the latest one that concerns it, and before the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.timecols import epoch_ms
from shopflow.operators.alerts import WINDOW_LENGTH_MS
from shopflow.operators.funnel import order_time

HOUR_MS = 60 * 60 * 1000
BEFORE, ALERT, UP_TO = range(3)


def suspect_orders(alerts: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """One row per order from the start of an alert's window to ``hours`` after it, with the latest such alert."""
    named = (alerts.select(F.explode("uids").alias("user_id"), "ts", "mid", "id").groupBy("user_id", "ts")
             .agg(F.count("*").alias("n"), F.min(F.struct("mid", "id")).alias("alert")))
    placed = orders.where("user_id <> ''").withColumn("placed", epoch_ms(order_time())).where("placed IS NOT NULL")
    asked = placed.select("user_id", "id", F.explode(F.array(
        F.struct((F.col("placed") - hours * HOUR_MS).alias("ts"), F.lit(BEFORE).alias("kind")),
        F.struct((F.col("placed") + WINDOW_LENGTH_MS).alias("ts"), F.lit(UP_TO).alias("kind")))).alias("ask")).select(
        "user_id", "id", "ask.*")
    line = named.select("user_id", "ts", "n", "alert", F.lit(ALERT).alias("kind")).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = line.select("id", "kind", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n"),
                          F.last("alert", ignorenulls=True).over(so_far).alias("alert")).where(F.col("kind") != ALERT)
    concerned = counted.groupBy("id").agg(
        F.sum(F.when(F.col("kind") == UP_TO, F.col("n")).otherwise(-F.col("n"))).alias("alerts"),
        F.max(F.when(F.col("kind") == UP_TO, F.col("alert"))).alias("alert")).where("alerts > 0")
    return orders.join(concerned, "id").select(
        F.col("id").alias("order_id"), "user_id", "total_amount", "create_time", "alerts",
        F.col("alert.id").alias("alert_id"), F.col("alert.mid").alias("mid"))
