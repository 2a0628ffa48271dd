"""The purchase funnel: how many accounts get from launching the app to placing an order on one day.

An account moves on when its next step comes at or after the last one; everything else leaves it where
it is.  What happens within five minutes therefore sums up to a small table, which says for each stage an
account can enter with in which stage it leaves.  These tables are combined in order of time, so an account
with very many actions is first reduced slot by slot and never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.timecols import epoch_ms, utc_date

STAGES = ("launched", "viewed", "carted", "ordered")
VIEW, CART = "clickItem", "addCart"
SLOT_MS = 5 * 60 * 1000


def order_time(create_time: str = "create_time") -> Column:
    """The instant that the first 19 characters of an order's creation time name in UTC."""
    return F.timestamp_seconds(F.try_divide(
        F.unix_micros(F.concat(F.substring(create_time, 1, 19), F.lit("+00:00")).try_cast("timestamp")), F.lit(1_000_000)))


def funnel_steps(launches: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """``account``, ``ts`` (ms) and ``step``, the number of the stage it leads to."""
    step = F.when(F.col("event_id") == VIEW, 2).when(F.col("event_id") == CART, 3)
    steps = (launches.select("uid", "ts", F.lit(1).alias("step"))
             .unionAll(events.where(F.col("event_id").isin(VIEW, CART)).select("uid", "ts", step))
             .unionAll(orders.select("user_id", epoch_ms(order_time()), F.lit(4))))
    return steps.toDF("account", "ts", "step").where("account <> '' AND ts IS NOT NULL")


def purchase_funnel(steps: DataFrame) -> DataFrame:
    """The accounts that reached each stage, for every UTC day on which one launched the app."""
    def leave(entered: int) -> Column:
        return F.aggregate("steps", F.lit(entered), lambda stage, s: F.when(s["step"] == stage + 1, s["step"]).otherwise(stage))

    day = utc_date(F.timestamp_millis("ts")).alias("day")
    slots = (steps.groupBy("account", day, F.floor(F.col("ts") / SLOT_MS).alias("slot"))
             .agg(F.array_sort(F.collect_set(F.struct("ts", "step"))).alias("steps"))
             .select("account", "day", F.struct("slot", F.array(*map(leave, range(len(STAGES) + 1))).alias("leave")).alias("slot")))
    reached = slots.groupBy("account", "day").agg(F.aggregate(
        F.array_sort(F.collect_list("slot")), F.lit(0), lambda stage, slot: F.get(slot["leave"], stage)).alias("stage"))
    return reached.where("stage > 0").groupBy("day").agg(
        *[F.count_if(F.col("stage") > i).alias(name) for i, name in enumerate(STAGES)])
