"""Payments of the change feed, and how they agree with the orders they are for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.changes import CHANGE_ORDER, table_images
from shopflow.operators.keyed import pick_per_key
from shopflow.operators.revenue import MONEY

PAID = "1002"


def payments(binlog: DataFrame) -> DataFrame:
    """Inserted payments with an id and an order id; of images with one id the last executed counts."""
    m = F.col("m")
    images = table_images(binlog, "payment_info", ["INSERT"], "execute_ts").select(
        m["id"].alias("id"), m["order_id"].alias("order_id"), m["total_amount"].try_cast(MONEY).alias("amount"), *CHANGE_ORDER)
    return pick_per_key(images.where("id <> '' AND order_id <> ''"), ["id"], CHANGE_ORDER, take="max").select("id", "order_id", "amount")


def reconcile_payments(paid: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order that has a payment or is marked as paid, with what is wrong about it, or ``ok``."""
    sums = paid.groupBy("order_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid_amount"))
    current = orders.select(F.col("id").alias("order_id"), "order_status", F.col("total_amount").alias("order_amount"))
    both = current.withColumn("known", F.lit(True)).join(sums, "order_id", "full_outer").where(
        F.col("payments").isNotNull() | (F.col("order_status") == PAID))
    amount = F.coalesce("paid_amount", F.lit(0)).cast(MONEY)
    result = (F.when(F.col("known").isNull(), "no_order").when(F.col("payments").isNull(), "no_payment")
              .when(~F.col("order_status").eqNullSafe(PAID), "not_paid")
              .when(~F.col("order_amount").eqNullSafe(amount), "amount_differs").otherwise("ok"))
    return both.select("order_id", "order_amount", F.coalesce("payments", F.lit(0)).alias("payments"),
                       amount.alias("paid_amount"), result.alias("result"))
