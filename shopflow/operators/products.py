"""What happened to each product on each day, and which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.revenue import MONEY

ACTIONS = {"views": "clickItem", "carts": "addCart", "favors": "addFavor", "comments": "addComment", "coupons": "coupon"}


def product_board(events: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per day and product with an action or a sale; sales count on the day their order was created."""
    acted = events.where(F.col("event_id").isin(*ACTIONS.values())).groupBy(
        F.col("log_date").alias("day"), F.col("item_id").alias("product_id")).agg(
        *[F.count_if(F.col("event_id") == action).alias(name) for name, action in ACTIONS.items()])
    sold = lines.join(orders.select(F.col("id").alias("order_id"), F.col("create_date").alias("day")), "order_id")
    by_order = sold.groupBy("day", F.col("sku_id").alias("product_id"), "order_id").agg(
        F.sum("sku_num").alias("units"), F.sum(F.col("order_price") * F.col("sku_num")).alias("revenue"))
    sales = by_order.groupBy("day", "product_id").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    both = acted.unionByName(sales, allowMissingColumns=True).where("product_id <> ''")
    return both.groupBy("day", "product_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
          for name, kind in (*((name, "bigint") for name in (*ACTIONS, "orders", "units")), ("revenue", MONEY))])


def related_products(lines: DataFrame, min_together: int = 2, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others that share the most orders with it, for the orders both have.

    ``score`` is the number of shared orders over the geometric mean of both order counts.  Products
    rank by its square times their own order count, a quotient of whole numbers, so equal scores tie exactly.
    """
    held = lines.where("order_id <> '' AND sku_id <> ''").select("order_id", "sku_id").distinct()
    counts = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    one, other = held.toDF("order_id", "low"), held.toDF("order_id", "high")
    pairs = one.join(other, "order_id").where("low < high").groupBy("low", "high").agg(
        F.count("*").alias("together")).where(F.col("together") >= min_together)
    both = pairs.select(F.explode(F.array(F.struct(F.col("low").alias("sku_id"), F.col("high").alias("related_sku_id")),
                                          F.struct(F.col("high").alias("sku_id"), F.col("low").alias("related_sku_id")))).alias("p"),
                        "together").select("p.*", "together")
    counted = both.join(counts, "sku_id").join(counts.toDF("related_sku_id", "related_orders"), "related_sku_id")
    closest = Window.partitionBy("sku_id").orderBy(
        F.desc(F.col("together") * F.col("together") / F.col("related_orders")), F.desc("together"), "related_sku_id")
    score = F.col("together") / F.sqrt(F.col("orders").cast("double") * F.col("related_orders"))
    return counted.select("sku_id", "related_sku_id", "together", score.alias("score"),
                          F.row_number().over(closest).alias("rank")).where(F.col("rank") <= top)
