"""Orders, order lines and buyers joined into the wide sale table.

Order lines carry no time of their own; the clock that pairs them with their
order is when each reached the stream (``ingest_ts``).  An order and a line
pair when their ids match and their ingest times are at most thirty minutes
apart, in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.dates import age_in_365_day_years

PAIR_WINDOW_MINUTES = 30

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]


def _gap_micros(a: str, b: str) -> F.Column:
    return F.abs(F.unix_micros(F.col(a)) - F.unix_micros(F.col(b)))


def pair_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer match of orders and lines by order id, with no time bound."""
    o = orders.select(F.col("id").alias("_order_id"))
    li = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_line_order_id"))
    joined = o.join(li, F.col("_order_id") == F.col("_line_order_id"), "full_outer")
    status = (F.when(F.col("_order_id").isNotNull() & F.col("order_detail_id").isNotNull(), F.lit("matched"))
              .when(F.col("_order_id").isNotNull(), F.lit("order_only"))
              .otherwise(F.lit("line_only")))
    return joined.select(F.coalesce("_order_id", "_line_order_id").alias("order_id"),
                         "order_detail_id", status.alias("status"))


def pair_condition(within_minutes: int = PAIR_WINDOW_MINUTES) -> F.Column:
    """Same order id and ingest times at most ``within_minutes`` apart, both ends inclusive.

    Written as a range on ``line_ingest_ts`` so a streaming join can derive
    when buffered rows can no longer match and drop them from its state.
    """
    span = F.expr(f"INTERVAL {int(within_minutes)} MINUTES")
    return ((F.col("order_id") == F.col("_line_order_id"))
            & F.col("line_ingest_ts").between(F.col("order_ingest_ts") - span,
                                              F.col("order_ingest_ts") + span))


def _time_matched(orders: DataFrame, lines: DataFrame, within_minutes: int,
                  order_cols: list[str], line_cols: list[str]) -> DataFrame:
    o = orders.select(F.col("id").alias("order_id"), F.col("ingest_ts").alias("order_ingest_ts"),
                      *order_cols)
    li = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("_line_order_id"),
                      F.col("ingest_ts").alias("line_ingest_ts"), *line_cols)
    return o.join(li, pair_condition(within_minutes), "inner").drop("_line_order_id")


def join_order_lines(orders: DataFrame, lines: DataFrame,
                     within_minutes: int = PAIR_WINDOW_MINUTES) -> DataFrame:
    """Order/line pairs whose ingest times are within the bound."""
    return _time_matched(orders, lines, within_minutes, [], []).select(
        "order_id", "order_detail_id", "order_ingest_ts", "line_ingest_ts")


def unmatched_order_lines(orders: DataFrame, lines: DataFrame,
                          within_minutes: int = PAIR_WINDOW_MINUTES) -> DataFrame:
    """Lines the time-bounded join loses: no order at all, or the order arrived too far apart."""
    o = orders.select(F.col("id").alias("_oid"), F.col("ingest_ts").alias("_order_ts"))
    li = lines.select(F.col("id").alias("order_detail_id"), "order_id",
                      F.col("ingest_ts").alias("line_ingest_ts"))
    joined = li.join(o, F.col("order_id") == F.col("_oid"), "left")
    gap = _gap_micros("line_ingest_ts", "_order_ts")
    bound = within_minutes * 60 * 1_000_000
    # Orders are unique per id, so each line meets at most one order.
    return (joined.where(F.col("_oid").isNull() | (gap > F.lit(bound)))
            .withColumn("gap_ms", (gap / F.lit(1000)).cast("long"))
            .select("order_detail_id", "order_id", "line_ingest_ts",
                    F.when(F.col("_oid").isNull(), F.lit("no_order"))
                    .otherwise(F.lit("outside_window")).alias("reason"),
                    "gap_ms"))


def user_dim(users: DataFrame) -> DataFrame:
    """The five user fields sale rows need; id as decimal text."""
    return users.select(F.col("id").cast("string").alias("id"), "login_name", "user_level",
                        "birthday", "gender")


def user_age(users: DataFrame, as_of) -> DataFrame:
    """Age in whole 365-day years as of a date."""
    return users.select("id", age_in_365_day_years("birthday", F.lit(as_of)).alias("user_age"))


def with_buyers(matched: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                     "user_level", "birthday")
    key = F.col("user_id").try_cast("long")
    return matched.join(u, key == F.col("_uid"), "inner").drop("_uid")


def join_users(orders: DataFrame, lines: DataFrame, users: DataFrame,
               within_minutes: int = PAIR_WINDOW_MINUTES) -> DataFrame:
    """Time-matched lines with the buyer's gender, level and birthday; unknown buyers dropped."""
    matched = _time_matched(orders, lines, within_minutes, ["user_id"], [])
    return with_buyers(matched, users).select("order_id", "order_detail_id", "user_id", "user_gender",
                                              "user_level", "birthday")


def sale_rows(enriched: DataFrame) -> DataFrame:
    """Shape time-matched, buyer-enriched pairs into sale table columns."""
    return enriched.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "user_gender", age_in_365_day_years("birthday", "dt").alias("user_age"), "user_level",
        "sku_price", "sku_name", "dt")


def order_side() -> list:
    """Order columns a sale row takes, with the creation day as ``dt``."""
    return ["order_status", "create_time", "user_id", F.col("create_date").alias("dt")]


def line_side() -> list:
    """Line columns a sale row takes, with the price as ``sku_price``."""
    return ["sku_id", "sku_name", F.col("order_price").alias("sku_price")]


def sale_detail(orders: DataFrame, lines: DataFrame, users: DataFrame,
                within_minutes: int = PAIR_WINDOW_MINUTES) -> DataFrame:
    """The wide sale table: each time-matched line with its order and buyer."""
    matched = _time_matched(orders, lines, within_minutes, order_side(), line_side())
    return sale_rows(with_buyers(matched, users))
