"""Queries over the change feed: routing, flattening, typed orders and order value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import changes, funnel, payments, products, profiles, revenue
from shopflow.operators.keyed import pick_per_key
from shopflow.operators.logs import parse_events, parse_launches
from shopflow.session import new_work_dir
from shopflow.sources.sinks import upsert_partitions, with_key_bucket
from shopflow.sources.tables import read_app_log, read_binlog, read_user_info

DEFAULT_DAY = dt.date(2024, 6, 10)


def _day(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return changes.parse_orders(read_binlog(spark, folder))


def route_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    return changes.route_changes(read_binlog(spark, folder))


def flatten_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    return changes.flatten_changes(read_binlog(spark, folder))


def parse_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder)


def order_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_rejects(read_binlog(spark, folder))


def mask_names_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder).select("id", F.col("consignee").alias("consignee_masked"))


def mask_phones_query(spark: SparkSession, folder: str) -> DataFrame:
    return orders(spark, folder).select("id", F.col("consignee_tel").alias("consignee_tel_masked"))


def gmv_total_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    return revenue.gmv_total(orders(spark, folder), _day(day))


def gmv_by_hour_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    return revenue.gmv_by_hour(orders(spark, folder), _day(day))


def gmv_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_daily(orders(spark, folder))


def hourly_gmv_vs_yesterday_query(spark: SparkSession, folder: str,
                                  day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    return revenue.hourly_gmv_vs_yesterday(orders(spark, folder), _day(day))


def apply_changes(changes_df: DataFrame, path: str) -> None:
    """Merge change images into a keyed table at ``path``, one row per id, latest change wins.

    The table is partitioned by a hash bucket of the id, so a merge rewrites
    only the buckets its ids fall in.  Deleted ids stay as their delete image
    and readers skip them; applying the same changes again changes nothing.
    """
    latest = pick_per_key(changes_df, ["id"], changes.CHANGE_ORDER, take="max")
    upsert_partitions(with_key_bucket(latest, "id"), path, ["id"], "bucket", changes.CHANGE_ORDER,
                      take="max")


def apply_order_changes(spark: SparkSession, folder: str, path: str) -> None:
    apply_changes(changes.order_changes(read_binlog(spark, folder)), path)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    return changes.current_orders(spark.read.parquet(path).drop("bucket"))


def order_current_state_query(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the current order table under ``path`` and read it back."""
    target = path or new_work_dir(spark, "current-orders")
    apply_order_changes(spark, folder, target)
    return read_current_orders(spark, target)


def apply_user_changes(spark: SparkSession, folder: str, path: str) -> None:
    apply_changes(changes.user_changes(read_binlog(spark, folder)), path)


def read_current_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*changes.USER_FIELDS)


def user_dim_current_query(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the latest user profiles under ``path`` and read them back."""
    target = path or new_work_dir(spark, "current-users")
    apply_user_changes(spark, folder, target)
    return read_current_users(spark, target)


def parse_order_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return changes.parse_order_lines(read_binlog(spark, folder))


def user_history_query(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Apply all user changes to the history table under ``path`` and read its versions back."""
    target = path or new_work_dir(spark, "user-history")
    profiles.merge_history(changes.user_changes(read_binlog(spark, folder)), target)
    return profiles.read_history(spark, target)


def level_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.level_revenue(orders(spark, folder), user_history_query(spark, folder), read_user_info(spark, folder))


def payment_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    binlog = read_binlog(spark, folder)
    return payments.reconcile_payments(payments.payments(binlog), changes.order_current_state(binlog))


def related_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return products.related_products(parse_order_lines_query(spark, folder))


def purchase_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    app_log = read_app_log(spark, folder)
    steps = funnel.funnel_steps(parse_launches(app_log, dedupe=False), parse_events(app_log, dedupe=False), orders(spark, folder))
    return funnel.purchase_funnel(steps)
