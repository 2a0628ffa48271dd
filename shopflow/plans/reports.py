"""Dashboard queries: the day summary and batch answers to recorded report calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import activity, changes, reports, revenue
from shopflow.operators.logs import parse_launches
from shopflow.plans.activity import launches
from shopflow.sources.tables import read_app_log, read_binlog, read_report_requests

DEFAULT_DAY = dt.date(2024, 6, 10)


def _day(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def day_summary_query(spark: SparkSession, folder: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    d = _day(day)
    up_to_day = launches(spark, folder, None, d, dedupe=False)
    orders = changes.parse_orders(read_binlog(spark, folder))
    return reports.day_summary(activity.dau_total(up_to_day, d), activity.new_devices(up_to_day, d),
                               revenue.gmv_total(orders, d))


def serve_total_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    all_launches = parse_launches(read_app_log(spark, folder), dedupe=False)
    orders = changes.parse_orders(read_binlog(spark, folder))
    return reports.serve_total_requests(read_report_requests(spark, folder),
                                        activity.dau_daily(all_launches), revenue.gmv_daily(orders))


def serve_hour_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    firsts = activity.first_launches(parse_launches(read_app_log(spark, folder), dedupe=False))
    hourly_devices = firsts.groupBy("log_date", "log_hour").count().withColumnRenamed("count", "dau")
    orders = changes.parse_orders(read_binlog(spark, folder))
    return reports.serve_hour_requests(read_report_requests(spark, folder), hourly_devices,
                                       revenue.gmv_hourly(orders))


def serve_search_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every recorded keyword-search call (total hits and the requested page)."""
    from shopflow.operators import sales as sale_ops, search
    from shopflow.sources.tables import read_user_info

    binlog = read_binlog(spark, folder)
    table = sale_ops.sale_detail(changes.parse_orders(binlog), changes.parse_order_lines(binlog),
                                 read_user_info(spark, folder))
    return search.serve_search_requests(read_report_requests(spark, folder), table)
