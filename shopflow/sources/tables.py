"""Loaders for the raw input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Loaders select the columns the jobs use, so scans read only those columns,
and day filters are expressed on the stored timestamp so they reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions.timecols import utc_day_start
from pyspark.sql import functions as F

APP_LOG_COLUMNS = ["log_offset", "collector", "recv_ts", "body"]
BINLOG_COLUMNS = ["log_file", "log_pos", "execute_ts", "arrival_ts", "db_name", "table_name",
                  "entry_type", "event_type", "row_images"]
USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
                "birthday", "gender", "create_time", "operate_time"]
REQUEST_COLUMNS = ["request_id", "req_ts", "endpoint", "req_date", "metric", "keyword",
                   "start_page", "page_size"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def read_app_log(spark: SparkSession, folder: str) -> DataFrame:
    """Collector messages: log_offset, collector, recv_ts, body."""
    return read_table(spark, folder, "app_log", APP_LOG_COLUMNS)


def read_log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """When each collector message reached the stream: log_offset, arrival_ts."""
    return read_table(spark, folder, "log_arrivals", ["log_offset", "arrival_ts"])


def read_binlog(spark: SparkSession, folder: str) -> DataFrame:
    """Change-feed entries of the order database."""
    return read_table(spark, folder, "binlog_entries", BINLOG_COLUMNS)


def read_user_info(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension."""
    return read_table(spark, folder, "user_info", USER_COLUMNS)


def read_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Calls made to the report service."""
    return read_table(spark, folder, "report_requests", REQUEST_COLUMNS)


def app_log_between(app_log: DataFrame, first_day: dt.date | None = None,
                    last_day: dt.date | None = None) -> DataFrame:
    """Messages whose UTC receive day lies in [first_day, last_day].

    The bounds are timestamp literals on ``recv_ts`` so the Parquet scan skips
    row groups outside the range.
    """
    out = app_log
    if first_day is not None:
        out = out.where(F.col("recv_ts") >= utc_day_start(first_day))
    if last_day is not None:
        out = out.where(F.col("recv_ts") < utc_day_start(last_day + dt.timedelta(days=1)))
    return out


def read_users_jdbc(spark: SparkSession, url: str, table: str = "user_info",
                    partition_column: str = "id", lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The user dimension read straight from the order database over JDBC.

    With bounds on the numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries run in parallel; column pruning and
    filters on the result are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    users = reader.load()
    return users.select(F.col("id").cast("long").alias("id"), "login_name", "user_level",
                        F.col("birthday").cast("date").alias("birthday"), "gender")
