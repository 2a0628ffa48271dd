"""Queries over collector messages: typed tables, rejects, stamping and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import logs
from shopflow.session import new_work_dir
from shopflow.sources.sinks import read_archive, write_archive
from shopflow.sources.tables import read_app_log


def parse_events_query(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_events(read_app_log(spark, folder))


def log_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_rejects(read_app_log(spark, folder))


def stamp_logs_query(spark: SparkSession, folder: str) -> DataFrame:
    return logs.stamp_logs(read_app_log(spark, folder)).select("log_offset", "ts", "stamped")


def route_logs_query(spark: SparkSession, folder: str) -> DataFrame:
    return logs.route_logs(read_app_log(spark, folder))


def route_logs_substring_query(spark: SparkSession, folder: str) -> DataFrame:
    return logs.route_logs_substring(read_app_log(spark, folder))


def archive_logs_query(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive every stamped message by UTC day under ``path`` and read the archive back."""
    target = path or new_work_dir(spark, "archive")
    write_archive(logs.stamp_logs(read_app_log(spark, folder)), target)
    return read_archive(spark, target)
