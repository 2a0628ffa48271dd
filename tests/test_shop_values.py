"""Archives, alerts by arrival, the funnel, retention, profile versions and searches on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import  funnel, products, search, search_index
from shopflow.operators.changes import USER_FIELDS
from shopflow.operators.logs import parse_events, stamp_logs
from shopflow.plans.logs import archive_logs_query
from shopflow.plans.sales import sale_detail_query, sales_of_day
from shopflow.sources.tables import read_app_log
from tests.compare import spark_rows


def test_archive_holds_every_stamped_message_in_its_day(spark, small, scratch):
    archived = archive_logs_query(spark, small, f"{scratch}/archive")
    want = stamp_logs(read_app_log(spark, small)).select("log_date", F.col("stamped").alias("line"))
    assert spark_rows(archived) == spark_rows(want)


def test_index_finds_what_a_full_search_finds(spark, small, scratch):
    search_index.write_search_index(sale_detail_query(spark, small), scratch)
    day = dt.date(2024, 6, 10)
    for keyword in ("red widget", "手机 Play", "", None, "nothing at all", "RED red"):
        want = search.rank_hits(sales_of_day(spark, small, day), keyword).drop("rank")
        assert spark_rows(search_index.find_hits(spark, scratch, day, keyword)) == spark_rows(want), keyword
    assert search_index.find_hits(spark, scratch, dt.date(1999, 1, 1), "red").count() == 0


def test_related_products_share_orders(spark):
    """Products with 4 and 9 orders, 3 of them shared; a repeated line and lines without ids count for nothing."""
    rows = [(f"a{i}", "p") for i in range(4)] + [(f"a{i}", "q") for i in (1, 2, 3)] + [(f"b{i}", "q") for i in range(6)]
    lines = spark.createDataFrame([*rows, rows[1], ("a1", "r"), ("", "p"), ("a2", None)], "order_id string, sku_id string")
    assert sorted(map(tuple, products.related_products(lines).collect())) == [("p", "q", 3, 0.5, 1), ("q", "p", 3, 0.5, 1)]
