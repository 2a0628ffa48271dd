"""Continuous jobs equal their batch forms, survive restarts and tolerate replayed batches."""

from __future__ import annotations

import json

import pytest

from shopflow.operators import  changes
from shopflow.plans.orders import orders
from shopflow.sources.tables import read_binlog
from tests.compare import spark_rows


def _json_rows(df, json_cols):
    rows = []
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            d[c] = json.dumps(json.loads(d[c]), sort_keys=True)
        rows.append(tuple(sorted(d.items())))
    return sorted(rows)


def test_current_tables_are_idempotent(spark, small, scratch):
    from shopflow.plans import orders as order_plans
    path = f"{scratch}/orders"
    order_plans.apply_order_changes(spark, small, path)
    before = spark_rows(order_plans.read_current_orders(spark, path))
    order_plans.apply_order_changes(spark, small, path)
    after = spark_rows(order_plans.read_current_orders(spark, path))
    assert before == after == spark_rows(changes.order_current_state(read_binlog(spark, small)))


def test_sinks_round_trip(spark, scratch):
    import datetime as dt

    from shopflow.sources.sinks import append_documents, read_day, upsert_partitions

    # Made-up documents for the test.
    first = spark.createDataFrame([("a", dt.date(2024, 6, 1), 1, "x"), ("b", dt.date(2024, 6, 1), 1, "y"),
                                   ("c", dt.date(2024, 6, 2), 1, "z")], "id string, day date, v long, s string")
    later = spark.createDataFrame([("a", dt.date(2024, 6, 1), 2, "x2"), ("b", dt.date(2024, 6, 1), 0, "old")],
                                  "id string, day date, v long, s string")
    table = f"{scratch}/docs"
    upsert_partitions(first, table, ["id"], "day", ["v"])
    upsert_partitions(later, table, ["id"], "day", ["v"])
    upsert_partitions(later, table, ["id"], "day", ["v"])
    got = sorted(tuple(r) for r in read_day(spark, table, dt.date(2024, 6, 1), "day").select("id", "v", "s").collect())
    assert got == [("a", 2, "x2"), ("b", 1, "y")]
    assert read_day(spark, table, dt.date(2024, 6, 2), "day").count() == 1
    log = f"{scratch}/log"
    append_documents(first, log, "day")
    append_documents(first, log, "day")
    assert read_day(spark, log, dt.date(2024, 6, 1), "day").count() == 4
    assert read_day(spark, log, dt.date(2024, 6, 1), "day", ["id"], ["v"]).count() == 2
