"""Log bodies that are almost JSON, change entries in any order, and exact limits.  All made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from shopflow.operators.logs import parse_events
from shopflow.functions.dates import parse_exact_date
from shopflow.operators.logs import log_rejects, stamp_logs
from shopflow.operators.sales import join_order_lines, unmatched_order_lines

BROKEN = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}],[{}', '{"a":1},"end_of_body":1}', "[{}]", "ping", "", "null", "7",
          '{"logType":"startup","mid":"a"},"b":{}', '{"logType":"startup","mid":"a"} , "b":{"c":{}}', '{"a":{"b":1},"c":2},"d":3']


def test_date_with_a_line_break_is_not_exact(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",)], "d string")
    assert [r[0] for r in df.select(parse_exact_date("d")).collect()] == [dt.date(2024, 1, 2), None]


def test_a_message_is_parsed_once(spark):
    messages = spark.createDataFrame([(1, "c", None, "{}")], "log_offset long, collector string, recv_ts timestamp, body string")
    plan = parse_events(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(body") == 1
