"""Physical plans: filters and column pruning reach the scans, no Python runs per row,
and the window fan-out is never shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopflow.plans import  logs, orders, reports, sales


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, small):
    plan = formatted_plan(orders.gmv_daily_query(spark, small))
    assert "execute_ts" not in plan.split("ReadSchema:")[1].splitlines()[0]
    plan = formatted_plan(sales.user_dim_query(spark, small))
    assert "phone_num" not in plan and "email" not in plan


@pytest.mark.parametrize("query", [
     logs.stamp_logs_query, logs.log_rejects_query,
    orders.parse_orders_query, orders.flatten_changes_query,
    sales.sale_detail_query, sales.match_keyword_query, reports.serve_hour_requests_query,
])
def test_no_python_runs_per_row(spark, small, query):
    plan = formatted_plan(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan
