"""Calls for the same day and words are one search."""

from __future__ import annotations

from shopflow.operators.search import serve_search_requests


def test_equal_searches_are_ranked_once(spark):
    # Calls and sale rows made up for the test.
    calls = spark.createDataFrame([(1, "sale_detail", "2024-06-01", "red shoe", "1", "1"), (2, "sale_detail", "2024-06-01", "Shoe RED", "2", "1")],
                                  "request_id long, endpoint string, req_date string, keyword string, start_page string, page_size string")
    sales = spark.sql("SELECT DATE'2024-06-01' dt, '1' order_id, '1' order_detail_id, 'red shoe' sku_name "
                      "UNION ALL SELECT DATE'2024-06-01', '2', '2', 'red hat'")
    answers = serve_search_requests(calls, sales)
    assert {r.request_id: (r.total, [h.order_id for h in r.hits]) for r in answers.collect()} == {1: (2, ["1"]), 2: (2, ["2"])}
    windows = [line for line in answers._jdf.queryExecution().optimizedPlan().toString().splitlines() if "row_number()" in line]
    assert windows and not any("request_id" in line for line in windows)
