"""Each batch query equals its reference SQL on the small and the odd table sets."""

from __future__ import annotations

import pytest

from shopflow.plans import  logs, orders, reports, sales
from shopflow.plans.reference_sql import SQL_BY_QUERY
from tests.compare import diff, duckdb_rows, spark_rows

BATCH_QUERIES = {
    "parse_events": logs.parse_events_query,
    "log_rejects": logs.log_rejects_query,
    "route_logs": logs.route_logs_query,
    "route_logs_substring": logs.route_logs_substring_query,
    "route_changes": orders.route_changes_query,
    "parse_orders": orders.parse_orders_query,
    "order_rejects": orders.order_rejects_query,
    "mask_names": orders.mask_names_query,
    "mask_phones": orders.mask_phones_query,
    "gmv_total": orders.gmv_total_query,
    "gmv_by_hour": orders.gmv_by_hour_query,
    "gmv_daily": orders.gmv_daily_query,
    "hourly_gmv_vs_yesterday": orders.hourly_gmv_vs_yesterday_query,
    "order_current_state": orders.order_current_state_query,
    "user_dim_current": orders.user_dim_current_query,
    "parse_order_lines": orders.parse_order_lines_query,
    "pair_orders": sales.pair_orders_query,
    "join_order_lines": sales.join_order_lines_query,
    "unmatched_order_lines": sales.unmatched_order_lines_query,
    "user_dim": sales.user_dim_query,
    "user_age": sales.user_age_query,
    "join_users": sales.join_users_query,
    "sale_detail": sales.sale_detail_query,
    "match_keyword": sales.match_keyword_query,
    "rank_hits": sales.rank_hits_query,
    "page_hits": sales.page_hits_query,
    "hit_count": sales.hit_count_query,
    "terms_facet": sales.terms_facet_query,
    "gender_breakdown": sales.gender_breakdown_query,
    "age_breakdown": sales.age_breakdown_query,
    "day_summary": reports.day_summary_query,
    "serve_total_requests": reports.serve_total_requests_query,
    "serve_hour_requests": reports.serve_hour_requests_query,
    "indexed_hits": sales.indexed_hits_query,
    "user_history": orders.user_history_query,
    "level_revenue": orders.level_revenue_query,
    "purchase_funnel": orders.purchase_funnel_query,
    "payment_reconciliation": orders.payment_reconciliation_query,
    "related_products": orders.related_products_query,
}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_query_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    df = BATCH_QUERIES[name](spark, folder)
    cols, expected = duckdb_rows(folder, SQL_BY_QUERY[name])
    assert df.columns == cols
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)
