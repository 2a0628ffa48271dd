"""Operators on small hand-built inputs, checked against worked examples and brute force."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import  keyed, rings, search


def test_pages_neither_overlap_nor_skip(spark):
    sales = spark.createDataFrame(
        [(f"o{i}", f"l{i}", "red widget") for i in range(7)], "order_id string, order_detail_id string, sku_name string")
    pages = [search.page_hits(sales, "Red  Widget", p, 5).collect() for p in (1, 2, 3)]
    assert [len(p) for p in pages] == [5, 2, 0]
    ranks = [r["rank"] for p in pages for r in p]
    assert ranks == list(range(1, 8))
    ranked = search.rank_hits(sales, "red widget").collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 8))
    assert search.match_keyword(sales, " ,, ").count() == 0


def test_rings_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"m{rng.randint(0, 30)}", str(rng.randint(0, 60))) for _ in range(80)]
    edges += [(f"chain{i}", f"c{i}") for i in range(12)] + [(f"chain{i + 1}", f"c{i}") for i in range(11)]
    df = spark.createDataFrame(edges, "mid string, uid string")
    got = {r.uid: (r.ring_id, r.ring_devices, r.ring_accounts)
           for r in rings.account_device_rings(rings.device_account_edges(df)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for m, u in edges:
        parent[find(("d", m))] = find(("a", u))
    comps = collections.defaultdict(set)
    for m, u in edges:
        comps[find(("d", m))].update({("d", m), ("a", u)})
    for members in comps.values():
        devices = sorted(n for k, n in members if k == "d")
        accounts = [n for k, n in members if k == "a"]
        for a in accounts:
            assert got[a] == (devices[0], len(devices), len(accounts))
    assert len(got) == len({u for _, u in edges})


def test_lower_median_and_global_rank(spark):
    values = [5, 1, 9, 1, 3, 7, 100, 42]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    distinct = sorted(set(values))
    assert keyed.lower_median(df, "v") == distinct[(len(distinct) - 1) // 2]
    big = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("k")).repartition(7)
    ranked = keyed.global_rank(big, [F.col("k").desc(), F.col("id")]).collect()
    expect = sorted(((-r.k, r.id) for r in ranked))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(-r.k, r.id) for r in got] == expect and [r["rank"] for r in got] == list(range(1, 5001))


@pytest.mark.parametrize("table", ["small", "odd"])
def test_sale_report_agrees_with_its_parts(spark, request, table):
    from shopflow.plans import sales as plan_sales
    folder = request.getfixturevalue(table)
    report = plan_sales.sale_report_query(spark, folder, page=1, size=3).first()
    assert report.total == plan_sales.hit_count_query(spark, folder).first().total
    facets = {s.title: [(o.name, o.value) for o in s.options] for s in report.stats}
    assert facets["gender"] == [(r.user_gender, r.hits) for r in sorted(
        plan_sales.gender_breakdown_query(spark, folder).collect(), key=lambda r: (-r.hits, r.user_gender))]
    assert facets["age"] == [(b, {r.band: r.hits for r in plan_sales.age_breakdown_query(spark, folder).collect()}[b])
                             for b in ("under_20", "20_to_29", "30_plus")]
    page = plan_sales.page_hits_query(spark, folder, page=1, size=3).collect()
    assert [(d.order_id, d.order_detail_id) for d in report.detail] == [
        (r.order_id, r.order_detail_id) for r in sorted(page, key=lambda r: r["rank"])]


@pytest.mark.parametrize("table", ["small", "odd"])
def test_search_requests_match_one_query_per_call(spark, request, table):
    from shopflow.plans import reports as plan_reports, sales as plan_sales
    from shopflow.sources.tables import read_report_requests
    folder = request.getfixturevalue(table)
    calls = {r.request_id: r for r in read_report_requests(spark, folder)
             .where("endpoint = 'sale_detail'").collect()}
    answers = plan_reports.serve_search_requests_query(spark, folder).collect()
    assert {a.request_id for a in answers} == set(calls)
    for a in answers:
        c = calls[a.request_id]
        if a.status != "ok":
            assert a.total is None and a.hits is None
            continue
        ranked = plan_sales.rank_hits_query(spark, folder, day=c.req_date, keyword=c.keyword).collect()
        lo, hi = (c.start_page - 1) * c.page_size, c.start_page * c.page_size
        want = sorted((r["rank"], r.order_id, r.order_detail_id, r.score) for r in ranked if lo < r["rank"] <= hi)
        assert a.total == len(ranked)
        assert [(h["rank"], h.order_id, h.order_detail_id, h.score) for h in a.hits] == want


def test_long_chain_of_devices_is_one_ring(spark):
    """Accounts that each used two neighbouring devices link thousands of devices into one ring."""
    n = 3000
    step = spark.range(n).select(F.format_string("m%05d", "id").alias("mid"), F.col("id").cast("string").alias("uid"))
    shifted = spark.range(n - 1).select(F.format_string("m%05d", F.col("id") + 1).alias("mid"),
                                        F.col("id").cast("string").alias("uid"))
    rows = rings.account_device_rings(rings.device_account_edges(step, shifted)).collect()
    assert len(rows) == n
    assert {tuple(r)[1:] for r in rows} == {("m00000", n, n)}
