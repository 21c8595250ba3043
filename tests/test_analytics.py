"""Quality checks and analytics against reference SQL; approximate queries
against exact counts and rank bounds."""

import math

import pytest
from pyspark.sql import functions as F

from depotflow.plans import delivery as D
from depotflow.plans import demand as M
from depotflow.plans import  value
from depotflow.plans import stock as S
from depotflow.plans.intermediate import Clean

from conftest import assert_same, duck


def test_approx_distinct_products_sold(spark, odd):
    c = Clean(spark, odd)
    est = M.approx_distinct_products_sold(spark, odd)
    located = M.with_store(c.sales, c.stores, ("region",))
    exact = located.groupBy("region", "transaction_date").agg(
        F.count_distinct("product_id").alias("n"), F.count(F.lit(1)).alias("sales"))
    got = {(r.region, r.transaction_date): (r.est_products, r.sales) for r in est.collect()}
    want = {(r.region, r.transaction_date): (r.n, r.sales) for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, (n, sales) in want.items():
        e, s = got[k]
        assert s == sales
        assert e == n if n < 100 else abs(e - n) <= 0.05 * n


def _within_rank(values, q, answer):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_delivery_delay_quantiles_rank_bounds(spark, odd):
    shipments = Clean(spark, odd).shipments.where(F.col("delivery_delay_days").isNotNull())
    groups = {}
    for r in shipments.select("carrier", "delivery_delay_days").collect():
        groups.setdefault(r[0], []).append(r[1])
    rows = D.delivery_delay_quantiles(spark, odd).collect()
    assert {r.carrier for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.carrier]
        assert r.delivered == len(vals)
        for q, a in ((0.5, r.p50_delay_days), (0.9, r.p90_delay_days), (0.99, r.p99_delay_days)):
            assert _within_rank(vals, q, a), (r.carrier, q, a)


def test_net_sale_amount_quantiles_rank_bounds(spark, sf001):
    c = Clean(spark, sf001)
    p = c.products.select(F.col("product_id").alias("pid"), "category")
    joined = c.sales.join(p, F.col("product_id") == F.col("pid"), "left")
    groups = {}
    for r in joined.select("category", "net_sale_amount").collect():
        groups.setdefault(r[0], []).append(r[1])
    rows = M.net_sale_amount_quantiles(spark, sf001).collect()
    assert {r.category for r in rows} == set(groups)
    for r in rows:
        vals = [v for v in groups[r.category]]
        assert r.sales == len(vals)
        for q, a in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _within_rank([v for v in vals if v is not None], q, a), (r.category, q, a)


@pytest.mark.parametrize("job,sql", [(D.carrier_weekly_trend, D.CARRIER_WEEKLY_TREND_SQL),
                                     (S.product_price_changes, S.PRODUCT_PRICE_CHANGES_SQL),
                                     (D.lane_delivery_performance, D.LANE_DELIVERY_PERFORMANCE_SQL)],
                         ids=["carrier_weekly_trend", "product_price_changes", "lane_delivery_performance"])
def test_added_queries_match_reference(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same(job(spark, root), duck(root), sql)
