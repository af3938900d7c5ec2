"""Sketch-based answers stay inside their promised error bounds."""

from pyspark.sql import functions as F

from emporium.plans import kpi
from emporium.plans.sales import order_values
from emporium.sources.market import Market
from tests.conftest import dataset


def test_monthly_people_estimates(spark):
    base = dataset("sf0.01")
    exact = {r.month: r.mac for r in kpi.monthly_active_customers(spark, base).collect()}
    approx = {r.month: r.mac_estimate for r in kpi.approx_monthly_active_customers(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n
        else:
            assert abs(approx[month] - n) <= 0.05 * n


def test_order_value_percentile_ranks(spark):
    base = dataset("sf0.01")
    values = {}
    for r in order_values(Market(spark, base)).groupBy("customer_state").agg(
            F.sort_array(F.collect_list("order_value")).alias("v")).collect():
        values[r.customer_state] = r.v
    for r in kpi.approx_order_value_percentiles(spark, base).collect():
        vals = values[r.customer_state]
        n = len(vals)
        assert r.n_orders == n
        for got, q in ((r.median_order_value, 0.5), (r.p90_order_value, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "estimate must be one of the values"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
