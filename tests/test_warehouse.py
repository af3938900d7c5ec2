"""Refreshing the whole warehouse, and failing without a trace."""

import datetime as dt
from decimal import Decimal

import pytest
from emporium.plans.star import ConstraintViolation
from emporium.plans.views import DASHBOARD_VIEWS
from emporium.plans.warehouse import assert_same_revenue, warehouse_refresh
from emporium.sources.market import Market
from tests.tables import buyer, line, order, payment, product, write_tables

DAY = dt.datetime(2018, 3, 1, 12)


def tables():
    return {"mkt_orders": [order("o1", "c1", DAY, delivered=DAY), order("o2", "c2", DAY + dt.timedelta(days=40))],
            "mkt_customers": [buyer("c1", "ann"), buyer("c2", "bob")], "mkt_products": [product("p1")],
            "mkt_order_items": [line("o1", 1, 10), line("o1", 2, 5), line("o2", 1, 1)], "mkt_order_payments": [payment("o1", 1, 15), payment("o2", 1, 2)],
            "mkt_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "2", "seller_city": "x", "seller_state": "SP"}]}


def test_refresh_again_and_keep_the_last_good_tables(spark, scratch_dir):
    root = f"{scratch_dir}/warehouse"
    base = write_tables(spark, tables())
    # Views count an order's payment once for each of its lines.
    want = {"dim_customer": (2, None), "dim_product": (1, None), "dim_seller": (1, None), "dim_date": (41, None), "dim_geolocation": (0, None),
            "fact_order_item": (3, 16), "v_kpi_overview": (1, 32), "v_revenue_by_month": (2, 32), "v_revenue_by_category": (1, 32),
            "v_revenue_by_state": (1, 32), "v_delivery_metrics": (1, None), "v_payment_type_split": (1, 32), "dim_customer_rfm": (2, 17)}
    for _ in range(2):
        assert {r.table_name: (r.rows, r.total) for r in warehouse_refresh(spark, base, root).collect()} == want
    exported = spark.read.option("header", True).csv(f"{root}/dim_customer_rfm_csv")
    assert sorted((r.customer_unique_id, r.monetary) for r in exported.collect()) == [("ann", "15.00"), ("bob", "2.00")]

    unknown_seller = tables()
    unknown_seller["mkt_order_items"].append(line("o2", 2, 100, seller="nobody"))
    with pytest.raises(ConstraintViolation, match="fk_seller_id"):
        warehouse_refresh(spark, write_tables(spark, unknown_seller), root)
    assert spark.read.parquet(f"{root}/fact_order_item").count() == 3


def test_different_revenues_are_an_error(spark):
    overview = spark.createDataFrame([(Decimal(3),)], "total_revenue decimal(18,2)")
    months = spark.createDataFrame([(Decimal(1),), (Decimal(1),)], "revenue decimal(18,2)")
    with pytest.raises(ConstraintViolation, match="revenue differs"):
        assert_same_revenue({"v_kpi_overview": overview, "v_revenue_by_month": months})
