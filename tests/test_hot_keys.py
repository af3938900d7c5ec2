"""Reports stay exact when one order, product, seller and person each hold
a third of all lines or more.  The rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from emporium.plans import customers, dashboard, sales, star
from tests.oracle import compare, duck
from tests.tables import buyer, line, order, payment, product, review, write_tables


@pytest.fixture(scope="module")
def hot_base(spark):
    orders, buyers, lines, pays, revs = [], [], [], [], []
    for i in range(60):
        person = "whale" if i % 3 == 0 else f"u{i}"
        orders.append(order(f"o{i:03d}", f"c{i:03d}", dt.datetime(2018, 1 + i % 12, 1 + i % 27, 10),
                            delivered=dt.datetime(2018, 1 + i % 12, 1 + i % 27, 10) + dt.timedelta(days=3 + i % 9),
                            estimated=dt.datetime(2018, 1 + i % 12, 1 + i % 27) + dt.timedelta(days=8)))
        buyers.append(buyer(f"c{i:03d}", person, state="SP" if i % 2 else "RJ"))
        pays.append(payment(f"o{i:03d}", 1, 20 + i, "boleto" if i % 4 else "voucher"))
        revs.append(review(f"r{i:03d}", f"o{i:03d}", 1 + i % 5))
        lines.append(line(f"o{i:03d}", 1, 10 + i, product=f"p{i % 7}", seller=f"s{i % 5}"))
    # One order with as many lines as all the others, all of one product and seller.
    for k in range(2, 62):
        lines.append(line("o000", k, 5 + k % 4, product="p_hot", seller="s_hot"))
    prods = [product(f"p{i}", f"cat{i % 3}") for i in range(7)] + [product("p_hot", "cat_hot")]
    sellers = [{"seller_id": s, "seller_zip_code_prefix": "01000", "seller_city": "x", "seller_state": "SP"}
               for s in [f"s{i}" for i in range(5)] + ["s_hot"]]
    return write_tables(spark, {"mkt_orders": orders, "mkt_customers": buyers, "mkt_order_items": lines,
                                "mkt_order_payments": pays, "mkt_order_reviews": revs, "mkt_products": prods,
                                "mkt_sellers": sellers})


@pytest.mark.parametrize("fn,sql", [
    (sales.top_categories_revenue, sales.TOP_CATEGORIES_REVENUE_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.cohort_retention, sales.COHORT_RETENTION_SQL),
    (sales.order_value_by_state, sales.ORDER_VALUE_BY_STATE_SQL),
    (sales.on_time_by_seller_state, sales.ON_TIME_BY_SELLER_STATE_SQL),
    (sales.top_spenders, sales.TOP_SPENDERS_SQL),
    (dashboard.kpi_overview, dashboard.KPI_OVERVIEW_SQL),
    (dashboard.revenue_by_category, dashboard.REVENUE_BY_CATEGORY_SQL),
    (customers.seller_scorecard, customers.SELLER_SCORECARD_SQL),
    (star.dim_product_build, star.DIM_PRODUCT_BUILD_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_reports_with_hot_keys_match_sql(spark, hot_base, fn, sql):
    assert not compare(fn(spark, hot_base), duck(hot_base), sql)


def test_totals_with_hot_keys(spark, hot_base):
    # The 60 orders have a line of 10 to 69 each; the large one has 60 more of 5 to 8, which add 390.
    assert [tuple(r) for r in sales.top_categories_revenue(spark, hot_base).collect()] == [("unknown", 2760, 23, 120)]
    products = sales.top_products_per_category(spark, hot_base).collect()
    assert sorted((r.product_rank, r.product_id, r.revenue) for r in products) == [(1, "p_hot", 390), (2, "p3", 369), (3, "p2", 360)]
    assert sorted(map(tuple, sales.state_revenue(spark, hot_base).collect())) == [("RJ", 1560, 30, 21), ("SP", 1200, 30, 21)]
    # Payments of 20 to 79, that of the large order 61 times.
    overview = dashboard.kpi_overview(spark, hot_base).first()
    assert (overview.total_orders, overview.total_revenue) == (60, 4170)
    card = {r.seller_id: r for r in customers.seller_scorecard(spark, hot_base).collect()}["s_hot"]
    assert (card.n_lines, card.n_orders, card.revenue, card.on_time_pct) == (60, 1, Decimal(390), 100.0)


def test_the_star_keeps_every_line_of_a_hot_order(spark, hot_base, scratch_dir):
    assert not compare(star.build_star_schema(spark, hot_base, f"{scratch_dir}/hot-star"), duck(hot_base), star.BUILD_STAR_SCHEMA_SQL)
