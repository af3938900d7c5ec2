"""Reports on a small shop made up for the test, against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from emporium.plans import dashboard, kpi, sales, shopping
from tests.tables import buyer, line, order, payment, product, review, write_tables


def on(month, day, year=2018):
    return dt.datetime(year, month, day, 10)


@pytest.fixture(scope="module")
def shop(spark):
    """Ann buys in January and March, Bob in January, Cid in April; the toy t1 is sold twice in one order."""
    return write_tables(spark, {
        "mkt_orders": [order("o1", "c1", on(1, 5), delivered=on(1, 9), estimated=on(1, 10)), order("o2", "c2", on(1, 20), delivered=on(2, 9), estimated=on(1, 30)),
                       order("o3", "c3", on(3, 2), delivered=on(3, 4), estimated=on(3, 9)), order("o4", "c4", on(4, 1), "shipped", estimated=on(4, 9))],
        "mkt_customers": [buyer("c1", "ann", "SP"), buyer("c2", "bob", "RJ"), buyer("c3", "ann", "SP"), buyer("c4", "cid", "RJ")],
        "mkt_order_items": [line("o1", 1, 10, "t1"), line("o1", 2, 10, "t1"), line("o2", 1, 30, "b1"), line("o3", 1, 50, "t2"), line("o4", 1, 7, "x1"),
                            line("o1", 1, 10, "t1")],
        "mkt_order_payments": [payment("o1", 1, 20), payment("o2", 1, 30, "boleto"), payment("o3", 1, 50), payment("o4", 1, 7)],
        "mkt_order_reviews": [review("r1", "o1", 5), review("r2", "o2", 2)],
        "mkt_products": [product("t1", "brinquedos"), product("t2", "brinquedos"), product("b1", "livros"), product("x1")],
        "mkt_category_translation": [{"product_category_name": "brinquedos", "product_category_name_english": "toys"},
                                     {"product_category_name": "livros", "product_category_name_english": "books"}]})


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_revenue_by_category_and_state(spark, shop):
    found = sales.top_categories_revenue(spark, shop)
    assert [tuple(r) for r in found.collect()] == [("toys", 70, Decimal("23.33"), 3), ("books", 30, 30, 1), ("unknown", 7, 7, 1)]
    assert {tuple(r) for r in sales.state_revenue(spark, shop).collect()} == {("SP", 70, 2, 1), ("RJ", 37, 2, 2)}


def test_best_products_and_quarters(spark, shop):
    top = rows(sales.top_products_per_category(spark, shop), "category", "product_id")
    assert top == [("books", "b1"), ("toys", "t1"), ("toys", "t2"), ("unknown", "x1")]
    best = sales.best_category_per_quarter(spark, shop)
    assert {tuple(r) for r in best.collect()} == {(2018, 1, "toys", 70), (2018, 2, "unknown", 7)}


def test_cohorts(spark, shop):
    found = rows(sales.cohort_retention(spark, shop), "cohort_month", "cohort_index", "active_customers", "cohort_size", "retention_rate_pct")
    january, april = dt.date(2018, 1, 1), dt.date(2018, 4, 1)
    assert found == [(january, 0, 2, 2, 100), (january, 2, 1, 2, 50), (april, 0, 1, 1, 100)]


def test_dashboard_revenue(spark, shop):
    # The order with two lines counts its payment of 20 twice.
    months = rows(dashboard.revenue_by_month(spark, shop), "month", "revenue", "order_count", "mom_growth_pct")
    assert months == [(1, 70, 2, None), (3, 50, 1, Decimal("-28.57")), (4, 7, 1, -86)]
    categories = rows(dashboard.revenue_by_category(spark, shop), "category", "revenue", "pct_of_total", "order_count", "avg_review")
    assert categories == [("books", 30, Decimal("23.62"), 1, 2), ("toys", 90, Decimal("70.87"), 2, 5), ("unknown", 7, Decimal("5.51"), 1, None)]
    assert rows(dashboard.revenue_by_state(spark, shop), "customer_state", "revenue", "orders", "customers") == [("RJ", 37, 2, 2), ("SP", 90, 2, 1)]
    assert kpi.raw_kpi_summary(spark, shop).first()[0] == 107


@pytest.fixture(scope="module")
def survey(spark):
    def shopper(k, gender, amount, item, rating, shipping, discount, subscribed, before):
        return {"customer_id": k, "age": 30, "gender": gender, "item_purchased": item, "category": "Clothing", "purchase_amount_usd": amount, "review_rating": rating,
                "shipping_type": shipping, "discount_applied": discount, "promo_code_used": discount, "subscription_status": subscribed, "previous_purchases": before}

    return write_tables(spark, {"shopping_survey": [
        shopper(1, "Male", 20, "Hat", 4.0, "Standard", "Yes", "Yes", 9), shopper(2, "Male", 60, "Coat", 3.0, "Express", "Yes", "No", 2),
        shopper(3, "Female", 40, "Hat", 5.0, "Standard", "No", "No", 7), shopper(4, "Female", 41, "Sock", 2.0, "Free Shipping", "No", "Yes", 1)]})


@pytest.mark.parametrize("report,want", [
    (shopping.revenue_by_gender, {("Female", 81), ("Male", 80)}),
    (shopping.discounted_big_purchases, {(2, 60)}),  # the mean is 40.25
    (shopping.top_rated_items, {("Hat", Decimal("4.5")), ("Coat", 3), ("Sock", 2)}),
    (shopping.shipping_type_spend, {("Express", 60), ("Standard", 30)}),
    (shopping.subscription_comparison, {("Yes", 2, Decimal("30.5"), 61), ("No", 2, 50, 100)}),
    (shopping.item_discount_rate, {("Coat", 100), ("Hat", 50), ("Sock", 0)}),
    (shopping.top_items_per_category, {(1, "Clothing", "Hat", 2), (2, "Clothing", "Coat", 1), (3, "Clothing", "Sock", 1)}),
    (shopping.repeat_buyers_by_subscription, {("No", 1), ("Yes", 1)}),
    (shopping.revenue_by_age_group, {("Young Adult", 161)}),
], ids=lambda x: getattr(x, "__name__", ""))
def test_shopper_reports(spark, survey, report, want):
    assert {tuple(r) for r in report(spark, survey).collect()} == want
