"""Products bought together and address histories on rows made up for the test."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from emporium.operators.ranking import asc, run_numbers
from emporium.plans.backlog import daily_open_orders
from emporium.plans.baskets import pairs_within, products_bought_together
from emporium.plans.order_fact import order_fact_build
from emporium.plans.people import person_address_history
from emporium.plans.profiling import outlier_rows
from tests.tables import buyer, line, order, payment, review, write_tables

DAY = dt.datetime(2018, 3, 1, 12)


def test_products_bought_together(spark):
    lines = [line("o1", 1, 1, "a"), line("o1", 2, 1, "b"), line("o1", 3, 1, "b"), line("o2", 1, 1, "b"), line("o2", 2, 1, "a"),
             line("o2", 3, 1, "c"), line("o3", 1, 1, "a"), line("o4", 1, 1, "d"), line("o1", 1, 1, "a")]
    found = products_bought_together(spark, write_tables(spark, {"mkt_order_items": lines}))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 2.0)]


def test_pairs_of_a_large_order_are_spread(spark):
    sizes = {"large": 57, "small": 3, "one": 1}
    contents = spark.createDataFrame([(o, f"p{k:03d}") for o, n in sizes.items() for k in range(n)], "o string, p string")
    found = pairs_within(contents, "o", "p", block=10)
    want = sorted((o, f"p{a:03d}", f"p{b:03d}") for o, n in sizes.items() for a, b in combinations(range(n), 2))
    assert sorted(map(tuple, found.collect())) == want


def test_address_versions(spark):
    zips = ["1", "1", "2", "1"]
    orders = [order(f"o{k}", f"c{k}", DAY + dt.timedelta(days=k)) for k in range(4)] + [order("o9", "c9", DAY), order("x", "nobody", DAY)]
    buyers = [buyer(f"c{k}", "ann", zip_code=z) for k, z in enumerate(zips)] + [buyer("c9", "bob", zip_code="1")]
    base = write_tables(spark, {"mkt_orders": orders, "mkt_customers": buyers})
    person_address_history(spark, base)
    found = sorted((r.customer_unique_id, r.version, r.customer_zip_code_prefix, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.n_orders)
                   for r in person_address_history(spark, base).collect())
    assert found == [("ann", 1, "1", 1, 3, False, 2), ("ann", 2, "2", 3, 4, False, 1), ("ann", 3, "1", 4, None, True, 1),
                     ("bob", 1, "1", 1, None, True, 1)]


def test_runs_cross_key_ranges(spark):
    values = [k // 37 % 3 if k < 200 else 7 for k in range(400)]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v int").repartition(7)
    found = [r.run for r in run_numbers(rows, [asc("k")], ["v"], out="run").orderBy("k").collect()]
    assert found == [1 + k // 37 if k < 200 else 7 for k in range(400)]


def test_outlier_rows_leave_values_on_a_fence(spark):
    # Quartiles of 1, 2, 3, 4, x are 2 and 4, so the upper fence is 7.
    pays = [payment("o1", k, v) for k, v in enumerate([1, 2, 3, 4, 7], 1)]
    lines = [line("o1", k, v, freight=1) for k, v in enumerate([1, 2, 3, 4, "7.01"], 1)]
    found = outlier_rows(spark, write_tables(spark, {"mkt_order_payments": pays, "mkt_order_items": lines}))
    assert [tuple(r) for r in found.collect()] == [("mkt_order_items", "price", "o1", 5, Decimal("7.01"), "high")]


def tables_of_orders():
    half_day = dt.timedelta(hours=12)
    late = order("o1", "c1", DAY, delivered=DAY + dt.timedelta(days=9), estimated=dt.datetime(2018, 3, 8))
    late |= {"order_approved_at": DAY + half_day, "order_delivered_carrier_date": DAY}
    return {"mkt_orders": [late, order("o2", "c2", DAY, status="created")], "mkt_customers": [buyer("c1", "ann", "SP", "1")],
            "mkt_order_items": [line("o1", 1, 10, freight=2), line("o1", 1, 10, freight=2), line("o1", 2, 5, freight=4)],
            "mkt_order_payments": [payment("o1", 1, 9, "voucher"), payment("o1", 2, 12, "boleto", 3), payment("gone", 1, 1)],
            "mkt_order_reviews": [review("r1", "o1", 2), review("r2", "o1", 3)],
            "mkt_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "2", "seller_city": "x", "seller_state": "SP"}],
            "mkt_geolocation": [{"geolocation_zip_code_prefix": z, "geolocation_lat": 0.0, "geolocation_lng": g}
                                for z, g in (("1", 0.0), ("2", 2.0), ("2", 4.0))]}


def test_order_fact_counts_everything_once(spark, scratch_dir):
    root = f"{scratch_dir}/orders"
    base = write_tables(spark, tables_of_orders())
    order_fact_build(spark, base, root)
    found = {r.order_id: r for r in order_fact_build(spark, base, root).collect()}
    assert tuple(found["o1"]) == ("o1", "c1", "ann", "SP", DAY.date(), "delivered", 2, 15, 6, 21, "boleto", 3, 2, 0.5, -0.5, 9.0, 2)
    assert tuple(found["o2"]) == ("o2", "c2", None, None, DAY.date(), "created", 0, 0, 0, *[None] * 8)
    paid = spark.read.parquet(f"{root}/fact_payment")
    assert sorted((r.order_id, r.payment_sequential, r.customer_id) for r in paid.collect()) == [("gone", 1, None), ("o1", 1, "c1"), ("o1", 2, "c1")]


def test_order_fact_is_not_published_when_a_join_adds_orders(spark, scratch_dir):
    tables = tables_of_orders()
    tables["mkt_customers"] *= 2
    with pytest.raises(RuntimeError, match="2 source rows became 3"):
        order_fact_build(spark, write_tables(spark, tables), f"{scratch_dir}/doubled")


def test_open_and_overdue_orders(spark):
    def on(day):
        return dt.datetime(2018, 3, day)

    orders = [order("o1", "c1", on(1), delivered=on(4), estimated=on(2)), order("o2", "c2", on(3), status="shipped", estimated=on(9)),
              order("o3", "c1", on(2), status="canceled"), order("o4", "c1", on(4), delivered=on(4), estimated=on(1))]
    found = daily_open_orders(spark, write_tables(spark, {"mkt_orders": orders, "mkt_customers": [buyer("c1", "ann", "SP")]}))
    assert sorted(((r.customer_state or "", r.day.day, *r[2:]) for r in found.collect())) == [
        ("", 1, 0, 0, 0), ("", 2, 0, 0, 0), ("", 3, 1, 1, 0), ("", 4, 0, 1, 0),
        ("SP", 1, 1, 1, 0), ("SP", 2, 1, 1, 0), ("SP", 3, 0, 1, 1), ("SP", 4, 1, 0, 0)]
