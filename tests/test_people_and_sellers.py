"""Seller records, segment moves, city names, delivery promises and return scores on rows made up for the test."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from emporium.operators.ranking import earlier_totals
from emporium.plans.cities import city_name_cleanup
from emporium.plans.delivery_promise import CUTOFF, FEATURES, promised_dates
from emporium.plans.repeat_buyers import repeat_buyer_model
from emporium.plans.segment_moves import rfm_segment_moves
from emporium.plans.track_record import seller_track_record
from tests.tables import buyer, line, order, payment, review, write_tables

NOON = dt.datetime(2018, 3, 1, 12)


def day(k: float) -> dt.datetime:
    return NOON + dt.timedelta(days=k)


def test_totals_of_a_group_cross_key_ranges(spark):
    rows = [("hot", k, k % 5, k * 7 % 101) for k in range(300)] + [(f"g{k % 40:02d}", 1000 + k, 1, k) for k in range(100)]
    random.Random(1).shuffle(rows)
    found = earlier_totals(spark.createDataFrame(rows, "g string, at int, n int, top int").repartition(5), "g", "at", ["n"], ["top"]).collect()
    by_group = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[1]):
        by_group[r[0]].append(r)
    want = {(g, r[1], sum(x[2] for x in own[:k]), max((x[3] for x in own[:k]), default=None)) for g, own in by_group.items() for k, r in enumerate(own)}
    assert len(found) == len(rows) and set(map(tuple, found)) == want


def test_sellers_are_judged_by_what_was_known(spark):
    orders = [order("o1", "c", day(0), delivered=day(3), estimated=day(2)), order("o2", "c", day(0), "shipped", delivered=day(1)),
              order("o3", "c", day(3)), order("o4", "c", day(10.5)), order("o5", "c", day(20), delivered=day(15), estimated=day(16)), order("o6", "c", day(20.25))]
    lines = [line(f"o{k}", i, 1) for k in range(1, 7) for i in (1, 2)] + [line("o6", 3, 1, seller="s2"), line("gone", 1, 1)]
    reviews = [review("r1", "o1", 1, created=day(4)), review("r2", "o1", 4, created=day(10.5)), review("r3", "o2", 5, created=day(-1))]
    base = write_tables(spark, {"mkt_orders": orders, "mkt_order_items": lines, "mkt_order_reviews": reviews})
    found = {(r.order_id, r.seller_id): tuple(r)[2:] for r in seller_track_record(spark, base).collect()}
    assert found == {("o1", "s1"): (0, 0, 0, 0, None, None), ("o2", "s1"): (0, 0, 0, 0, None, None), ("o3", "s1"): (2, 0, 0, 1, 5.0, 3.0),
                     ("o4", "s1"): (3, 1, 1, 2, 3.0, 7.5), ("o5", "s1"): (4, 1, 1, 3, 10 / 3, 9.5), ("o6", "s1"): (5, 2, 1, 3, 10 / 3, 0.25),
                     ("o6", "s2"): (0, 0, 0, 0, None, None)}


def test_segment_moves_fill_months_without_orders(spark):
    orders = [order("o1", "c1", dt.datetime(2018, 1, 5)), order("o2", "c2", dt.datetime(2018, 3, 5)), order("o3", "c1", dt.datetime(2018, 3, 31, 23)),
              order("o4", "c1", dt.datetime(2018, 5, 1), "canceled")]
    base = write_tables(spark, {"mkt_orders": orders, "mkt_customers": [buyer("c1", "ann"), buyer("c2", "bob")],
                                "mkt_order_items": [line(f"o{k}", 1, 1) for k in range(1, 5)], "mkt_order_payments": [payment("o1", 1, 10), payment("o3", 1, 5)]})
    found = {tuple(r) for r in rfm_segment_moves(spark, base).collect()}
    # Alone, a person scores 3 and 3.  Of two, the later and more frequent one scores 5 and 5, the other 1 and 1.
    assert found == {(dt.date(2018, 1, 1), None, "Potential Loyalist", 1, Decimal(10)),
                     (dt.date(2018, 2, 1), "Potential Loyalist", "Potential Loyalist", 1, Decimal(10)),
                     (dt.date(2018, 3, 1), "Potential Loyalist", "Champions", 1, Decimal(15)), (dt.date(2018, 3, 1), None, "Lost", 1, Decimal(0))}


def test_spellings_of_a_city(spark):
    names = ["sao paulo", "São  Paulo", "SÃO-PAULO ", "SÃO-PAULO ", "sao paulo", "saopaulo"]
    buyers = [buyer(f"c{k}", "p") | {"customer_city": c} for k, c in enumerate(names)] + [buyer("x", "p", "RJ") | {"customer_city": "São Paulo"}]
    sellers = [{"seller_id": "s", "seller_city": "SÃO-PAULO ", "seller_state": "SP", "seller_zip_code_prefix": "1"}]
    found = {(r.state, r.city): (r.standard_city, r.n_rows) for r in city_name_cleanup(spark, write_tables(
        spark, {"mkt_customers": buyers, "mkt_sellers": sellers})).collect()}
    assert found == {("SP", "sao paulo"): ("SÃO-PAULO", 2), ("SP", "São  Paulo"): ("SÃO-PAULO", 1), ("SP", "SÃO-PAULO "): ("SÃO-PAULO", 3),
                     ("SP", "saopaulo"): ("saopaulo", 1), ("RJ", "São Paulo"): ("São Paulo", 1)}


def deliveries(spark, rows):
    """Facts of orders given as (bought, days to arrive, kilometres)."""
    facts = [(f"o{k}", at, at.date(), at + dt.timedelta(days=n), *[km if f == "log_km" else 30.0 if f == "estimated_days" else 0.0 for f in FEATURES])
             for k, (at, n, km) in enumerate(rows)]
    return spark.createDataFrame(facts, "order_id string, bought timestamp_ntz, day date, arrived timestamp_ntz, " + ", ".join(f"{f} double" for f in FEATURES))


def test_promises_are_kept_and_follow_the_distance(spark):
    rng, rows = random.Random(2), []
    for k in range(3000):
        far = k % 2
        bought = CUTOFF + dt.timedelta(days=rng.randrange(-400, -60) if k < 2000 else rng.randrange(90))
        rows.append((bought, (4 + 12 * far) + round(rng.expovariate(0.3)), float(far)))
    found = {r.order_id: r.promised_date for r in promised_dates(deliveries(spark, rows)).collect()}
    assert set(found) == {f"o{k}" for k in range(2000, 3000)}
    promised = [((found[f"o{k}"] - rows[k][0].date()).days, rows[k]) for k in range(2000, 3000)]
    assert sum(n >= r[1] for n, r in promised) / 1000 == pytest.approx(0.9, abs=0.04)
    assert max(n for n, r in promised if not r[2]) < min(n for n, r in promised if r[2]) < 30


def test_without_earlier_deliveries_estimates_stay(spark):
    found = promised_dates(deliveries(spark, [(CUTOFF, 5, 0.0)])).collect()
    assert [r.promised_date for r in found] == [CUTOFF.date() + dt.timedelta(days=30)]


def test_people_who_came_back_score_higher(spark):
    orders, buyers = [], []
    for k in range(240):
        loyal = k % 3 == 0
        for n, at in enumerate([-500, -400, -300, -100, -20] if loyal else [-450 + k]):
            orders.append(order(f"o{k}-{n}", f"c{k}-{n}", CUTOFF + dt.timedelta(days=at)))
            buyers.append(buyer(f"c{k}-{n}", f"{'loyal' if loyal else 'once'}{k}"))
    base = write_tables(spark, {"mkt_orders": orders, "mkt_customers": buyers})
    found = {r.customer_unique_id: r.p_return for r in repeat_buyer_model(spark, base).collect()}
    assert len(found) == 240 and all(0 <= p <= 1 for p in found.values())
    assert min(p for who, p in found.items() if who.startswith("loyal")) > max(p for who, p in found.items() if who.startswith("once"))


def test_people_without_a_past_score_zero(spark):
    base = write_tables(spark, {"mkt_orders": [order("o", "c", CUTOFF - dt.timedelta(days=1))], "mkt_customers": [buyer("c", "ann")]})
    assert [tuple(r) for r in repeat_buyer_model(spark, base).collect()] == [("ann", 0.0)]
