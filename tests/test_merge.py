"""Month batches leave the fact of a full build, whatever their order, repeats and interruptions."""

import datetime as dt

import pytest

from emporium.plans import merge
from emporium.plans.star import fact_order_item
from emporium.sources.market import Market
from tests.tables import buyer, line, order, payment, product, write_tables


def tables(months=4, price=10):
    """Made-up orders, three a month, and a line whose order is unknown."""
    ids = [(m, k, f"o{m}{k}") for m in range(1, months + 1) for k in range(3)]
    return {"mkt_orders": [order(o, f"c{o}", dt.datetime(2018, m, 1 + k)) for m, k, o in ids],
            "mkt_customers": [buyer(f"c{o}", f"p{k}") for _, k, o in ids],
            "mkt_order_items": [line(o, 1, price) for *_, o in ids] + [line("gone", 1, 1)],
            "mkt_order_payments": [payment(o, 1, 11) for *_, o in ids], "mkt_products": [product("p1")]}


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_run_resumes(spark, scratch_dir, monkeypatch):
    m, root = Market(spark, write_tables(spark, tables())), f"{scratch_dir}/resumed"
    merge.apply_months(m, ["2018-03"], root)
    merge.apply_months(m, ["2018-03"], root)
    applied = []

    def stopping(market, months, where, apply=merge.apply_months):
        if len(applied) == 2:
            raise RuntimeError("stopped")
        applied.append(months)
        apply(market, months, where)

    monkeypatch.setattr(merge, "apply_months", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        merge.merge_new_months(m, root, at_a_time=1)
    assert merge.applied_months(spark, root) == {"2018-01", "2018-02", "2018-03"}
    monkeypatch.undo()
    assert rows(merge.merge_new_months(m, root)) == rows(fact_order_item(m))
    assert {r.customer_id for r in spark.read.parquet(f"{root}/dim_customer").collect()} == {r.customer_id for r in m.customers.collect()}
    assert spark.read.parquet(f"{root}/dim_date").count() == 28 + 31 + 31 + 3


def test_all_batches_share_one_computation_of_the_fact(spark, scratch_dir, monkeypatch):
    m, computed = Market(spark, write_tables(spark, tables())), []
    monkeypatch.setattr(merge, "fact_order_item", lambda rows: computed.append(rows) or fact_order_item(rows))
    found = merge.merge_new_months(m, f"{scratch_dir}/shared", at_a_time=1)
    assert len(computed) == 1
    assert rows(found) == rows(fact_order_item(m))


def test_new_and_changed_months_are_merged(spark, scratch_dir):
    root = f"{scratch_dir}/grown"
    merge.star_incremental_merge(spark, write_tables(spark, tables(2)), root)
    grown = write_tables(spark, tables(3, price=12))
    found = merge.star_incremental_merge(spark, grown, root)
    assert sorted((r.date_id.month, int(r.price)) for r in found.collect() if r.date_id) == [(1, 10)] * 3 + [(2, 10)] * 3 + [(3, 12)] * 3
    again = merge.merge_new_months(Market(spark, grown), root, again=["2018-01", "2018-02"])
    assert rows(again) == rows(fact_order_item(Market(spark, grown)))
