"""Catalog helpers: views, parameterised SQL, bulk loads, surrogate keys."""

import pytest

from emporium.plans import views
from emporium.plans.star import fact_order_item
from emporium.sources.market import Market
from tests.conftest import dataset


def test_views_and_parameterised_sql(spark):
    base = dataset("sf0.001")
    views.register_raw_views(spark, base)
    assert set(views.publish_views(spark, base)) == set(views.DASHBOARD_VIEWS)
    n = views.run_sql(spark, "SELECT COUNT(*) AS n FROM mkt_orders WHERE order_status = :s", {"s": "delivered"}).first().n
    assert n == spark.table("mkt_orders").where("order_status = 'delivered'").count()
    assert spark.table("v_kpi_overview").count() == 1


def test_surrogate_key_is_dense_and_ordered(spark):
    fact = fact_order_item(Market(spark, dataset("sf0.001")))
    keyed = views.with_surrogate_key(fact)
    rows = keyed.orderBy("order_item_pk").collect()
    assert [r.order_item_pk for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.order_id, r.order_item_id) for r in rows] == sorted((r.order_id, r.order_item_id) for r in rows)


def test_left_join_guard(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    assert views.assert_left_join_kept_rows(a, a.join(b.limit(1), "k", "left"), "ok") == 2
    with pytest.raises(AssertionError):
        views.assert_left_join_kept_rows(a, a.join(b, "k", "left"), "dup")


def test_shuffle_partitions_scale_with_input():
    from emporium.session import shuffle_partitions_for

    assert shuffle_partitions_for(10 * 2**20, 8) == 16
    assert shuffle_partitions_for(100 * 2**40, 8000) == 409600
