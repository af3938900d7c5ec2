"""Ratios rounded once, and segment actions supplied by the caller."""

from decimal import Decimal

from emporium.functions.columns import rounded_ratio
from emporium.plans import profiling, quality
from tests.tables import line, write_tables


def test_ratios_are_rounded_once(spark):
    rows = [(500000, 30003), (1, 8), (-1, 8), (3, 8), (1, 0), (None, 3), (0, 5)]
    df = spark.createDataFrame([(Decimal(a) if a is not None else None, b) for a, b in rows], "a decimal(28,2), b long")
    up = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    even = [r[0] for r in df.select(rounded_ratio("a", "b", half_even=True)).collect()]
    assert up == [Decimal(x) if x else None for x in ("16.67", "0.13", "-0.13", "0.38", None, None, "0.00")]
    assert even == [Decimal(x) if x else None for x in ("16.67", "0.12", "-0.12", "0.38", None, None, "0.00")]


def test_a_value_on_the_fence_is_inside(spark):
    # Quartiles 10.00 and 10.02 put the upper fence at exactly 10.05.
    prices = ["10.00", "10.00", "10.01", "10.02", "10.05"]
    base = write_tables(spark, {"mkt_order_items": [line("o", i, p) for i, p in enumerate(prices)]})
    found = {r.measure: r for r in profiling.box_stats(spark, base).collect()}["price"]
    assert (found.q1, found.q3, found.upper_whisker) == (10.0, 10.02, 10.05)


def test_summaries_of_empty_tables_have_one_row(spark):
    base = write_tables(spark, {"mkt_order_items": [line("o", 1, 5)]})
    assert [tuple(r) for r in quality.reconciliation_summary(spark, base).collect()] == [(0, 0, None, None)]
    density = quality.geolocation_density(spark, base).collect()
    assert [(r.rows, r.zips, r.densest_zip) for r in density] == [(0, 0, None)]
