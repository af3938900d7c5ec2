"""Catalog-facing helpers: named views over the raw tables and the
dashboard, parameterised SQL, bulk loads and a surrogate fact key."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ranking import asc, row_numbers
from emporium.sources.market import RAW_TABLES, Market
from emporium.sources.sinks import write_table

log = logging.getLogger(__name__)

DASHBOARD_VIEWS = {
    "v_kpi_overview": "kpi_overview",
    "v_revenue_by_month": "revenue_by_month",
    "v_revenue_by_category": "revenue_by_category",
    "v_revenue_by_state": "revenue_by_state",
    "v_delivery_metrics": "delivery_metrics",
    "v_payment_type_split": "payment_type_split",
}


def register_raw_views(spark: SparkSession, base: str) -> list[str]:
    """Expose every raw table as a temporary view under its own name."""
    m = Market(spark, base)
    for name in RAW_TABLES:
        m.table(name).createOrReplaceTempView(name)
    return list(RAW_TABLES)


def publish_views(spark: SparkSession, base: str) -> list[str]:
    """Create or replace the six dashboard views as temporary views."""
    from emporium.plans import dashboard

    for view, fn in DASHBOARD_VIEWS.items():
        getattr(dashboard, fn)(spark, base).createOrReplaceTempView(view)
    return list(DASHBOARD_VIEWS)


def run_sql(spark: SparkSession, sql: str, params: Mapping | None = None) -> DataFrame:
    """Run ad-hoc SQL with named parameters (``:name`` markers)."""
    return spark.sql(sql, args=dict(params or {}))


def load_tables(tables: Mapping[str, DataFrame], if_exists: str = "replace") -> dict[str, int]:
    """Save each frame as a catalog table and count the rows written; a failure is logged and recorded
    as ``-1`` and the remaining tables still load."""
    out = {}
    for name, df in tables.items():
        try:
            out[name] = write_table(df, name, if_exists)
        except Exception as exc:
            log.error("loading %s failed: %s", name, exc)
            out[name] = -1
    return out


def with_surrogate_key(fact: DataFrame, column: str = "order_item_pk") -> DataFrame:
    """Number fact rows 1..n in natural-key order without a single-task sort."""
    numbered, _ = row_numbers(fact, [asc("order_id"), asc("order_item_id")], out=column)
    return numbered.select(column, *[c for c in fact.columns])


def assert_left_join_kept_rows(before: DataFrame, after: DataFrame, label: str) -> int:
    """Fail when a left join changed the row count (a duplicated right key)."""
    counts = before.agg(F.count(F.lit(1)).alias("n")).crossJoin(
        after.agg(F.count(F.lit(1)).alias("m"))).first()
    if counts.n != counts.m:
        raise AssertionError(f"{label}: {counts.n} rows became {counts.m}")
    return counts.n
