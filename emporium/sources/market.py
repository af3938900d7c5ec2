"""Lazy access to the raw marketplace tables stored as Parquet.

Every table is read on first use and never collected; Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Raw extract names, in load order.
RAW_TABLES = (
    "mkt_orders",
    "mkt_customers",
    "mkt_order_items",
    "mkt_order_payments",
    "mkt_order_reviews",
    "mkt_products",
    "mkt_sellers",
    "mkt_geolocation",
    "mkt_category_translation",
    "shopping_survey",
)


def table_path(base: str, name: str) -> str:
    """Location of one raw table under ``base``."""
    return os.path.join(base, f"{name}.parquet")


class Market:
    """The raw tables of one data set, read lazily from ``base``."""

    def __init__(self, spark: SparkSession, base: str | None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.frames = frames or {}

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Market":
        """Tables given as DataFrames, for example one arriving batch."""
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.base is None:
            raise KeyError(f"table {name} not supplied")
        return self.spark.read.parquet(table_path(self.base, name))

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("mkt_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("mkt_customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("mkt_order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("mkt_order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("mkt_order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("mkt_products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("mkt_sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("mkt_geolocation")

    @cached_property
    def translation(self) -> DataFrame:
        return self.table("mkt_category_translation")

    @cached_property
    def survey(self) -> DataFrame:
        return self.table("shopping_survey")

    def raw(self) -> dict[str, DataFrame]:
        """All raw tables by name."""
        return {name: self.table(name) for name in RAW_TABLES}


def load_market(spark: SparkSession, base: str) -> Market:
    return Market(spark, base)
