"""Products that people buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.lines import ORDER_KEY
from emporium.sources.market import Market

BLOCK = 1000  # about so many products of one order are paired with so many others in a task


def pairs_within(contents: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Every pair of different members of a group, once: ``group, a, b`` with a < b.  Rows must be distinct.

    The members of a group are dealt into parts of about ``block``, and each
    pair of parts is joined on its own, so the pairs of a very large group are
    spread over many tasks.  Groups of ordinary size are one part.
    """
    sizes = contents.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / block).cast("int")
    dealt = contents.join(sizes, group).select(
        group, F.col(member).alias("m"), F.pmod(F.xxhash64(member), parts).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = dealt.select(group, "m", "part", F.least("part", "other").alias("_lo"), F.greatest("part", "other").alias("_hi"))
    one = cells.withColumnsRenamed({"m": "a", "part": "_a"})
    two = cells.withColumnsRenamed({"m": "b", "part": "_b"})
    joined = one.join(two, [group, "_lo", "_hi"])
    # Members of one part meet in several cells and count in the part's own.
    return joined.where((F.col("a") < F.col("b")) & ((F.col("_a") != F.col("_b")) | (F.col("_lo") == F.col("_hi")))) \
        .select(group, "a", "b")


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For every pair of products that some order holds together: how many do, and the lift over chance.

    An order holds a product once, whatever its number of lines.
    """
    contents = Market(spark, base).items.select(ORDER_KEY, "product_id").distinct()
    orders = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    together = pairs_within(contents, ORDER_KEY, "product_id").groupBy(
        F.col("a").alias("product_a"), F.col("b").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_together"))
    total = contents.agg(F.count_distinct(ORDER_KEY).cast("double").alias("_all"))
    counted = (together.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
               .join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.col("_all") / chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM mkt_order_items),
n AS (SELECT product_id, COUNT(*) AS n FROM c GROUP BY 1),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM c x JOIN c y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT t.*, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM c) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
"""
