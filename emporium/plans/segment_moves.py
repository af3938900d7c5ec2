"""How people move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.columns import MONEY, rfm_segment
from emporium.operators.lines import ORDER_KEY
from emporium.operators.ranking import asc, row_numbers
from emporium.plans.rfm import SEGMENT_CASE, paid_orders
from emporium.sources.market import Market

PERSON = "customer_unique_id"


def month_ends(orders: DataFrame) -> DataFrame:
    """month, person, last, frequency and monetary as of the end of every month from a person's first order to the last month of all.

    Orders are summed by person and month first.  What a month adds then holds
    until the person's next month with orders.
    """
    per_order = orders.where(F.col(PERSON).isNotNull()).groupBy(PERSON, ORDER_KEY).agg(
        F.max("date_id").alias("day"), F.max("payment_value").alias("paid"))
    months = per_order.groupBy(PERSON, F.trunc("day", "MM").alias("since")).agg(
        F.max("day").alias("last"), F.count(F.lit(1)).alias("frequency"), F.coalesce(F.sum("paid"), F.lit(0)).alias("monetary"))
    final = per_order.agg(F.trunc(F.max("day"), "MM").alias("final"))  # one row
    in_order = Window.partitionBy(PERSON).orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("since").over(in_order), -1), F.col("final"))
    return months.crossJoin(F.broadcast(final)).select(
        PERSON, "last", F.sum("frequency").over(so_far).alias("frequency"), F.sum("monetary").over(so_far).cast(MONEY).alias("monetary"),
        "since", until.alias("until")).select(
        PERSON, "last", "frequency", "monetary", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def monthly_segments(people: DataFrame, q: int = 5) -> DataFrame:
    """Adds each person's segment among all people of the same month.

    One ranking covers all months: a row's place in its month is its place in
    the whole order less the rows of earlier months.
    """
    sizes = people.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn("_before", F.sum("_n").over(Window.orderBy("month")) - F.col("_n"))  # one row a month
    # The least recent come first, and people with equal values in the order of their ids.
    ranked, _ = row_numbers(people, [asc("month"), asc("last"), asc(PERSON)], out="_r")
    ranked, _ = row_numbers(ranked, [asc("month"), asc("frequency"), asc(PERSON)], out="_f")

    def score(rank: str) -> F.Column:
        bin_ = F.expr(f"CAST(greatest(1, (({rank} - _before - 1) * {q} + _n - 2) div (_n - 1)) AS INT)")
        return F.when(F.col("_n") > 1, bin_).otherwise(q // 2 + 1)

    return ranked.join(F.broadcast(starts), "month").withColumn("segment", rfm_segment(score("_r"), score("_f"))).drop("_r", "_f", "_n", "_before")


def rfm_segment_moves(spark: SparkSession, base: str) -> DataFrame:
    """People and their spending by month, segment of the month before (null for new people) and segment of this month."""
    scored = monthly_segments(month_ends(paid_orders(Market(spark, base))))
    before = F.lag("segment").over(Window.partitionBy(PERSON).orderBy("month"))
    return scored.select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"), "monetary").groupBy(
        "month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("people"), F.sum("monetary").cast(MONEY).alias("monetary"))


RFM_SEGMENT_MOVES_SQL = """
WITH o AS (SELECT o.order_id, c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d,
                  (SELECT SUM(payment_value) FROM mkt_order_payments p WHERE p.order_id = o.order_id) AS paid
           FROM mkt_orders o JOIN mkt_customers c ON c.customer_id = o.customer_id
           WHERE o.order_status = 'delivered' AND o.order_id IN (SELECT order_id FROM mkt_order_items)),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(d)), MAX(d), INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
x AS (SELECT month, person, MAX(d) AS last, COUNT(*) AS frequency, COALESCE(SUM(paid), 0) AS monetary
      FROM m JOIN o ON o.d < m.month + INTERVAL 1 MONTH GROUP BY 1, 2),
y AS (SELECT *, COUNT(*) OVER (PARTITION BY month) AS n, ROW_NUMBER() OVER (PARTITION BY month ORDER BY last, person) AS rr,
             ROW_NUMBER() OVER (PARTITION BY month ORDER BY frequency, person) AS fr FROM x),
s AS (SELECT *, CASE WHEN n = 1 THEN 3 ELSE GREATEST(1, CEIL(5.0 * (rr - 1) / (n - 1))) END AS R_score,
             CASE WHEN n = 1 THEN 3 ELSE GREATEST(1, CEIL(5.0 * (fr - 1) / (n - 1))) END AS F_score FROM y),
g AS (SELECT month, person, monetary, """ + SEGMENT_CASE + """ AS segment FROM s)
SELECT a.month, b.segment AS from_segment, a.segment AS to_segment, COUNT(*) AS people, CAST(SUM(a.monetary) AS DECIMAL(18,2)) AS monetary
FROM g a LEFT JOIN g b ON b.person = a.person AND b.month = a.month - INTERVAL 1 MONTH GROUP BY 1, 2, 3
"""
