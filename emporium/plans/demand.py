"""Weekly demand by product category, forecast for the weeks ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.lines import ORDER_KEY, product_categories
from emporium.sources.market import Market

START = dt.date(2018, 9, 3)  # a Monday
WEEKS_AHEAD = 6
KEPT = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95)  # how much an earlier week counts beside the next one
TRIALS = 8  # earlier Mondays on which each value is tried


def weekly_lines(m: Market, start: dt.date) -> DataFrame:
    """``category, age, n``: lines of each category in the week that ended ``age`` weeks before ``start``; weeks without are absent."""
    orders = m.orders.select(ORDER_KEY, F.col("order_purchase_timestamp").cast("date").alias("day")).where(F.col("day") < F.lit(start))
    lines = m.items.select(ORDER_KEY, "order_item_id", "product_id").distinct().join(orders, ORDER_KEY)
    age = F.floor((F.datediff(F.lit(start), "day") - 1) / 7).cast("int")
    return (lines.groupBy("product_id", age.alias("age")).agg(F.count(F.lit(1)).alias("n"))
            .join(product_categories(m), "product_id").groupBy("category", "age").agg(F.sum("n").alias("n")))


def zero_filled(weeks: DataFrame) -> DataFrame:
    """``category, weeks``: lines per week, the latest first, back to the category's first sale; weeks without sales are 0."""
    found = weeks.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("_n"), F.max("age").alias("_first"))
    return found.select("category", F.transform(F.sequence(F.lit(0), "_first"),
                                                lambda age: F.coalesce(F.try_element_at("_n", age), F.lit(0)).cast("double")).alias("weeks"))


def smoothed(kept: F.Column, skipped: F.Column) -> F.Column:
    """Mean of the weeks before the latest ``skipped``, each counting ``kept`` times the one after it."""
    past = F.slice("weeks", skipped + 1, F.greatest(F.size("weeks") - skipped, F.lit(0)))
    total = F.aggregate(F.reverse(past), F.lit(0.0), lambda sum_, n: sum_ * kept + n)
    return F.when(F.size(past) > 0, total * (1 - kept) / (1 - F.pow(kept, F.size(past)))).otherwise(0.0)


def best_kept(series: DataFrame, ahead: int = WEEKS_AHEAD) -> DataFrame:
    """One row: the value of KEPT whose forecasts missed the weeks after earlier Mondays by the least."""
    trials = series.select("weeks", F.explode(F.array(*map(F.lit, KEPT))).alias("kept"),
                           F.explode(F.sequence(F.lit(ahead), F.lit(ahead + TRIALS - 1))).alias("skipped"))
    guess = trials.withColumn("guess", smoothed(F.col("kept"), F.col("skipped")))
    missed = F.aggregate(F.slice("weeks", F.col("skipped") - ahead + 1, ahead), F.lit(0.0), lambda sum_, n: sum_ + F.abs(n - F.col("guess")))
    return guess.groupBy("kept").agg(F.sum(missed).alias("missed")).orderBy("missed", "kept").limit(1).select("kept")


def forecast(weeks: DataFrame, start: dt.date, ahead: int = WEEKS_AHEAD) -> DataFrame:
    """``category, week_start, forecast_lines`` for the ``ahead`` weeks from ``start``."""
    series = zero_filled(weeks)
    starts = F.explode(F.array(*[F.lit(start + dt.timedelta(weeks=k)) for k in range(ahead)]))
    return series.crossJoin(F.broadcast(best_kept(series, ahead))).select(  # one row
        "category", starts.alias("week_start"), smoothed(F.col("kept"), F.lit(0)).alias("forecast_lines"))


def category_demand_forecast(spark: SparkSession, base: str, start: dt.date = START) -> DataFrame:
    """Lines that each category is expected to sell in each of the six weeks from ``start``, learned from the orders before it."""
    return forecast(weekly_lines(Market(spark, base), start), start)
