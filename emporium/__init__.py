"""emporium: marketplace order analytics on Apache Spark.

Loads raw marketplace extracts (orders, lines, payments, reviews, buyers,
sellers, products, zip coordinates, a category dictionary and a shopper
survey), audits them, models them as a star schema and computes revenue,
delivery, cohort and RFM metrics, all as lazy DataFrame plans.

Sub-packages:
    sources    reading raw tables, ingest, snapshots and sinks
    functions  column expressions shared by the jobs (rounding, days, labels)
    operators  reusable DataFrame operators (order-grain lines, exact ranks,
               exact quantiles, histograms)
    plans      the analytical jobs, one function per report
    streaming  incremental daily totals over arriving files
"""

__version__ = "0.1.0"
