"""Hand-sized cases with known answers.  All rows here are made up for the
tests; ids, amounts and dates mean nothing outside them."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from emporium.functions.naming import normalize_name
from emporium.plans import dashboard, kpi, profiling, quality, sales, shopping, star
from emporium.sources.ingest import ingest_tables
from tests.tables import buyer, line, order, payment, product, review, write_tables

D = dt.datetime


def kpi_line_revenue(spark, base):
    return dashboard.kpi_overview(spark, base).first().total_revenue


def test_modal_payment_type_and_half_even_review(spark):
    base = write_tables(spark, {
        "mkt_orders": [order(f"o{i}", f"c{i}", D(2018, 1, 5)) for i in range(1, 4)],
        "mkt_order_items": [line(f"o{i}", 1, 10) for i in range(1, 4)],
        "mkt_order_payments": [payment("o1", 1, 5, "voucher"), payment("o1", 2, 5, "boleto")],
        "mkt_order_reviews": [review("r1", "o1", 2), review("r2", "o1", 3), review("r3", "o2", 3),
                              review("r4", "o2", 4), review("r5", "o3", 4), review("r6", "o3", 5)],
    })
    fact = {r.order_id: r for r in star.fact_order_item(star.Market(spark, base)).collect()}
    assert fact["o1"].payment_type == "boleto"
    assert [fact[o].review_score for o in ("o1", "o2", "o3")] == [2, 4, 4]
    assert fact["o2"].payment_value is None


def test_three_meanings_of_on_time(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("o1", "c1", D(2018, 1, 1), delivered=D(2018, 1, 10, 10), estimated=D(2018, 1, 10))],
        "mkt_customers": [buyer("c1", "u1")],
        "mkt_order_items": [line("o1", 1, 10)],
        "mkt_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_city": "x", "seller_state": "SP"}],
    })
    assert dashboard.delivery_metrics(spark, base).first().on_time_rate == Decimal("100.00")
    assert sales.on_time_by_seller_state(spark, base).first().n_on_time == 1
    assert kpi.raw_kpi_summary(spark, base).first().on_time_pct == 0.0


def test_valid_delivery_bounds(spark):
    p = D(2018, 1, 1)
    base = write_tables(spark, {"mkt_orders": [
        order("a", "c", p, delivered=p - dt.timedelta(seconds=1)), order("b", "c", p, delivered=p),
        order("c", "c", p, delivered=p + dt.timedelta(days=90)),
        order("d", "c", p, delivered=p + dt.timedelta(days=90, seconds=1))]})
    kept = sorted(r.order_id for r in quality.valid_deliveries(quality.Market(spark, base)).collect())
    assert kept == ["b", "c"]
    counts = {r.anomaly: r.n for r in quality.delivery_anomaly_counts(spark, base).collect()}
    assert counts == {"negative_delivery": 1, "over_90_days": 1}


def test_reconciliation_threshold(spark):
    base = write_tables(spark, {
        "mkt_order_items": [line("a", 1, 100), line("b", 1, 100), line("c", 1, 0)],
        "mkt_order_payments": [payment("a", 1, 110), payment("b", 1, "110.01"), payment("c", 1, 5)],
    })
    got = {r.order_id: (r.mismatch, r.discrepancy_pct) for r in quality.payment_reconciliation(spark, base).collect()}
    assert got["a"] == (False, 10.0) and got["b"][0] is True and got["c"] == (False, 0.0)


def test_growth_and_trim_with_a_gap_month(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("o1", "c1", D(2018, 1, 5)), order("o2", "c1", D(2018, 3, 5))],
        "mkt_order_items": [line("o1", 1, 100), line("o2", 1, 150)],
    })
    trend = sales.monthly_revenue_trend(spark, base).orderBy("month").collect()
    assert trend[1].prev_month_revenue == Decimal("100.00") and trend[1].mom_growth_pct == Decimal("50.00")
    assert profiling.trimmed_monthly_trend(spark, base).count() == 0
    assert profiling.peak_month(spark, base).count() == 0


def test_rolling_window_edges(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("a", "c", D(2018, 1, 1)), order("b", "c", D(2018, 1, 30)), order("c", "c", D(2018, 1, 31))],
        "mkt_order_payments": [payment("a", 1, 1), payment("b", 1, 10), payment("c", 1, 100)],
    })
    got = {r.d: r.rolling_30d_revenue for r in kpi.rolling_30d_revenue(spark, base).collect()}
    assert got[dt.date(2018, 1, 30)] == Decimal("11.00")
    assert got[dt.date(2018, 1, 31)] == Decimal("110.00")
    assert len(got) == 31


def test_category_fallbacks(spark):
    base = write_tables(spark, {
        "mkt_products": [product("p1", "raw_cat"), product("p2", None), product("p3", "known")],
        "mkt_category_translation": [{"product_category_name": "known", "product_category_name_english": "Known"}],
        "mkt_order_items": [line("o", 1, 1, "p1"), line("o", 2, 1, "p2"), line("o", 3, 1, "p3")],
    })
    dims = {r.product_id: r.product_category_name_english for r in star.dim_product_build(spark, base).collect()}
    assert dims == {"p1": "unknown", "p2": "unknown", "p3": "Known"}
    by_lines = {r.category: r.pct for r in profiling.top_categories_by_lines(spark, base).collect()}
    assert by_lines == {"raw_cat": 33.33, "Known": 33.33}


def test_duplicate_keys_and_uniqueness(spark):
    base = write_tables(spark, {"mkt_orders": [order("a", "c", D(2018, 1, 1)), order("a", "c", D(2018, 1, 1)),
                                               order(None, "c", D(2018, 1, 1)), order(None, "c", D(2018, 1, 1))]})
    dup = {r.table_name: r for r in quality.duplicate_key_count(spark, base).collect()}["mkt_orders"]
    assert dup.duplicates == 2 and dup.ok is False and set(dup.examples) == {"a", None}
    uniq = {r.table_name: r for r in quality.key_uniqueness_report(spark, base).collect()}["mkt_orders"]
    assert uniq.duplicates == 3 and uniq.status == "FAIL"


def test_orphan_keys_fail_the_publish(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("o1", "c1", D(2018, 1, 1))],
        "mkt_customers": [buyer("c1", "u1")],
        "mkt_order_items": [line("o1", 1, 10, product="ghost"), line("o1", 2, 10, product=None)],
        "mkt_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "1", "seller_city": "x", "seller_state": "SP"}],
    })
    checks = {r.check_name: r.violations for r in star.star_constraint_check(spark, base).collect()}
    assert checks["fk_product_id"] == 1 and checks["fk_customer_id"] == 0
    try:
        star.build_star_schema(spark, base, root=tempfile.mkdtemp(prefix="star-"))
        raise AssertionError("publish should fail")
    except star.ConstraintViolation:
        pass


def test_constant_column_correlation_is_null(spark):
    base = write_tables(spark, {
        "mkt_order_items": [line(f"o{i}", 1, 10) for i in range(3)],
        "mkt_order_payments": [payment(f"o{i}", 1, 10 + i) for i in range(3)],
        "mkt_order_reviews": [review(f"r{i}", f"o{i}", 1 + i) for i in range(3)],
    })
    r = {(x.col_a, x.col_b): x.r for x in profiling.order_feature_correlation(spark, base).collect()}
    assert len(r) == 49
    assert r[("price", "payment_value")] is None and r[("price", "price")] is None
    assert r[("payment_value", "review_score")] == r[("review_score", "payment_value")]
    assert abs(r[("payment_value", "review_score")] - 1.0) < 1e-12


def test_shopper_segments_boundaries(spark):
    rows = [{"customer_id": i, "age": 30, "gender": "Male", "item_purchased": "Hat", "category": "Accessories",
             "purchase_amount_usd": 50, "location": "x", "size": "M", "color": "red", "season": "Fall",
             "review_rating": 4.0, "subscription_status": "No", "shipping_type": "Express",
             "discount_applied": "No", "promo_code_used": "No", "previous_purchases": p,
             "payment_method": "Cash", "frequency_of_purchases": "Weekly"}
            for i, p in enumerate([0, 1, 2, 10, 11, None])]
    base = write_tables(spark, {"shopping_survey": rows})
    got = {r.customer_segment: r.n for r in shopping.shopper_segments(spark, base).collect()}
    assert got == {"Loyal": 3, "New": 1, "Returning": 2}


def test_name_normalisation():
    assert normalize_name("Purchase Amount (USD)") == "purchase_amount_usd"
    assert normalize_name("  Review Rating ") == "review_rating"
    assert normalize_name("customerID") == "customerid"


def test_csv_ingest_keeps_zeros_trims_and_nulls_bad_times(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "mkt_customers.csv"), "w") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        fh.write('c1,u1,01310,"\tsao paulo ",SP\n')
    with open(os.path.join(folder, "mkt_order_reviews.csv"), "w") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('r1,o1,5,,"two\nlines",not a time,2018-01-02 10:00:00\n')
    out = tempfile.mkdtemp(prefix="snap-")
    report = {r.table_name: r.rows for r in ingest_tables(spark, folder, out).collect()}
    assert report == {"mkt_customers": 1, "mkt_order_reviews": 1}
    c = spark.read.parquet(os.path.join(out, "mkt_customers")).first()
    assert c.customer_zip_code_prefix == "01310" and c.customer_city == "sao paulo"
    r = spark.read.parquet(os.path.join(out, "mkt_order_reviews")).first()
    assert r.review_creation_date is None and r.review_comment_message == "two\nlines" and r.review_score == 5
    assert r.review_answer_timestamp == D(2018, 1, 2, 10)


def test_missing_input_folder_fails(spark):
    try:
        ingest_tables(spark, "/nonexistent/raw-folder", tempfile.mkdtemp(prefix="snap-"))
        raise AssertionError("should fail")
    except FileNotFoundError:
        pass


def test_flags_agree_treats_null_as_disagreement(spark):
    df = spark.createDataFrame([("Yes", "Yes"), ("No", None)], "discount_applied string, promo_code_used string")
    assert shopping.flags_agree(df).first().agree is False
    assert shopping.flags_agree(df.limit(1)).first().agree is True


def test_order_payment_basis_counts_each_order_once(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("o1", "c1", D(2018, 1, 5)), order("o2", "c2", D(2018, 1, 6))],
        "mkt_customers": [buyer("c1", "u1"), buyer("c2", "u2")],
        "mkt_order_items": [line("o1", 1, 10), line("o1", 2, 10), line("o1", 3, 10), line("o2", 1, 10)],
        "mkt_order_payments": [payment("o1", 1, 60), payment("o1", 2, 40, "voucher"), payment("o2", 1, 5)],
        "mkt_order_reviews": [review("r1", "o1", 5), review("r2", "o2", 1)],
    })
    line_kpi = dashboard.kpi_overview(spark, base).first()
    order_kpi = dashboard.kpi_overview(spark, base, payment_basis="order").first()
    assert line_kpi.total_revenue == Decimal("305.00") and order_kpi.total_revenue == Decimal("105.00")
    assert line_kpi.avg_review_score == 4.0 and order_kpi.avg_review_score == 3.0
    split = {r.payment_type: r.revenue for r in dashboard.payment_type_split(spark, base, payment_basis="order").collect()}
    assert split == {"credit_card": Decimal("105.00")}
    try:
        dashboard.kpi_overview(spark, base, payment_basis="weird")
        raise AssertionError("unknown basis should raise")
    except ValueError:
        pass


def test_percentile_is_rounded_once_from_the_exact_rank(spark):
    base = write_tables(spark, {
        "mkt_orders": [order("o1", "c1", dt.datetime(2018, 1, 1, 10))],
        "mkt_order_items": [line("o1", k, k, product=f"p{k:04d}", seller="s1") for k in range(1, 4002)]})
    found = {r.product_id: r.percentile for r in sales.top_decile_products(spark, base).collect()}
    assert len(found) == 401
    assert found["p3632"] == 90.78  # 3631 of 4000 is 90.775 %
