"""Streaming totals resume after a stop without counting a row twice."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from emporium.streaming import daily
from tests.conftest import dataset
from tests.oracle import compare, duck


def _split_copy(src_base: str, name: str, dest_base: str, parts: int) -> list[str]:
    """Copy one table as a folder of ``parts`` files; return them in order."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    folder = os.path.join(dest_base, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dest_base, f"_{name}_{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged, folder


def test_payments_stream_resumes_without_double_counting(spark):
    src = dataset("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-")
    for other in ("mkt_orders",):
        shutil.copy(os.path.join(src, f"{other}.parquet"), os.path.join(base, f"{other}.parquet"))
    staged, folder = _split_copy(src, "mkt_order_payments", base, 3)
    shutil.move(staged[0], os.path.join(folder, "part-0.parquet"))
    first = {r.purchase_date: r.n_payments for r in daily.stream_daily_payments(spark, base).collect()}
    for i, path in enumerate(staged[1:], start=1):
        shutil.move(path, os.path.join(folder, f"part-{i}.parquet"))
    final = daily.stream_daily_payments(spark, base)
    again = daily.stream_daily_payments(spark, base)
    assert sum(first.values()) < sum(r.n_payments for r in final.collect())
    con = duck(base)
    assert not compare(final, con, daily.STREAM_DAILY_PAYMENTS_SQL)
    assert not compare(again, con, daily.STREAM_DAILY_PAYMENTS_SQL)


def test_review_and_delivery_streams_match_batch(spark):
    base = dataset("odd")
    con = duck(base)
    assert not compare(daily.stream_review_scores(spark, base), con, daily.STREAM_REVIEW_SCORES_SQL)
    assert not compare(daily.stream_delivery_sla(spark, base), con, daily.STREAM_DELIVERY_SLA_SQL)


def test_many_files_share_a_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    staged, folder = _split_copy(dataset("sf0.001"), "mkt_orders", base, 12)
    for i, path in enumerate(staged):
        shutil.move(path, os.path.join(folder, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    daily.run_to_table(daily.delivery_sla_stream(spark, base), "sla", root, lambda b: b)
    batches = [f for f in os.listdir(os.path.join(root, "sla", "checkpoint", "commits")) if f.isdigit()]
    assert len(batches) == 1
    assert not compare(spark.read.parquet(os.path.join(root, "sla", "table")), duck(dataset("sf0.001")), daily.STREAM_DELIVERY_SLA_SQL)
