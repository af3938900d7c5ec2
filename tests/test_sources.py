"""Sources and sinks: strict loading, catalog tables and JDBC databases.

The JDBC tests use an in-memory embedded Derby database inside the test's
own JVM; no server or port is involved."""

import os
import tempfile

import pytest

from emporium.plans import shopping
from emporium.sources.ingest import load_raw_table
from emporium.sources.sinks import export_csv, load_snapshot, read_jdbc, save_snapshot, write_jdbc, write_table
from tests.conftest import dataset

DERBY = "jdbc:derby:memory:emporium_tests;create=true"


def test_load_raw_table_is_strict(spark):
    base = dataset("sf0.001")
    assert load_raw_table(spark, base, "mkt_sellers").count() > 0
    with pytest.raises(ValueError):
        load_raw_table(spark, base, "no_such_table")
    with pytest.raises(FileNotFoundError):
        load_raw_table(spark, tempfile.mkdtemp(prefix="empty-"), "mkt_orders")


def test_snapshots_round_trip(spark):
    root = tempfile.mkdtemp(prefix="snaps-")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    save_snapshot(df, root, "t")
    assert sorted(load_snapshot(spark, root, "t").collect()) == sorted(df.collect())
    with pytest.raises(FileNotFoundError):
        load_snapshot(spark, root, "never_written")
    export_csv(df, root + "/t_csv")
    assert spark.read.option("header", True).csv(root + "/t_csv").count() == 2


def test_jdbc_round_trip(spark):
    df = spark.createDataFrame([(1, "alpha"), (2, "beta")], "k int, v string")
    write_jdbc(df, DERBY, "ROUND_TRIP", mode="overwrite")
    back = read_jdbc(spark, DERBY, table="ROUND_TRIP")
    assert sorted((r[0], r[1]) for r in back.collect()) == [(1, "alpha"), (2, "beta")]
    q = read_jdbc(spark, DERBY, query="SELECT * FROM ROUND_TRIP WHERE \"k\" > 1")
    assert q.count() == 1
    with pytest.raises(ValueError):
        write_jdbc(df, DERBY, "ROUND_TRIP", mode="sideways")


def test_cleanup_writes_the_database_table(spark):
    out = shopping.shopping_table_cleanup(spark, dataset("sf0.001"), jdbc_url=DERBY, jdbc_table="CUSTOMER")
    assert read_jdbc(spark, DERBY, table="CUSTOMER").count() == out.count()


def test_load_all_tables_is_lazy_and_lenient(spark):
    from emporium.sources.ingest import load_all_tables

    tables = load_all_tables(spark, dataset("sf0.001"))
    assert len(tables) == 10 and tables["mkt_orders"].count() > 0
    with pytest.raises(FileNotFoundError):
        load_all_tables(spark, "/nonexistent/raw-folder")


def test_review_comments_keep_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "mkt_order_reviews.csv"), "w", encoding="utf-8") as file:  # made up for the test
        file.write('review_id,review_comment_message\nr1,"so ""good"",\nreally"\nr2,\n')
    rows = load_raw_table(spark, folder, "mkt_order_reviews").collect()
    assert [tuple(r) for r in rows] == [("r1", 'so "good",\nreally'), ("r2", None)]


def test_append_reports_the_rows_it_wrote(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS appended LOCATION '{scratch_dir}/appended'")
    assert write_table(spark.range(3), "appended.t") == 3
    assert write_table(spark.range(2), "appended.t", "append") == 2
