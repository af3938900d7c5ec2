"""CSV records that span lines, read in blocks of any size; the texts are made up for the test."""

import csv
import datetime as dt
import os
import tempfile

import pytest

from emporium.sources.ingest import conform, load_review_csv
from emporium.sources.quoted_csv import read_quoted_csv, records
from emporium.sources.schemas import DECLARED

ROWS = [["1", 'said "no",\n\nthen\r\nleft\\', " pad "], ["2", "", " "], ["3", '"', '""'], ["4", "tab\té 😀\rone", ""], ["5", "plain", "NULL"]]


def written(rows, name="x.csv", folder=None):
    path = os.path.join(folder or tempfile.mkdtemp(prefix="csv-"), name)
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return path


@pytest.mark.parametrize("block", ["128m", "23", "7"])
def test_records_survive_any_block_size(spark, block):
    path = written([["id", "a,b", "c"], *ROWS])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = read_quoted_csv(spark, path)
        assert found.columns == ["id", "a,b", "c"]
        assert sorted(map(tuple, found.collect())) == [tuple(x or None for x in r) for r in ROWS]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_each_file_has_its_own_records(spark):
    folder = os.path.dirname(written([["id", "a", "b"], *ROWS]))
    written([["id", "a", "b"], *ROWS[:2]], "y.csv", folder)
    assert read_quoted_csv(spark, folder).count() == 7 and records(spark, folder).count() == 9


def test_reviews_from_csv(spark):
    names = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"]
    times = ["2018-03-01 00:00:00", "2018-03-02 10:11:12.000345"]
    path = written([names, ["r1", "o1", "5", "n/a", "　 ótimo,\r\n\"bom\"  ", *times], ["r2", "o1", "1", "", "   ", *times]])
    one, two = sorted(load_review_csv(spark, path).collect())
    assert tuple(one) == ("r1", "o1", 5, None, 'ótimo,\r\n"bom"', dt.datetime(2018, 3, 1), dt.datetime(2018, 3, 2, 10, 11, 12, 345))
    assert (two.review_comment_title, two.review_comment_message) == (None, "")


def test_what_cannot_be_read_raises(spark):
    with pytest.raises(FileNotFoundError):
        load_review_csv(spark, "/no/such/file.csv")
    path = written([["id", "a"], ["1", "x"]])
    with open(path, "a", encoding="utf-8") as file:
        file.write('2,"never closed\n')
    with pytest.raises(Exception, match="never closed"):
        read_quoted_csv(spark, path).collect()


def test_an_unreadable_number_raises_and_an_unreadable_time_is_null(spark):
    def read(score, created):
        raw = spark.createDataFrame([(score, created)], "review_score string, review_creation_date string")
        return tuple(conform(raw, DECLARED["mkt_order_reviews"]).first())

    assert read(" 4.0 ", "no date") == (4, None) and read("", None) == (None, None)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read("four", None)
