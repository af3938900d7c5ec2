"""Ingest raw extracts: declared types, normalised names, trimmed text,
lenient time parsing, one snapshot per table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from emporium.functions.naming import normalized_names
from emporium.sources.market import RAW_TABLES
from emporium.sources.paths import exists, is_dir
from emporium.sources.quoted_csv import read_quoted_csv
from emporium.sources.schemas import DECLARED, is_time_column

log = logging.getLogger(__name__)

# Leading or trailing white space of any Unicode kind.
OUTER_SPACE = r"(?U)^\s+|\s+$"
NULL_MARKERS = ("", "NA", "NaN", "NULL", "null", "nan", "N/A")
# Text that stands for a missing value in hand-made CSV files.
MISSING_TEXT = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                "NULL", "NaN", "None", "n/a", "nan", "null")


def _typed(c: Column, source: DataType, target: DataType, name: str) -> Column:
    if isinstance(source, StringType) and not isinstance(target, StringType):
        text = F.regexp_replace(c, OUTER_SPACE, "")
        text = F.when(text.isin(*NULL_MARKERS), F.lit(None)).otherwise(text)
        if isinstance(target, TimestampNTZType):
            return F.try_to_timestamp(text).cast(TimestampNTZType())
        # Counts may arrive as "40.0": go through double for integral targets.
        if target.typeName() in ("integer", "long", "short"):
            return text.cast("double").cast(target)
        return text.cast(target)  # an unreadable number raises; only times are read leniently
    if source == target:
        return c
    if is_time_column(name):
        return c.try_cast(target)
    return c.cast(target)


def conform(df: DataFrame, declared: dict[str, DataType]) -> DataFrame:
    """Normalise names (failing on a collision), cast declared columns by
    name, parse time columns leniently and trim outer white space of text."""
    df = df.toDF(*normalized_names(df.columns))
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        target = declared.get(f.name)
        if target is None and is_time_column(f.name) and isinstance(f.dataType, StringType):
            target = TimestampNTZType()
        if target is not None:
            c = _typed(c, f.dataType, target, f.name)
        kind = target or f.dataType
        if isinstance(kind, StringType):
            c = F.regexp_replace(c, OUTER_SPACE, "")
        out.append(c.alias(f.name))
    return df.select(*out)


def csv_reader(spark: SparkSession, name: str) -> DataFrameReader:
    """Quotes are doubled within a field, and review comments may hold line breaks."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", name == "mkt_order_reviews")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One raw table from ``folder`` as Parquet (``name.parquet``) or CSV
    (``name.csv``, every field as text); None when absent."""
    pq = os.path.join(folder, f"{name}.parquet")
    csv = os.path.join(folder, f"{name}.csv")
    if exists(spark, pq):
        return spark.read.parquet(pq)
    if exists(spark, csv):
        # Free text may span lines; only the reviews carry it.
        return read_quoted_csv(spark, csv) if name == "mkt_order_reviews" else csv_reader(spark, name).csv(csv)
    return None


def load_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw reviews from CSV files, whose comments may hold quotes, commas and line breaks.

    Text that stands for a missing value becomes null and outer white space of
    any kind is removed.  A number or time that can't be read raises.
    """
    raw, declared = read_quoted_csv(spark, path), DECLARED["mkt_order_reviews"]
    return raw.select(*[
        F.regexp_replace(F.when(~F.col(c).isin(*MISSING_TEXT), F.col(c)), OUTER_SPACE, "").alias(c) if isinstance(kind, StringType)
        else F.col(c).cast(kind) for c, kind in declared.items()])


def load_raw_table(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """One known raw table as it is stored, with reader options and no type
    or date conversion; an unknown name or a missing file raises."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown table {name!r}; known: {', '.join(RAW_TABLES)}")
    pq = os.path.join(folder, f"{name}.parquet")
    csv = os.path.join(folder, f"{name}.csv")
    if exists(spark, pq):
        return spark.read.options(**options).parquet(pq)
    if exists(spark, csv):
        return csv_reader(spark, name).options(**options).csv(csv)
    raise FileNotFoundError(f"no file for table {name} in {folder}")


def load_all_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Every raw table found in ``folder``, conformed lazily (nothing is
    written); a missing table is skipped with a warning, a missing folder
    raises."""
    if not is_dir(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    out = {}
    for name in tables:
        raw = read_raw(spark, folder, name)
        if raw is None:
            log.warning("table %s not found in %s; skipped", name, folder)
            continue
        out[name] = conform(raw, DECLARED.get(name, {}))
    return out


def ingest_tables(spark: SparkSession, folder: str, out_root: str,
                  tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Ingest every table found in ``folder`` into snapshots under
    ``out_root``; returns (table_name, rows, columns)."""
    from emporium.plans.star import write_verified

    if not is_dir(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    report = []
    for name in tables:
        raw = read_raw(spark, folder, name)
        if raw is None:
            log.warning("table %s not found in %s; skipped", name, folder)
            continue
        clean = conform(raw, DECLARED.get(name, {}))
        rows = write_verified(clean, os.path.join(out_root, name))
        report.append((name, rows, len(clean.columns)))
    return spark.createDataFrame(report, "table_name string, rows bigint, columns int")


def ingest_raw_tables(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Ingest the raw tables under ``base`` into named snapshots."""
    from emporium.session import work_dir

    return ingest_tables(spark, base, out_root or work_dir(spark, "snapshots", "raw"))


INGEST_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows, {len(DECLARED[name])} AS columns FROM {name}"
    for name in RAW_TABLES)
