"""Exact ordering statistics over a whole table without a single-task window.

An unpartitioned window sends every row to one task.  Instead Spark deals the
rows out by key range, each range is ranked by its own window, and the exact
row count of every earlier range is added as an offset.  The ranges are
checkpointed with the rows, so the counts and the windows see the same ones,
also when a task runs again.

Row numbers, NTILE tiles, percent ranks, quantile-bin scores and weighted
prefix sums all derive from the same prefix-sum primitive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir


@dataclass(frozen=True)
class Key:
    """One sort key.  ``nulls_first`` defaults to Spark's: first when
    ascending, last when descending."""

    column: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def first_nulls(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def sort_column(self) -> Column:
        c = F.col(self.column)
        if self.ascending:
            return c.asc_nulls_first() if self.first_nulls else c.asc_nulls_last()
        return c.desc_nulls_first() if self.first_nulls else c.desc_nulls_last()


def asc(column: str, nulls_first: bool | None = None) -> Key:
    return Key(column, True, nulls_first)


def desc(column: str, nulls_first: bool | None = None) -> Key:
    return Key(column, False, nulls_first)


def key_ranges(df: DataFrame, keys: Sequence[Key], ranges: int | None = None) -> DataFrame:
    """``df`` dealt out by ranges of ``keys`` and checkpointed; ``_range`` numbers them in key order.

    ``ranges`` defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(ranges, *[k.sort_column() for k in keys])
            .withColumn("_range", F.spark_partition_id()).checkpoint())


def in_range(keys: Sequence[Key]) -> WindowSpec:
    """The rows of one key range in order."""
    return Window.partitionBy("_range").orderBy(*[k.sort_column() for k in keys])


def running_totals(ranged: DataFrame, keys: Sequence[Key], step: Column | None, out: str) -> tuple[DataFrame, int]:
    """Adds to the rows of ``key_ranges`` the inclusive running total of ``step`` (1 per row when None);
    returns them and the row count."""
    each = F.lit(1) if step is None else step
    totals = {r["_range"]: r for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.sum(each).alias("t")).collect()}
    before, running = [], 0
    for k in range(max(totals, default=0) + 1):
        before.append(str(running))
        running += int(totals[k]["t"] or 0) if k in totals else 0
    w = in_range(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = F.row_number().over(in_range(keys)) if step is None else F.sum(each).over(w)
    # One text literal, which Spark folds into an array once, however many ranges there are.
    offsets = F.split(F.lit(" ".join(before)), " ").cast("array<bigint>")
    position = F.element_at(offsets, F.col("_range") + 1) + local
    return ranged.withColumn(out, position.cast("long")).drop("_range"), sum(r["n"] for r in totals.values())


def prefix_sums(df: DataFrame, keys: Sequence[Key], *, weight: str | None = None,
                out: str = "_pos", ranges: int | None = None) -> tuple[DataFrame, int]:
    """Inclusive running total of ``weight`` (1 per row when None) along the
    total order ``keys``; returns the frame with column ``out`` and the row
    count.  ``keys`` must order the rows completely (end with a unique key)
    for the running total to be well defined.
    """
    return running_totals(key_ranges(df, keys, ranges), keys, None if weight is None else F.col(weight), out)


def run_numbers(df: DataFrame, keys: Sequence[Key], same: Sequence[str], out: str = "_run") -> DataFrame:
    """Numbers the longest stretches of neighbouring rows, in the order of ``keys``, that agree in the columns ``same``.

    ``keys`` are ascending.  A stretch may cross any number of key ranges, so
    one that holds most of the rows is still worked on by many tasks.
    """
    ranged, value = key_ranges(df, keys), F.struct(*same)
    last = ranged.groupBy("_range").agg(F.max_by(value, F.struct(*[k.column for k in keys])).alias("_last"))
    # One row per range: the last row of the range before.
    before = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before"))
    previous = F.coalesce(F.lag(value).over(in_range(keys)), F.col("_before"))
    marked = ranged.join(F.broadcast(before), "_range").withColumn("_starts", (~previous.eqNullSafe(value)).cast("int"))
    return running_totals(marked, keys, F.col("_starts"), out)[0].drop("_before", "_starts")


def earlier_totals(df: DataFrame, group: str, at: str, sums: Sequence[str], latest: Sequence[str] = ()) -> DataFrame:
    """Replaces the columns ``sums`` by their totals, and ``latest`` by their largest value, over the earlier rows of the same ``group``.

    ``group`` and ``at`` identify a row.  A group may cross any number of key
    ranges, so one that holds most of the rows is still worked on by many tasks.
    """
    ranged = key_ranges(df, [asc(group), asc(at)])
    parts = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest])

    def before(w: WindowSpec) -> dict[str, Column]:
        w = w.rowsBetween(Window.unboundedPreceding, -1)
        return {c: F.sum(c).over(w) for c in sums} | {c: F.max(c).over(w) for c in latest}

    by_range = Window.partitionBy(group).orderBy("_range")
    # Only the first group of a range can have begun in an earlier one, so there are fewer rows than ranges.
    carried = parts.withColumns(before(by_range) | {"_part": F.row_number().over(by_range)}).where("_part > 1").select(
        group, "_range", *[F.col(c).alias(f"_carried_{c}") for c in (*sums, *latest)])
    own = ranged.withColumns(before(Window.partitionBy("_range", group).orderBy(at)))
    joined = own.join(F.broadcast(carried), [group, "_range"], "left")
    return joined.select(
        group, at, *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_carried_{c}", F.lit(0))).alias(c) for c in sums],
        *[F.greatest(c, f"_carried_{c}").alias(c) for c in latest])


def row_numbers(df: DataFrame, keys: Sequence[Key], out: str = "_rn", **kw) -> tuple[DataFrame, int]:
    """1-based global row number along ``keys`` (which must be a total order)."""
    return prefix_sums(df, keys, out=out, **kw)


def ntile_of(rn: str, n: int, tiles: int) -> Column:
    """NTILE from the 1-based row-number column ``rn``: the first
    ``n mod tiles`` tiles hold one row more than the rest."""
    size, extra = divmod(n, tiles)
    big = extra * (size + 1)
    return F.expr(
        f"CAST(CASE WHEN `{rn}` <= {big} THEN (`{rn}` - 1) div {size + 1} + 1 "
        f"ELSE {extra} + (`{rn}` - {big} - 1) div {max(size, 1)} + 1 END AS INT)"
    )


def rank_bin_score(rn: str, n: int, q: int = 5, single: int | None = None) -> Column:
    """Quantile bin of the 1-based rank column ``rn``:
    ``max(1, ceil(q·(rank−1)/(n−1)))`` in integer arithmetic, or the middle
    score ``q // 2 + 1`` when there is only one row."""
    if n <= 1:
        return F.lit(single if single is not None else q // 2 + 1)
    return F.expr(f"CAST(greatest(1, ((`{rn}` - 1) * {q} + {n - 2}) div {n - 1}) AS INT)")


def smaller_counts(df: DataFrame, value: str, out: str = "_smaller", **kw) -> DataFrame:
    """How many rows have a smaller ``value``; nulls sort first."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    ranked, _ = prefix_sums(counts, [asc(value)], weight="_w", out="_cum", **kw)
    smaller = ranked.where(F.col(value).isNotNull()).select(value, (F.col("_cum") - F.col("_w")).alias(out))
    return df.join(smaller, value, "left").withColumn(out, F.coalesce(out, F.lit(0)))


def percent_ranks(df: DataFrame, value: str, out: str = "_prank", **kw) -> DataFrame:
    """Percent rank by ``value`` ascending: rows with a smaller value ÷ (n − 1),
    0 for a single row.  Equal values share the rank."""
    total = df.groupBy().agg(F.count(F.lit(1)).alias("_n"))
    return (smaller_counts(df, value, **kw).crossJoin(F.broadcast(total))
            .withColumn(out, F.when(F.col("_n") <= 1, F.lit(0.0))
                        .otherwise(F.col("_smaller") / (F.col("_n") - 1)))
            .drop("_smaller", "_n"))
