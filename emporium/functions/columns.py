"""Column helpers: rounding rules, day counts, labels and lookups.

Two rounding rules appear in the reports.  Figures that originate in SQL
round half away from zero (``round``); figures that originate in dataframe
code round half to even (``bround``).  Money stays ``decimal(18,2)``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
EPOCH = _dt.datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(col(c), scale)


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding)."""
    return F.bround(col(c), scale)


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 2, *, half_even: bool = False) -> Column:
    """num ÷ den rounded once to ``scale`` places; null when den is 0 or null.

    Decimal division keeps few places when its operands are wide, and rounding
    its result again can go the wrong way.  This takes the whole quotient and
    decides by the exact remainder.  Both arguments may have two decimals.
    """
    whole = DecimalType(38, 0)
    over = (col(num).cast("decimal(30,2)") * F.lit(10 ** (scale + 2)).cast("decimal(8,0)")).cast(whole)
    under = F.abs((col(den).cast("decimal(30,2)") * F.lit(100).cast("decimal(3,0)")).cast(whole))
    size = F.abs(over)
    rest = F.when(under != 0, size % under)
    quotient = F.when(under != 0, F.try_divide((size - rest).cast(whole), under)).cast(whole)
    twice = rest * 2
    up = (twice > under) | ((twice == under) & (quotient % 2 == 1)) if half_even else twice >= under
    sign = F.when((over < 0) != (col(den) < 0), -1).otherwise(1)
    return ((quotient + F.when(up, 1).otherwise(0)) * sign).cast("decimal(28,0)") / F.lit(10 ** scale).cast("decimal(5,0)")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, zone-free."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), col(ts))


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from start to end in days, fractional (seconds ÷ 86,400)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(float(MICROS_PER_DAY))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from start to end, floored."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "MM")


def lookup(mapping: Mapping, key: str | Column) -> Column:
    """Literal map lookup; keys missing from the map give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(key))


def english_category(english: str | Column, unknown: str = "unknown") -> Column:
    """Translated category, or ``unknown`` when absent or untranslated."""
    return F.coalesce(col(english), F.lit(unknown))


# RFM segment of each (recency score, frequency score) pair; pairs not listed
# are "Others".  The monetary score does not take part.
SEGMENT_GRID = {
    (5, 4): "Loyal", (5, 5): "Champions",
    (4, 1): "Potential Loyalist", (4, 2): "Potential Loyalist", (4, 3): "Potential Loyalist",
    (4, 4): "Loyal", (4, 5): "Loyal",
    (3, 1): "Potential Loyalist", (3, 2): "Potential Loyalist", (3, 3): "Potential Loyalist",
    (3, 4): "At Risk", (3, 5): "At Risk",
    (2, 1): "Hibernating", (2, 2): "Hibernating", (2, 3): "Hibernating",
    (2, 4): "At Risk", (2, 5): "Can't Lose Them",
    (1, 1): "Lost", (1, 2): "Hibernating", (1, 3): "Hibernating",
    (1, 5): "Can't Lose Them",
}


def rfm_segment(r_score: str | Column, f_score: str | Column, default: str = "Others") -> Column:
    """Segment label of an (R, F) score pair as a map lookup."""
    key = F.concat_ws(":", col(r_score).cast("string"), col(f_score).cast("string"))
    table = {f"{r}:{f}": name for (r, f), name in SEGMENT_GRID.items()}
    return F.coalesce(lookup(table, key), F.lit(default))
