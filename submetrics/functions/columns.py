"""Column expressions: calendar months, exact money and repeatable hashing."""

from __future__ import annotations

import datetime as dt
import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dec(value) -> Column:
    """An exact decimal literal; a float literal would turn money into double."""
    return F.lit(Decimal(str(value)))


def as_ts(day: dt.date | str) -> Column:
    """Midnight of a date as a zone-free timestamp literal."""
    return F.lit(str(day)).cast("date").cast(T.TimestampNTZType())


def month_of(col) -> Column:
    """First day of a timestamp's calendar month, as a date, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def add_months_ts(ts: Column, months: Column | int) -> Column:
    """Timestamp plus calendar months, keeping the time of day and clamping the day."""
    m = months if isinstance(months, Column) else F.lit(months)
    return ts + F.make_ym_interval(F.lit(0), m.cast("int"))


def months_covered(start: Column, end: Column, inclusive_end: bool = False) -> Column:
    """Array of month starts that a term [start, end) overlaps.

    A month m overlaps when start < first day after m and end > m.  With
    ``inclusive_end`` the month holding ``end`` itself is included, for
    containment tests with closed ends.  An empty array when nothing overlaps.
    """
    first = month_of(start)
    last = month_of(end) if inclusive_end else month_of(end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(
        first <= last,
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def unit_hash(salt: str, key) -> Column:
    """First eight hex digits of md5('salt:key') as an unsigned integer."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def trim_space(text: Column) -> Column:
    """Text without spaces, tabs, line feeds and carriage returns at its ends."""
    return F.trim(text, F.lit(" \t\n\r"))


def lower_ascii(text: Column) -> Column:
    """Text with A-Z lower-cased and every other letter as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def upper_ascii(text: Column) -> Column:
    """Text with a-z upper-cased and every other letter as it was."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def margin_pct(profit: Column, revenue: Column) -> Column:
    """100 * profit / revenue rounded half away from zero to 2 decimals; NULL at 0 revenue."""
    ratio = F.try_divide(profit * F.lit(Decimal(100)), revenue)
    return F.when(revenue != 0, F.round(ratio, 2)).cast(T.DecimalType(20, 2))
