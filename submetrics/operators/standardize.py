"""White space and letter case of coded and contact text, repaired without guessing spellings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from submetrics.functions import lower_ascii, trim_space, upper_ascii
from submetrics.schema import CURRENCY_PATTERN, ENUMS


def _coded(values) -> Callable[[Column], Column]:
    return lambda text: text.isNotNull() & ~text.isin(*values)


def _currency(text: Column) -> Column:
    return F.coalesce(~text.rlike(CURRENCY_PATTERN), F.lit(False))


#: (table, column, repair after trimming, test for values that stay invalid).  Values of
#: columns without a test must be unique instead.
TREATED = (
    *((table, column, lower_ascii, _coded(values)) for table, column, values in ENUMS),
    ("plan_price", "currency_code", upper_ascii, _currency),
    ("payment", "currency_code", upper_ascii, _currency),
    ("user_account", "username", lambda text: text, None),
    ("user_account", "email", lower_ascii, None),
)


def repairs(table: str) -> dict[str, Column]:
    """The repaired value of each treated column of a table."""
    return {column: repair(trim_space(F.col(column))) for name, column, repair, _ in TREATED if name == table}


def repair_counts(table: str) -> list[Column]:
    """Aggregates over a table's unrepaired rows: values changed, and values invalid once repaired."""
    fixed = repairs(table)
    counts = [F.count_if(~F.col(column).eqNullSafe(value)).alias(f"changed_{column}") for column, value in fixed.items()]
    return counts + [F.count_if(broken(fixed[column])).alias(f"invalid_{column}")
                     for name, column, _, broken in TREATED if name == table and broken]
