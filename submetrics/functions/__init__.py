"""Column expressions shared by the operators."""

from submetrics.functions.columns import (
    add_months_ts, as_ts, dec, lower_ascii, margin_pct, month_of, months_covered, trim_space, unit_hash,
    upper_ascii,
)

__all__ = ["add_months_ts", "as_ts", "dec", "lower_ascii", "margin_pct", "month_of", "months_covered",
           "trim_space", "unit_hash", "upper_ascii"]
