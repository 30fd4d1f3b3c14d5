"""The six-user fixture: values worked out by hand from the formulas."""

import datetime as dt
from decimal import Decimal as D

from submetrics.operators import profitability as pf
from tests.fixtures import golden


def test_report_rows_and_order(spark):
    t = golden(spark)
    rows = pf.profitability_report(t, dt.date(2024, 3, 15)).collect()
    got = [(r.month_ref, r.user_account_id, r.subscription_revenue, r.estimated_ad_revenue,
            r.total_revenue, r.estimated_ai_cost, r.estimated_profit, r.profit_margin_pct)
           for r in rows]
    m3, m2, m1 = dt.date(2024, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 1, 1)
    assert got == [
        (m3, 1, D("13.99"), D("0"), D("13.99"), D("0.0301"), D("13.8599"), D("99.07")),
        (m3, 3, D("0"), D("0.012"), D("0.012"), D("0"), D("-0.088"), D("-733.33")),
        (m3, 4, D("0"), D("0"), D("0"), D("0"), D("-0.1"), None),
        (m2, 2, D("0"), D("0"), D("0"), D("0.0201"), D("-0.1201"), None),
        (m1, 2, D("129.99"), D("0"), D("129.99"), D("0"), D("129.89"), D("99.92")),
    ]
    assert all(r.baseline_cost == D("0.10") for r in rows)


def test_view_keeps_user_six_outside_window(spark):
    t = golden(spark)
    keys = {(r.user_account_id, r.month_ref) for r in pf.monthly_user_profitability(t).collect()}
    assert (6, dt.date(2023, 12, 1)) in keys
    assert not any(u == 5 for u, _ in keys)


def test_report_schema(spark):
    t = golden(spark)
    types = [(f.name, f.dataType.simpleString()) for f in pf.profitability_report(t).schema.fields]
    assert types == [
        ("month_ref", "date"), ("user_account_id", "bigint"), ("username", "string"),
        ("email", "string"), ("subscription_revenue", "decimal(20,2)"),
        ("estimated_ad_revenue", "decimal(20,4)"), ("total_revenue", "decimal(20,4)"),
        ("estimated_ai_cost", "decimal(12,4)"), ("baseline_cost", "decimal(3,2)"),
        ("estimated_profit", "decimal(12,4)"), ("profit_margin_pct", "decimal(20,2)"),
    ]


def test_null_user_key_has_zero_parts(spark):
    from tests.fixtures import make_tables, ts
    t = make_tables(spark, ad_impression=[(1, None, "impression", ts("2024-03-05")),
                                          (2, None, "impression", ts("2024-03-06"))])
    rows = pf.monthly_user_profitability(t).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.user_account_id is None and r.estimated_ad_revenue == 0 and r.estimated_profit == D("-0.1")
