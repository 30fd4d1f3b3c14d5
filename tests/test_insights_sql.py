"""Each analysis agrees with its SQL statement over the stored tables."""

import pytest

from submetrics.operators import insights as ins
from submetrics.operators import profitability as pf
from submetrics.operators import renewals
from submetrics.operators.sqltext import load_sql
from submetrics.sources.tables import load_tables
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    ("ai_request_costs", ins.ai_request_costs, False),
    ("usage_segments", ins.usage_segments, False),
    ("churn_by_plan", ins.churn_by_plan, False),
    ("retention_by_plan", ins.retention_by_plan, False),
    ("usage_distribution", ins.usage_distribution, False),
    ("ad_reach", ins.ad_reach, False),
    ("price_as_of", ins.price_as_of, False),
    ("subscription_transitions", ins.subscription_transitions, False),
    ("plan_entitlements", ins.plan_entitlements, False),
    ("plan_mix", ins.plan_mix, False),
    ("revenue_reconciliation", pf.revenue_reconciliation, False),
    ("payment_recovery", ins.payment_recovery, False),
    ("monthly_recurring_revenue", ins.monthly_recurring_revenue, False),
    ("recurring_revenue_movements", renewals.recurring_revenue_movements, False),
    ("price_change_retention", renewals.price_change_retention, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, ordered):
    path = data_dir(scale)
    got = spark_rows(build(load_tables(spark, path)))
    want = duck_rows(path, load_sql(name))
    assert len(got) == len(want)
    assert same_rows(got, want, ordered), diff(got, want)
