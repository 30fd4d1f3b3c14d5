"""Each profitability operator agrees row for row with its SQL statement."""

import pytest

from submetrics.operators import profitability as pf
from submetrics.operators.sqltext import load_sql
from submetrics.sources.tables import load_tables
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    ("monthly_ai_cost_by_user", pf.monthly_ai_cost_by_user, False),
    ("monthly_ad_revenue_by_user", pf.monthly_ad_revenue_by_user, False),
    ("monthly_subscription_revenue_by_user", pf.monthly_subscription_revenue_by_user, False),
    ("active_user_months", pf.active_user_months, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, ordered):
    path = data_dir(scale)
    t = load_tables(spark, path)
    got = spark_rows(build(t))
    want = duck_rows(path, load_sql(name))
    assert len(got) == len(want)
    assert same_rows(got, want, ordered), diff(got, want)
