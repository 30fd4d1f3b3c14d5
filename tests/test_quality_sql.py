"""Each quality check group and listing agrees with its SQL statement."""

import pytest

from submetrics.operators import quality as q
from submetrics.operators.sqltext import load_sql
from submetrics.sources.tables import load_tables
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir

CASES = [
    ("dq_orphan_keys", q.dq_orphan_keys, False),
    ("dq_null_keys", q.dq_null_keys, False),
    ("dq_negative_values", q.dq_negative_values, False),
    ("dq_time_order", q.dq_time_order, False),
    ("dq_subscription_rules", q.dq_subscription_rules, False),
    ("dq_catalog_rules", q.dq_catalog_rules, False),
    ("dq_billing_rules", q.dq_billing_rules, False),
    ("dq_usage_rules", q.dq_usage_rules, False),
    ("overlapping_active_terms", q.overlapping_active_terms, False),
    ("ad_events_in_paid_terms", q.ad_events_in_paid_terms, False),
    ("requests_in_free_terms", q.requests_in_free_terms, False),
    ("payments_outside_term", q.payments_outside_term, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, ordered):
    path = data_dir(scale)
    t = load_tables(spark, path)
    got = spark_rows(build(t))
    want = duck_rows(path, load_sql(name))
    assert same_rows(got, want, ordered), diff(got, want)
