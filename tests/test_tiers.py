"""The proposed usage tiers are the best of all possible ones."""

from fractions import Fraction
from itertools import combinations

import numpy as np

from submetrics.operators import profitability as pf
from submetrics.operators.insights import user_month_plan
from submetrics.operators.tiers import best_limits, propose_usage_tiers
from submetrics.sources.tables import load_tables
from tests.conftest import data_dir


def within(groups):
    """Exact sum of squared differences from each group's mean."""
    return sum(sum(x * x for x in g) - sum(g) ** 2 / len(g) for g in groups)


def test_tiers_match_every_pair_of_limits(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plans = {(r.user_account_id, r.month_ref): r.plan_name for r in user_month_plan(t).collect()}
    requests = {(r.user_account_id, r.month_ref): r.total_requests for r in pf.monthly_ai_cost_by_user(t).collect()}
    rows = [(requests.get(key, 0), Fraction(r.estimated_ai_cost + r.baseline_cost), r.user_account_id)
            for r in pf.monthly_user_profitability(t).collect()
            if (plans.get(key := (r.user_account_id, r.month_ref)) or "none").lower() not in ("none", "free")]
    values = sorted({r[0] for r in rows})

    def split(limits):
        return [[r for r in rows if sum(r[0] > limit for limit in limits) == tier] for tier in range(3)]

    limits = min(combinations(values[:-1], 2), key=lambda pair: (within([[r[1] for r in g] for g in split(pair)]), pair))
    want = [(i + 1, min(r[0] for r in g), max(r[0] for r in g), len(g), len({r[2] for r in g})) for i, g in enumerate(split(limits))]
    got = sorted(propose_usage_tiers(t).collect())
    assert [tuple(r)[:5] for r in got] == want
    for row, group in zip(got, split(limits), strict=True):
        assert abs(row.break_even_fee - float(sum(r[1] for r in group) / len(group))) < 1e-9


def test_ties_go_to_the_lowest_limits(spark):
    assert best_limits(spark, np.array([1, 2, 3, 1, 5]), np.array([0.1, 0.2, 0.3, 0.1, 0.5])) == (0, 1)
    assert best_limits(spark, np.ones(6), np.array([1.0, 1, 5, 5, 9, 9])) == (1, 3)
