"""Monthly AI cost equals a brute-force Decimal sum, rounded once per user-month."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from submetrics.operators import profitability as pf
from tests.fixtures import make_tables

# Made-up requests: (user, day of 2024, context length), negatives and the long tail included.
REQUESTS = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 365),
                              st.one_of(st.integers(-1, 2000), st.integers(0, 2_000_000))),
                    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(REQUESTS)
def test_ai_cost_matches_decimal_brute_force(spark, rows):
    data = [(i, u, None, "feedback", n, dt.datetime(2024, 1, 1) + dt.timedelta(days=d))
            for i, (u, d, n) in enumerate(rows)]
    t = make_tables(spark, ai_request=data)
    want = defaultdict(Decimal)
    counts = defaultdict(int)
    for _, u, _, _, n, when in data:
        key = (u, dt.date(when.year, when.month, 1))
        want[key] += Decimal("0.01") + Decimal(n) * Decimal("0.00001")
        counts[key] += 1
    got = {(r.user_account_id, r.month_ref): (r.total_requests, r.estimated_ai_cost)
           for r in pf.monthly_ai_cost_by_user(t).collect()}
    assert got == {k: (counts[k], v.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) for k, v in want.items()}
