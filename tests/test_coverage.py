"""Coverage, limits, arrivals and account groups, against plain loops and small worked rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from submetrics.operators import accounts, arrivals, coverage
from submetrics.schema import SIDE_SCHEMAS
from submetrics.sources.tables import load_tables
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import make_tables, ts


def sub(i, user, price, start, end, status="active"):
    return (i, user, price, ts(start), ts(end), ts(end), status)


@pytest.fixture(scope="module")
def delivered(spark):
    return load_tables(spark, data_dir("sf0.001"))


def term_rows(t):
    """Resolved terms as dictionaries, by a lookup in Python."""
    plans = {r.plan_id: r.plan_name for r in t.plan.collect()}
    prices = {r.plan_price_id: r for r in t.plan_price.collect()}
    return [r.asDict() | {"price": prices[r.plan_price_id], "plan": plans[prices[r.plan_price_id].plan_id]}
            for r in t.subscription.collect() if r.plan_price_id in prices]


def holder(terms, user, time):
    """The user's term at a time: the latest start, then the highest id."""
    live = [s for s in terms.get(user, ()) if s["plan_start_date"] <= time < s["plan_end_date"]]
    return max(live, key=lambda s: (s["plan_start_date"], s["subscription_id"]), default=None)


def test_flat_fee_coverage_equals_a_loop(delivered):
    as_of = dt.datetime(2024, 12, 31)
    terms, cost = defaultdict(list), {}
    for s in term_rows(delivered):
        if s["plan"].lower() != "free" and s["plan_start_date"] < s["plan_end_date"] <= as_of:
            terms[s["user_account_id"]].append(s)
            cost[s["subscription_id"]] = D("0.10") * (12 if s["price"].billing_interval == "yearly" else 1)
    for r in delivered.ai_request.collect():
        if found := holder(terms, r.user_account_id, r.request_time):
            cost[found["subscription_id"]] += D("0.01") + D("0.00001") * r.context_length
    want = defaultdict(lambda: [0, D(0), D(0), 0, D(0)])
    for s in (s for group in terms.values() for s in group):
        price, spent = s["price"].price, cost[s["subscription_id"]]
        row = want[(s["plan_start_date"].date().replace(day=1), s["plan"], s["price"].billing_interval,
                    s["price"].currency_code)]
        for i, value in enumerate((1, price, spent, int(spent > price), max(spent - price, D(0)))):
            row[i] += value
    assert same_rows(spark_rows(coverage.flat_fee_coverage(delivered)), [k + tuple(v) for k, v in want.items()])


def test_a_term_costs_more_than_its_fee(spark):
    requests = [(i, 1, 1, "rewrite", 999_000, ts("2024-03-31 23:00")) for i in (1, 2, 2)]
    requests.append((3, 1, 1, "rewrite", 5, ts("2024-04-01")))  # the term has ended
    t = make_tables(spark, subscription=[sub(1, 1, 2, "2024-03-01", "2024-04-01"), sub(2, 2, 1, "2024-03-01", "2024-04-01")],
                    ai_request=requests)
    assert same_rows(spark_rows(coverage.flat_fee_coverage(t)), [
        (dt.date(2024, 3, 1), "Pro", "monthly", "USD", 1, D("13.99"), D("30.10"), 1, D("16.11"))])


def test_spells_join_terms_that_touch_and_split_at_gaps(spark):
    terms = [sub(1, 1, 3, "2024-01-15", "2025-01-15"), sub(2, 1, 2, "2024-02-01", "2024-03-01"),
             sub(3, 1, 2, "2025-01-15", "2025-02-15"), sub(4, 1, 2, "2025-02-15 00:00:01", "2025-03-15"),
             sub(5, 1, 1, "2025-03-15", "2025-04-15"), sub(6, 2, 2, "2024-02-01", "2024-02-01")]
    paid = [(1, 1, D("129.99"), "USD", ts("2024-01-15"), "succeeded"), (2, 3, D("13.99"), "EUR", ts("2030-01-01"), "succeeded"),
            (3, 2, D("13.99"), "USD", ts("2024-02-01"), "failed")]
    got = spark_rows(coverage.paid_coverage_spells(make_tables(spark, subscription=terms, payment=paid)))
    assert same_rows(got, [(1, 1, ts("2024-01-15"), ts("2025-02-15"), 3, "Pro", D("143.98")),
                           (1, 2, ts("2025-02-15 00:00:01"), ts("2025-03-15"), 1, "Pro", D(0))])


def test_spells_cover_every_paid_term_once(delivered):
    spells = defaultdict(list)
    for r in coverage.paid_coverage_spells(delivered).collect():
        spells[r.user_account_id].append(r)
    terms = [s for s in term_rows(delivered) if s["plan"].lower() != "free" and s["plan_start_date"] < s["plan_end_date"]]
    held = Counter()
    for s in terms:
        inside = [r for r in spells[s["user_account_id"]]
                  if r.spell_start <= s["plan_start_date"] and s["plan_end_date"] <= r.spell_end]
        assert len(inside) == 1
        held[s["user_account_id"], inside[0].spell_number] += 1
    assert held == {(r.user_account_id, r.spell_number): r.terms for group in spells.values() for r in group}
    for group in spells.values():
        group.sort(key=lambda r: r.spell_number)
        assert all(a.spell_end < b.spell_start for a, b in zip(group, group[1:]))


def test_feature_limit_pressure_equals_a_loop(delivered):
    terms = defaultdict(list)
    for s in term_rows(delivered):
        terms[s["user_account_id"]].append(s)
    uses = defaultdict(set)
    for r in delivered.feature_request_type.collect():
        uses[r.request_type].add(r.feature_id)
    days = Counter()
    for r in set(delivered.ai_request.collect()):
        if found := holder(terms, r.user_account_id, r.request_time):
            for feature in uses[r.request_type]:
                days[r.user_account_id, found["price"].plan_id, feature, r.request_time.date()] += 1
    versions = delivered.plan_feature_version.collect()
    want = defaultdict(lambda: [0, 0, 0, set()])
    for (user, plan, feature, day), n in days.items():
        known = [v for v in versions if (v.plan_id, v.feature_id) == (plan, feature)
                 and v.effective_date <= dt.datetime.combine(day, dt.time())]
        v = max(known, key=lambda v: (v.effective_date, v.plan_feature_version_id), default=None)
        if v and v.is_enabled and v.daily_limit is not None:
            row, over = want[plan, feature], max(n - v.daily_limit, 0)
            row[0], row[1], row[2] = row[0] + 1, row[1] + (over > 0), row[2] + over
            row[3] |= {user} if over else set()
    assert want
    assert same_rows(spark_rows(coverage.feature_limit_pressure(delivered)),
                     [(*k, *v[:3], len(v[3])) for k, v in want.items()])


def test_late_events_are_missed_and_unknown_ones_are_not(spark):
    requests = [(i, 1, 1, "rewrite", 1, ts("2024-01-31")) for i in (1, 2, 2, 3, 4)]
    arrived = [(1, ts("2024-02-01")), (2, ts("2024-01-31 23:59:59")), (3, None)]
    frames = make_tables(spark, ai_request=requests, ad_impression=[(1, 1, "click", ts("2024-12-01"))]).replace(
        ai_request_arrival=spark.createDataFrame(arrived, SIDE_SCHEMAS["ai_request_arrival"]),
        ad_impression_arrival=spark.createDataFrame([], SIDE_SCHEMAS["ad_impression_arrival"]))
    jan, dec = dt.date(2024, 1, 1), dt.date(2024, 12, 1)
    assert same_rows(spark_rows(arrivals.late_arrival_profile(frames, (0, 1))), [
        ("ai_request", jan, 0, 4, 1, 2, 0.5), ("ai_request", jan, 1, 4, 0, 2, 0.0),
        ("ad_impression", dec, 0, 1, 0, 1, None), ("ad_impression", dec, 1, 1, 0, 1, None)])


def test_more_events_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(arrivals, "ROWS_PER_TASK", 2)
    frames = make_tables(spark, ai_request=[(i, 1, 1, "rewrite", 1, ts("2024-01-31")) for i in range(20)]).replace(
        ai_request_arrival=spark.createDataFrame([(i, ts("2024-02-01")) for i in (*range(10), None)], SIDE_SCHEMAS["ai_request_arrival"]),
        ad_impression_arrival=spark.createDataFrame([], SIDE_SCHEMAS["ad_impression_arrival"]))
    profile = arrivals.late_arrival_profile(frames, (0,))
    assert "16), REPARTITION_BY_NUM" in profile._jdf.queryExecution().executedPlan().toString()
    assert same_rows(spark_rows(profile), [("ai_request", dt.date(2024, 1, 1), 0, 20, 10, 10, 1.0)])


def test_accounts_are_grouped_over_several_steps(spark):
    # Names, addresses and numbers are made up for the test.
    contacts = [(9, " Ann@example.test\n", None), (4, "ann@EXAMPLE.test", "+999 (555) 010-0001"),
                (7, "b@example.test", "5550100001"), (2, "c@example.test", "0100001"), (3, "d@example.test", "0100001"),
                (5, " \t", None), (6, "", None), (8, "É@example.test", None), (1, "é@example.test", None)]
    users = [(i, f"user{i}", mail, "x", phone, ts("2024-01-01"), ts("2024-01-01")) for i, mail, phone in contacts]
    got = spark_rows(accounts.merge_duplicate_accounts(make_tables(spark, user_account=users)))
    assert same_rows(got, [(i, 4, 3) for i in (4, 7, 9)] + [(i, i, 1) for i in (1, 2, 3, 5, 6, 8)])
