"""Analyses of the six-user fixture, worked out by hand, and of raw rows by plain loops."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from submetrics.operators import insights as ins
from submetrics.operators import prepare as pr
from submetrics.operators import profitability as pf
from submetrics.operators import quality as q
from submetrics.sources.tables import load_tables
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import golden, make_tables, ts

DEC, JAN, FEB, MAR = dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
WORKED = {
    pf.monthly_user_profitability: [
        (1, MAR, D("13.99"), 0, D("0.0301"), D("0.1"), D("13.8599")), (2, JAN, D("129.99"), 0, 0, D("0.1"), D("129.89")),
        (2, FEB, 0, 0, D("0.0201"), D("0.1"), D("-0.1201")), (3, MAR, 0, D("0.012"), 0, D("0.1"), D("-0.088")),
        (4, MAR, 0, 0, 0, D("0.1"), D("-0.1")), (6, DEC, D("129.99"), 0, 0, D("0.1"), D("129.89"))],
    pf.monthly_revenue_by_plan: [
        (DEC, "Pro", "yearly", "USD", D("129.99"), 1), (JAN, "Pro", "yearly", "USD", D("129.99"), 1),
        (MAR, "Pro", "monthly", "USD", D("13.99"), 1)],
    ins.user_month_plan: [
        (1, MAR, 1, "Pro", "monthly"), (2, JAN, 2, "Pro", "yearly"), (2, FEB, 2, "Pro", "yearly"),
        (3, MAR, 3, "Free", "monthly"), (4, MAR, 4, "Free", "monthly"), (6, DEC, 6, "Pro", "yearly")],
    ins.revenue_by_user: [
        (1, 1, D("13.99"), 0, D("13.99")), (2, 2, D("129.99"), 0, D("129.99")), (3, 1, 0, D("0.012"), D("0.012")),
        (4, 1, 0, 0, 0), (6, 1, D("129.99"), 0, D("129.99"))],
    ins.cost_by_user: [
        (1, 1, D("0.0301"), D("0.1"), D("0.1301")), (2, 2, D("0.0201"), D("0.2"), D("0.2201")),
        (3, 1, 0, D("0.1"), D("0.1")), (4, 1, 0, D("0.1"), D("0.1")), (6, 1, 0, D("0.1"), D("0.1"))],
    ins.revenue_by_plan: [
        ("Free", "monthly", 2, 0, D("0.012"), D("0.012")), ("Pro", "monthly", 1, D("13.99"), 0, D("13.99")),
        ("Pro", "yearly", 3, D("259.98"), 0, D("259.98"))],
    ins.cost_by_plan: [
        ("Free", "monthly", 2, 0, D("0.2"), D("0.2")), ("Pro", "monthly", 1, D("0.0301"), D("0.1"), D("0.1301")),
        ("Pro", "yearly", 3, D("0.0201"), D("0.3"), D("0.3201"))],
    ins.plan_profitability_monthly: [
        (DEC, "Pro", 1, D("129.99"), 0, D("0.1"), D("129.89"), D("99.92")),
        (JAN, "Pro", 1, D("129.99"), 0, D("0.1"), D("129.89"), D("99.92")),
        (FEB, "Pro", 1, 0, D("0.0201"), D("0.1"), D("-0.1201"), None),
        (MAR, "Pro", 1, D("13.99"), D("0.0301"), D("0.1"), D("13.8599"), D("99.07")),
        (MAR, "Free", 2, D("0.012"), 0, D("0.2"), D("-0.188"), D("-1566.67"))],
    ins.profit_by_segment: [
        ("moderate", 2, D("143.98"), D("0.3502"), D("143.6298"), D("99.76")),
        ("light", 4, D("130.002"), D("0.3"), D("129.702"), D("99.77"))],
    ins.platform_profit: [
        (DEC, D("129.99"), 0, 6, D("0.6"), 25000, D("-24870.61")), (JAN, D("129.99"), 0, 6, D("0.6"), 25000, D("-24870.61")),
        (FEB, 0, D("0.0201"), 6, D("0.6"), 25000, D("-25000.6201")),
        (MAR, D("14.002"), D("0.0301"), 6, D("0.6"), 25000, D("-24986.6281"))],
    ins.reprice_usage: [
        ("A", 4, D("49.96"), D("49.5098"), D("273.5198")), ("B", 4, D("39.96"), D("39.5098"), D("273.5198")),
        ("C", 4, D("59.96"), D("59.5098"), D("273.5198"))],
    # Four active terms renew before the end of 2024; the views hold together.
    q.quality_report: [("subscription_renewal_in_the_past", 4)],
}


@pytest.mark.parametrize("job", WORKED, ids=lambda job: job.__name__)
def test_worked_example(spark, job):
    def comparable(rows):
        return [tuple(D(v) if isinstance(v, int) else v for v in row) for row in rows]

    got = comparable(spark_rows(job(golden(spark))))
    assert same_rows(got, comparable(WORKED[job])), got


def test_usage_bands_count_every_account(spark):
    rows = {(r.metric, r.lower_bound, r.upper_bound): (r.accounts, round(r.share, 3)) for r in ins.usage_histogram(golden(spark)).collect()}
    assert rows == {("requests", 0, 0): (4, 0.667), ("requests", 2, 3): (2, 0.333), ("context_characters", 0, 0): (4, 0.667),
                    ("context_characters", 8, 15): (1, 0.167), ("context_characters", 512, 1023): (1, 0.167)}


def test_no_periods_owe_no_charges(spark):
    assert pr.billing_schedule(golden(spark), periods=0).collect() == []


def test_cohort_profit_adds_up_month_by_month(spark):
    rows = {r.month_ref: (r.cohort_users, r.cumulative_profit) for r in ins.cohort_cumulative_profit(golden(spark)).collect()}
    assert rows[dt.date(2023, 11, 1)] == (6, 0)
    assert [rows[m] for m in (DEC, JAN, FEB, MAR)] == [
        (6, D("129.89")), (6, D("259.78")), (6, D("259.6599")), (6, D("273.3318"))]


def test_enriched_terms_carry_account_price_and_plan(spark):
    row = next(r for r in pf.subscription_enriched(golden(spark)).collect() if r.subscription_id == 5)
    assert (row.username, row.plan_status, row.price, row.billing_interval, row.plan_name) == (
        "user5", "past_due", D("13.99"), "monthly", "Pro")


def test_rounding_ties_and_missing_users(spark):
    # Made-up rows: 5 characters cost 0.00005, which rounds away from zero; a click alone
    # opens a month; a missing user opens one too, but its amounts belong to nobody.
    t = make_tables(spark, ai_request=[(1, 8, None, "feedback", 5, ts("2024-05-01")), (2, None, None, "feedback", 5, ts("2024-07-01"))],
                    ad_impression=[(1, 8, "click", ts("2024-06-01"))])
    rows = sorted(spark_rows(pf.monthly_user_profitability(t)), key=lambda r: r[1])
    assert [(r[0], r[1], r[4], r[6]) for r in rows] == [
        (8, dt.date(2024, 5, 1), D("0.0101"), D("-0.1101")), (8, dt.date(2024, 6, 1), 0, D("-0.1")),
        (None, dt.date(2024, 7, 1), 0, D("-0.1"))]
    assert spark_rows(pf.profitability_report(t)) == []


def test_profitability_of_raw_rows_by_plain_loops(spark):
    t = load_tables(spark, data_dir("odd"))
    months = defaultdict(lambda: [D(0), 0, 0, 0])
    owner = {r.subscription_id: r.user_account_id for r in t.subscription.distinct().collect()}
    terms = t.subscription.select("subscription_id").collect()
    copies = defaultdict(int)
    for r in terms:
        copies[r.subscription_id] += 1
    for r in t.payment.where("payment_status = 'succeeded'").collect():
        for _ in range(copies[r.subscription_id]):
            months[owner[r.subscription_id], r.payment_date.date().replace(day=1)][0] += r.amount or 0
    for r in t.ai_request.collect():
        entry = months[r.user_account_id, r.request_time.date().replace(day=1)]
        entry[1], entry[2] = entry[1] + 1, entry[2] + (r.context_length or 0)
    for r in t.ad_impression.collect():
        months[r.user_account_id, r.impression_date.date().replace(day=1)][3] += r.event_type == "impression"
    expected = []
    for (user, month), amounts in months.items():
        paid, requests, characters, seen = amounts if user is not None else (D(0), 0, 0, 0)
        cost = (D("0.01") * requests + D("0.00001") * characters).quantize(D("0.0001"), ROUND_HALF_UP)
        ads = D("0.004") * seen
        expected.append((user, month, paid, ads, cost, D("0.10"), paid + ads - cost - D("0.10")))
    assert same_rows(spark_rows(pf.monthly_user_profitability(t)), expected)
