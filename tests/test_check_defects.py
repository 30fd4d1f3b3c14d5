"""Checks that stay at zero on the delivered tables fire on made-up defects with exact counts."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from submetrics.operators import profitability as pf
from submetrics.operators import quality as q
from tests.fixtures import CATALOG, golden, make_tables, ts


def _counts(df):
    return {r.check_name: r.offending_rows for r in df.collect()}


def test_catalog_and_payment_defects(spark):
    base = golden(spark)
    prices = CATALOG["plan_price"] + [
        (4, 99, D("1.00"), "monthly", "EUR", ts("2024-01-01"), False),    # unknown plan
        (5, None, D("1.00"), "monthly", "EUR", ts("2024-01-01"), False),  # NULL plan
        (6, 2, D("-1.00"), "monthly", "usd", ts("2024-01-01"), False),    # negative, lower case
        (7, 2, D("0.00"), "monthly", "US", ts("2024-01-01"), False),      # zero passes, too short
        (8, 2, D("2.00"), "yearly", "USD\n", ts("2024-01-01"), False),    # trailing newline
    ]
    features = CATALOG["plan_feature"] + [(1, 3, True, -1, None), (2, 3, True, 0, None)]
    payments = [tuple(r) for r in base.payment.collect()] + [
        (10, 999, D("5.00"), "USD", ts("2024-03-02"), "succeeded"),       # unknown term
        (11, None, D("5.00"), "USD", ts("2024-03-02"), "succeeded"),      # NULL term
    ]
    requests = [tuple(r) for r in base.ai_request.collect()] + [(9, 77, 1, "feedback", 10, ts("2024-03-02"))]
    t = base.replace(
        plan_price=spark.createDataFrame(prices, base.plan_price.schema),
        plan_feature=spark.createDataFrame(features, base.plan_feature.schema),
        payment=spark.createDataFrame(payments, base.payment.schema),
        ai_request=spark.createDataFrame(requests, base.ai_request.schema))
    got = _counts(q.all_checks(t, as_of=dt.date(2024, 3, 15)))
    expected = {
        "orphan_plan_price_plan_id": 2, "null_plan_price_plan_id": 1, "negative_plan_price": 1,
        "invalid_plan_price_currency_code": 3, "plan_feature_negative_limits": 1,
        "orphan_payment_subscription_id": 2, "null_payment_subscription_id": 1,
        "orphan_ai_request_user_account_id": 1, "ai_request_user_document_owner_mismatch": 1,
    }
    for name, count in expected.items():
        assert got[name] == count, name


def test_view_defects_fire(spark):
    t = golden(spark)
    prof = pf.monthly_user_profitability(t)
    repeated = prof.unionByName(prof.limit(2))
    off = prof.withColumn("estimated_profit", F.col("estimated_profit") + F.lit(D("0.0001")))
    fewer = prof.filter(F.col("user_account_id") != 1)
    rev = pf.monthly_revenue_by_plan(t)
    ai = pf.monthly_ai_cost_by_user(t)
    assert _counts(q.dq_view_consistency(t, repeated, rev.unionByName(rev), ai.unionByName(ai))) == {
        "vw_monthly_user_profitability_missing_source_keys": 0,
        "vw_monthly_revenue_by_plan_duplicate_grain": rev.count(),
        "vw_monthly_ai_cost_by_user_duplicate_grain": ai.count(),
        "vw_monthly_user_profitability_duplicate_grain": 2,
        "vw_monthly_user_profitability_math_mismatch": 0,
    }
    assert _counts(q.dq_view_consistency(t, off))["vw_monthly_user_profitability_math_mismatch"] == prof.count()
    assert _counts(q.dq_view_consistency(t, fewer))["vw_monthly_user_profitability_missing_source_keys"] == 1


def test_interval_boundaries(spark):
    # Made-up terms: touching terms do not overlap; three mutually overlapping terms give 3 pairs.
    users = [(1, "a", "a@example.test", "h", None, ts("2023-01-01"), ts("2023-01-02"))]
    subs = [
        (1, 1, 2, ts("2024-01-01"), ts("2024-02-01"), ts("2024-02-01"), "active"),
        (2, 1, 2, ts("2024-02-01"), ts("2024-03-01"), ts("2024-03-01"), "active"),
        (3, 1, 2, ts("2024-05-01"), ts("2024-08-01"), ts("2024-08-01"), "active"),
        (4, 1, 2, ts("2024-05-15"), ts("2024-06-15"), ts("2024-06-15"), "past_due"),
        (5, 1, 2, ts("2024-06-01"), ts("2024-07-01"), ts("2024-07-01"), "active"),
        (6, 1, 2, ts("2024-05-20"), ts("2024-05-25"), ts("2024-05-25"), "canceled"),
    ]
    ads = [(1, 1, "impression", ts("2024-02-01")),            # both ends of terms 1 and 2: two pairs
           (2, 1, "click", ts("2024-08-01 00:00:01")),       # one second after term 3 ends
           (3, 1, "impression", ts("2024-05-25"))]           # inside terms 3, 4 and 6
    t = make_tables(spark, user_account=users, subscription=subs, ad_impression=ads)
    pairs = sorted((r.first_subscription_id, r.second_subscription_id)
                   for r in q.overlapping_active_terms(t).collect())
    assert pairs == [(3, 4), (3, 5), (4, 5)]
    inside = sorted((r.ad_impression_id, r.subscription_id) for r in q.ad_events_in_paid_terms(t).collect())
    assert inside == [(1, 1), (1, 2), (3, 3), (3, 4), (3, 6)]


def test_payment_recovery_window_edges(spark):
    from submetrics.operators import insights as ins
    subs = [(1, 1, 2, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active"),
            (2, 1, 2, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active"),
            (3, 1, 2, ts("2024-03-01"), ts("2024-04-01"), ts("2024-04-01"), "active")]
    # Made-up attempts: term 1 recovers exactly at the window's end, term 2 one second too late,
    # term 3 only has a success before its failure.
    pays = [(1, 1, D("13.99"), "USD", ts("2024-03-01 10:00:00"), "failed"),
            (2, 1, D("13.99"), "USD", ts("2024-03-08 10:00:00"), "succeeded"),
            (3, 2, D("13.99"), "USD", ts("2024-03-01 10:00:00"), "failed"),
            (4, 2, D("13.99"), "USD", ts("2024-03-08 10:00:01"), "succeeded"),
            (5, 3, D("13.99"), "USD", ts("2024-03-01 09:00:00"), "succeeded"),
            (6, 3, D("13.99"), "USD", ts("2024-03-01 10:00:00"), "failed")]
    users = [(1, "a", "a@example.test", "h", None, ts("2023-01-01"), ts("2023-01-02"))]
    t = make_tables(spark, user_account=users, subscription=subs, payment=pays)
    row = ins.payment_recovery(t).collect()
    assert [(r.failed_attempts, r.recovered_attempts) for r in row] == [(3, 1)]


def test_recurring_revenue_parts_add_up(spark):
    from submetrics.operators import insights as ins
    t = golden(spark)
    rows = ins.monthly_recurring_revenue(t).collect()
    yearly = sorted((r.month_ref, r.recognized_revenue) for r in rows if r.billing_interval == "yearly")
    # Two yearly payments of 129.99: 10.86 in each first month, then 10.83 a month.
    assert len(yearly) == 13 and sum(v for _, v in yearly) == D("129.99") * 2
    assert yearly[0] == (dt.date(2023, 12, 1), D("10.86"))
    assert yearly[1] == (dt.date(2024, 1, 1), D("21.69"))
    assert yearly[-1] == (dt.date(2024, 12, 1), D("10.83"))


def test_billing_schedule_counts_periods_from_the_original_start(spark):
    from submetrics.operators import prepare as pr
    users = [(1, "a", "a@example.test", "h", None, ts("2023-01-01"), ts("2023-01-02"))]
    subs = [(1, 1, 2, ts("2024-01-31 09:30:00"), ts("2024-02-29 09:30:00"), ts("2024-02-29 09:30:00"), "canceled"),
            (2, 1, 3, ts("2023-03-31"), ts("2024-03-31"), ts("2024-03-31"), "active"),
            (3, 1, 1, ts("2024-01-01"), ts("2024-02-01"), ts("2024-02-01"), "active")]
    t = make_tables(spark, user_account=users, subscription=subs)
    rows = sorted((r.subscription_id, r.charge_number, r.charge_date, r.amount)
                  for r in pr.billing_schedule(t, dt.date(2024, 3, 31), periods=3).collect())
    # Monthly charges clamp to the month's end and restart from the original day; the yearly
    # term's second charge falls on as_of's midnight; Free is not billed.
    assert rows == [
        (1, 1, ts("2024-01-31 09:30:00"), D("13.99")),
        (1, 2, ts("2024-02-29 09:30:00"), D("13.99")),
        (2, 1, ts("2023-03-31 00:00:00"), D("129.99")),
        (2, 2, ts("2024-03-31 00:00:00"), D("129.99")),
    ]


def test_contract_reasons_on_made_up_rows(spark):
    from submetrics.operators import contracts as ct
    base = golden(spark)
    # Made-up bad rows: an unknown status, a lower-case currency, a payment with a newline currency.
    subs = [tuple(r) for r in base.subscription.collect()] + [
        (7, 1, 2, ts("2024-03-01"), ts("2024-03-01"), ts("2024-02-01"), "Active")]
    pays = [tuple(r) for r in base.payment.collect()] + [
        (9, 7, D("-1.00"), "USD\n", ts("2024-03-01"), "succeeded")]
    t = base.replace(subscription=spark.createDataFrame(subs, base.subscription.schema),
                     payment=spark.createDataFrame(pays, base.payment.schema))
    frames = ct.collapse(t)
    sub_reasons = {r.subscription_id: sorted(r.reasons) for r in ct.annotate(frames, "subscription").collect()}
    assert sub_reasons[7] == ["ck_subscription_dates_order", "ck_subscription_renewal_after_start",
                              "enum:plan_status"]
    assert all(not v for k, v in sub_reasons.items() if k != 7)
    pay_reasons = {r.payment_id: sorted(r.reasons) for r in ct.annotate(frames, "payment").collect()}
    assert pay_reasons[9] == ["ck_payment_currency_code_format", "length:currency_code", "non_negative:amount"]
