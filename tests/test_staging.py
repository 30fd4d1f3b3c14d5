"""Repair of coded text, the monthly scorecard, posted charges and repeatable stand-in values."""

import datetime as dt
import hashlib
from collections import defaultdict
from decimal import Decimal as D

from submetrics.operators import prepare as pr
from submetrics.plans import commands
from submetrics.schema import TABLE_NAMES
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import golden, make_tables, ts


def test_standardizing_repairs_counts_and_settles(spark, scratch):
    # Deliberately untidy values, made up for the test.
    day = ts("2024-01-01")
    pays = [(1, 1, D(1), " usd\n", day, "Succeeded"), (1, 1, D(1), " usd\n", day, "Succeeded"),
            (2, 1, D(1), "US", day, "cancelled"), (3, 1, D(1), None, day, None)]
    users = [(1, " Kim ", "A@b.test", "x", None, day, day), (2, "Kim", " a@B.test", "x", None, day, day),
             (3, "kim", "c@b.test", "x", None, day, day)]
    store = TableStore(spark, scratch)
    report = commands.standardize_tables(make_tables(spark, payment=pays, user_account=users), store)
    found = {r[:2]: r[2:] for r in spark_rows(report)}
    assert len(found) == 11
    assert {k: v for k, v in found.items() if any(v)} == {
        ("payment", "payment_status"): (1, 1), ("payment", "currency_code"): (1, 1),
        ("user_account", "username"): (1, 2), ("user_account", "email"): (2, 2)}
    clean = commands.stored_tables(store)
    assert same_rows(spark_rows(clean.payment), [
        (1, 1, D(1), "USD", day, "succeeded"), (2, 1, D(1), "US", day, "cancelled"), (3, 1, D(1), None, day, None)])
    again = TableStore(spark, f"{scratch}/again")
    assert not any(r.changed_rows for r in commands.standardize_tables(clean, again).collect())
    settled = commands.stored_tables(again)
    assert all(same_rows(spark_rows(settled.get(n)), spark_rows(clean.get(n))) for n in TABLE_NAMES)


def test_scorecard_adds_up_and_reads_repaired_rows(spark, scratch):
    t = golden(spark)
    shouted = t.replace(payment=t.payment.replace("succeeded", "SUCCEEDED "))
    got = spark_rows(commands.analytics_refresh(shouted, TableStore(spark, scratch)))
    zero = D("0.00")
    assert same_rows(got, [
        (dt.date(2023, 12, 1), "Pro", D("129.99"), 1, 0, 0, 1), (dt.date(2024, 1, 1), "Pro", D("129.99"), 1, 0, 0, 1),
        (dt.date(2024, 3, 1), "Pro", D("13.99"), 1, 0, 0, 2), (dt.date(2024, 3, 1), "Free", zero, 0, 0, 0, 2),
        (dt.date(2024, 4, 1), "Pro", zero, 0, 2, 0, 0), (dt.date(2024, 4, 1), "Free", zero, 0, 2, 0, 0),
        (dt.date(2024, 12, 1), "Pro", zero, 0, 1, 0, 0), (dt.date(2025, 1, 1), "Pro", zero, 0, 1, 0, 0)])


def test_due_charges_are_posted_once(spark, scratch):
    t = golden(spark)
    store = TableStore(spark, scratch)
    store.replace_table("payment", t.payment)
    first = spark_rows(commands.post_due_charges(t, store))
    # Only the past-due term 5 has neither a succeeded nor a pending payment.
    assert [r for r in first if r[-1]] == [(5, 5, D("13.99"), "USD", ts("2024-03-01"), "pending", True)]
    second = spark_rows(commands.post_due_charges(t, store))
    assert same_rows([r[:-1] for r in first], [r[:-1] for r in second]) and not any(r[-1] for r in second)


def test_charges_of_an_empty_store_are_numbered_from_one(spark, scratch):
    got = sorted(spark_rows(commands.post_due_charges(golden(spark), TableStore(spark, scratch))))
    assert [(r[0], r[1]) for r in got] == [(1, 6), (2, 2), (3, 1), (4, 5)]


def unit(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def test_charge_outcomes_follow_the_status(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    overdue = defaultdict(set)
    for r in t.subscription.join(pr.charge_outcomes(t), "subscription_id").collect():
        u = D(unit(f"charge:{r.subscription_id}")) / 2 ** 32
        if r.plan_status == "past_due":
            want = "failed" if u < D("0.4") else "succeeded" if u < D("0.952") else "pending"
        else:
            want = "succeeded" if u < D("0.92") else "pending"
        assert r.payment_status == want
        overdue[r.plan_status == "past_due"].add(want)
    assert overdue == {True: {"failed", "succeeded", "pending"}, False: {"succeeded", "pending"}}


def test_masked_times_lie_between_creation_and_the_date(spark):
    day, as_of = ts("2024-01-01"), ts("2024-12-31")
    made = {1: ts("2024-12-30 23:59:58.500000"), 2: ts("1890-01-01"), 3: as_of, 4: ts("2024-12-31 00:00:01")}
    docs = [(i, 1, 1, created, created, 1) for i, created in made.items()]
    requests = [(i, 1, doc, "rewrite", 1, day) for i, doc in enumerate([1, 2, 3, 4, 99, None, 2], start=1)]
    requests.append(requests[0])
    got = spark_rows(pr.mask_request_times(make_tables(spark, document_metadata=docs, ai_request=requests)))

    def masked(request, doc):
        if doc not in made or made[doc] > as_of:
            return None
        span = (as_of - made[doc]) // dt.timedelta(seconds=1)
        return made[doc] + dt.timedelta(seconds=unit(f"time:{request}") * span // 2 ** 32)

    assert same_rows(got, [(r[0], masked(r[0], r[2])) for r in requests])
