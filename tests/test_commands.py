"""Write jobs: stored tables, restarts, round trips and month pruning, in fresh folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from submetrics.operators import contracts as ct
from submetrics.operators import profitability as pf
from submetrics.operators import quality as q
from submetrics.operators.prepare import MissingInputError
from submetrics.plans import commands as cmd
from submetrics.sources import snapshots as snap
from submetrics.sources import store as storage
from submetrics.sources.store import TableStore
from submetrics.sources.tables import load_tables
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


def _valid_counts(t, names):
    frames = ct.collapse(t)
    return {name: ct.split_by_contract(frames, name)[0].count() for name in names}


def test_setup_writes_valid_rows_and_is_repeatable(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = {r.table_name: r.row_count for r in cmd.setup_refresh(t, store).collect()}
    assert first == _valid_counts(t, set(first))
    again = {r.table_name: r.row_count for r in cmd.setup_refresh(t, store).collect()}
    assert again == first
    quarantined = store.read("quarantine_user_account")
    assert quarantined is not None and quarantined.count() == t.user_account.count() - first["user_account"]


def test_setup_stops_before_writing_without_free_plan(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    broken = t.replace(plan=t.plan.filter(F.col("plan_name") != "Free"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(MissingInputError):
        cmd.setup_refresh(broken, store)
    assert store.current() == []


def test_validate_run_returns_the_quality_report(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    quality, report = cmd.validate_run(t)
    assert spark_rows(quality) == spark_rows(q.quality_report(t))
    assert report.count() == pf.profitability_report(t).count()


def test_refresh_activity_keeps_other_tables(spark, scratch):
    path = data_dir("odd")
    t = load_tables(spark, path)
    store = TableStore(spark, os.path.join(scratch, "store"))
    cmd.link_delivered(store, path)
    before = store.parts("payment")
    out = {r.table_name: r.row_count for r in cmd.refresh_activity_tables(t, store).collect()}
    assert out == _valid_counts(t, set(cmd.ACTIVITY_TABLES))
    assert store.parts("payment") == before


def test_append_same_batch_twice_adds_nothing(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = cmd.append_validated(t, store).first()
    valid = _valid_counts(t, {"ai_request"})["ai_request"]
    assert first.appended_rows == valid
    assert first.appended_rows + first.rejected_rows == t.ai_request.distinct().count()
    second = cmd.append_validated(t, store).first()
    assert second.appended_rows == 0
    assert store.read("ai_request").count() == valid


def test_upsert_equals_view_and_refreshes_only_recent_months(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    full = spark_rows(cmd.profitability_upsert(t, store, dt.date(1970, 1, 1)))
    assert same_rows(full, spark_rows(pf.monthly_user_profitability(t)))
    cut = dt.date(2024, 7, 1)
    # Later rows change: drop the ad events of the second half of 2024.
    changed = t.replace(ad_impression=t.ad_impression.filter(F.col("impression_date") < F.lit("2024-07-01")
                                                             .cast("timestamp_ntz")))
    after = spark_rows(cmd.profitability_upsert(changed, store, cut))
    old = [r for r in full if r[1] < cut]
    new = [r for r in spark_rows(pf.monthly_user_profitability(changed)) if r[1] >= cut]
    assert same_rows(after, old + new)
    rerun = spark_rows(cmd.profitability_upsert(changed, store, cut))
    assert same_rows(rerun, after)


def test_snapshot_round_trip_and_refusal(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    root = os.path.join(scratch, "snapshots")
    counts = {r.table_name: r.row_count for r in snap.export_snapshot(t, root, "20250101_120000").collect()}
    assert counts == {n: t.get(n).count() for n in counts}
    result = snap.compare_tables(t, snap.restore_snapshot(spark, root, "20250101_120000")).collect()
    assert all(r.identical for r in result)
    with pytest.raises(Exception):
        snap.export_snapshot(t, root, "20250101_120000")
    damaged = t.replace(ai_request=t.ai_request.limit(10))
    assert not all(r.identical for r in snap.compare_tables(damaged, t).collect())


def test_month_layout_counts_and_pruning(spark, scratch, capsys):
    t = load_tables(spark, data_dir("sf0.001"))
    root = os.path.join(scratch, "months")
    counts = snap.write_facts_by_month(t, root).collect()
    for name in snap.MONTH_LAYOUT:
        assert sum(r.row_count for r in counts if r.table_name == name) == t.get(name).count()
    month = dt.date(2024, 3, 1)
    one = snap.read_month(spark, root, "ai_request", month)
    capsys.readouterr()
    one.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(month_ref" in plan and "2024-03-01" in plan
    assert one.count() == t.ai_request.filter(F.trunc(F.col("request_time").cast("date"), "month") == month).count()


def test_append_payments_in_two_batches(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    early = t.payment.filter(F.col("payment_date") < F.lit("2024-01-01").cast("timestamp_ntz"))
    a = cmd.append_validated(t, store, "early", early, table="payment").first()
    b = cmd.append_validated(t, store, "all", t.payment, table="payment").first()
    valid = _valid_counts(t, {"payment"})["payment"]
    # The second batch re-sends the first: those rows are rejected as already stored.
    assert a.appended_rows + b.appended_rows == valid
    assert store.read("payment").count() == valid
    assert store.read("payment").select("payment_id").distinct().count() == valid


def test_appends_keep_earlier_rows_and_quarantine_every_rejection(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    day = F.to_date("request_time")
    first, second = (t.ai_request.where(day == d) for d in (dt.date(2024, 5, 6), dt.date(2024, 5, 7)))
    counts = [cmd.append_validated(t, store, incoming=rows).first() for rows in (first, second)]
    assert all(c.appended_rows for c in counts)
    assert store.read("ai_request").count() == sum(c.appended_rows for c in counts)
    cmd.append_validated(t, store, incoming=first)
    assert store.read("ai_request").count() == sum(c.appended_rows for c in counts)
    # Made-up request types make every row of a batch invalid.
    bad = t.ai_request.where(day == dt.date(2024, 5, 8)).withColumn("request_type", F.lit("unknown"))
    fresh = TableStore(spark, os.path.join(scratch, "bad"))
    for _ in range(2):
        assert cmd.append_validated(t, fresh, incoming=bad).first().appended_rows == 0
        assert fresh.read("quarantine_ai_request").count() == bad.distinct().count()


def test_ingest_writes_what_it_counts_and_strict_mode_stops(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    summary = {(r.table_name, r.reason): r.rejected_rows for r in cmd.ingest_with_contract(t, store).collect()}
    for name, df in ct.collapse(t, ("user_account", "payment", "plan")).items():
        valid, rejected = store.read(name).count(), store.read(f"quarantine_{name}").count()
        assert (valid, valid + rejected) == (summary[name, "valid"], df.count())
    strict = TableStore(spark, os.path.join(scratch, "strict"))
    with pytest.raises(ct.ContractViolation, match="user_account/"):
        cmd.ingest_with_contract(t, strict, strict=True)
    assert strict.current() == []


def test_rows_without_a_month_are_stored(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, None)], "user_account_id long, month_ref date")
    for _ in range(2):
        store.commit(store.stage_months("totals", rows))
        assert same_rows(spark_rows(store.read("totals")), [(1, dt.date(2024, 1, 1)), (2, None)])
    assert spark_rows(store.read_months("totals", [None])) == [(2, None)]


def test_upsert_refuses_a_day_inside_a_month(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError, match="first day"):
        cmd.profitability_upsert(t, TableStore(spark, scratch), dt.date(2024, 7, 15))


def test_a_changed_repeat_count_is_a_difference(spark):
    t = load_tables(spark, data_dir("odd"))
    extra = t.payment.limit(1)
    one, two = t.replace(payment=t.payment.unionByName(extra)), t.replace(payment=t.payment.unionByName(extra).unionByName(extra))
    same = {r.table_name: (r.row_count, r.identical) for r in snap.compare_tables(one, two).collect()}
    assert same.pop("payment") == (t.payment.count() + 2, False)
    assert all(identical for _, identical in same.values())


def test_many_appends_leave_few_parts_and_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "PARTS_MERGED", 3)
    monkeypatch.setattr(storage, "MANIFEST_FILES", 5)
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.commit([("other", "", "elsewhere")], tag="kept")
    early = None
    for i in range(20):
        store.commit([store.stage_batch("numbers", spark.range(i, i + 1), f"b{i}")], tag=f"append:{i}")
        store.merge_batches("numbers")
        early = early or store.read("numbers")
        assert len(store.parts("numbers")) <= 6
    assert sorted(r.id for r in store.read("numbers").collect()) == list(range(20))
    # A reader from before the merges still finds its rows.
    assert [r.id for r in early.collect()] == [0]
    assert store.parts("other") == {"": "elsewhere"} and store.last_tag("other") == "kept"
    generations = store._generations()
    assert max(generations) > 2 and len(generations[max(generations)]) <= 5
