"""Contract checks agree with SQL; the contract split accounts for every collapsed row."""

import pytest
from pyspark.sql import functions as F

from submetrics.operators import contracts as ct
from submetrics.operators.sqltext import load_sql
from submetrics.schema import TABLE_NAMES
from submetrics.sources.tables import SchemaMismatchError, load_tables
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import make_tables, ts

CASES = [
    ("check_not_null", ct.check_not_null),
    ("check_primary_keys", ct.check_primary_keys),
    ("check_unique", ct.check_unique),
    ("check_foreign_keys", ct.check_foreign_keys),
    ("check_enums", ct.check_enums),
    ("check_lengths", ct.check_lengths),
    ("check_non_negative", ct.check_non_negative),
    ("check_row_rules", ct.check_row_rules),
    ("check_partial_unique", ct.check_partial_unique),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build):
    path = data_dir(scale)
    got = spark_rows(build(load_tables(spark, path)))
    want = duck_rows(path, load_sql(name))
    assert same_rows(got, want), diff(got, want)


def test_split_adds_up_and_matches_counts(spark):
    path = data_dir("odd")
    t = load_tables(spark, path)
    frames = ct.collapse(t)
    summary = {(r.table_name, r.reason): r.rejected_rows for r in ct.written_summary(
        {name: ct.split_by_contract(frames, name) for name in frames}).collect()}
    for name, df in frames.items():
        valid, rejected = ct.split_by_contract(frames, name)
        assert valid.count() + rejected.count() == df.count()
        assert summary[(name, "valid")] == valid.count()
    # Every per-rule count of the collapsed tables equals the count checks run on them.
    collapsed = t.replace(**frames)
    checks = ct.check_not_null(collapsed).unionByName(ct.check_enums(collapsed)).unionByName(
        ct.check_foreign_keys(collapsed)).unionByName(ct.check_row_rules(collapsed)).unionByName(
        ct.check_primary_keys(collapsed)).unionByName(ct.check_unique(collapsed))
    for r in checks.collect():
        assert summary.get((r.table_name, r.rule_name), 0) == r.offending_rows, r


def test_rules_fire_on_made_up_rows(spark):
    # Made-up accounts: a repeated email, a 51-character name, login before creation.
    users = [
        (1, "ann", "ann@example.test", "h", None, ts("2024-01-02"), ts("2024-01-01")),
        (2, "a" * 51, "ann@example.test", "h", None, ts("2024-01-01"), ts("2024-01-01")),
        (3, "cy", "Ann@example.test", "h", None, ts("2024-01-01"), ts("2024-01-01")),
    ]
    t = make_tables(spark, user_account=users)
    frames = ct.collapse(t)
    tagged = {r.user_account_id: sorted(r.reasons) for r in ct.annotate(frames, "user_account").collect()}
    assert tagged[1] == ["ck_user_account_last_login_after_created", "unique:email"]
    assert tagged[2] == ["length:username", "unique:email"]
    assert tagged[3] == []


def test_only_rows_that_share_an_id_are_shuffled_to_collapse(spark):
    # Made-up ad events: an id of its own, a whole-row repeat, an id with two contents, and rows without an id.
    day = ts("2024-01-01")
    ads = [(1, 1, "click", day), (2, 1, "click", day), (2, 1, "click", day), (3, 1, "click", day), (3, 2, "click", day),
           (None, 1, "click", day), (None, 1, "click", day), (None, 2, "click", day)]
    user = (1, "ann", "ann@example.test", "h", None, day, day)
    t = make_tables(spark, ad_impression=ads, user_account=[user])
    offending = ct.offending_values(t.as_dict(), TABLE_NAMES)
    frames = ct.collapse(t, TABLE_NAMES, offending)
    tagged = ct.annotate(frames, "ad_impression", offending)
    got = sorted((r.ad_impression_id or 0, r.user_account_id, r.reasons) for r in tagged.collect())
    assert got == [(0, 1, ["not_null:ad_impression_id", "primary_key"]),
                   (0, 2, ["not_null:ad_impression_id", "primary_key", "foreign_key:user_account_id"]),
                   (1, 1, []), (2, 1, []), (3, 1, ["primary_key"]), (3, 2, ["primary_key", "foreign_key:user_account_id"])]
    plan = frames["ad_impression"]._jdf.queryExecution().optimizedPlan().toString()
    alone, compared = plan.split("Aggregate", 1)
    assert "Union" in alone and "isnull(_shared" in alone and "Aggregate" not in compared


def test_schema_conformance_all_ok(spark):
    rows = ct.schema_conformance(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.status == "ok" for r in rows)


def test_one_departing_file_stops_the_job_and_shows(spark, scratch):
    source = data_dir("sf0.001")
    for name in TABLE_NAMES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    requests = spark.read.parquet(f"{source}/ai_request.parquet")
    requests.drop("context_length").withColumn("note", F.lit("x")).write.mode("append").parquet(f"{scratch}/ai_request.parquet")
    (spark.read.parquet(f"{source}/plan.parquet").withColumn("plan_name", F.lit(1))
     .write.mode("append").parquet(f"{scratch}/plan.parquet"))
    status = {(r.table_name, r.column_name): r.status for r in ct.schema_conformance(spark, scratch).collect() if r.status != "ok"}
    assert status == {("ai_request", "context_length"): "missing", ("ai_request", "note"): "extra", ("plan", "plan_name"): "mismatch"}
    with pytest.raises(SchemaMismatchError, match="context_length is missing"):
        load_tables(spark, scratch).ai_request.count()
