"""Preparation operators agree with SQL and do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from submetrics.operators import prepare as pr
from submetrics.operators.sqltext import load_sql
from submetrics.sources.tables import load_tables
from tests.compare import diff, duck_rows, same_rows, spark_rows
from tests.conftest import data_dir
from tests.fixtures import make_tables, ts

CASES = [
    ("profile_users_by_id", lambda t: pr.profile_users_by_id(t.user_account), False),
    ("current_prices", pr.current_prices, False),
    ("billing_schedule", pr.billing_schedule, False),
    ("pseudonymize_accounts", lambda t: pr.pseudonymize_accounts(t.user_account), False),
    ("assign_weighted", pr.tier_by_weight, False),
    ("sample_by_key", pr.ad_audience_sample, False),
    ("expand_rows", pr.document_pages, False),
    ("assign_dimension", pr.document_presets, False),
    ("assign_ids", pr.ad_event_ids, False),
    ("require_inputs", pr.require_inputs, False),
    ("row_counts", pr.row_counts, True),
    ("jitter_values", pr.jitter_values, False),
    ("deduplicate_events", lambda t: pr.deduplicate_events(t.ad_impression), False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, build, ordered):
    path = data_dir(scale)
    got = spark_rows(build(load_tables(spark, path)))
    want = duck_rows(path, load_sql(name))
    assert len(got) == len(want)
    assert same_rows(got, want, ordered), diff(got, want)


def test_hash_choices_ignore_partitioning(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    a = sorted(spark_rows(pr.tier_by_weight(t)))
    shuffled = t.replace(user_account=t.user_account.repartition(7, F.rand(3)))
    b = sorted(spark_rows(pr.tier_by_weight(shuffled)))
    assert a == b


def test_ids_are_dense_under_many_partitions(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    numbered = pr.assign_ids(t.ad_impression, [F.col("impression_date"), F.col("ad_impression_id")], "n")
    stats = numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3] == t.ad_impression.count()


def test_month_end_clamp_and_zero_expansion(spark):
    t = make_tables(spark)
    # Made-up sign-ups: one at the end of January, one yearly on a leap day, one tier without a price.
    signups = spark.createDataFrame(
        [(1, ts("2024-01-31 08:15:00"), "free"), (2, ts("2024-02-29 10:00:00"), "pro_yearly"),
         (3, ts("2024-03-01"), "enterprise")], "user_account_id long, start timestamp_ntz, tier string")
    rows = sorted((r.user_account_id, r.plan_price_id, r.plan_end_date, r.next_renewal)
                  for r in pr.build_subscriptions(signups, pr.current_prices(t)).collect())
    assert rows == [(1, 1, ts("2024-02-29 08:15:00"), ts("2024-02-29 08:15:00")),
                    (2, 3, ts("2025-02-28 10:00:00"), ts("2025-02-28 10:00:00"))]
    docs = spark.createDataFrame([(1, 999), (2, 2999), (3, None), (4, -5000)], "id long, words int")
    out = pr.expand_rows(docs, F.floor(F.col("words") / 1000)).select("id", "seq").collect()
    assert sorted((r.id, r.seq) for r in out) == [(2, 1), (2, 2)]


def test_supplied_ids_stay_and_others_follow(spark):
    # Made-up rows, some with an id.
    rows = [(None, "d"), (7, "a"), (None, "b"), (2, "c"), (None, "e")]
    frame = spark.createDataFrame(rows, "id long, name string")
    done = spark_rows(pr.complete_ids(frame, "id", [F.col("name")]))
    assert same_rows(done, [(7, "a"), (2, "c"), (8, "b"), (9, "d"), (10, "e")])
    assert same_rows(spark_rows(pr.complete_ids(frame.filter("id is null"), "id", [F.col("name")])), [(1, "b"), (2, "d"), (3, "e")])


def test_offsets_keep_to_the_bounds_of_their_row(spark):
    frame = spark.range(2000).selectExpr("id", "10L as value", "-id % 5 as low", "id % 7 as high").withColumn(
        "high", F.when(F.col("id") == 3, -9).when(F.col("id") == 4, None).otherwise(F.col("high")))
    rows = pr.jitter(frame, "id", "value", F.col("low"), F.col("high"), out="moved").collect()
    assert all(r.moved is None if r.id in (3, 4) else r.low <= r.moved - 10 <= r.high for r in rows)
    reached = {r.moved - 10 for r in rows if (r.low, r.high) == (-4, 6)}
    assert reached == set(range(-4, 7))
