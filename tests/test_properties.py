"""Properties: results ignore partitioning and session zone; plans push filters and stay in the JVM."""

import datetime as dt

from pyspark.sql import functions as F

from submetrics.operators import insights as ins
from submetrics.operators import profitability as pf
from submetrics.operators import quality as q
from submetrics.sources.tables import load_tables
from tests.compare import same_rows, spark_rows
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profitability_ignores_partitioning_and_zone(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    base = spark_rows(pf.monthly_user_profitability(t))
    scattered = t.replace(**{name: t.get(name).repartition(13, F.rand(7)) for name in
                             ("payment", "ai_request", "ad_impression", "subscription")})
    assert same_rows(spark_rows(pf.monthly_user_profitability(scattered)), base)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert same_rows(spark_rows(pf.monthly_user_profitability(t)), base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_plan_and_user_views_agree_on_linked_payments(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rec = pf.revenue_reconciliation(t)
    subs = t.subscription.select("subscription_id", "plan_price_id")
    prices = t.plan_price.select("plan_price_id", "plan_id").join(t.plan.select("plan_id"), "plan_id")
    broken = (t.payment.filter(F.col("payment_status") == "succeeded").join(subs, "subscription_id")
              .join(prices, "plan_price_id", "left_anti").agg(F.sum("amount")).first()[0])
    assert rec.agg(F.sum("difference")).first()[0] == broken


def test_report_pushes_time_bounds_to_every_fact_scan(spark, capsys):
    t = load_tables(spark, data_dir("sf0.01"))
    capsys.readouterr()
    pf.profitability_report(t, dt.date(2024, 6, 30)).explain("formatted")
    plan = capsys.readouterr().out
    for col in ("payment_date", "request_time", "impression_date"):
        assert f"GreaterThanOrEqual({col},2024-04-01T00:00)" in plan


def test_no_python_udf_or_cartesian_product(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    frames = [pf.profitability_report(t), q.all_checks(t), ins.user_month_plan(t), ins.ad_reach(t),
              ins.retention_by_plan(t), ins.subscription_transitions(t), q.overlapping_active_terms(t)]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    usage = {r.user_account_id: (r.requests, r.context_characters) for r in ins._per_account_usage(t).collect()}
    n = len(usage)
    for r in ins.approx_usage_quantiles(t).collect():
        values = sorted(v[0] if r.metric == "requests" else v[1] for v in usage.values())
        if r.quantile in (0.0, 1.0):
            assert r.value == (values[0] if r.quantile == 0 else values[-1])
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.quantile * n) <= 0.01 * n for k in ranks)


def test_approximate_segments_keep_score_order(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rows = ins.approx_usage_segments(t).collect()
    order = {"light": 0, "moderate": 1, "heavy": 2}
    by_score = sorted(rows, key=lambda r: r.usage_score)
    assert all(order[a.segment] <= order[b.segment] for a, b in zip(by_score, by_score[1:]))
