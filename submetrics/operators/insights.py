"""Business analyses: plans held, usage segments, churn, retention, cohorts and pricing.

Definitions used throughout:

* A user-month's plan is that of the subscription overlapping the month
  (start before the next month's first day, end after the month's first day)
  with the latest start, ties going to the highest id; 'none' without one.
  Only subscriptions whose price and plan resolve are considered.
* Money stays decimal; shares and rates are doubles.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.functions import as_ts, dec, margin_pct, month_of, months_covered
from submetrics.model import DEFAULT_AS_OF, DEFAULT_MODEL, CostModel
from submetrics.operators import profitability as pf
from submetrics.operators.intervals import plan_held_per_month
from submetrics.operators.quality import resolved_terms
from submetrics.operators.ranking import exact_quantiles
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.tables import Tables

D20_2 = T.DecimalType(20, 2)
D20_4 = T.DecimalType(20, 4)
QUANTILES = (0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)


def _term_columns(t: Tables) -> DataFrame:
    return resolved_terms(t).select("subscription_id", "user_account_id", "plan_start_date",
                                    "plan_end_date", "plan_name", "billing_interval")


def known_user_profitability(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    return pf.monthly_user_profitability(t, m).filter(F.col("user_account_id").isNotNull())


def user_month_plan(t: Tables, m: CostModel = DEFAULT_MODEL, keep_measures: bool = False) -> DataFrame:
    """Each profitability user-month with a known user, with the plan and interval held that month."""
    keys = known_user_profitability(t, m)
    if not keep_measures:
        keys = keys.select("user_account_id", "month_ref")
    return plan_held_per_month(keys, _term_columns(t))


def ai_request_costs(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Cost of each AI request: exact linear cost and the flat cost of its size tier."""
    ctx = F.col("context_length")
    linear = (dec(m.ai_cost_per_request) + ctx.cast(T.DecimalType(10, 0)) * dec(m.ai_cost_per_char))
    tier = (F.when(ctx <= m.tier_small_max_chars, "small")
            .when(ctx <= m.tier_medium_max_chars, "medium").when(ctx.isNotNull(), "large"))
    flat = (F.when(tier == "small", dec(m.tier_small_cost)).when(tier == "medium", dec(m.tier_medium_cost))
            .when(tier == "large", dec(m.tier_large_cost)))
    return t.ai_request.select("ai_request_id", "user_account_id", "request_time", "context_length",
                               tier.alias("size_tier"), linear.cast(T.DecimalType(14, 5)).alias("linear_cost"),
                               flat.cast(T.DecimalType(4, 2)).alias("flat_cost"))


def usage_scores(t: Tables) -> DataFrame:
    """Per account: words written plus AI context characters; idle accounts score 0."""
    words = (t.document_metadata.groupBy("user_account_id")
             .agg(F.sum(F.coalesce(F.col("word_count"), F.lit(0)).cast("long")).alias("_words")))
    chars = (t.ai_request.groupBy("user_account_id")
             .agg(F.sum(F.col("context_length").cast("long")).alias("_chars")))
    users = t.user_account.select("user_account_id")
    joined = users.join(words, "user_account_id", "left").join(chars, "user_account_id", "left")
    score = F.coalesce(F.col("_words"), F.lit(0)) + F.coalesce(F.col("_chars"), F.lit(0))
    return joined.select("user_account_id", score.cast("long").alias("usage_score"))


def _segment(score: Column, c50, c85) -> Column:
    return (F.when(score <= F.lit(c50), "light").when(score <= F.lit(c85), "moderate")
            .otherwise("heavy"))


def usage_segments(t: Tables) -> DataFrame:
    """Label accounts light up to the 50th score percentile, moderate up to the 85th, else heavy.

    A cut point is the smallest score with at least that share of accounts at
    or below it, found by an exact distributed rank selection; equal scores
    always share a segment.
    """
    # The scores are counted a few times and then labelled: one reliable copy serves both.
    scores = reliable_checkpoint(usage_scores(t))
    cuts = {r.quantile: r.value for r in
            exact_quantiles(scores, ["usage_score"], (0.5, 0.85)).collect()}
    return scores.select("user_account_id", "usage_score",
                         _segment(F.col("usage_score"), cuts[0.5], cuts[0.85]).alias("segment"))


def approx_usage_segments(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Usage segments from approximate cut points (rank error about N / accuracy).

    For very large account counts: the sketch behind ``percentile_approx`` has
    a fixed size, and the cut points are actual scores.
    """
    scores = usage_scores(t)
    row = scores.agg(F.percentile_approx("usage_score", [0.5, 0.85], accuracy).alias("c")).first()
    c50, c85 = (row.c or [0, 0])
    return scores.select("user_account_id", "usage_score",
                         _segment(F.col("usage_score"), c50, c85).alias("segment"))


def _per_account_usage(t: Tables) -> DataFrame:
    req = (t.ai_request.groupBy("user_account_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("context_length").cast("long")).alias("_c")))
    return (t.user_account.select("user_account_id").join(req, "user_account_id", "left")
            .select("user_account_id", F.coalesce("_n", F.lit(0)).cast("long").alias("requests"),
                    F.coalesce("_c", F.lit(0)).cast("long").alias("context_characters")))


def usage_distribution(t: Tables, quantiles=QUANTILES) -> DataFrame:
    """Exact quantiles of requests and context characters per account, idle accounts included."""
    usage = reliable_checkpoint(_per_account_usage(t))
    return exact_quantiles(usage, ["requests", "context_characters"], quantiles)


def usage_histogram(t: Tables) -> DataFrame:
    """Accounts per band of requests and context characters; bands double in width from 1 on.

    Values of 0 or less share the band from 0 to 0, so idle accounts are counted.
    """
    usage = _per_account_usage(t).select(F.explode(F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value"))
        for metric in ("requests", "context_characters")])).alias("m")).select("m.*")
    # The number of binary digits names the band without rounding.
    width = F.expr("shiftleft(1L, length(bin(value)) - 1)")
    lower = F.when(F.col("value") > 0, width).otherwise(F.lit(0))
    bands = usage.groupBy("metric", lower.cast("long").alias("lower_bound")).agg(F.count(F.lit(1)).alias("accounts"))
    total = F.sum("accounts").over(Window.partitionBy("metric"))
    return bands.select("metric", "lower_bound", F.greatest(F.col("lower_bound") * 2 - 1, F.lit(0)).alias("upper_bound"),
                        "accounts", (F.col("accounts") / total).alias("share"))


def approx_usage_quantiles(t: Tables, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of requests and characters per account; 0 and 1 are exact."""
    usage = _per_account_usage(t)
    inner = [q for q in quantiles if 0 < q < 1]
    row = usage.agg(
        F.min("requests").alias("r0"), F.max("requests").alias("r1"),
        F.min("context_characters").alias("c0"), F.max("context_characters").alias("c1"),
        F.percentile_approx("requests", inner, accuracy).alias("rq"),
        F.percentile_approx("context_characters", inner, accuracy).alias("cq")).first()
    rows = []
    for metric, lo, hi, mids in (("requests", row.r0, row.r1, row.rq),
                                 ("context_characters", row.c0, row.c1, row.cq)):
        picked = dict(zip(inner, mids or [None] * len(inner)))
        for q in quantiles:
            rows.append((metric, float(q), lo if q == 0 else hi if q == 1 else picked[q]))
    return t.spark.createDataFrame(rows, "metric string, quantile double, value bigint")


def revenue_by_user(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Subscription and ad revenue per user over all recorded months."""
    c = F.col
    agg = known_user_profitability(t, m).groupBy("user_account_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("subscription_revenue").cast(D20_2).alias("subscription_revenue"),
        F.sum("estimated_ad_revenue").cast(D20_4).alias("estimated_ad_revenue"))
    return agg.withColumn("total_revenue",
                          (c("subscription_revenue") + c("estimated_ad_revenue")).cast(D20_4))


def cost_by_user(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """AI and baseline cost per user over all recorded months."""
    c = F.col
    agg = known_user_profitability(t, m).groupBy("user_account_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("estimated_ai_cost").cast(D20_4).alias("estimated_ai_cost"),
        F.sum("baseline_cost").cast(D20_2).alias("baseline_cost"))
    return agg.withColumn("total_cost", (c("estimated_ai_cost") + c("baseline_cost")).cast(D20_4))


def revenue_by_plan(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Subscription and ad revenue per plan and interval held in each user-month."""
    c = F.col
    agg = user_month_plan(t, m, keep_measures=True).groupBy("plan_name", "billing_interval").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.sum("subscription_revenue").cast(D20_2).alias("subscription_revenue"),
        F.sum("estimated_ad_revenue").cast(D20_4).alias("estimated_ad_revenue"))
    return agg.withColumn("total_revenue",
                          (c("subscription_revenue") + c("estimated_ad_revenue")).cast(D20_4))


def cost_by_plan(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """AI and baseline cost per plan and interval held in each user-month."""
    c = F.col
    agg = user_month_plan(t, m, keep_measures=True).groupBy("plan_name", "billing_interval").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.sum("estimated_ai_cost").cast(D20_4).alias("estimated_ai_cost"),
        F.sum("baseline_cost").cast(D20_2).alias("baseline_cost"))
    return agg.withColumn("total_cost", (c("estimated_ai_cost") + c("baseline_cost")).cast(D20_4))


def plan_profitability_monthly(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Monthly revenue, cost, profit and margin per plan held."""
    c = F.col
    agg = user_month_plan(t, m, keep_measures=True).groupBy("month_ref", "plan_name").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.sum(c("subscription_revenue") + c("estimated_ad_revenue")).cast(D20_4).alias("total_revenue"),
        F.sum("estimated_ai_cost").cast(D20_4).alias("ai_cost"),
        F.sum("baseline_cost").cast(D20_2).alias("baseline_cost"),
        F.sum("estimated_profit").cast(D20_4).alias("profit"))
    return agg.withColumn("profit_margin_pct", margin_pct(c("profit"), c("total_revenue")))


def profit_by_segment(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Accounts, revenue, cost, profit and margin per usage segment."""
    c = F.col
    per_user = known_user_profitability(t, m).groupBy("user_account_id").agg(
        F.sum(c("subscription_revenue") + c("estimated_ad_revenue")).alias("_rev"),
        F.sum(c("estimated_ai_cost") + c("baseline_cost")).alias("_cost"),
        F.sum("estimated_profit").alias("_profit"))
    seg = usage_segments(t).join(per_user, "user_account_id", "left")
    zero = dec("0")
    agg = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.coalesce("_rev", zero)).cast(D20_4).alias("total_revenue"),
        F.sum(F.coalesce("_cost", zero)).cast(D20_4).alias("total_cost"),
        F.sum(F.coalesce("_profit", zero)).cast(D20_4).alias("profit"))
    return agg.withColumn("profit_margin_pct", margin_pct(c("profit"), c("total_revenue")))


def churn_by_plan(t: Tables) -> DataFrame:
    """Canceled share of the terms ending in each month, per plan and interval.

    The data has no cancellation date, so the end month stands in for it.
    """
    c = F.col
    agg = (resolved_terms(t).groupBy(month_of("plan_end_date").alias("month_ref"), "plan_name",
                                     "billing_interval")
           .agg(F.count(F.lit(1)).alias("terms_ending"),
                F.count_if(c("plan_status") == "canceled").alias("canceled_terms")))
    return agg.withColumn("churn_rate", c("canceled_terms").cast("double") / c("terms_ending"))


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def retention_by_plan(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-subscription cohort holding a term k months after its start month."""
    c = F.col
    terms = _term_columns(t)
    first = (terms.groupBy("user_account_id")
             .agg(F.min(F.struct("plan_start_date", "subscription_id", "plan_name")).alias("f"))
             .select("user_account_id", month_of("f.plan_start_date").alias("cohort_month"),
                     c("f.plan_name").alias("plan_name")))
    last_month = F.lit(dt.date(as_of.year, as_of.month, 1))
    held = (terms.select("user_account_id",
                         F.explode(months_covered(c("plan_start_date"), c("plan_end_date"))).alias("month"))
            .filter(c("month") <= last_month).distinct())
    retained = (held.join(first, "user_account_id")
                .withColumn("months_since", _months_between(c("month"), c("cohort_month")))
                .filter(c("months_since") >= 0)
                .groupBy("cohort_month", "plan_name", "months_since")
                .agg(F.count(F.lit(1)).alias("retained_users")))
    cohorts = first.groupBy("cohort_month", "plan_name").agg(F.count(F.lit(1)).alias("cohort_users"))
    span = _months_between(last_month, c("cohort_month"))
    grid = cohorts.filter(span >= 0).select(
        "cohort_month", "plan_name", "cohort_users",
        F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    out = grid.join(retained, ["cohort_month", "plan_name", "months_since"], "left")
    kept = F.coalesce(c("retained_users"), F.lit(0)).cast("long")
    return out.select("cohort_month", "plan_name", c("months_since").cast("int").alias("months_since"),
                      c("cohort_users").cast("long").alias("cohort_users"), kept.alias("retained_users"),
                      (kept / c("cohort_users")).cast("double").alias("retention_rate"))


def _month_grid(bounds: DataFrame) -> DataFrame:
    """Months from ``lo`` to ``hi`` of a one-row frame, gaps included."""
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_ref"))


def platform_profit(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Monthly profit after AI cost, baseline cost of all registered accounts and fixed cost."""
    c = F.col
    prof = pf.monthly_user_profitability(t, m)
    # One row per month, stored because the calendar and the sums both come from it.
    monthly = reliable_checkpoint(prof.groupBy("month_ref").agg(
        F.sum(c("subscription_revenue") + c("estimated_ad_revenue")).alias("revenue"),
        F.sum("estimated_ai_cost").alias("ai_cost")))
    grid = _month_grid(monthly.agg(F.min("month_ref").alias("lo"), F.max("month_ref").alias("hi")))
    signups = (t.user_account.groupBy(month_of("created_date").alias("month_ref"))
               .agg(F.count(F.lit(1)).alias("_new")))
    # The calendar has one row per month: a running total over it is a bounded frame.
    months = grid.join(signups, "month_ref", "full").join(monthly, "month_ref", "left")
    running = F.sum(F.coalesce("_new", F.lit(0))).over(Window.orderBy("month_ref"))
    months = months.withColumn("registered_users", running.cast("long")).join(grid, "month_ref", "left_semi")
    zero = dec("0")
    revenue = F.coalesce("revenue", zero).cast(D20_4)
    ai = F.coalesce("ai_cost", zero).cast(D20_4)
    base = (c("registered_users") * dec(m.baseline_cost)).cast(D20_2)
    fixed = dec(m.fixed_cost).cast(T.DecimalType(10, 2))
    return months.select("month_ref", revenue.alias("revenue"), ai.alias("ai_cost"), "registered_users",
                         base.alias("baseline_cost"), fixed.alias("fixed_cost"),
                         (revenue - ai - base - fixed).cast(D20_4).alias("platform_profit"))


def ad_reach(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Per month: free accounts, those reached by ads, impressions per free account, revenue."""
    c = F.col
    events = (t.ad_impression.groupBy("user_account_id", month_of("impression_date").alias("month_ref"))
              .agg(F.count_if(c("event_type") == "impression").alias("_imps")))
    bounds = events.agg(F.min("month_ref").alias("lo"), F.max("month_ref").alias("hi"))
    grid = _month_grid(bounds)
    terms = _term_columns(t).join(t.user_account.select("user_account_id"), "user_account_id", "left_semi")
    live = terms.select(
        "user_account_id",
        F.explode(months_covered(c("plan_start_date"), c("plan_end_date"))).alias("month_ref"),
        F.struct("plan_start_date", "subscription_id", "plan_name").alias("t"))
    held = (live.join(grid, "month_ref", "left_semi").groupBy("user_account_id", "month_ref")
            .agg(F.max("t").alias("t")).filter(F.lower("t.plan_name") == "free"))
    free = held.join(events, ["user_account_id", "month_ref"], "left")
    per_month = free.groupBy("month_ref").agg(
        F.count(F.lit(1)).alias("free_users"),
        F.count_if(c("_imps").isNotNull()).alias("reached_users"),
        F.sum(F.coalesce("_imps", F.lit(0))).alias("impressions"))
    out = grid.join(per_month, "month_ref", "left")
    free_n = F.coalesce("free_users", F.lit(0)).cast("long")
    imps = F.coalesce("impressions", F.lit(0)).cast("long")
    reached = F.coalesce("reached_users", F.lit(0)).cast("long")
    per_user_month = Decimal(m.ad_impressions_per_month) * (1 - m.ad_block_share) * m.ad_revenue_per_impression
    return out.select(
        "month_ref", free_n.alias("free_users"), reached.alias("reached_users"),
        F.when(free_n > 0, 1 - reached / free_n).cast("double").alias("unreached_share"),
        imps.alias("impressions"),
        F.when(free_n > 0, imps / free_n).cast("double").alias("impressions_per_free_user"),
        (imps.cast(T.DecimalType(20, 0)) * dec(m.ad_revenue_per_impression)).cast(D20_4)
        .alias("actual_ad_revenue"),
        (free_n.cast(T.DecimalType(20, 0)) * dec(per_user_month)).cast(D20_4).alias("assumed_ad_revenue"))


def price_versions(t: Tables) -> DataFrame:
    """Each price version with the range [valid_from, valid_to) in which it is in force.

    Versions of one plan, interval and currency follow each other by
    effective date; among versions with the same date the highest id wins and
    the others get an empty range.  The catalog is small, so this window runs
    over a bounded number of rows.
    """
    w = Window.partitionBy("plan_id", "billing_interval", "currency_code").orderBy(
        "effective_date", "plan_price_id")
    return t.plan_price.select(
        "plan_price_id", "plan_id", "billing_interval", "currency_code", "price",
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(w).alias("valid_to"))


def price_as_of(t: Tables) -> DataFrame:
    """For each payment, the list price version in force at payment time for its price's terms."""
    c = F.col
    subs = t.subscription.select("subscription_id", c("plan_price_id").alias("subscribed_price_id"))
    subscribed = t.lookup("plan_price").select(
        c("plan_price_id").alias("subscribed_price_id"), "plan_id", "billing_interval", "currency_code")
    pay = (t.payment.select("payment_id", "subscription_id", "payment_date", "amount")
           .join(subs, "subscription_id").join(subscribed, "subscribed_price_id"))
    versions = price_versions(t)
    if t.is_small("plan_price"):
        versions = F.broadcast(versions)
    versions = versions.select(c("plan_id").alias("v_plan"), c("billing_interval").alias("v_interval"),
                               c("currency_code").alias("v_currency"), c("plan_price_id").alias("price_as_of_id"),
                               c("price").alias("price_as_of"), "valid_from", "valid_to")
    cond = ((c("plan_id") == c("v_plan")) & (c("billing_interval") == c("v_interval"))
            & (c("currency_code") == c("v_currency")) & (c("valid_from") <= c("payment_date"))
            & (c("valid_to").isNull() | (c("payment_date") < c("valid_to"))))
    return pay.join(versions, cond, "left").select("payment_id", "subscribed_price_id", "price_as_of_id",
                                                   "price_as_of", "amount")


def subscription_transitions(t: Tables) -> DataFrame:
    """Label each term new, renewal, upgrade or downgrade against the user's previous term.

    The previous term is found in two steps so a user with very many terms is
    never handled by a single task: within each (user, start month) the
    window looks one row back; the first term of a month takes the last term
    of the user's previous non-empty month from a per-month summary.
    """
    c = F.col
    prices = t.lookup("plan_price").select(
        "plan_price_id", c("plan_id").alias("_plan"),
        F.when(c("billing_interval") == "monthly", c("price") * 12)
        .when(c("billing_interval") == "yearly", c("price")).alias("_yearly"))
    terms = (t.subscription.select("subscription_id", "user_account_id", "plan_price_id", "plan_start_date",
                                   "plan_status")
             .join(prices, "plan_price_id", "left")
             .withColumn("_bucket", month_of("plan_start_date"))
             .withColumn("_me", F.struct(c("plan_start_date").alias("start"), c("subscription_id").alias("id"),
                                         c("_plan").alias("plan"), c("_yearly").alias("yearly"),
                                         c("plan_price_id").alias("price_id"))))
    within = Window.partitionBy("user_account_id", "_bucket").orderBy("plan_start_date", "subscription_id")
    terms = terms.withColumn("_prev_in", F.lag("_me").over(within))
    last = terms.groupBy("user_account_id", "_bucket").agg(F.max("_me").alias("_last"))
    across = Window.partitionBy("user_account_id").orderBy("_bucket")
    last = last.select("user_account_id", "_bucket", F.lag("_last").over(across).alias("_prev_month"))
    joined = terms.join(last, ["user_account_id", "_bucket"])
    prev = F.coalesce(c("_prev_in"), c("_prev_month"))
    both = c("_plan").isNotNull() & prev["plan"].isNotNull()
    label = (F.when(prev.isNull(), "new")
             .when(~both, F.lit(None))
             .when(c("_plan") == prev["plan"], "renewal")
             .when(c("_yearly") > prev["yearly"], "upgrade")
             .otherwise("downgrade"))
    return joined.select("subscription_id", "user_account_id",
                         prev["id"].alias("previous_subscription_id"), label.alias("transition"),
                         (F.coalesce(c("plan_status") == "canceled", F.lit(False))).alias("is_canceled"))


def plan_entitlements(t: Tables) -> DataFrame:
    """The feature-by-plan matrix: every plan with every feature, with its limits.

    Every pair is a row of the result, so the pairing does no more work than its answer.
    """
    plans = t.lookup("plan").select("plan_id", "plan_name")
    features = t.lookup("feature").select("feature_id", "feature_name")
    grants = t.plan_feature.select("plan_id", "feature_id", "is_enabled", "daily_limit",
                                   "monthly_limit").distinct()
    matrix = plans.crossJoin(features).join(grants, ["plan_id", "feature_id"], "left")
    return matrix.select("plan_id", "plan_name", "feature_id", "feature_name",
                         F.coalesce("is_enabled", F.lit(False)).alias("is_enabled"),
                         "daily_limit", "monthly_limit")


def plan_mix(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accounts and their share per plan and interval held at as_of's midnight."""
    c = F.col
    at = as_ts(as_of)
    current = (resolved_terms(t)
        .filter((c("plan_status") != "canceled") & (c("plan_start_date") <= at) & (at < c("plan_end_date")))
        .groupBy("user_account_id")
        .agg(F.max(F.struct("plan_start_date", "subscription_id", "plan_name", "billing_interval")).alias("t")))
    users = t.user_account.select("user_account_id").join(current, "user_account_id", "left")
    counted = users.groupBy(F.coalesce(c("t.plan_name"), F.lit("none")).alias("plan_name"),
                            F.coalesce(c("t.billing_interval"), F.lit("none")).alias("billing_interval")
                            ).agg(F.count(F.lit(1)).alias("users"))
    # One row per plan and interval: the total over them is a bounded frame.
    total = F.sum("users").over(Window.partitionBy(F.lit(1)))
    return counted.select("plan_name", "billing_interval", "users", (c("users") / total).cast("double").alias("share"))


# Candidate price lists: (name, monthly fee, included requests, price per extra request).
PRICE_CANDIDATES = (
    ("A", Decimal("12.49"), 100, Decimal("0.05")),
    ("B", Decimal("9.99"), 50, Decimal("0.08")),
    ("C", Decimal("14.99"), 300, Decimal("0.03")),
)


def reprice_usage(t: Tables, candidates=PRICE_CANDIDATES, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Profit of recorded paid user-months under candidate fees; behaviour is not modelled.

    All candidates are priced in one pass over the user-months and the sums
    are unpivoted, so the user-months are never paired with the candidates.
    """
    c = F.col
    months = pf.monthly_user_profitability(t, m, keep_requests=True).filter(c("user_account_id").isNotNull())
    rows = plan_held_per_month(months, _term_columns(t)).filter(~F.lower("plan_name").isin("none", "free"))
    n = c("total_requests")
    aggs = [F.count(F.lit(1)).alias("user_months"), F.sum("estimated_profit").alias("actual")]
    for name, fee, included, overage in candidates:
        extra = F.greatest(n - F.lit(included), F.lit(0)).cast(T.DecimalType(20, 0))
        revenue = dec(fee) + dec(overage) * extra + c("estimated_ad_revenue")
        aggs += [F.sum(revenue).alias(f"rev_{name}"),
                 F.sum(revenue - c("estimated_ai_cost") - c("baseline_cost")).alias(f"pro_{name}")]
    totals = rows.agg(*aggs)
    zero = dec("0")
    frames = [totals.select(F.lit(name).alias("candidate"), c("user_months").cast("long").alias("user_months"),
                            F.coalesce(c(f"rev_{name}"), zero).cast(D20_4).alias("repriced_revenue"),
                            F.coalesce(c(f"pro_{name}"), zero).cast(D20_4).alias("repriced_profit"),
                            F.coalesce(c("actual"), zero).cast(D20_4).alias("actual_profit"))
              for name, *_ in candidates]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cohort_cumulative_profit(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Cumulative profit of each sign-up month's accounts, month by month."""
    c = F.col
    prof = pf.monthly_user_profitability(t, m)
    users = t.user_account.select("user_account_id", month_of("created_date").alias("cohort_month"))
    cohorts = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    # One row per cohort and month, stored to find the last month too; unknown users have no cohort.
    monthly = reliable_checkpoint(prof.join(users, "user_account_id", "left").groupBy("cohort_month", "month_ref")
                                  .agg(F.sum("estimated_profit").alias("_p")))
    hi = monthly.agg(F.max("month_ref")).first()[0]
    # Profit before the cohort's first month counts from that first month on.
    rows = (monthly.filter(c("cohort_month").isNotNull())
            .groupBy("cohort_month", F.greatest(c("month_ref"), c("cohort_month")).alias("month_ref"))
            .agg(F.sum("_p").alias("_p")))
    if hi is None:
        hi = dt.date(1, 1, 1)
    last = F.lit(hi)
    grid = cohorts.filter(c("cohort_month") <= last).select(
        "cohort_month", "cohort_users",
        F.explode(F.sequence(c("cohort_month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month_ref"))
    out = grid.join(rows, ["cohort_month", "month_ref"], "left")
    # One row per cohort and month: each cohort's running total spans a bounded number of months.
    w = Window.partitionBy("cohort_month").orderBy("month_ref")
    cum = F.sum(F.coalesce("_p", dec("0"))).over(w).cast(D20_4)
    return out.select("cohort_month", "month_ref", c("cohort_users").cast("long").alias("cohort_users"),
                      cum.alias("cumulative_profit"))


def payment_recovery(t: Tables, days: int = 7) -> DataFrame:
    """Failed charge attempts recovered by a succeeded attempt on the same term within ``days``.

    A failed attempt at time f is recovered when a succeeded payment of the
    same subscription falls in (f, f + days].  Succeeded payments are first
    reduced to one row per subscription and day (earliest and latest time);
    each failed attempt is matched against the days + 1 calendar days its
    window touches, so the work per attempt is bounded and no subscription's
    payments are paired all with all.  Grouped by the failed attempt's month,
    plan and interval of its resolved subscription.
    """
    if days < 1:
        raise ValueError("the recovery window must be at least one day")
    c = F.col
    terms = resolved_terms(t).select("subscription_id", "plan_name", "billing_interval")
    pay = t.payment.select("payment_id", "subscription_id", "payment_date", "payment_status")
    wins = (pay.filter(c("payment_status") == "succeeded")
            .groupBy("subscription_id", c("payment_date").cast("date").alias("day"))
            .agg(F.min("payment_date").alias("first_win"), F.max("payment_date").alias("last_win")))
    failed = pay.filter(c("payment_status") == "failed").join(terms, "subscription_id")
    until = c("payment_date") + F.make_dt_interval(F.lit(days))
    probes = failed.select("payment_id", "subscription_id", "payment_date", "plan_name", "billing_interval",
                           until.alias("until"),
                           F.explode(F.sequence(c("payment_date").cast("date"), until.cast("date"))).alias("day"))
    # With a window of at least one day, a win on the failure's own day counts when the
    # day's latest win is after the failure, and one on the window's last day when the
    # day's earliest win is inside; every day in between counts whole.
    hit = probes.join(wins, ["subscription_id", "day"]).filter(
        (c("last_win") > c("payment_date")) & (c("first_win") <= c("until")))
    recovered = hit.select("payment_id").distinct().withColumn("_recovered", F.lit(True))
    out = failed.join(recovered, "payment_id", "left").groupBy(
        month_of("payment_date").alias("month_ref"), "plan_name", "billing_interval").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_if(c("_recovered")).alias("recovered_attempts"))
    return out.withColumn("recovery_rate", (c("recovered_attempts") / c("failed_attempts")).cast("double"))


def monthly_recurring_revenue(t: Tables) -> DataFrame:
    """Accrual-basis revenue: each succeeded payment spread over the months its billing interval covers.

    A monthly payment is recognised in its payment month; a yearly payment in
    twelve equal monthly parts from the payment month on, in whole cents,
    with the remaining cents in the first month, so the parts add up to the
    payment exactly.  Currencies are kept apart as stored.
    """
    c = F.col
    terms = resolved_terms(t).select("subscription_id", "plan_name", "billing_interval")
    pay = (t.payment.filter(c("payment_status") == "succeeded")
           .select("payment_id", "subscription_id", "amount", "currency_code", "payment_date")
           .join(terms, "subscription_id"))
    months = F.when(c("billing_interval") == "yearly", 12).otherwise(1)
    cents = (c("amount") * 100).cast("long")
    share = F.floor(cents / months).cast("long")
    parts = pay.select("plan_name", "billing_interval", "currency_code", cents.alias("cents"), share.alias("share"),
                       month_of("payment_date").alias("first_month"),
                       F.explode(F.sequence(F.lit(0), months - 1)).alias("k"), months.alias("n"))
    recognised = F.when(c("k") == 0, c("cents") - c("share") * (c("n") - 1)).otherwise(c("share"))
    rows = parts.select(F.add_months("first_month", c("k")).alias("month_ref"), "plan_name", "billing_interval",
                        "currency_code", recognised.alias("_cents"))
    return rows.groupBy("month_ref", "plan_name", "billing_interval", "currency_code").agg(
        (F.sum("_cents").cast(T.DecimalType(22, 0)) / 100).cast(D20_2).alias("recognized_revenue"),
        F.count(F.lit(1)).alias("payment_months"))
