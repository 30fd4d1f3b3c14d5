"""Monthly revenue, cost and profit per user and per plan.

Money stays exact: every amount is a decimal and rounding happens once, where
the business rule says so.  AI cost is rounded to four decimals per
user-month, never per request; ad revenue is exactly 0.004 per impression;
profit subtracts the already rounded AI cost and a 0.10 baseline cost.

Revenue is on a cash basis: a payment lands wholly in the month it was made,
whatever the term it pays for.  There is no calendar fill: a user-month
appears only when it has a succeeded payment, an AI request or an ad event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.functions import as_ts, dec, margin_pct, month_of
from submetrics.model import DEFAULT_AS_OF, DEFAULT_MODEL, CostModel
from submetrics.sources.tables import Tables

D20_2 = T.DecimalType(20, 2)
D20_4 = T.DecimalType(20, 4)
D12_4 = T.DecimalType(12, 4)
D3_2 = T.DecimalType(3, 2)
KEY = ["user_account_id", "month_ref"]


def report_window_start(as_of: dt.date) -> dt.date:
    """First day of the month two months before as_of's month."""
    month = as_of.year * 12 + as_of.month - 1 - 2
    return dt.date(month // 12, month % 12 + 1, 1)


def _since(df: DataFrame, time_col: str, since: dt.date | None) -> DataFrame:
    # A month-aligned bound on the raw timestamp is equivalent to a bound on
    # its month and, unlike the month expression, reaches the Parquet scan.
    return df if since is None else df.filter(F.col(time_col) >= as_ts(since))


def ai_cost(requests: Column, chars: Column, m: CostModel = DEFAULT_MODEL) -> Column:
    """requests * 0.01 + chars * 0.00001, rounded half away from zero to 4 decimals.

    Summing counts and characters first and pricing once is exactly the sum of
    per-request costs, and keeps the aggregation on plain longs.
    """
    exact = (requests.cast(T.DecimalType(20, 0)) * dec(m.ai_cost_per_request)
             + chars.cast(T.DecimalType(20, 0)) * dec(m.ai_cost_per_char))
    return F.round(exact, 4).cast(D12_4)


def ad_revenue(impressions: Column, m: CostModel = DEFAULT_MODEL) -> Column:
    return (impressions.cast(T.DecimalType(20, 0)) * dec(m.ad_revenue_per_impression)).cast(D20_4)


def _succeeded_payments(t: Tables, since: dt.date | None = None) -> DataFrame:
    """Succeeded payments with their subscription's user; unknown subscriptions drop."""
    pay = _since(t.payment, "payment_date", since).filter(F.col("payment_status") == "succeeded")
    subs = t.subscription.select("subscription_id", "user_account_id")
    return pay.select("subscription_id", "amount", "payment_date").join(subs, "subscription_id")


def subscription_enriched(t: Tables) -> DataFrame:
    """Each subscription with its user, price and plan, in any status.

    Subscriptions whose user, price or plan does not resolve drop.  The price
    and plan are catalog tables and are broadcast; the user join shuffles.
    """
    prices = t.lookup("plan_price").select(
        "plan_price_id", "plan_id", "price", "currency_code", "billing_interval")
    plans = t.lookup("plan").select("plan_id", "plan_name")
    users = t.user_account.select("user_account_id", "username", "email")
    return (t.subscription.join(prices, "plan_price_id").join(plans, "plan_id")
            .join(users, "user_account_id")
            .select("subscription_id", "user_account_id", "username", "email", "plan_status",
                    "plan_start_date", "plan_end_date", "next_renewal", "plan_price_id", "price",
                    "currency_code", "billing_interval", "plan_id", "plan_name"))


def monthly_revenue_by_plan(t: Tables) -> DataFrame:
    """Succeeded payment revenue and count by month, plan, interval and payment currency."""
    prices = t.lookup("plan_price").select("plan_price_id", "plan_id", "billing_interval")
    plans = t.lookup("plan").select("plan_id", "plan_name")
    pay = (t.payment.filter(F.col("payment_status") == "succeeded")
           .select("subscription_id", "amount", "currency_code", month_of("payment_date").alias("month_ref")))
    subs = t.subscription.select("subscription_id", "plan_price_id")
    linked = pay.join(subs, "subscription_id").join(prices, "plan_price_id").join(plans, "plan_id")
    return (linked.groupBy("month_ref", "plan_name", "billing_interval", "currency_code")
            .agg(F.sum("amount").cast(D20_2).alias("gross_revenue"),
                 F.count(F.lit(1)).alias("payment_count")))


def monthly_ai_cost_by_user(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """AI requests, context characters and AI cost per user-month."""
    agg = (t.ai_request.groupBy("user_account_id", month_of("request_time").alias("month_ref"))
           .agg(F.count(F.lit(1)).alias("total_requests"),
                F.sum(F.col("context_length").cast("long")).alias("total_context_length")))
    return agg.select(*KEY, "total_requests", "total_context_length",
                      ai_cost(F.col("total_requests"), F.col("total_context_length"), m)
                      .alias("estimated_ai_cost"))


def monthly_ad_revenue_by_user(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Impressions and their revenue per user-month; a month of clicks only has 0 and 0.

    The ad table is skewed (one account may hold a large share of rows); the
    aggregate combines map-side, so a hot key costs one row per task.
    """
    agg = (t.ad_impression.groupBy("user_account_id", month_of("impression_date").alias("month_ref"))
           .agg(F.count_if(F.col("event_type") == "impression").alias("impressions")))
    return agg.select(*KEY, "impressions", ad_revenue(F.col("impressions"), m).alias("estimated_ad_revenue"))


def monthly_subscription_revenue_by_user(t: Tables) -> DataFrame:
    """Succeeded payments per user and payment month, currencies added as stored."""
    pay = _succeeded_payments(t)
    return (pay.groupBy("user_account_id", month_of("payment_date").alias("month_ref"))
            .agg(F.sum("amount").cast(D20_2).alias("subscription_revenue")))


def _ledger(t: Tables, since: dt.date | None = None) -> DataFrame:
    """One narrow row per payment, AI request and ad event, keyed by user and month.

    Union of the three sources feeds a single aggregate, so each fact table is
    scanned once and shuffled once, after map-side combining.
    """
    zero_l = F.lit(0).cast("long")
    no_money = F.lit(None).cast(T.DecimalType(10, 2))
    pay = payment_ledger(t, since)
    ai = _since(t.ai_request, "request_time", since).select(
        "user_account_id", month_of("request_time").alias("month_ref"), no_money.alias("revenue"),
        zero_l.alias("impressions"), F.lit(1).cast("long").alias("requests"),
        F.col("context_length").cast("long").alias("chars"))
    ads = _since(t.ad_impression, "impression_date", since).select(
        "user_account_id", month_of("impression_date").alias("month_ref"), no_money.alias("revenue"),
        (F.col("event_type") == "impression").cast("long").alias("impressions"),
        zero_l.alias("requests"), zero_l.alias("chars"))
    return pay.unionByName(ai).unionByName(ads)


def monthly_user_profitability(t: Tables, m: CostModel = DEFAULT_MODEL, since: dt.date | None = None,
                               keep_requests: bool = False) -> DataFrame:
    """Revenue minus cost for each user-month with a succeeded payment, request or ad event.

    A NULL user never matches a measure, so its keys carry zero parts and a
    profit of minus the baseline cost.  ``since`` limits the months computed
    to those starting on or after a first-of-month date.  ``keep_requests``
    adds the number of AI requests as ``total_requests``.
    """
    return profitability_from_ledger(_ledger(t, since), m, keep_requests)


def payment_ledger(t: Tables, since: dt.date | None = None) -> DataFrame:
    zero_l = F.lit(0).cast("long")
    return _succeeded_payments(t, since).select(
        "user_account_id", month_of("payment_date").alias("month_ref"),
        F.col("amount").alias("revenue"), zero_l.alias("impressions"),
        zero_l.alias("requests"), zero_l.alias("chars"))


def profitability_from_ledger(ledger: DataFrame, m: CostModel = DEFAULT_MODEL,
                              keep_requests: bool = False) -> DataFrame:
    """Monthly user profitability from ledger rows (user, month, revenue, impressions, requests, chars)."""
    totals = (ledger.groupBy(*KEY)
              .agg(F.sum("revenue").alias("revenue"), F.sum("impressions").alias("impressions"),
                   F.sum("requests").alias("requests"), F.sum("chars").alias("chars")))
    known = F.col("user_account_id").isNotNull()
    sub_rev = F.when(known, F.coalesce(F.col("revenue"), dec("0"))).otherwise(dec("0")).cast(D20_2)
    ad_rev = F.when(known, ad_revenue(F.col("impressions"), m)).otherwise(dec("0")).cast(D20_4)
    ai = F.when(known, ai_cost(F.col("requests"), F.col("chars"), m)).otherwise(dec("0")).cast(D12_4)
    base = dec(m.baseline_cost).cast(D3_2)
    out = totals.select(*KEY, sub_rev.alias("subscription_revenue"),
                        ad_rev.alias("estimated_ad_revenue"), ai.alias("estimated_ai_cost"),
                        base.alias("baseline_cost"),
                        *([F.col("requests").alias("total_requests")] if keep_requests else []))
    profit = (F.col("subscription_revenue") + F.col("estimated_ad_revenue")
              - F.col("estimated_ai_cost") - F.col("baseline_cost")).cast(D12_4)
    return out.withColumn("estimated_profit", profit)


def active_user_months(t: Tables) -> DataFrame:
    """Distinct user-month keys with a succeeded payment, an AI request or an ad event."""
    pay = _succeeded_payments(t).select("user_account_id", month_of("payment_date").alias("month_ref"))
    ai = t.ai_request.select("user_account_id", month_of("request_time").alias("month_ref"))
    ads = t.ad_impression.select("user_account_id", month_of("impression_date").alias("month_ref"))
    return pay.unionByName(ai).unionByName(ads).distinct()


def profitability_report(t: Tables, as_of: dt.date = DEFAULT_AS_OF, m: CostModel = DEFAULT_MODEL,
                         months: int = 3) -> DataFrame:
    """User-months from the first day of as_of's month minus two months onward, with contacts.

    There is no upper bound, so months after as_of stay.  Unknown and NULL
    users drop.  Sorted by month descending, profit descending, user ascending.
    """
    start = report_window_start(as_of) if months == 3 else _months_back(as_of, months - 1)
    prof = monthly_user_profitability(t, m, since=start)
    users = t.user_account.select("user_account_id", "username", "email")
    total = (F.col("subscription_revenue") + F.col("estimated_ad_revenue")).cast(D20_4)
    return (prof.join(users, "user_account_id")
            .select("month_ref", "user_account_id", "username", "email", "subscription_revenue",
                    "estimated_ad_revenue", total.alias("total_revenue"), "estimated_ai_cost",
                    "baseline_cost", "estimated_profit",
                    margin_pct(F.col("estimated_profit"), total).alias("profit_margin_pct"))
            .orderBy(F.col("month_ref").desc_nulls_first(), F.col("estimated_profit").desc_nulls_first(),
                     F.col("user_account_id").asc()))


def _months_back(as_of: dt.date, back: int) -> dt.date:
    month = as_of.year * 12 + as_of.month - 1 - back
    return dt.date(month // 12, month % 12 + 1, 1)


def revenue_reconciliation(t: Tables) -> DataFrame:
    """Per month, succeeded revenue seen by the plan view against the user view.

    The difference is the revenue of payments whose subscription exists but
    whose price or plan does not resolve.
    """
    plan_view = (monthly_revenue_by_plan(t).groupBy("month_ref")
                 .agg(F.sum("gross_revenue").alias("plan_view_revenue")))
    user_view = (monthly_subscription_revenue_by_user(t).groupBy("month_ref")
                 .agg(F.sum("subscription_revenue").alias("user_view_revenue")))
    joined = plan_view.join(user_view, "month_ref", "full")
    pv = F.coalesce(F.col("plan_view_revenue"), dec("0")).cast(D20_2)
    uv = F.coalesce(F.col("user_view_revenue"), dec("0")).cast(D20_2)
    return joined.select("month_ref", pv.alias("plan_view_revenue"), uv.alias("user_view_revenue"),
                         (uv - pv).cast(D20_2).alias("difference"))


def least_profitable_users(t: Tables, as_of: dt.date = DEFAULT_AS_OF, k: int = 100,
                           m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """The k users who lost the most money in the report window, ranked from 1.

    Per-user totals are a distributed aggregate; the top-k is Spark's
    TakeOrderedAndProject, which keeps k rows per task.
    """
    report = profitability_report(t, as_of, m)
    per_user = (report.groupBy("user_account_id")
                .agg(F.count(F.lit(1)).alias("months"),
                     F.sum("total_revenue").cast(D20_4).alias("total_revenue"),
                     F.sum("estimated_ai_cost").cast(D20_4).alias("total_ai_cost"),
                     F.sum("estimated_profit").cast(D20_4).alias("total_profit")))
    top = per_user.orderBy(F.col("total_profit").asc(), F.col("user_account_id").asc()).limit(k)
    # The rank is numbered over the at most k rows left.
    w = Window.orderBy(F.col("total_profit").asc(), F.col("user_account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_account_id", "months",
                      "total_revenue", "total_ai_cost", "total_profit")


VIEW_NAMES = {
    "vw_subscription_enriched": subscription_enriched,
    "vw_monthly_revenue_by_plan": monthly_revenue_by_plan,
    "vw_monthly_ai_cost_by_user": monthly_ai_cost_by_user,
    "vw_monthly_ad_revenue_by_user": monthly_ad_revenue_by_user,
    "vw_monthly_user_profitability": monthly_user_profitability,
}


def register_views(t: Tables) -> list[str]:
    """Expose the five monthly views to SQL users under their usual names."""
    for name, build in VIEW_NAMES.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def published_view_counts(t: Tables) -> DataFrame:
    """Register the views, then count the rows a query of each whole view returns."""
    spark = t.spark
    names = register_views(t)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}")
              for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
