"""What paid terms cover: their fee against usage cost, unbroken coverage, and limits reached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.functions import as_ts, dec, month_of
from submetrics.model import DEFAULT_AS_OF, DEFAULT_MODEL, CostModel
from submetrics.operators.intervals import term_of_event
from submetrics.operators.quality import resolved_terms
from submetrics.sources.tables import Tables

D20_2 = T.DecimalType(20, 2)
D20_5 = T.DecimalType(20, 5)


def paid_terms(t: Tables) -> DataFrame:
    """Terms of positive length, in any status, on a plan that is not free."""
    return resolved_terms(t).filter((F.lower("plan_name") != "free")
                                    & (F.col("plan_start_date") < F.col("plan_end_date")))


def flat_fee_coverage(t: Tables, as_of: dt.date = DEFAULT_AS_OF, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """How many finished paid terms cost more than their fee, by start month, plan, interval and currency.

    A term costs its user's AI requests while it ran plus the baseline of each month it
    covers. Repeated request rows all count. Nothing is rounded.
    """
    c = F.col
    terms = paid_terms(t).filter(c("plan_end_date") <= as_ts(as_of))
    requests = t.ai_request.filter(c("request_time") < as_ts(as_of)).select("user_account_id", "request_time", "context_length")
    usage = (term_of_event(requests, "request_time", terms, ["subscription_id"]).groupBy("subscription_id")
             .agg(F.count(F.lit(1)).alias("requests"), F.sum(c("context_length").cast("long")).alias("chars")))
    months = F.when(c("billing_interval") == "yearly", 12).otherwise(1)

    def amount(count, price):
        return F.coalesce(count, F.lit(0)).cast("decimal(14,0)") * dec(price)

    cost = (amount(c("requests"), m.ai_cost_per_request) + amount(c("chars"), m.ai_cost_per_char)
            + amount(months, m.baseline_cost)).cast(D20_5)
    costed = terms.join(usage, "subscription_id", "left").select(
        month_of("plan_start_date").alias("month_ref"), "plan_name", "billing_interval",
        c("price_currency").alias("currency_code"), "price", cost.alias("cost"))
    short = c("cost") > c("price")
    return costed.groupBy("month_ref", "plan_name", "billing_interval", "currency_code").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("price").cast(D20_2).alias("fee_total"),
        F.sum("cost").cast(D20_5).alias("cost_total"), F.count_if(short).alias("uncovered_terms"),
        F.sum(F.when(short, c("cost") - c("price")).otherwise(dec("0"))).cast(D20_5).alias("uncovered_cost"))


def _join_touching(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Join the stretches of each key that overlap or touch, numbered by start from 1."""
    by_start = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    numbered = stretches.withColumn("_opens", opens).withColumn("number", F.sum("_opens").over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("terms").alias("terms"),
        F.max("last").alias("last"), F.sum("revenue").alias("revenue"))


def paid_coverage_spells(t: Tables) -> DataFrame:
    """Unbroken stretches of paid coverage per subscriber, with their terms, revenue and last plan.

    Terms are first joined within the month they start in, so that a subscriber with very
    many terms is spread over tasks and only few stretches per month meet in one.
    """
    c = F.col
    paid = (t.payment.filter(c("payment_status") == "succeeded").groupBy("subscription_id")
            .agg(F.sum("amount").alias("revenue")))
    terms = paid_terms(t).join(paid, "subscription_id", "left").select(
        "user_account_id", month_of("plan_start_date").alias("month"), c("plan_start_date").alias("start"),
        c("plan_end_date").alias("end"), F.lit(1).cast("long").alias("terms"),
        F.struct("plan_start_date", "subscription_id", "plan_name").alias("last"),
        F.coalesce("revenue", dec("0")).alias("revenue"))
    monthly = _join_touching(terms, ["user_account_id", "month"]).drop("month", "number")
    return _join_touching(monthly, ["user_account_id"]).select(
        "user_account_id", c("number").cast("int").alias("spell_number"), c("start").alias("spell_start"),
        c("end").alias("spell_end"), "terms", c("last.plan_name").alias("last_plan_name"),
        c("revenue").cast(D20_2).alias("revenue"))


def feature_limit_pressure(t: Tables) -> DataFrame:
    """Per plan and feature, the user-days whose AI requests exceed the daily limit then in force."""
    c = F.col
    requests = t.ai_request.select("ai_request_id", "user_account_id", "request_type", "request_time").dropDuplicates(
        ["ai_request_id"])
    terms = resolved_terms(t).filter(c("plan_start_date") < c("plan_end_date"))
    daily = (term_of_event(requests, "request_time", terms, ["plan_id"])
             .groupBy("user_account_id", "plan_id", "request_type", c("request_time").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"))
             .join(t.feature_request_type.distinct(), "request_type")
             .groupBy("user_account_id", "plan_id", "feature_id", "day").agg(F.sum("requests").alias("requests")))
    # Each version holds until the next one of its plan and feature; one replaced at once never holds.
    in_order = Window.partitionBy("plan_id", "feature_id").orderBy("effective_date", "plan_feature_version_id")
    versions = t.plan_feature_version.withColumn("until", F.lead("effective_date").over(in_order)).filter(
        c("is_enabled") & c("daily_limit").isNotNull()).select(
        "plan_id", "feature_id", "daily_limit", "effective_date", "until")
    start = c("day").cast(T.TimestampNTZType())
    limited = daily.join(versions, ["plan_id", "feature_id"]).filter(
        (c("effective_date") <= start) & (c("until").isNull() | (start < c("until"))))
    excess = F.greatest(c("requests") - c("daily_limit"), F.lit(0))
    per_user = limited.groupBy("plan_id", "feature_id", "user_account_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(excess > 0).alias("exceeded"), F.sum(excess).alias("excess"))
    return per_user.groupBy("plan_id", "feature_id").agg(
        F.sum("days").alias("limited_user_days"), F.sum("exceeded").alias("exceeded_user_days"),
        F.sum("excess").alias("excess_requests"), F.count_if(c("exceeded") > 0).alias("affected_users"))
