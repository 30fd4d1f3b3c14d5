"""Renewals: the terms due, recurring revenue won and lost, and what price changes did to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.functions import add_months_ts, as_ts, month_of
from submetrics.model import DEFAULT_AS_OF
from submetrics.operators.prepare import assign_ids
from submetrics.sources.tables import Tables

D20_2 = T.DecimalType(20, 2)
DAYS_TO_RENEW = 30
MOVEMENTS = ("opening", "new", "returned", "expansion", "contraction", "churned", "closing")


def recurring_revenue_movements(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How yearly recurring revenue moves each month, per currency: new, returned, expanded, contracted, churned.

    A user's rate is the yearly list price of the priced term held at the first midnight
    of a month; of several, the latest start wins, then the highest id. Opening revenue
    plus all movements gives closing revenue, and months without any revenue are kept.
    """
    c = F.col
    last = as_of.replace(day=1)
    prices = t.lookup("plan_price").filter("price > 0").select(
        "plan_price_id", "currency_code",
        F.when(c("billing_interval") == "yearly", c("price")).otherwise(c("price") * 12).cast(D20_2).alias("rate"))
    start_month, midnight = month_of("plan_start_date"), T.TimestampNTZType()
    first = F.when(start_month.cast(midnight) == c("plan_start_date"), start_month).otherwise(F.add_months(start_month, 1))
    final = F.least(month_of(c("plan_end_date") - F.expr("INTERVAL 1 MICROSECOND")), F.add_months(F.lit(last), 1))
    # A term starting and ending between two midnights is never seen by one.
    seen = F.when(first <= final, F.sequence(first, final, F.expr("INTERVAL 1 MONTH")))
    rates = (t.subscription.join(prices, "plan_price_id")
             .select("user_account_id", "currency_code", F.explode(seen).alias("month"),
                     F.struct("plan_start_date", "subscription_id", "rate").alias("term"))
             .groupBy("user_account_id", "currency_code", "month").agg(F.max("term").alias("term"))
             .select("user_account_id", "currency_code", "month", c("term.rate").alias("rate")))
    by_month = Window.partitionBy("user_account_id", "currency_code").orderBy("month")
    before, month_before = F.lag("rate").over(by_month), F.lag("month").over(by_month)
    rates = rates.select("currency_code", "month", "rate", before.alias("before"),
                         (month_before == F.add_months("month", -1)).alias("held"),
                         F.coalesce(F.lead("month").over(by_month) == F.add_months("month", 1), F.lit(False)).alias("stays"))
    held, rate = c("held"), c("rate")

    def measures(month, **values):
        return F.struct(month.alias("month_ref"), *[
            values.get(name, F.lit(None)).cast(D20_2).alias(name) for name in MOVEMENTS])

    # A rate closes the month before its midnight and opens the one after it.
    closes = measures(F.add_months("month", -1), closing=rate, new=F.when(held.isNull(), rate),
                      returned=F.when(~held, rate), expansion=F.when(held, F.greatest(rate - c("before"), F.lit(0))),
                      contraction=F.when(held, F.greatest(c("before") - rate, F.lit(0))))
    opens = measures(c("month"), opening=rate, churned=F.when(~c("stays"), rate))
    moves = (rates.select("currency_code", F.explode(F.array(closes, opens)).alias("m")).select("currency_code", "m.*")
             .filter(c("month_ref") <= F.lit(last)).groupBy("currency_code", "month_ref")
             .agg(*[F.sum(name).alias(name) for name in MOVEMENTS]))
    months = moves.groupBy("currency_code").agg(F.min("month_ref").alias("first")).select(
        "currency_code", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_ref"))
    return months.join(moves, ["currency_code", "month_ref"], "left").select(
        "month_ref", "currency_code", *[F.coalesce(name, F.lit(0)).cast(D20_2).alias(name) for name in MOVEMENTS])


def price_changes(t: Tables) -> DataFrame:
    """Each list price that differs from the one it follows: the latest earlier price of its plan, interval and currency."""
    keys = ["plan_id", "billing_interval", "currency_code"]
    at_once = t.plan_price.groupBy(*keys, "effective_date").agg(F.max_by("price", "plan_price_id").alias("price"))
    earlier = F.lag("price").over(Window.partitionBy(*keys).orderBy("effective_date"))
    followed = at_once.select(*keys, "effective_date", earlier.alias("old_price"))
    return t.plan_price.join(followed, [*keys, "effective_date"]).filter(F.col("old_price") != F.col("price")).select(
        "plan_price_id", *keys, "effective_date", "old_price", F.col("price").alias("new_price"))


def price_change_retention(t: Tables, first: int = -3, last: int = 2) -> DataFrame:
    """Renewal rate of the terms that ended in each month from ``first`` to ``last`` around a price change.

    A term is renewed when its user starts another term of the same plan, at any interval
    or currency, within 30 days of its end. Months without ending terms are kept.
    """
    c = F.col
    keys = ["plan_id", "billing_interval", "currency_code"]
    terms = (t.subscription.join(t.lookup("plan_price").select("plan_price_id", *keys), "plan_price_id")
             .filter(c("plan_start_date") < c("plan_end_date")))
    # Starts and ends of a user's terms meet month by month, so that no user's whole history is one group.
    grace = F.make_dt_interval(F.lit(DAYS_TO_RENEW))
    starts = terms.select("user_account_id", "plan_id", c("plan_start_date").alias("at"), c("plan_start_date").alias("start"), F.explode(
        F.sequence(month_of(c("plan_start_date") - grace), month_of("plan_start_date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ends = terms.select("user_account_id", *keys, c("plan_end_date").alias("at"), month_of("plan_end_date").alias("month"))
    from_here = Window.partitionBy("user_account_id", "plan_id", "month").orderBy(F.desc("at"))
    following = F.min("start").over(from_here.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ended = (ends.unionByName(starts, True).withColumn("next", following).filter(c("start").isNull())
             .groupBy(*keys, c("at").alias("ended"))
             .agg(F.count(F.lit(1)).alias("terms"), F.count_if(c("next") < c("at") + grace).alias("renewed")))
    windows = price_changes(t).withColumn("m", F.explode(F.sequence(F.lit(first), F.lit(last)))).select(
        "*", add_months_ts(c("effective_date"), c("m")).alias("from"), add_months_ts(c("effective_date"), c("m") + 1).alias("until"))
    # Joined on the calendar month too, which spreads the few plans over many keys.
    spans = windows.withColumn("month", F.explode(F.sequence(month_of("from"), month_of("until"), F.expr("INTERVAL 1 MONTH"))))
    counts = (spans.join(ended.withColumn("month", month_of("ended")), [*keys, "month"])
              .filter((c("from") <= c("ended")) & (c("ended") < c("until")))
              .groupBy("plan_price_id", "m").agg(F.sum("terms").alias("terms"), F.sum("renewed").alias("renewed")))
    ending, renewed = (F.coalesce(name, F.lit(0)) for name in ("terms", "renewed"))
    return windows.join(counts, ["plan_price_id", "m"], "left").select(
        "plan_price_id", c("m").cast("int").alias("months_from_change"), "old_price", "new_price",
        ending.alias("ending_terms"), renewed.alias("renewed_terms"), F.try_divide(renewed, ending).cast("double").alias("renewal_rate"))


def due_renewals(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The terms that active subscriptions lack up to ``as_of``, numbered on from the highest id.

    A user's latest term renews from its renewal date or its end, whichever is later, on
    the newest enabled price of its plan, interval and currency. The last new term is the
    first to end after ``as_of``.
    """
    c = F.col
    keys = ["plan_id", "billing_interval", "currency_code"]
    prices = t.lookup("plan_price")
    active = t.lookup("plan").filter("is_active").select("plan_id")
    newest = (t.plan_price.filter("is_enabled").groupBy(*keys)
              .agg(F.max(F.struct("effective_date", "plan_price_id")).alias("newest")))
    offered = prices.select(c("plan_price_id").alias("held_price_id"), *keys).join(newest, keys).join(active, "plan_id").select(
        "held_price_id", c("newest.plan_price_id").alias("plan_price_id"),
        F.when(c("billing_interval") == "yearly", 12).otherwise(1).alias("step"))
    latest = F.max(F.struct("plan_start_date", "subscription_id", "plan_end_date", "next_renewal", "plan_status",
                            "plan_price_id")).alias("t")
    due = (t.subscription.groupBy("user_account_id").agg(latest)
           .withColumn("due", F.greatest("t.next_renewal", "t.plan_end_date"))
           .filter((c("t.plan_status") == "active") & (c("t.plan_start_date") < c("due")) & (c("due") <= as_ts(as_of)))
           .select("user_account_id", "due", c("t.plan_price_id").alias("held_price_id")).join(offered, "held_price_id"))
    # Whole months between two dates, plus one for a start on a later day of the month.
    months = F.months_between(F.lit(as_of).cast("date"), month_of("due"))
    missing = due.withColumn("k", F.explode(F.sequence(F.lit(0), (F.floor(months / c("step")) + 1).cast("int"))))
    terms = (missing.withColumn("plan_start_date", add_months_ts(c("due"), c("k") * c("step")))
             .withColumn("plan_end_date", add_months_ts(c("due"), (c("k") + 1) * c("step")))
             .filter(c("plan_start_date") <= as_ts(as_of)))
    highest = t.subscription.agg(F.max("subscription_id")).first()[0] or 0
    return assign_ids(terms, [c("plan_start_date"), c("user_account_id")], "subscription_id", highest + 1).select(
        "subscription_id", "user_account_id", "plan_price_id", "plan_start_date", "plan_end_date",
        c("plan_end_date").alias("next_renewal"), F.lit("active").alias("plan_status"))
