"""The 44 data-quality checks and the quality report.

Every check returns one row ``(check_name, offending_rows)`` and a group of
checks returns its rows with zeros kept.  Checks that read the same input are
computed in one aggregate, so a group costs one scan per table or join.  The
report keeps the failing checks, ordered by name; failing checks are
findings, not errors.

Counting conventions: rows are counted as stored, so whole-row repeats count
each time; a NULL comparison never counts; where a check counts users, groups,
keys or pairs it says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from submetrics.functions import as_ts, month_of
from submetrics.model import DEFAULT_AS_OF
from submetrics.operators import profitability as pf
from submetrics.operators.intervals import events_in_terms, overlapping_pairs
from submetrics.schema import CURRENCY_PATTERN
from submetrics.sources.tables import Tables

LIVE_STATUSES = ("active", "past_due")
REPORT_SCHEMA = "check_name string, offending_rows bigint"


class QualityCheckFailed(AssertionError):
    """Raised by the report when asked to fail on findings."""


def _rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per check into (check_name, offending_rows) rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS (check_name, offending_rows)")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)


class SharedFacts:
    """Event tables reduced once to per-key row counts, shared by the checks of one report.

    AI requests are counted per user and month and, in the same scan, per document;
    ad events per user and month. Each profile has its row count and the measures the
    checks need. The profiles are persisted (memory, spilling to disk; rebuilt from
    lineage if an executor is lost), so the report scans each event table once for all
    key, NULL, negative-value and view checks.
    """

    def __init__(self, t: Tables, persist: bool = True):
        c = F.col
        self.t = t
        user, document, month = c("user_account_id"), c("document_metadata_id"), c("month_ref")
        self.requests = t.ai_request.withColumns({
            "month_ref": month_of("request_time"), "has_null": user.isNull() | document.isNull()}).groupingSets(
            [[user, month], [document]], user, month, document).agg(
            F.grouping(document).alias("by_user"), F.count(F.lit(1)).alias("n"),
            F.sum(c("context_length").cast("long")).alias("chars"), F.count_if(c("context_length") < 0).alias("negative"),
            F.count_if(c("has_null")).alias("null_keys"))
        self.ads = t.ad_impression.groupBy("user_account_id", month_of("impression_date").alias("month_ref")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(c("event_type") == "impression").alias("impressions"))
        self._persisted = []
        if persist:
            self.requests = self._keep(self.requests)
            self.ads = self._keep(self.ads)
        self.ai = self.requests.filter("by_user = 1")
        zero_l = F.lit(0).cast("long")
        no_money = F.lit(None).cast("decimal(10,2)")
        self.ledger = pf.payment_ledger(t).unionByName(self.ai.select(
            "user_account_id", "month_ref", no_money.alias("revenue"), zero_l.alias("impressions"),
            c("n").alias("requests"), c("chars"))).unionByName(self.ads.select(
            "user_account_id", "month_ref", no_money.alias("revenue"), c("impressions"),
            zero_l.alias("requests"), zero_l.alias("chars")))
        self.profitability = pf.profitability_from_ledger(self.ledger)
        if persist:
            self.profitability = self._keep(self.profitability)
        self.keys = self.ledger.select("user_account_id", "month_ref").distinct()
        self.ai_cost = self.ai.select(
            "user_account_id", "month_ref", c("n").alias("total_requests"), c("chars").alias("total_context_length"),
            pf.ai_cost(c("n"), c("chars")).alias("estimated_ai_cost"))

    def _keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted = []

    def key_counts(self, table: str, col: str) -> DataFrame | None:
        """Row counts per value of an event table's reference column, from the shared profile."""
        profile = {("ai_request", "user_account_id"): self.ai, ("ad_impression", "user_account_id"): self.ads,
                   ("ai_request", "document_metadata_id"): self.requests.filter("by_user = 0")}.get((table, col))
        if profile is None:
            return None
        return profile.groupBy(F.col(col).alias("_k")).agg(F.sum("n").alias("_n"))

    def row_checks(self) -> DataFrame:
        c = F.col
        ai = self.ai.agg(
            F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_ai_request_required_columns"),
            F.coalesce(F.sum("negative"), F.lit(0)).alias("negative_ai_context_length"))
        ads = self.ads.agg(F.coalesce(F.sum(F.when(c("user_account_id").isNull(), c("n"))), F.lit(0))
                           .alias("null_ad_impression_user_account_id"))
        return _union([_rows(ai, ["null_ai_request_required_columns", "negative_ai_context_length"]),
                       _rows(ads, ["null_ad_impression_user_account_id"])])


SHARED_ROW_CHECKS = ("null_ai_request_required_columns", "negative_ai_context_length",
                     "null_ad_impression_user_account_id")


def orphan_count(child: DataFrame, col: str, parent: DataFrame, parent_key: str,
                 keep_nulls: bool = True, small_parent: bool = False,
                 key_counts: DataFrame | None = None) -> DataFrame:
    """Rows of ``child`` whose ``col`` equals no ``parent_key``, as a one-row count ``n``.

    The child is first reduced to one row per key value with its row count;
    the partial aggregate collapses hot keys before the shuffle, and the join
    then moves one row per distinct key instead of every row.
    """
    per_key = key_counts if key_counts is not None else (
        child.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    if not keep_nulls:
        per_key = per_key.filter(F.col("_k").isNotNull())
    keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    if small_parent:
        keys = F.broadcast(keys)
    missing = per_key.join(keys, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n"))


ORPHAN_CHECKS = (
    ("orphan_plan_price_plan_id", "plan_price", "plan_id", "plan", "plan_id"),
    ("orphan_subscription_user_account_id", "subscription", "user_account_id", "user_account",
     "user_account_id"),
    ("orphan_subscription_plan_price_id", "subscription", "plan_price_id", "plan_price",
     "plan_price_id"),
    ("orphan_payment_subscription_id", "payment", "subscription_id", "subscription",
     "subscription_id"),
    ("orphan_document_metadata_user_account_id", "document_metadata", "user_account_id",
     "user_account", "user_account_id"),
    ("orphan_document_metadata_document_setting_id", "document_metadata", "document_setting_id",
     "document_setting", "document_setting_id"),
    ("orphan_ai_request_user_account_id", "ai_request", "user_account_id", "user_account",
     "user_account_id"),
    ("orphan_ai_request_document_metadata_id", "ai_request", "document_metadata_id",
     "document_metadata", "document_metadata_id"),
    ("orphan_ad_impression_user_account_id", "ad_impression", "user_account_id", "user_account",
     "user_account_id"),
)


def dq_orphan_keys(t: Tables, shared: SharedFacts | None = None) -> DataFrame:
    """Child rows whose reference matches no parent; a NULL reference counts as an orphan.

    Checks against the same large parent share one anti join: their per-key
    counts are unioned, tagged with the check name, and joined to the
    parent's keys once.
    """
    frames = []
    by_parent: dict[str, list] = {}
    for check in ORPHAN_CHECKS:
        by_parent.setdefault(check[3], []).append(check)
    for parent, checks in by_parent.items():
        if len(checks) == 1 or t.is_small(parent):
            for name, child, col, _, pkey in checks:
                frames.append(
                    orphan_count(t.get(child), col, t.get(parent), pkey, small_parent=t.is_small(parent),
                                 key_counts=shared.key_counts(child, col) if shared else None)
                    .select(F.lit(name).alias("check_name"), F.col("n").alias("offending_rows")))
            continue
        tagged = []
        for name, child, col, _, _ in checks:
            counts = shared.key_counts(child, col) if shared else None
            if counts is None:
                counts = t.get(child).groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
            tagged.append(counts.select(F.lit(name).alias("check_name"), "_k", "_n"))
        pkey = checks[0][4]
        keys = t.get(parent).select(F.col(pkey).alias("_k")).distinct()
        missing = _union(tagged).join(keys, "_k", "left_anti").groupBy("check_name").agg(
            F.sum("_n").cast("long").alias("offending_rows"))
        names = t.spark.createDataFrame([(c[0],) for c in checks], "check_name string")
        # Checks without any orphan still report 0; the name list is as long as the check list.
        frames.append(F.broadcast(names).join(missing, "check_name", "left").select(
            "check_name", F.coalesce("offending_rows", F.lit(0)).cast("long").alias("offending_rows")))
    return _union(frames)


def _row_check_list(as_of: dt.date) -> list[tuple[str, str, Column]]:
    """Checks decided by one row alone, as (check_name, table, offending predicate)."""
    c, isnull = F.col, F.isnull
    return [
        ("null_plan_price_plan_id", "plan_price", isnull("plan_id")),
        ("null_subscription_required_columns", "subscription", isnull("user_account_id") | isnull("plan_price_id")),
        ("null_payment_subscription_id", "payment", isnull("subscription_id")),
        ("null_document_metadata_required_columns", "document_metadata",
         isnull("user_account_id") | isnull("document_setting_id")),
        ("null_ai_request_required_columns", "ai_request", isnull("user_account_id") | isnull("document_metadata_id")),
        ("null_ad_impression_user_account_id", "ad_impression", isnull("user_account_id")),
        ("negative_plan_price", "plan_price", c("price") < 0),
        ("negative_payment_amount", "payment", c("amount") < 0),
        ("negative_ai_context_length", "ai_request", c("context_length") < 0),
        ("negative_document_word_count", "document_metadata", c("word_count") < 0),
        ("plan_feature_negative_limits", "plan_feature", (c("daily_limit") < 0) | (c("monthly_limit") < 0)),
        ("user_last_login_before_created", "user_account", c("last_login_date") < c("created_date")),
        ("document_last_modified_before_created", "document_metadata", c("last_modified_date") < c("created_date")),
        ("subscription_end_not_after_start", "subscription", c("plan_end_date") <= c("plan_start_date")),
        ("subscription_renewal_before_start", "subscription", c("next_renewal") < c("plan_start_date")),
        ("subscription_renewal_in_the_past", "subscription", c("next_renewal") < as_ts(as_of)),
        ("invalid_plan_price_currency_code", "plan_price", bad_currency("currency_code")),
        ("plan_feature_disabled_with_limits", "plan_feature",
         ~c("is_enabled") & (c("daily_limit").isNotNull() | c("monthly_limit").isNotNull())),
    ]


NULL_KEY_CHECKS = ("null_plan_price_plan_id", "null_subscription_required_columns", "null_payment_subscription_id",
                   "null_document_metadata_required_columns", "null_ai_request_required_columns",
                   "null_ad_impression_user_account_id")
NEGATIVE_CHECKS = ("negative_plan_price", "negative_payment_amount", "negative_ai_context_length",
                   "negative_document_word_count", "plan_feature_negative_limits")
TIME_ORDER_CHECKS = ("user_last_login_before_created", "document_last_modified_before_created",
                     "subscription_end_not_after_start", "subscription_renewal_before_start",
                     "subscription_renewal_in_the_past")
CATALOG_ROW_CHECKS = ("invalid_plan_price_currency_code", "plan_feature_disabled_with_limits")


def row_checks(t: Tables, names, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The named single-row checks, fused into one aggregate per table."""
    chosen = [chk for chk in _row_check_list(as_of) if chk[0] in names]
    frames = []
    for table in dict.fromkeys(tbl for _, tbl, _ in chosen):
        mine = [(name, pred) for name, tbl, pred in chosen if tbl == table]
        agg = t.get(table).agg(*[_count_if(pred, name) for name, pred in mine])
        frames.append(_rows(agg, [name for name, _ in mine]))
    return _union(frames)


def dq_null_keys(t: Tables) -> DataFrame:
    """Rows with a missing required reference key; a row with two NULLs counts once."""
    return row_checks(t, NULL_KEY_CHECKS)


def dq_negative_values(t: Tables) -> DataFrame:
    """Rows strictly below zero; zero and NULL pass."""
    return row_checks(t, NEGATIVE_CHECKS)


def dq_time_order(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Timestamps out of order, and renewals before as_of's midnight in any status."""
    return row_checks(t, TIME_ORDER_CHECKS, as_of)


def live_terms(t: Tables) -> DataFrame:
    return t.subscription.filter(F.col("plan_status").isin(*LIVE_STATUSES))


def dq_subscription_rules(t: Tables) -> DataFrame:
    """Users with several terms, overlapping live pairs, terms on disabled prices or retired plans."""
    multi = (t.subscription.groupBy("user_account_id").count().filter(F.col("count") > 1)
             .agg(F.count(F.lit(1)).alias("user_has_multiple_subscriptions")))
    overlaps = overlapping_pairs(live_terms(t)).agg(
        F.count(F.lit(1)).alias("overlapping_active_subscriptions_per_user"))
    prices = t.lookup("plan_price").select("plan_price_id", "plan_id", "is_enabled")
    plans = t.lookup("plan").select("plan_id", "is_active")
    linked = (t.subscription.select("plan_price_id").join(prices, "plan_price_id")
              .join(plans, "plan_id", "left"))
    flags = linked.agg(
        _count_if(~F.col("is_enabled"), "subscription_on_disabled_plan_price"),
        _count_if(~F.col("is_active"), "subscription_on_inactive_plan"))
    return _union([
        _rows(multi, ["user_has_multiple_subscriptions"]),
        _rows(overlaps, ["overlapping_active_subscriptions_per_user"]),
        _rows(flags, ["subscription_on_disabled_plan_price", "subscription_on_inactive_plan"]),
    ])


def bad_currency(col: str) -> Column:
    """True when a non-NULL code is not exactly three letters A to Z."""
    return ~F.col(col).rlike(CURRENCY_PATTERN)


def _multiple_enabled_prices(t: Tables) -> DataFrame:
    c = F.col
    multi = (t.plan_price.filter(c("is_enabled")).groupBy("plan_id", "billing_interval").count()
             .filter(c("count") > 1).agg(F.count(F.lit(1)).alias("multiple_enabled_plan_price_per_interval")))
    return _rows(multi, ["multiple_enabled_plan_price_per_interval"])


def dq_catalog_rules(t: Tables) -> DataFrame:
    """Malformed price currencies, disabled entitlements with limits, duplicate enabled prices."""
    return _union([row_checks(t, CATALOG_ROW_CHECKS), _multiple_enabled_prices(t)])


def dq_billing_rules(t: Tables) -> DataFrame:
    """Malformed payment currencies, payments outside their term, currency unlike the price's."""
    c = F.col
    subs = t.subscription.select("subscription_id", "plan_price_id", "plan_start_date",
                                 "plan_end_date", F.lit(True).alias("_has_sub"))
    prices = t.lookup("plan_price").select("plan_price_id", c("currency_code").alias("price_currency"))
    pay = (t.payment.select("subscription_id", "currency_code", "payment_date")
           .join(subs, "subscription_id", "left").join(prices, "plan_price_id", "left"))
    agg = pay.agg(
        _count_if(bad_currency("currency_code"), "invalid_payment_currency_code"),
        _count_if(c("_has_sub") & ((c("payment_date") < c("plan_start_date"))
                                   | (c("payment_date") > c("plan_end_date"))),
                  "payment_outside_subscription_period"),
        _count_if(c("currency_code") != c("price_currency"), "payment_currency_mismatch_plan_currency"))
    return _rows(agg, ["invalid_payment_currency_code", "payment_outside_subscription_period",
                       "payment_currency_mismatch_plan_currency"])


def resolved_terms(t: Tables) -> DataFrame:
    """Subscriptions whose price and plan resolve, with plan name and billing interval."""
    prices = t.lookup("plan_price").select("plan_price_id", "plan_id", "billing_interval", "price",
                                           F.col("currency_code").alias("price_currency"))
    plans = t.lookup("plan").select("plan_id", "plan_name")
    return t.subscription.join(prices, "plan_price_id").join(plans, "plan_id")


def ad_events_in_paid_terms(t: Tables) -> DataFrame:
    """Each ad event inside a non-free term of the same user, ends included; one row per pair."""
    paid = resolved_terms(t).filter(F.lower("plan_name") != "free")
    pairs = events_in_terms(t.ad_impression, "user_account_id", "impression_date", paid,
                            ["subscription_id", "plan_name"])
    return pairs.select("ad_impression_id", "user_account_id", "event_type", "impression_date",
                        F.col("term_subscription_id").alias("subscription_id"),
                        F.col("term_plan_name").alias("plan_name"))


def requests_in_free_terms(t: Tables) -> DataFrame:
    """Each AI request inside a free term of the same user, ends included; one row per pair."""
    free = resolved_terms(t).filter(F.lower("plan_name") == "free")
    pairs = events_in_terms(t.ai_request, "user_account_id", "request_time", free, ["subscription_id"])
    return pairs.select("ai_request_id", "user_account_id", "request_time", "context_length",
                        F.col("term_subscription_id").alias("subscription_id"))


def dq_usage_rules(t: Tables) -> DataFrame:
    """Requests by non-owners or before their document; ads in paid terms; requests in free terms."""
    c = F.col
    docs = t.document_metadata.select("document_metadata_id", c("user_account_id").alias("owner"),
                                      c("created_date").alias("doc_created"))
    req = t.ai_request.select("document_metadata_id", "user_account_id", "request_time").join(
        docs, "document_metadata_id")
    doc_flags = req.agg(
        _count_if(c("owner").isNotNull() & (c("owner") != c("user_account_id")),
                  "ai_request_user_document_owner_mismatch"),
        _count_if(c("request_time") < c("doc_created"), "ai_request_before_document_created"))
    ads = ad_events_in_paid_terms(t).agg(F.count(F.lit(1)).alias("ad_events_for_paid_users"))
    free = requests_in_free_terms(t).agg(F.count(F.lit(1)).alias("ai_requests_for_free_users"))
    return _union([
        _rows(doc_flags, ["ai_request_user_document_owner_mismatch",
                          "ai_request_before_document_created"]),
        _rows(ads, ["ad_events_for_paid_users"]),
        _rows(free, ["ai_requests_for_free_users"]),
    ])


def _duplicate_keys(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return (df.groupBy(*keys).count().filter(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias(name)))


def dq_view_consistency(t: Tables, profitability: DataFrame | None = None,
                        revenue_by_plan: DataFrame | None = None,
                        ai_cost: DataFrame | None = None, shared: SharedFacts | None = None) -> DataFrame:
    """Missing source keys, repeated grain and profit arithmetic of the monthly views.

    The views under test may be passed in; by default they are computed.  A
    source key with a NULL user never equals a view key, so each one counts.
    """
    prof = profitability if profitability is not None else (
        shared.profitability if shared else pf.monthly_user_profitability(t))
    rev = revenue_by_plan if revenue_by_plan is not None else pf.monthly_revenue_by_plan(t)
    ai = ai_cost if ai_cost is not None else (shared.ai_cost if shared else pf.monthly_ai_cost_by_user(t))
    keys = shared.keys if shared else pf.active_user_months(t)
    view_keys = prof.select("user_account_id", "month_ref")
    cond = ((keys["user_account_id"] == view_keys["user_account_id"])
            & (keys["month_ref"] == view_keys["month_ref"]))
    missing = keys.join(view_keys, cond, "left_anti").agg(
        F.count(F.lit(1)).alias("vw_monthly_user_profitability_missing_source_keys"))
    c = F.col
    expected = F.round(c("subscription_revenue") + c("estimated_ad_revenue") - c("estimated_ai_cost")
                       - c("baseline_cost"), 4)
    math = prof.agg(_count_if(F.round(c("estimated_profit"), 4) != expected,
                              "vw_monthly_user_profitability_math_mismatch"))
    return _union([
        _rows(missing, ["vw_monthly_user_profitability_missing_source_keys"]),
        _rows(_duplicate_keys(rev, ["month_ref", "plan_name", "billing_interval", "currency_code"],
                              "vw_monthly_revenue_by_plan_duplicate_grain"),
              ["vw_monthly_revenue_by_plan_duplicate_grain"]),
        _rows(_duplicate_keys(ai, ["user_account_id", "month_ref"],
                              "vw_monthly_ai_cost_by_user_duplicate_grain"),
              ["vw_monthly_ai_cost_by_user_duplicate_grain"]),
        _rows(_duplicate_keys(prof, ["user_account_id", "month_ref"],
                              "vw_monthly_user_profitability_duplicate_grain"),
              ["vw_monthly_user_profitability_duplicate_grain"]),
        _rows(math, ["vw_monthly_user_profitability_math_mismatch"]),
    ])


def all_checks(t: Tables, as_of: dt.date = DEFAULT_AS_OF, shared: SharedFacts | None = None) -> DataFrame:
    """All 44 checks with zeros kept.

    Single-row checks are fused into one aggregate per table, and the event
    tables are read through shared per-key profiles.
    """
    shared = shared or SharedFacts(t, persist=False)
    fused = [name for name in NULL_KEY_CHECKS + NEGATIVE_CHECKS + TIME_ORDER_CHECKS + CATALOG_ROW_CHECKS
             if name not in SHARED_ROW_CHECKS]
    return _union([
        row_checks(t, fused, as_of), shared.row_checks(), dq_orphan_keys(t, shared), dq_subscription_rules(t),
        _multiple_enabled_prices(t), dq_billing_rules(t), dq_usage_rules(t), dq_view_consistency(t, shared=shared),
    ])


def quality_report(t: Tables, as_of: dt.date = DEFAULT_AS_OF, failing_only: bool = True,
                   raise_on_failure: bool = False) -> DataFrame:
    """The 44 checks, failing ones only by default, ordered by check name in code-point order.

    With ``raise_on_failure`` a failing check raises ``QualityCheckFailed``;
    otherwise findings never fail the job.

    The checks run when this is called: the shared event profiles are
    persisted for the run and released afterwards, and the report (at most
    44 rows) is returned as a small DataFrame.
    """
    shared = SharedFacts(t, persist=True)
    try:
        checks = all_checks(t, as_of, shared)
        if failing_only:
            checks = checks.filter(F.col("offending_rows") > 0)
        rows = checks.orderBy("check_name").collect()
    finally:
        shared.release()
    if raise_on_failure:
        failing = [r for r in rows if r.offending_rows > 0]
        if failing:
            raise QualityCheckFailed(", ".join(f"{r.check_name}={r.offending_rows}" for r in failing))
    return t.spark.createDataFrame(rows, REPORT_SCHEMA)


def payments_outside_term(t: Tables) -> DataFrame:
    """Payments dated strictly before their term's start ('before') or after its end ('after')."""
    c = F.col
    subs = t.subscription.select("subscription_id", "plan_start_date", "plan_end_date")
    pay = t.payment.select("payment_id", "subscription_id", "payment_date", "payment_status").join(
        subs, "subscription_id")
    side = (F.when(c("payment_date") < c("plan_start_date"), F.lit("before"))
            .when(c("payment_date") > c("plan_end_date"), F.lit("after")))
    return (pay.withColumn("side", side).filter(c("side").isNotNull())
            .select("payment_id", "subscription_id", "payment_date", "payment_status",
                    "plan_start_date", "plan_end_date", "side"))


def overlapping_active_terms(t: Tables) -> DataFrame:
    """Every pair of one user's live (active or past-due) terms that overlap in time."""
    return overlapping_pairs(live_terms(t))
