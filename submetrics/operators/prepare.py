"""Data preparation over tables the user supplies: tiers, terms, billing and masking.

Random choices are repeatable: a key's uniform value is
``u(salt, key) = int(md5(f"{salt}:{key}")[:8], 16) / 2**32``, so a row's
category, sample membership or offset depends only on its key and a salt,
never on row order, partitioning or the cluster.  Comparisons against a
probability are done on the integer hash against an exact integer bound.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from submetrics.functions import add_months_ts, as_ts, unit_hash
from submetrics.model import DEFAULT_AS_OF
from submetrics.operators.quality import resolved_terms
from submetrics.operators.ranking import global_row_number
from submetrics.schema import TABLE_NAMES
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.tables import BROADCAST_ROW_LIMIT, Tables

TWO_32 = 2 ** 32


class MissingInputError(RuntimeError):
    """A rebuild was asked for without the catalog rows or tables it depends on."""


def _hash_bound(p) -> int:
    """Smallest integer h0 with h < h0 exactly when h / 2**32 < p."""
    return math.ceil(Decimal(str(p)) * TWO_32)


def profile_users_by_id(users: DataFrame, segment_cuts=(5000, 8500), tier_cuts=(8000, 9500)) -> DataFrame:
    """Segment and billing tier from inclusive upper id cut points; the first matching cut wins."""
    uid = F.col("user_account_id")
    segment = (F.when(uid <= segment_cuts[0], "light").when(uid <= segment_cuts[1], "moderate")
               .when(uid.isNotNull(), "heavy"))
    tier = (F.when(uid <= tier_cuts[0], "free").when(uid <= tier_cuts[1], "pro_monthly")
            .when(uid.isNotNull(), "pro_yearly"))
    return users.select("user_account_id", segment.alias("segment"), tier.alias("tier"))


def current_prices(t: Tables) -> DataFrame:
    """Enabled prices with their plan name; effective dates are ignored."""
    plans = t.lookup("plan").select("plan_id", "plan_name")
    return (t.plan_price.filter(F.col("is_enabled")).join(plans, "plan_id")
            .select("plan_name", "billing_interval", "plan_price_id", "price", "currency_code"))


# Plan name and billing interval that each billing tier signs up to.
TIER_PLANS = {"free": ("Free", "monthly"), "pro_monthly": ("Pro", "monthly"), "pro_yearly": ("Pro", "yearly")}


def _interval_months(interval: Column) -> Column:
    return F.when(interval == "yearly", 12).when(interval == "monthly", 1)


def build_subscriptions(signups: DataFrame, prices: DataFrame, tier_plans=TIER_PLANS) -> DataFrame:
    """Terms for sign-ups (user_account_id, tier, start) on the tier's current price.

    Each matching enabled price gives a row.  The term runs one calendar
    month (monthly) or twelve (yearly), keeping the time of day and clamping
    the day to the month's end; the renewal falls at the end.
    """
    plan = F.lit(None).cast("string")
    interval = F.lit(None).cast("string")
    for tier, (name, every) in tier_plans.items():
        plan = F.when(F.col("tier") == tier, F.lit(name)).otherwise(plan)
        interval = F.when(F.col("tier") == tier, F.lit(every)).otherwise(interval)
    wanted = signups.select("user_account_id", "start", plan.alias("plan_name"), interval.alias("billing_interval"))
    matched = wanted.join(prices.select("plan_name", "billing_interval", "plan_price_id"),
                          ["plan_name", "billing_interval"])
    end = add_months_ts(F.col("start"), _interval_months(F.col("billing_interval")))
    return matched.select("user_account_id", "plan_price_id", "billing_interval",
                          F.col("start").alias("plan_start_date"), end.alias("plan_end_date"),
                          end.alias("next_renewal"))


def billing_schedule(t: Tables, as_of: dt.date = DEFAULT_AS_OF, periods: int = 1,
                     plans=("Pro",)) -> DataFrame:
    """Charges each paid subscription owes up to as_of's midnight, at list price.

    Charge i falls i - 1 billing intervals after the original start; without
    periods there are no charges.
    """
    c = F.col
    terms = resolved_terms(t).filter(c("plan_name").isin(*plans))
    charges = terms.select(
        "subscription_id", "plan_start_date", "billing_interval", c("price").alias("amount"),
        c("price_currency").alias("currency_code"),
        F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("charge_number")).filter(c("charge_number").between(1, periods))
    step = _interval_months(c("billing_interval")) * (c("charge_number") - 1)
    dated = charges.withColumn("charge_date", add_months_ts(c("plan_start_date"), step))
    return (dated.filter(c("charge_date") <= as_ts(as_of))
            .select("subscription_id", c("charge_number").cast("int").alias("charge_number"),
                    "charge_date", "amount", "currency_code"))


def pseudonymize_accounts(users: DataFrame, width: int = 14) -> DataFrame:
    """Replace name, email, hash and phone with values derived only from the account id."""
    text = F.col("user_account_id").cast("string")
    username = F.concat(F.lit("user_"), F.lpad(text, width, "0"))
    phone = F.when(F.col("telephone").isNotNull(), F.concat(F.lit("+1555"), F.lpad(text, 7, "0")))
    return users.select("user_account_id", username.alias("username"),
                        F.concat(username, F.lit("@example.com")).alias("email"),
                        F.concat(F.lit("hash_"), F.md5(text)).alias("password_hash"),
                        phone.alias("telephone"), "created_date", "last_login_date")


def _weighted_pick(h: Column, weights) -> Column:
    """The first category whose cumulative weight exceeds h / 2**32; the last one takes the rest."""
    *firsts, (rest, _) = weights
    running, bounds = Decimal(0), []
    for name, weight in firsts:
        running += Decimal(str(weight))
        bounds.append((name, _hash_bound(running)))
    label = F.lit(rest)
    for name, bound in reversed(bounds):
        label = F.when(h < F.lit(bound), F.lit(name)).otherwise(label)
    return label


def assign_weighted(df: DataFrame, key: str, weights, salt: str = "", out: str = "category") -> DataFrame:
    """Give each row the first category whose cumulative weight exceeds u(salt, key).

    ``weights`` is an ordered sequence of (category, weight).
    """
    return df.withColumn(out, F.when(F.col(key).isNotNull(), _weighted_pick(unit_hash(salt, key), weights)))


def assign_weighted_by(df: DataFrame, key: str, stratum: str, weights_of: dict, default, salt: str = "",
                       out: str = "category") -> DataFrame:
    """Like ``assign_weighted``, with weights that depend on the value of ``stratum``.

    ``weights_of`` maps exact values to their weights; all others, NULL included, get ``default``.
    """
    h = unit_hash(salt, key)
    label = _weighted_pick(h, default)
    for value, weights in weights_of.items():
        label = F.when(F.col(stratum).eqNullSafe(F.lit(value)), _weighted_pick(h, weights)).otherwise(label)
    return df.withColumn(out, F.when(F.col(key).isNotNull(), label))


def sample_by_key(df: DataFrame, key: str, fraction, salt: str = "") -> DataFrame:
    """Rows whose key hashes below ``fraction``; a key is always kept or always dropped."""
    return df.filter(unit_hash(salt, key) < F.lit(_hash_bound(fraction)))


def expand_rows(df: DataFrame, count: Column, seq: str = "seq") -> DataFrame:
    """One row per unit of ``count``, numbered from 1; none for NULL, zero or less."""
    n = count.cast("int")
    return df.withColumn(seq, F.explode(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(
        F.array().cast("array<int>"))))


def assign_dimension(df: DataFrame, key: str, dim: DataFrame, dim_key: str, salt: str = "") -> DataFrame:
    """Attach to each row the dimension row at position floor(u * S) in ``dim_key`` order.

    A dimension within the broadcast bound is numbered in one task and broadcast;
    a larger one is numbered and joined by shuffles, with the same result.
    """
    size = dim.count()
    if size == 0:
        return df.withColumn(dim_key, F.lit(None).cast("long"))
    if size <= BROADCAST_ROW_LIMIT:
        numbered = F.broadcast(dim.select(dim_key, F.row_number().over(Window.orderBy(dim_key)).alias("_pos")))
    else:
        numbered = global_row_number(dim.select(dim_key), [F.col(dim_key).asc_nulls_first()], "_pos")
    # floor(u * S) computed exactly on integers: (hash * S) >> 32.
    picked = df.withColumn("_pos", F.shiftright(unit_hash(salt, key) * F.lit(size), 32) + 1)
    return picked.join(numbered, "_pos", "left").drop("_pos")


def assign_ids(df: DataFrame, order: list[Column], name: str = "row_number", start: int = 1) -> DataFrame:
    """Dense ids from ``start`` on in ``order`` without gathering the rows on one machine."""
    numbered = global_row_number(df, order, name)
    return numbered if start == 1 else numbered.withColumn(name, F.col(name) + (start - 1))


def complete_ids(df: DataFrame, id_column: str, order: list[Column]) -> DataFrame:
    """Give each row without an id the next free one above the highest supplied, in ``order``.

    Supplied ids stay as they are, and only the rows without one are numbered.
    """
    missing = F.col(id_column).isNull()
    highest = df.agg(F.max(id_column)).first()[0] or 0
    numbered = assign_ids(df.filter(missing).drop(id_column), order, id_column, highest + 1)
    return df.filter(~missing).unionByName(numbered.select(*df.columns))


def ad_event_ids(t: Tables) -> DataFrame:
    """Ad events numbered densely by time, then event id; NULLs sort first."""
    numbered = assign_ids(t.ad_impression.select("ad_impression_id", "impression_date"),
                          [F.col("impression_date").asc_nulls_first(), F.col("ad_impression_id").asc_nulls_first()])
    return numbered.select("row_number", "ad_impression_id", "impression_date")


def jitter(df: DataFrame, key: str, col: str, low: int | Column, high: int | Column, salt: str = "",
           out: str | None = None) -> DataFrame:
    """Add a repeatable whole offset between ``low`` and ``high``, derived from the key; NULL stays NULL.

    The bounds are numbers or columns, for instance wider ones for heavier users. The
    result is NULL where a bound is NULL or ``low`` is above ``high``.
    """
    low, high = (bound.cast("long") if isinstance(bound, Column) else F.lit(bound).cast("long") for bound in (low, high))
    offset = low + F.shiftright(unit_hash(salt, key) * (high - low + 1), 32)
    return df.withColumn(out or col, F.when(low <= high, F.col(col).cast("long") + offset))


def jitter_values(t: Tables, low: int = -100, high: int = 100, salt: str = "ctx") -> DataFrame:
    """Each request's context length masked with an offset from its id."""
    base = t.ai_request.select("ai_request_id", "context_length")
    return jitter(base, "ai_request_id", "context_length", low, high, salt, out="masked_context_length")


def jitter_time(df: DataFrame, key: str, low: str, high: Column, salt: str, out: str) -> DataFrame:
    """Add a repeatable time between column ``low`` and ``high``, in whole seconds after ``low``.

    NULL where a bound is NULL or ``low`` is after ``high``.
    """
    span = (high - F.col(low)).cast("interval second").cast("long")
    # A decimal product is exact for spans of any length.
    seconds = F.floor(unit_hash(salt, key).cast("decimal(10,0)") * span.cast("decimal(12,0)") / F.lit(Decimal(TWO_32)))
    moved = F.col(low) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    return df.withColumn(out, F.when(F.col(low) <= high, moved))


def mask_request_times(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each request moved to a repeatable time between its document's creation and as_of's midnight."""
    documents = t.document_metadata.select("document_metadata_id", "created_date")
    dated = t.ai_request.select("ai_request_id", "document_metadata_id").join(documents, "document_metadata_id", "left")
    return jitter_time(dated, "ai_request_id", "created_date", as_ts(as_of), "time", "masked_request_time").select(
        "ai_request_id", "masked_request_time")


GUARDS = ("free_plan", "free_monthly_price", "pro_monthly_price", "pro_yearly_price", "users_present",
          "settings_present")


def require_inputs(t: Tables) -> DataFrame:
    """The six guards a rebuild depends on, one row each with whether it passed.

    The guards are existence tests: each is a bounded ``limit(1)`` scan.
    """
    c = F.col
    enabled = t.plan_price.filter(c("is_enabled")).join(t.lookup("plan").select("plan_id", "plan_name"), "plan_id")

    def exists(df: DataFrame, name: str) -> DataFrame:
        return df.limit(1).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("guard_name"), (c("n") > 0).alias("passed"))

    frames = [
        exists(t.plan.filter(c("plan_name") == "Free"), "free_plan"),
        exists(enabled.filter((c("plan_name") == "Free") & (c("billing_interval") == "monthly")), "free_monthly_price"),
        exists(enabled.filter((c("plan_name") == "Pro") & (c("billing_interval") == "monthly")), "pro_monthly_price"),
        exists(enabled.filter((c("plan_name") == "Pro") & (c("billing_interval") == "yearly")), "pro_yearly_price"),
        exists(t.user_account, "users_present"),
        exists(t.document_setting, "settings_present"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ensure_inputs(t: Tables, guards=GUARDS) -> None:
    """Stop the calling job, before any write, when a guard fails."""
    failed = [r.guard_name for r in require_inputs(t).collect() if r.guard_name in guards and not r.passed]
    if failed:
        raise MissingInputError("missing inputs: " + ", ".join(failed))


def row_counts(t: Tables, names=TABLE_NAMES) -> DataFrame:
    """Rows of each table, repeats included, ordered by table name in code-point order."""
    frames = [t.get(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("table_name")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per ad event id; rows sharing an id are whole-row copies."""
    return events.dropDuplicates(["ad_impression_id"]).select(
        "ad_impression_id", "user_account_id", "event_type", "impression_date")


def tier_by_weight(t: Tables) -> DataFrame:
    """Each account's billing category drawn repeatably by the platform's tier weights."""
    weights = (("free", Decimal("0.80")), ("pro_monthly", Decimal("0.15")), ("pro_yearly", Decimal("0.05")))
    return assign_weighted(t.user_account.select("user_account_id"), "user_account_id", weights, "tier")


def charge_outcomes(t: Tables) -> DataFrame:
    """A stand-in charge outcome per subscription: charges of past-due terms fail at times, others never."""
    overdue = (("failed", Decimal("0.40")), ("succeeded", Decimal("0.552")), ("pending", Decimal("0.048")))
    others = (("succeeded", Decimal("0.92")), ("pending", Decimal("0.08")))
    picked = assign_weighted_by(t.subscription, "subscription_id", "plan_status", {"past_due": overdue}, others,
                                "charge", "payment_status")
    return picked.select("subscription_id", "payment_status")


def ad_audience_sample(t: Tables) -> DataFrame:
    """The repeatable 65% of accounts chosen to see ads."""
    return sample_by_key(t.user_account.select("user_account_id"), "user_account_id", Decimal("0.65"), "ads")


def document_pages(t: Tables) -> DataFrame:
    """One numbered row per full thousand words of each document."""
    n = F.floor(F.col("word_count") / 1000)
    return expand_rows(t.document_metadata.select("document_metadata_id", "word_count"), n).select(
        "document_metadata_id", F.col("seq").cast("int").alias("seq"))


def document_presets(t: Tables) -> DataFrame:
    """Each document with one writing preset chosen evenly and repeatably from its id."""
    settings = t.document_setting.select("document_setting_id")
    return assign_dimension(t.document_metadata.select("document_metadata_id"), "document_metadata_id",
                            settings, "document_setting_id", "setting")


def missing_documents(t: Tables) -> DataFrame:
    """The documents that AI requests lack: one per unknown document named, one per user for the rest.

    Named documents keep their id. The others are numbered by user, on from the highest
    id stored or named. ``named`` tells which kind a document is.
    """
    c = F.col
    requests = t.ai_request.select("ai_request_id", "user_account_id", "document_metadata_id", "request_time").dropDuplicates(
        ["ai_request_id"])
    stored = t.document_metadata.select("document_metadata_id")
    first = F.min(F.struct("request_time", "ai_request_id", "user_account_id"))
    measures = [first["user_account_id"].alias("owner"), F.min("request_time").alias("created_date"),
                F.max("request_time").alias("last_modified_date"), F.count(F.lit(1)).alias("requests")]
    # Grouped before the lookup, so that a document with very many requests is one row there.
    named = reliable_checkpoint(requests.filter(c("document_metadata_id").isNotNull()).groupBy("document_metadata_id").agg(*measures)
                                .join(stored, "document_metadata_id", "left_anti"))
    unnamed = requests.filter(c("document_metadata_id").isNull()).groupBy("user_account_id").agg(*measures).drop("user_account_id")
    highest = stored.union(named.select("document_metadata_id")).agg(F.max("document_metadata_id")).first()[0] or 0
    numbered = assign_ids(unnamed, [c("owner")], "document_metadata_id", highest + 1)
    preset = t.document_setting.filter("document_type = 'general' AND tone = 'neutral'").agg(F.min("document_setting_id")).first()[0]
    return (named.withColumn("named", F.lit(True)).unionByName(numbered.withColumn("named", F.lit(False)))
            .select("document_metadata_id", c("owner").alias("user_account_id"), F.lit(preset).cast("long").alias("document_setting_id"),
                    "created_date", "last_modified_date", "requests", "named"))


#: Lowest and highest context length that stands for a request of each usage segment.
SEGMENT_SIZES = {"light": (300, 1999), "moderate": (1000, 9999), "heavy": (6000, 23999)}


def masked_requests(t: Tables, segments: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """AI requests with repeatable stand-ins for their times and sizes; ids and types are kept.

    Times lie between the document's creation and ``as_of``, sizes within the range of
    the user's segment in ``segments`` (NULL for users it lacks). Repeated rows stay equal.
    """
    documents = t.document_metadata.select("document_metadata_id", "created_date")
    rows = (t.ai_request.join(documents, "document_metadata_id", "left")
            .join(segments.select("user_account_id", "segment"), "user_account_id", "left").withColumn("_zero", F.lit(0)))
    low, high = (F.create_map(*[F.lit(part) for name, sizes in SEGMENT_SIZES.items() for part in (name, sizes[end])])[F.col("segment")]
                 for end in (0, 1))
    sized = jitter(rows, "ai_request_id", "_zero", low, high, "size", "_size")
    return jitter_time(sized, "ai_request_id", "created_date", as_ts(as_of), "time", "_time").select(
        "ai_request_id", "user_account_id", "document_metadata_id", "request_type",
        F.col("_size").cast("int").alias("context_length"), F.col("_time").alias("request_time"))
