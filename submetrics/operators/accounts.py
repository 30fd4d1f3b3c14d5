"""Accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from submetrics.functions import lower_ascii, trim_space
from submetrics.operators.components import connected_components
from submetrics.sources.tables import Tables

PHONE_DIGITS = 10


def _email_key(email: Column) -> Column:
    address = lower_ascii(trim_space(email))
    return F.when(address != "", F.concat(F.lit("email:"), address))


def _phone_key(telephone: Column) -> Column:
    digits = F.regexp_replace(telephone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), F.right(digits, F.lit(PHONE_DIGITS))))


def merge_duplicate_accounts(t: Tables) -> DataFrame:
    """For every account the lowest id among those linked by email or telephone, over any number of steps.

    Each account is linked to the lowest id that shares its email or telephone, so a value
    shared by very many accounts gives one link each, never all pairs.
    """
    users = t.user_account.select("user_account_id", "email", "telephone")
    keyed = users.select("user_account_id", F.explode(F.array(
        _email_key(F.col("email")), _phone_key(F.col("telephone")))).alias("key")).filter(F.col("key").isNotNull())
    lowest = keyed.groupBy("key").agg(F.min("user_account_id").alias("first"), F.count(F.lit(1)).alias("n"))
    links = keyed.join(lowest.filter(F.col("n") > 1), "key").select("user_account_id", "first")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    linked = groups.join(sizes, "component").withColumnRenamed("node", "user_account_id")
    return users.select("user_account_id").join(linked, "user_account_id", "left").select(
        "user_account_id", F.coalesce("component", "user_account_id").alias("kept_account_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
