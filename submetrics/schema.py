"""Declared schema of the eleven tables and their constraint metadata.

The tables are stored as Parquet, which enforces none of the constraints a
relational store would.  The metadata here drives the validation jobs in
``submetrics.operators.contracts`` and the quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "user_account": _struct(
        ("user_account_id", LONG), ("username", STR), ("email", STR), ("password_hash", STR),
        ("telephone", STR), ("created_date", TS), ("last_login_date", TS)),
    "plan": _struct(("plan_id", LONG), ("plan_name", STR), ("is_active", BOOL)),
    "plan_price": _struct(
        ("plan_price_id", LONG), ("plan_id", LONG), ("price", MONEY), ("billing_interval", STR),
        ("currency_code", STR), ("effective_date", TS), ("is_enabled", BOOL)),
    "feature": _struct(("feature_id", LONG), ("feature_name", STR), ("feature_description", STR)),
    "plan_feature": _struct(
        ("plan_id", LONG), ("feature_id", LONG), ("is_enabled", BOOL),
        ("daily_limit", INT), ("monthly_limit", INT)),
    "subscription": _struct(
        ("subscription_id", LONG), ("user_account_id", LONG), ("plan_price_id", LONG),
        ("plan_start_date", TS), ("plan_end_date", TS), ("next_renewal", TS), ("plan_status", STR)),
    "payment": _struct(
        ("payment_id", LONG), ("subscription_id", LONG), ("amount", MONEY), ("currency_code", STR),
        ("payment_date", TS), ("payment_status", STR)),
    "document_setting": _struct(
        ("document_setting_id", LONG), ("document_type", STR), ("target_audience", STR), ("tone", STR)),
    "document_metadata": _struct(
        ("document_metadata_id", LONG), ("user_account_id", LONG), ("document_setting_id", LONG),
        ("created_date", TS), ("last_modified_date", TS), ("word_count", INT)),
    "ai_request": _struct(
        ("ai_request_id", LONG), ("user_account_id", LONG), ("document_metadata_id", LONG),
        ("request_type", STR), ("context_length", INT), ("request_time", TS)),
    "ad_impression": _struct(
        ("ad_impression_id", LONG), ("user_account_id", LONG), ("event_type", STR),
        ("impression_date", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(sorted(SCHEMAS))

# Tables beside the eleven: only single reports read them, and no contract rule covers them.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "feature_request_type": _struct(("feature_id", LONG), ("request_type", STR)),
    "plan_feature_version": _struct(
        ("plan_feature_version_id", LONG), ("plan_id", LONG), ("feature_id", LONG), ("is_enabled", BOOL),
        ("daily_limit", INT), ("monthly_limit", INT), ("effective_date", TS)),
    "ai_request_arrival": _struct(("ai_request_id", LONG), ("arrival_time", TS)),
    "ad_impression_arrival": _struct(("ad_impression_id", LONG), ("arrival_time", TS)),
}
READABLE = SCHEMAS | SIDE_SCHEMAS

# Catalog tables have a fixed, small size; the others grow with the business.
CATALOG_TABLES = ("plan", "plan_price", "feature", "plan_feature", "document_setting")
FACT_TABLES = ("user_account", "subscription", "payment", "document_metadata", "ai_request",
               "ad_impression")

# Columns that may hold NULL; every other column is required.
NULLABLE = {
    ("user_account", "telephone"),
    ("feature", "feature_description"),
    ("plan_feature", "daily_limit"),
    ("plan_feature", "monthly_limit"),
    ("document_metadata", "word_count"),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    name: (("plan_id", "feature_id") if name == "plan_feature" else (schema.fields[0].name,))
    for name, schema in SCHEMAS.items()
}

UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("user_account", "username"),
    ("user_account", "email"),
    ("user_account", "telephone"),
    ("plan", "plan_name"),
    ("feature", "feature_name"),
)

# (child table, column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("plan_price", "plan_id", "plan", "plan_id"),
    ("plan_feature", "plan_id", "plan", "plan_id"),
    ("plan_feature", "feature_id", "feature", "feature_id"),
    ("subscription", "user_account_id", "user_account", "user_account_id"),
    ("subscription", "plan_price_id", "plan_price", "plan_price_id"),
    ("payment", "subscription_id", "subscription", "subscription_id"),
    ("document_metadata", "user_account_id", "user_account", "user_account_id"),
    ("document_metadata", "document_setting_id", "document_setting", "document_setting_id"),
    ("ai_request", "user_account_id", "user_account", "user_account_id"),
    ("ai_request", "document_metadata_id", "document_metadata", "document_metadata_id"),
    ("ad_impression", "user_account_id", "user_account", "user_account_id"),
)

# The seven fixed vocabularies, in their declared order.
ENUMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("plan_price", "billing_interval", ("monthly", "yearly")),
    ("subscription", "plan_status", ("active", "canceled", "past_due")),
    ("payment", "payment_status", ("succeeded", "failed", "pending")),
    ("ai_request", "request_type", ("feedback", "suggestion", "rewrite")),
    ("document_setting", "document_type",
     ("general", "social_media_post", "creative_writing", "article", "report", "email")),
    ("document_setting", "tone", ("formal", "informal", "neutral", "friendly", "professional")),
    ("ad_impression", "event_type", ("impression", "click")),
)

# Maximum string lengths in characters.
MAX_LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("user_account", "username", 50),
    ("user_account", "email", 50),
    ("user_account", "password_hash", 255),
    ("user_account", "telephone", 20),
    ("plan", "plan_name", 50),
    ("plan_price", "currency_code", 3),
    ("feature", "feature_name", 50),
    ("payment", "currency_code", 3),
    ("document_setting", "target_audience", 50),
)

NON_NEGATIVE: tuple[tuple[str, str], ...] = (
    ("plan_price", "price"),
    ("payment", "amount"),
    ("document_metadata", "word_count"),
    ("ai_request", "context_length"),
)

# A currency code is exactly three letters A to Z with nothing after them.
CURRENCY_PATTERN = r"^[A-Z]{3}\z"


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if (table, f.name) not in NULLABLE]
