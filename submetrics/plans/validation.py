"""Validation jobs: quality checks, their listings and schema contract checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from submetrics.model import DEFAULT_AS_OF
from submetrics.operators import contracts as ct
from submetrics.operators import quality as q
from submetrics.sources.tables import load_tables


def run_quality_report(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return q.quality_report(load_tables(spark, path), as_of)


def run_dq_orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_orphan_keys(load_tables(spark, path))


def run_dq_null_keys(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_null_keys(load_tables(spark, path))


def run_dq_negative_values(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_negative_values(load_tables(spark, path))


def run_dq_time_order(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return q.dq_time_order(load_tables(spark, path), as_of)


def run_dq_subscription_rules(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_subscription_rules(load_tables(spark, path))


def run_dq_catalog_rules(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_catalog_rules(load_tables(spark, path))


def run_dq_billing_rules(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_billing_rules(load_tables(spark, path))


def run_dq_usage_rules(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_usage_rules(load_tables(spark, path))


def run_dq_view_consistency(spark: SparkSession, path: str) -> DataFrame:
    return q.dq_view_consistency(load_tables(spark, path))


def run_overlapping_active_terms(spark: SparkSession, path: str) -> DataFrame:
    return q.overlapping_active_terms(load_tables(spark, path))


def run_ad_events_in_paid_terms(spark: SparkSession, path: str) -> DataFrame:
    return q.ad_events_in_paid_terms(load_tables(spark, path))


def run_requests_in_free_terms(spark: SparkSession, path: str) -> DataFrame:
    return q.requests_in_free_terms(load_tables(spark, path))


def run_payments_outside_term(spark: SparkSession, path: str) -> DataFrame:
    return q.payments_outside_term(load_tables(spark, path))


def _contract(check):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return check(load_tables(spark, path))
    run.__name__ = f"run_{check.__name__}"
    run.__doc__ = check.__doc__
    return run


run_check_not_null = _contract(ct.check_not_null)
run_check_primary_keys = _contract(ct.check_primary_keys)
run_check_unique = _contract(ct.check_unique)
run_check_foreign_keys = _contract(ct.check_foreign_keys)
run_check_enums = _contract(ct.check_enums)
run_check_lengths = _contract(ct.check_lengths)
run_check_non_negative = _contract(ct.check_non_negative)
run_check_row_rules = _contract(ct.check_row_rules)
run_check_partial_unique = _contract(ct.check_partial_unique)


def run_schema_conformance(spark: SparkSession, path: str) -> DataFrame:
    return ct.schema_conformance(spark, path)
