"""Data preparation jobs over the tables under ``path``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from submetrics.model import DEFAULT_AS_OF
from submetrics.operators import prepare as pr
from submetrics.schema import SCHEMAS
from submetrics.sources.storage import scratch_path
from submetrics.sources.tables import load_tables


def _job(operator):
    def run(spark: SparkSession, path: str) -> DataFrame:
        return operator(load_tables(spark, path))
    run.__name__ = f"run_{operator.__name__}"
    run.__doc__ = operator.__doc__
    return run


def run_profile_users_by_id(spark: SparkSession, path: str) -> DataFrame:
    return pr.profile_users_by_id(load_tables(spark, path).user_account)


def run_billing_schedule(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return pr.billing_schedule(load_tables(spark, path), as_of)


def run_pseudonymize_accounts(spark: SparkSession, path: str) -> DataFrame:
    return pr.pseudonymize_accounts(load_tables(spark, path).user_account)


def run_deduplicate_events(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the ad events with whole-row repeats removed and return what was written."""
    location = target or scratch_path(spark, "ad-impression-deduplicated")
    pr.deduplicate_events(load_tables(spark, path).ad_impression).write.mode("errorifexists").parquet(location)
    return spark.read.schema(SCHEMAS["ad_impression"]).parquet(location)


run_current_prices = _job(pr.current_prices)
run_assign_weighted = _job(pr.tier_by_weight)
run_sample_by_key = _job(pr.ad_audience_sample)
run_expand_rows = _job(pr.document_pages)
run_assign_dimension = _job(pr.document_presets)
run_assign_ids = _job(pr.ad_event_ids)
run_require_inputs = _job(pr.require_inputs)
run_row_counts = _job(pr.row_counts)
run_jitter_values = _job(pr.jitter_values)
run_mask_request_times = _job(pr.mask_request_times)
run_assign_charge_outcome = _job(pr.charge_outcomes)
