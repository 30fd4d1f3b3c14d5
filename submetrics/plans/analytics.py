"""Analytics jobs: read the tables under ``path`` and return a result DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from submetrics.model import DEFAULT_AS_OF
from submetrics.operators import accounts, arrivals, coverage, forecast, propensity, tiers
from submetrics.operators import insights as ins
from submetrics.operators import profitability as pf
from submetrics.operators import renewals
from submetrics.sources.tables import load_tables


def run_profitability_report(spark: SparkSession, path: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return pf.profitability_report(load_tables(spark, path), as_of)


def run_monthly_user_profitability(spark: SparkSession, path: str) -> DataFrame:
    return pf.monthly_user_profitability(load_tables(spark, path))


def run_monthly_ai_cost_by_user(spark: SparkSession, path: str) -> DataFrame:
    return pf.monthly_ai_cost_by_user(load_tables(spark, path))


def run_monthly_ad_revenue_by_user(spark: SparkSession, path: str) -> DataFrame:
    return pf.monthly_ad_revenue_by_user(load_tables(spark, path))


def run_monthly_subscription_revenue_by_user(spark: SparkSession, path: str) -> DataFrame:
    return pf.monthly_subscription_revenue_by_user(load_tables(spark, path))


def run_active_user_months(spark: SparkSession, path: str) -> DataFrame:
    return pf.active_user_months(load_tables(spark, path))


def run_monthly_revenue_by_plan(spark: SparkSession, path: str) -> DataFrame:
    return pf.monthly_revenue_by_plan(load_tables(spark, path))


def run_subscription_enriched(spark: SparkSession, path: str) -> DataFrame:
    return pf.subscription_enriched(load_tables(spark, path))


def run_revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return pf.revenue_reconciliation(load_tables(spark, path))


def run_least_profitable_users(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF,
                               k: int = 100) -> DataFrame:
    return pf.least_profitable_users(load_tables(spark, path), as_of, k)


def run_publish_views(spark: SparkSession, path: str) -> DataFrame:
    return pf.published_view_counts(load_tables(spark, path))


def _job(operator):
    """A job that loads the tables under ``path`` and applies ``operator``."""
    def run(spark: SparkSession, path: str) -> DataFrame:
        return operator(load_tables(spark, path))
    run.__name__ = f"run_{operator.__name__}"
    run.__doc__ = operator.__doc__
    return run


run_user_month_plan = _job(ins.user_month_plan)
run_ai_request_costs = _job(ins.ai_request_costs)
run_usage_segments = _job(ins.usage_segments)
run_approx_usage_segments = _job(ins.approx_usage_segments)
run_revenue_by_user = _job(ins.revenue_by_user)
run_cost_by_user = _job(ins.cost_by_user)
run_revenue_by_plan = _job(ins.revenue_by_plan)
run_cost_by_plan = _job(ins.cost_by_plan)
run_plan_profitability_monthly = _job(ins.plan_profitability_monthly)
run_profit_by_segment = _job(ins.profit_by_segment)
run_churn_by_plan = _job(ins.churn_by_plan)
run_retention_by_plan = _job(ins.retention_by_plan)
run_usage_distribution = _job(ins.usage_distribution)
run_usage_histogram = _job(ins.usage_histogram)
run_approx_usage_quantiles = _job(ins.approx_usage_quantiles)
run_platform_profit = _job(ins.platform_profit)
run_ad_reach = _job(ins.ad_reach)
run_price_as_of = _job(ins.price_as_of)
run_subscription_transitions = _job(ins.subscription_transitions)
run_plan_entitlements = _job(ins.plan_entitlements)
run_plan_mix = _job(ins.plan_mix)
run_reprice_usage = _job(ins.reprice_usage)
run_cohort_cumulative_profit = _job(ins.cohort_cumulative_profit)
run_payment_recovery = _job(ins.payment_recovery)
run_monthly_recurring_revenue = _job(ins.monthly_recurring_revenue)
run_flat_fee_coverage = _job(coverage.flat_fee_coverage)
run_paid_coverage_spells = _job(coverage.paid_coverage_spells)
run_feature_limit_pressure = _job(coverage.feature_limit_pressure)
run_late_arrival_profile = _job(arrivals.late_arrival_profile)
run_merge_duplicate_accounts = _job(accounts.merge_duplicate_accounts)
run_free_to_paid_propensity = _job(propensity.free_to_paid_propensity)


def run_recurring_revenue_movements(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return renewals.recurring_revenue_movements(load_tables(spark, path), as_of)


def run_price_change_retention(spark: SparkSession, path: str) -> DataFrame:
    return renewals.price_change_retention(load_tables(spark, path))


def run_propose_usage_tiers(spark: SparkSession, path: str) -> DataFrame:
    return tiers.propose_usage_tiers(load_tables(spark, path))


def run_forecast_subscriber_cost(spark: SparkSession, path: str) -> DataFrame:
    return forecast.forecast_subscriber_cost(load_tables(spark, path))
