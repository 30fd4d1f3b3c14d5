"""Usage tiers for a new subscription model, found in recorded paid use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.model import DEFAULT_MODEL, CostModel
from submetrics.operators import profitability as pf
from submetrics.operators.insights import user_month_plan
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.tables import Tables

#: Sums of squares closer than this share of the squared mean costs count as ties.
ROUNDING = 1e-12


def separations(counts: np.ndarray, costs: np.ndarray, first: int) -> np.ndarray:
    """How far three tiers' mean costs lie apart if tier 1 ends at value ``first``, for each end of tier 2.

    This is the sum of squares between tiers; it is largest where that within tiers is
    least. ``counts`` and ``costs`` are running totals per value, with costs taken from their mean.
    """
    n, s = counts[first + 1:-1], costs[first + 1:-1]
    return (costs[first] ** 2 / counts[first] + (s - costs[first]) ** 2 / (n - counts[first])
            + (costs[-1] - s) ** 2 / (counts[-1] - n))


def best_limits(spark: SparkSession, counts: np.ndarray, costs: np.ndarray) -> tuple[int, int]:
    """Positions of the last value of tier 1 and of tier 2; the pairs are compared side by side in tasks."""
    rounding = ROUNDING * costs.sum() ** 2 / counts.sum()
    counts, costs = np.cumsum(counts, dtype=float), np.cumsum(costs - counts * (costs.sum() / counts.sum()))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"first": batch["id"], "best": [separations(counts, costs, i).max() for i in batch["id"]]})

    found = spark.range(len(counts) - 2).mapInPandas(best, "first long, best double").toPandas().sort_values("first")
    least = found["best"].max() - rounding
    first = int(found["first"][found["best"] >= least].iloc[0])
    return first, first + 1 + int(np.argmax(separations(counts, costs, first) >= least))


def propose_usage_tiers(t: Tables, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Three tiers of monthly AI requests that best separate cheap from costly paid user-months.

    The limits make the squared differences of costs from their tier's mean least in sum;
    ties go to the lowest limits. A tier's break-even fee is its mean cost. With fewer
    than three distinct numbers of requests each one is a tier.
    """
    c = F.col
    key = ["user_account_id", "month_ref"]
    paid = user_month_plan(t, m, keep_measures=True).filter(~F.lower("plan_name").isin("none", "free"))
    requests = pf.monthly_ai_cost_by_user(t, m).select(*key, "total_requests")
    rows = reliable_checkpoint(paid.join(requests, key, "left").select(
        "user_account_id", F.coalesce("total_requests", F.lit(0)).alias("requests"),
        (c("estimated_ai_cost") + c("baseline_cost")).alias("cost")))
    # R requests in all have fewer than sqrt(2R) + 1 distinct monthly numbers, so these fit the driver.
    values = (rows.groupBy("requests").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").cast("double").alias("cost"))
              .toPandas().sort_values("requests"))
    limits = values["requests"].tolist()[:-1]
    if len(values) > 3:
        limits = values["requests"].iloc[list(best_limits(t.spark, values["n"].to_numpy(), values["cost"].to_numpy()))].tolist()
    tier = sum((F.when(c("requests") > limit, 1).otherwise(0) for limit in limits), F.lit(1))
    per_user = rows.groupBy(tier.cast("int").alias("tier"), "user_account_id").agg(
        F.min("requests").alias("low"), F.max("requests").alias("high"), F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost"))
    return per_user.groupBy("tier").agg(
        F.min("low").alias("min_requests"), F.max("high").alias("max_requests"), F.sum("n").alias("user_months"),
        F.count(F.lit(1)).alias("users"), (F.sum("cost").cast("double") / F.sum("n")).alias("break_even_fee"))
