"""What subscribers' AI requests will cost over the next weeks, learned from past use."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from submetrics.functions import as_ts, dec
from submetrics.model import DEFAULT_MODEL, CostModel
from submetrics.operators.coverage import paid_terms
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.tables import Tables

HORIZON = 28
#: Days of past use that are compared, and how many past periods are learned from.
WINDOWS = (3, 7, 14, 28, 56, 84, 168)
PERIODS = 3
#: At most so many user-periods are used for fitting, chosen by hash.
FIT_ROWS = 200_000
#: Users' costs are skewed: their median alone would put the total far too low.
QUANTILE = 0.6


def fit_quantile(rows: np.ndarray, target: np.ndarray, quantile: float = QUANTILE, steps: int = 200) -> np.ndarray:
    """Weights of a linear quantile regression, by iteratively reweighted least squares."""
    steady = 1e-6 * len(rows) * np.eye(rows.shape[1])
    weights = np.linalg.solve(rows.T @ rows + steady, rows.T @ target)
    for _ in range(steps):
        error = target - rows @ weights
        pull = np.where(error > 0, quantile, 1 - quantile) / np.maximum(np.abs(error), 1e-3)
        weights = np.linalg.solve((rows * pull[:, None]).T @ rows + steady, rows.T @ (pull * target))
    return weights


def _past_use(t: Tables, origins: list[dt.date], m: CostModel) -> DataFrame:
    """Per user and origin: cost and new documents in each window before it, and the cost of the period after it."""
    c = F.col
    since = as_ts(origins[-1] - dt.timedelta(max(WINDOWS)))
    cost = dec(m.ai_cost_per_request) + c("context_length").cast("decimal(10,0)") * dec(m.ai_cost_per_char)
    until = as_ts(origins[0] + dt.timedelta(HORIZON))
    requests = (t.ai_request.filter((c("request_time") >= since) & (c("request_time") < until))
                .select("ai_request_id", "user_account_id", c("request_time").alias("at"), cost.alias("cost"))
                .dropDuplicates(["ai_request_id"]).drop("ai_request_id"))
    documents = t.document_metadata.filter((c("created_date") >= since) & (c("created_date") < as_ts(origins[0]))).select(
        "user_account_id", c("created_date").alias("at"), F.lit(1).alias("document"))

    def total(column, first, last):
        return F.sum(F.when((c("at") >= as_ts(first)) & (c("at") < as_ts(last)), c(column)))

    sums = []
    for k, origin in enumerate(origins):
        sums += [total("cost", origin - dt.timedelta(w), origin).cast("double").alias(f"cost_{w}_{k}") for w in WINDOWS]
        sums += [total("document", origin - dt.timedelta(w), origin).cast("double").alias(f"documents_{w}_{k}") for w in (7, 28)]
        sums += [total("cost", origin, origin + dt.timedelta(HORIZON)).cast("decimal(20,5)").alias(f"actual_{k}"),
                 F.max(F.when(c("at") < as_ts(origin), F.when(c("cost").isNotNull(), c("at")))).alias(f"last_{k}")]
    names = [*[f"cost_{w}" for w in WINDOWS], "documents_7", "documents_28", "actual", "last"]
    periods = [F.struct(F.lit(k).alias("period"), *[c(f"{name}_{k}").alias(name) for name in names]) for k in range(len(origins))]
    return (requests.unionByName(documents, True).groupBy("user_account_id").agg(*sums)
            .select("user_account_id", F.explode(F.array(*periods)).alias("p")).select("user_account_id", "p.*"))


def forecast_subscriber_cost(t: Tables, as_of: dt.date = dt.date(2024, 10, 1), m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """Forecast and actual AI cost of each paying subscriber over the 28 days from ``as_of``.

    The forecast is a linear model of past use, learned on the three periods before
    ``as_of``; nothing recorded later enters it. Without past subscribers to learn from it
    repeats the cost of the last 28 days.
    """
    c = F.col
    origins = [as_of - dt.timedelta(HORIZON * k) for k in range(PERIODS + 1)]
    start, end = c("plan_start_date"), c("plan_end_date")
    held = F.array_compact(F.array(*[F.when((start <= as_ts(o)) & (end > as_ts(o)), k) for k, o in enumerate(origins)]))
    since = t.subscription.groupBy("user_account_id").agg(F.min("plan_start_date").alias("since"))
    payers = paid_terms(t).select("user_account_id", F.explode(held).alias("period")).distinct().join(since, "user_account_id")
    origin = F.element_at(F.array(*[as_ts(o) for o in origins]), c("period") + 1)
    age = F.greatest(F.date_diff(origin.cast("date"), c("since").cast("date")), F.lit(0))
    idle = F.date_diff(origin.cast("date"), c("last").cast("date"))
    # Costs are taken per 28 days; a recent subscriber's over the days since the first start.
    rates = [c(f"cost_{w}") * HORIZON / F.least(F.lit(w), F.greatest(age, F.lit(7))) for w in WINDOWS]
    inputs = [F.lit(1.0), *rates, c("documents_7"), c("documents_28"), F.exp(-idle / 14), F.exp(-age / HORIZON)]
    rows = reliable_checkpoint(payers.join(_past_use(t, origins, m), ["user_account_id", "period"], "left").select(
        "user_account_id", "period", F.coalesce("actual", dec(0)).cast("decimal(20,5)").alias("actual_cost"),
        F.coalesce("cost_28", F.lit(0.0)).alias("recent"),
        F.array(*[F.coalesce(value, F.lit(0.0)).cast("double") for value in inputs]).alias("inputs")))
    known = (rows.filter("period > 0").orderBy(F.xxhash64("user_account_id", "period"), "user_account_id", "period").limit(FIT_ROWS)
             .select("inputs", c("actual_cost").cast("double").alias("target")).toPandas())
    estimate = c("recent")
    if len(known):
        weights = fit_quantile(np.stack(known["inputs"]), known["target"].to_numpy())
        estimate = sum((c("inputs")[i] * float(weight) for i, weight in enumerate(weights)), F.lit(0.0))
    return rows.filter("period = 0").select("user_account_id", F.greatest(estimate, F.lit(0.0)).alias("forecast_cost"), "actual_cost")
