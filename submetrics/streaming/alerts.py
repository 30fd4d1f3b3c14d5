"""Alerts when a subscriber's AI cost reaches a share of the fee of the term it falls in.

Each batch of requests is placed in its terms and added to the stored ones. The terms it
touches are then judged anew on all their requests, so late rows correct earlier alerts
and the result is the same for any order of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.functions import dec, month_of, months_covered
from submetrics.model import DEFAULT_MODEL, CostModel
from submetrics.operators.intervals import current_term, held_stretches
from submetrics.sources.storage import reliable_checkpoint
from submetrics.sources.store import TableStore
from submetrics.sources.tables import Tables, load_tables
from submetrics.streaming.usage import committed, stream_source

LEVELS = (25, 50, 100)
REQUESTS, ALERTS = "charged_request", "fee_usage_alert"


def priced_terms(t: Tables) -> DataFrame:
    """Subscriptions in any status whose list price is above 0."""
    return t.subscription.join(t.lookup("plan_price").filter("price > 0").select("plan_price_id", "price"), "plan_price_id")


def levels_reached(requests: DataFrame, levels=LEVELS) -> DataFrame:
    """Per term, the first request at which its running cost is at least each share of its price.

    Costs are added up within days first, so that a busy term is spread over tasks. Returns
    ``subscription_id`` and ``alerts``, with an entry for each level reached.
    """
    c, key = F.col, ["subscription_id", "day"]
    in_day = Window.partitionBy(*key).orderBy("request_time", "ai_request_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = requests.withColumn("day", c("request_time").cast("date"))
    earlier = Window.partitionBy("subscription_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*key).agg(F.sum("cost").alias("spent")).select(
        *key, F.coalesce(F.sum("spent").over(earlier), dec(0)).alias("before"))
    total = (c("before") + F.sum("cost").over(in_day)).cast("decimal(20,5)")
    running = rows.join(days, key).withColumn("accumulated_cost", total)
    first = [F.min(F.when(c("accumulated_cost") * 100 >= c("price") * level, F.struct(
        c("request_time").alias("reached_at"), "ai_request_id", "accumulated_cost"))).alias(f"at_{level}") for level in levels]
    entries = [F.when(c(f"at_{level}").isNotNull(), F.struct(F.lit(level).alias("level_pct"), f"at_{level}.*")) for level in levels]
    return running.groupBy("subscription_id").agg(*first).select("subscription_id", F.array_compact(F.array(*entries)).alias("alerts"))


def alert_batch(store: TableStore, batch: DataFrame, terms: DataFrame, stretches: DataFrame, batch_id: int,
                m: CostModel = DEFAULT_MODEL) -> None:
    """Add a batch of requests to the stored ones and judge the terms it touches again."""
    if committed(store, REQUESTS, batch_id):
        return
    c = F.col
    cost = (dec(m.ai_cost_per_request) + c("context_length").cast("decimal(10,0)") * dec(m.ai_cost_per_char)).cast("decimal(14,5)")
    rows = batch.select("ai_request_id", "user_account_id", "request_time", "context_length").dropDuplicates(["ai_request_id"])
    charged = current_term(rows, "request_time", stretches).select(
        "subscription_id", "price", "ai_request_id", "request_time", cost.alias("cost"), month_of("request_time").alias("month_ref"))
    # A repeat is a copy of its row, so only the months of this batch can hold it already.
    months = [r[0] for r in batch.select(month_of("request_time")).distinct().collect()]
    known = store.read_months(REQUESTS, months)
    if known is not None:
        charged = charged.join(known.select("ai_request_id"), "ai_request_id", "left_anti")
    entries = store.stage_batch_by_month(REQUESTS, charged, str(batch_id))
    if not entries:
        return
    added = store.spark.read.parquet(*[location for _, _, location in entries])
    touched = added.select("subscription_id").distinct()
    covered = F.explode(months_covered(c("plan_start_date"), c("plan_end_date")))
    history = store.read_months(REQUESTS, [r[0] for r in terms.join(touched, "subscription_id").select(covered).distinct().collect()])
    if history is not None:
        added = added.unionByName(history.select(*added.columns).join(touched, "subscription_id", "left_semi"))
    judged = levels_reached(added).withColumn("version", F.lit(batch_id).cast("long"))
    store.commit([*entries, store.stage_batch(ALERTS, judged, str(batch_id))], tag=f"batch:{batch_id}")
    store.merge_batches(ALERTS)


def fee_usage_alerts(store: TableStore) -> DataFrame:
    """The alerts that hold after all requests so far: one row per term and level reached."""
    stored = store.read(ALERTS)
    if stored is None:
        return store.spark.createDataFrame([], "subscription_id bigint, level_pct int, ai_request_id bigint, "
                                               "reached_at timestamp_ntz, accumulated_cost decimal(20,5)")
    latest = stored.groupBy("subscription_id").agg(F.max_by("alerts", "version").alias("alerts"))
    return latest.select("subscription_id", F.explode("alerts").alias("a")).select(
        "subscription_id", "a.level_pct", "a.ai_request_id", "a.reached_at", "a.accumulated_cost")


def start_alert_stream(source: DataFrame, t: Tables, store: TableStore, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps the alerts in ``store`` up to date."""
    terms = priced_terms(t)
    stretches = reliable_checkpoint(held_stretches(terms, ["subscription_id", "price"]))

    def judge(batch: DataFrame, batch_id: int) -> None:
        alert_batch(store, batch, terms, stretches, batch_id)

    writer = source.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stream_fee_usage_alerts(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Stream the delivered AI requests and return the alerts that hold at the end."""
    root, store, source = stream_source(spark, path, "ai_request", "stream-fee-alerts", work)
    start_alert_stream(source, load_tables(spark, path), store, os.path.join(root, "checkpoint")).awaitTermination()
    return fee_usage_alerts(store)
