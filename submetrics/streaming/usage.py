"""Continuous per-user-month totals and event quarantine with Structured Streaming.

Rows are read as a file stream.  Each micro-batch is reduced to per-key
deltas (a map-side combined aggregate, so a hot account costs one row per
task) and merged into a result table kept in a ``TableStore``: only the
months the batch touches are rewritten, as new folders published by one
manifest commit tagged with the batch id.  Late rows simply update older
months.  Spark's checkpoint replays an unfinished batch with the same id
after a restart; a batch whose id is already committed is skipped, so rows
are never lost or counted twice.  No streaming state store is needed: the
result table is the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.functions import month_of
from submetrics.model import DEFAULT_MODEL, CostModel
from submetrics.operators.profitability import ad_revenue, ai_cost
from submetrics.schema import SCHEMAS
from submetrics.sources.storage import scratch_path
from submetrics.sources.store import TableStore
from submetrics.sources.tables import table_path

KEY = ["user_account_id", "month_ref"]


def read_stream(spark: SparkSession, location: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, read with the declared schema.

    A batch takes all files that have arrived, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def committed(store: TableStore, table: str, batch_id: int) -> bool:
    """Whether a table already holds this batch or a later one."""
    tag = store.last_tag(table)
    return tag is not None and tag.startswith("batch:") and int(tag.split(":", 1)[1]) >= batch_id


def merge_monthly_totals(store: TableStore, table: str, deltas: DataFrame, batch_id: int) -> None:
    """Add per-(user, month) deltas into the stored totals; a committed batch id is skipped."""
    if committed(store, table, batch_id):
        return
    months = [r[0] for r in deltas.select("month_ref").distinct().collect()]
    if not months:
        return
    measures = [c for c in deltas.columns if c not in KEY]
    # Only the months this batch touches are read and rewritten.
    current = store.read_months(table, months)
    combined = deltas
    if current is not None:
        combined = current.select(*KEY, *measures).unionByName(deltas)
    # Grouping treats a NULL user as one key, as the totals require.
    merged = combined.groupBy(*KEY).agg(*[F.sum(c).cast("long").alias(c) for c in measures])
    store.commit(store.stage_months(table, merged, months=months), tag=f"batch:{batch_id}")


def ai_request_deltas(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("user_account_id", month_of("request_time").alias("month_ref"))
            .agg(F.count(F.lit(1)).alias("total_requests"),
                 F.sum(F.col("context_length").cast("long")).alias("total_context_length")))


def ad_event_deltas(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("user_account_id", month_of("impression_date").alias("month_ref"))
            .agg(F.count_if(F.col("event_type") == "impression").alias("impressions")))


def ai_cost_totals(store: TableStore, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    """The maintained AI totals with the cost rounded once per user-month."""
    df = store.read("ai_cost_by_user_month")
    if df is None:
        return store.spark.createDataFrame(
            [], "user_account_id bigint, month_ref date, total_requests bigint, total_context_length bigint, "
                "estimated_ai_cost decimal(12,4)")
    return df.select(*KEY, "total_requests", "total_context_length",
                     ai_cost(F.col("total_requests"), F.col("total_context_length"), m).alias("estimated_ai_cost"))


def ad_revenue_totals(store: TableStore, m: CostModel = DEFAULT_MODEL) -> DataFrame:
    df = store.read("ad_revenue_by_user_month")
    if df is None:
        return store.spark.createDataFrame(
            [], "user_account_id bigint, month_ref date, impressions bigint, estimated_ad_revenue decimal(20,4)")
    return df.select(*KEY, "impressions", ad_revenue(F.col("impressions"), m).alias("estimated_ad_revenue"))


def start_monthly_stream(source: DataFrame, store: TableStore, table: str, deltas, checkpoint: str,
                         available_now: bool = True):
    """Start the stream that keeps ``table`` in ``store`` up to date."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_monthly_totals(store, table, deltas(batch), batch_id)

    writer = source.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantine_batch(store: TableStore, batch: DataFrame, users: DataFrame, batch_id: int) -> None:
    """Split one batch of ad events into clean events (each id once) and reasons."""
    if committed(store, "clean_ad_impression", batch_id):
        return
    c = F.col
    ids = batch.select("user_account_id").distinct().filter(c("user_account_id").isNotNull())
    known = ids.join(users, "user_account_id", "left_semi").withColumn("_known", F.lit(True))
    tagged = batch.join(known, "user_account_id", "left")
    reasons = F.array_compact(F.array(
        F.when(c("user_account_id").isNull(), F.lit("null_user")),
        F.when(c("user_account_id").isNotNull() & c("_known").isNull(), F.lit("unknown_user")),
        F.when(~c("event_type").isin("impression", "click") | c("event_type").isNull(), F.lit("bad_event_type"))))
    tagged = (tagged.withColumn("reasons", reasons).drop("_known")
              .withColumn("month_ref", month_of("impression_date")).persist())
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons").dropDuplicates(["ad_impression_id"])
    bad = tagged.select("ad_impression_id", "month_ref", F.explode("reasons").alias("reason")).distinct()
    # A repeat is a whole-row copy, so it falls in its original's month: the ids
    # already written are looked up in the months this batch touches only. Events
    # without a time have a part of their own, which counts as a month here.
    months = [r[0] for r in tagged.select("month_ref").distinct().collect()]
    stored_clean = store.read_months("clean_ad_impression", months)
    if stored_clean is not None:
        clean = clean.join(stored_clean.select("ad_impression_id"), "ad_impression_id", "left_anti")
    stored_bad = store.read_months("quarantine_ad_impression", months)
    if stored_bad is not None:
        bad = bad.join(stored_bad.select("ad_impression_id", "reason"), ["ad_impression_id", "reason"], "left_anti")
    entries = (store.stage_batch_by_month("clean_ad_impression", clean, str(batch_id))
               + store.stage_batch_by_month("quarantine_ad_impression", bad, str(batch_id)))
    store.commit(entries, tag=f"batch:{batch_id}")
    tagged.unpersist()


def start_quarantine_stream(source: DataFrame, users: DataFrame, store: TableStore, checkpoint: str,
                            available_now: bool = True):
    """Start the quarantine stream; returns the query and the persisted account lookup.

    The lookup of account ids is kept for the life of the stream; unpersist it
    once the query has stopped.
    """
    lookup = users.select("user_account_id").distinct().persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine_batch(store, batch, lookup, batch_id)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), lookup


def quarantined(store: TableStore) -> DataFrame:
    """The final quarantine: one row per event id and reason."""
    df = store.read("quarantine_ad_impression")
    if df is None:
        return store.spark.createDataFrame([], "ad_impression_id bigint, reason string")
    return df.select("ad_impression_id", "reason").distinct()


def clean_events(store: TableStore) -> DataFrame | None:
    """The clean ad events written so far, each id once."""
    df = store.read("clean_ad_impression")
    return None if df is None else df.select("ad_impression_id", "user_account_id", "event_type",
                                             "impression_date")


# -- jobs over a folder of delivered tables ---------------------------------------------


def stream_location(path: str, table: str) -> str:
    """A glob matching a table stored as one Parquet file or as a folder of files, and nothing else.

    A file stream source watches folders or globs, not single files.
    """
    return f"{table_path(path, table)[:-1]}[t]"


def stream_source(spark: SparkSession, path: str, table: str, purpose: str, work: str | None):
    """A stream's working folder, its store and a delivered table as its source."""
    root = work or scratch_path(spark, purpose)
    source = read_stream(spark, stream_location(path, table), table)
    return root, TableStore(spark, os.path.join(root, "store")), source


def run_stream_ai_cost_by_user_month(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Stream the delivered AI requests into monthly totals and return the final state."""
    root, store, source = stream_source(spark, path, "ai_request", "stream-ai-cost", work)
    start_monthly_stream(source, store, "ai_cost_by_user_month", ai_request_deltas,
                         os.path.join(root, "checkpoint")).awaitTermination()
    return ai_cost_totals(store)


def run_stream_ad_revenue_by_user_month(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Stream the delivered ad events into monthly totals and return the final state."""
    root, store, source = stream_source(spark, path, "ad_impression", "stream-ad-revenue", work)
    start_monthly_stream(source, store, "ad_revenue_by_user_month", ad_event_deltas,
                         os.path.join(root, "checkpoint")).awaitTermination()
    return ad_revenue_totals(store)


def run_stream_event_quarantine(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Stream the delivered ad events through validation and return the quarantine."""
    from submetrics.sources.tables import read_table
    root, store, source = stream_source(spark, path, "ad_impression", "stream-quarantine", work)
    users = read_table(spark, path, "user_account")
    query, lookup = start_quarantine_stream(source, users, store, os.path.join(root, "checkpoint"))
    try:
        query.awaitTermination()
    finally:
        lookup.unpersist()
    return quarantined(store)

