"""How late events arrive, and what a monthly report misses by closing early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from submetrics.functions import month_of
from submetrics.sources.tables import Tables

SOURCES = (("ai_request", "ai_request_id", "request_time"), ("ad_impression", "ad_impression_id", "impression_date"))

#: More rows make more tasks, not larger ones.
ROWS_PER_TASK = 1_000_000


def late_arrival_profile(t: Tables, close_after=(0, 3, 7, 14, 30)) -> DataFrame:
    """Events per source and month that a report closed some days after the month's end misses.

    Each event id counts once. Events without a known arrival are counted apart and are
    never missed.
    """
    c = F.col
    frames = []
    for source, key, time in SOURCES:
        events, arrivals = t.get(source), t.get(f"{source}_arrival").filter(c(key).isNotNull())
        rows = events.select(key, c(time).alias("time"), F.lit(True).alias("is_event")).unionByName(
            arrivals.select(key, "arrival_time"), allowMissingColumns=True)
        # Nearly every id is new, so counting before the shuffle would hold all ids of a file part in memory.
        parts = (events.count() + arrivals.count()) // ROWS_PER_TASK + 1
        known = rows.repartition(parts, key).groupBy(key).agg(
            F.min("time").alias("time"), F.min("arrival_time").alias("arrival_time"), F.max("is_event").alias("is_event"))
        frames.append(known.filter("is_event").select(
            F.lit(source).alias("source"), month_of("time").alias("month_ref"), "arrival_time"))
    next_month = F.add_months("month_ref", 1)
    late = [F.count_if(c("arrival_time") >= F.date_add(next_month, days).cast(T.TimestampNTZType())).alias(f"late_{days}")
            for days in close_after]
    monthly = frames[0].unionByName(frames[1]).groupBy("source", "month_ref").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(c("arrival_time").isNull()).alias("unknown_events"), *late)
    closings = F.explode(F.array(*[F.struct(F.lit(days).alias("close_after_days"), c(f"late_{days}").alias("missed_events"))
                                   for days in close_after]))
    known = c("events") - c("unknown_events")
    return monthly.select("source", "month_ref", "events", "unknown_events", closings.alias("k")).select(
        "source", "month_ref", "k.close_after_days", "events", "k.missed_events", "unknown_events",
        F.when(known > 0, c("k.missed_events") / known).alias("missed_share"))
