"""Dated copies of all tables, their faithful reload, and a month-pruned file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.functions import month_of
from submetrics.schema import TABLE_NAMES
from submetrics.sources.tables import Tables, load_tables, table_path


def snapshot_folder(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{stamp}"


def export_snapshot(t: Tables, root: str, stamp: str) -> DataFrame:
    """Copy every table, repeats included, under ``root/stamp``; an existing copy is never overwritten.

    Returns (table_name, row_count) of the copy, read back, in name order.
    """
    folder = snapshot_folder(root, stamp)
    for name in TABLE_NAMES:
        t.get(name).write.mode("errorifexists").parquet(table_path(folder, name))
    copy = load_tables(t.spark, folder)
    counts = [copy.get(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n in TABLE_NAMES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("table_name")


def restore_snapshot(spark: SparkSession, root: str, stamp: str) -> Tables:
    """Reload all tables of a snapshot with their declared schemas."""
    return load_tables(spark, snapshot_folder(root, stamp))


def compare_tables(source: Tables, restored: Tables) -> DataFrame:
    """Per table: restored row count and whether both hold the same rows as a multiset.

    Each distinct row is counted once over both tables, up for the source and down for
    the copy; the tables are equal if every count is zero and columns and types agree.
    """
    parts = []
    for name in TABLE_NAMES:
        a, b = source.get(name), restored.get(name)
        same_schema = [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
        rows = b.withColumn("_side", F.lit(-1))
        if same_schema:
            rows = rows.unionByName(a.withColumn("_side", F.lit(1)))
        per_row = rows.groupBy(*b.columns).agg(F.sum("_side").alias("_surplus"), F.count_if(F.col("_side") < 0).alias("_copies"))
        parts.append(per_row.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
            (F.lit(same_schema) & (F.count_if(F.col("_surplus") != 0) == 0)).alias("identical")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Event time and clustering key of each fact table in the month layout.
MONTH_LAYOUT = {
    "payment": ("payment_date", "subscription_id"),
    "ai_request": ("request_time", "user_account_id"),
    "ad_impression": ("impression_date", "user_account_id"),
    "document_metadata": ("created_date", "user_account_id"),
    "subscription": ("plan_start_date", "user_account_id"),
}


def write_by_month(df: DataFrame, time_col: str, key: str, path: str) -> None:
    """Write ``df`` partitioned by the calendar month of ``time_col``, sorted by key and time.

    Range partitioning on (month, key, time) spreads a large month, or a
    heavy key inside it, over many tasks while keeping each file's rows
    contiguous, so Parquet row-group statistics prune well.
    """
    laid = df.withColumn("month_ref", month_of(time_col))
    (laid.repartitionByRange("month_ref", key, time_col)
     .sortWithinPartitions("month_ref", key, time_col)
     .write.mode("errorifexists").partitionBy("month_ref").parquet(path))


def write_facts_by_month(t: Tables, root: str) -> DataFrame:
    """Lay out the five fact tables by month under ``root`` and count rows per month, read back."""
    counts = []
    for name, (time_col, key) in MONTH_LAYOUT.items():
        path = f"{root.rstrip('/')}/{name}"
        write_by_month(t.get(name), time_col, key, path)
        stored = t.spark.read.parquet(path)
        counts.append(stored.groupBy("month_ref").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "month_ref", "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_month(spark: SparkSession, root: str, table: str, month) -> DataFrame:
    """Rows of one month of a table written by ``write_facts_by_month``; only that folder is read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}").filter(F.col("month_ref") == F.lit(month))
