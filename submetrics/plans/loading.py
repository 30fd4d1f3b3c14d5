"""Load tables as a database with constraints would: row by row, keeping the first of those that clash.

Most rows clash with nobody and are settled in one pass. Only rows that share a unique
value go through rounds: in each, a row that comes first for all of its values is stored,
and the rows it clashes with are refused. That gives what inserting one row at a time
gives, without doing so.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from submetrics.operators import contracts as ct
from submetrics.plans.commands import QUARANTINE, TABLES_AT_ONCE
from submetrics.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from submetrics.sources.storage import reliable_checkpoint, scratch_path
from submetrics.sources.store import TableStore
from submetrics.sources.tables import Tables, load_tables

#: Parents come before the tables that refer to them.
LOAD_ORDER = ("plan", "plan_price", "feature", "plan_feature", "user_account", "subscription", "payment",
              "document_setting", "document_metadata", "ai_request", "ad_impression")


def _place(table: str) -> Column:
    """A row's turn to enter its table."""
    return F.struct(*PRIMARY_KEYS[table], F.xxhash64(*SCHEMAS[table].names).alias("row"))


def _claims(rows: DataFrame, table: str) -> DataFrame:
    """A row (place, rule, value) for each unique value of each row."""
    unique = [rule for rule in ct.key_rules() if rule.table == table and not rule.parent]
    values = [F.when(rule.value.isNotNull(), F.struct(F.lit(rule.name).alias("rule"), rule.value.cast("string").alias("value"))) for rule in unique]
    return rows.select(_place(table).alias("place"), F.explode(F.array_compact(F.array(*values))).alias("claim")).select("place", "claim.*")


def first_come(claims: DataFrame) -> DataFrame:
    """The places of the rows that are stored if rows enter in order and none may repeat a stored value."""
    value = ["rule", "value"]
    claims = reliable_checkpoint(claims)
    stored = claims.select("place").limit(0)
    while not claims.isEmpty():
        first = claims.groupBy(*value).agg(F.min("place").alias("first"))
        winners = reliable_checkpoint(claims.join(first, value).groupBy("place").agg(F.every(F.col("place") == F.col("first")).alias("wins"))
                                      .filter("wins").select("place"))
        taken = claims.join(winners, "place", "left_semi").select(*value)
        settled = claims.join(taken, value, "left_semi").select("place").distinct()
        claims = reliable_checkpoint(claims.join(settled, "place", "left_anti"))
        stored = stored.union(winners)
    return stored


def _state() -> Column:
    """Whether a row is stored, waits for others with its unique values, lacks only a parent, or is refused."""
    reasons = F.col("reasons")
    foreign = F.exists(reasons, lambda r: r.startswith("foreign_key:"))
    alone = F.exists(reasons, lambda r: ~(r.startswith("foreign_key:") | r.startswith("unique:")
                                         | r.isin("primary_key", ct.PARTIAL_UNIQUE_RULE)))
    return F.when(F.size(reasons) == 0, "stored").when(alone, "refused").when(foreign, "parentless").otherwise("shared")


def _load_table(rows: DataFrame, name: str, parents: dict[str, DataFrame], store: TableStore) -> tuple[DataFrame, list[str], tuple]:
    """Write the rows of one table that may be stored; returns them, where they are, and the table's counts."""
    schema, location = SCHEMAS[name], store.new_location(name)
    ct.annotate({**parents, name: rows.distinct()}, name).withColumn("_state", _state()).write.partitionBy("_state").parquet(location)
    judged = store.spark.read.schema(StructType([*QUARANTINE[name].fields, StructField("_state", StringType())])).parquet(location)
    counts = {r["_state"]: r["count"] for r in judged.groupBy("_state").count().collect()}
    parts = [f"{location}/_state=stored"] if counts.get("stored") else []
    orphans = counts.get("parentless", 0)
    if counts.get("shared"):
        shared = judged.filter("_state = 'shared'").select(*schema.names)
        winners = first_come(_claims(shared, name))
        parts.append(store.new_location(name))
        shared.withColumn("place", _place(name)).join(winners, "place", "left_semi").select(*schema.names).write.parquet(parts[-1])
        if orphans:
            # One that also repeats a value stored before it is not refused for its parent alone.
            held = _claims(shared, name).join(winners, "place", "left_semi").withColumnRenamed("place", "earlier")
            orphans -= (_claims(judged.filter("_state = 'parentless'"), name).join(held, ["rule", "value"])
                        .filter("earlier < place").select("place").distinct().count())
    if not parts:
        parts.append(store.new_location(name))
        store.spark.createDataFrame([], schema).write.parquet(parts[0])
    frame = store.spark.read.schema(schema).parquet(*parts)
    stored = frame.count()
    return frame, parts, (stored, sum(counts.values()) - stored, orphans)


def load_consistent_tables(t: Tables, store: TableStore) -> DataFrame:
    """Store the rows that satisfy all constraints together, and count those refused per table.

    Rows enter by primary key, tables in ``LOAD_ORDER``; whole-row repeats collapse first.
    A refused row blocks nothing: its unique values stay free. All tables are published in
    one step. ``parentless_rows`` are refused only because the row they refer to is not stored.
    """
    frames, entries, report, current = {}, [], {}, store.current()

    def load(name: str, parents: dict[str, DataFrame]) -> None:
        frames[name], parts, report[name] = _load_table(t.get(name), name, parents, store)
        published = {f"batch=load-{i}" if i else "": part for i, part in enumerate(parts)}
        entries.extend((name, part, where) for part, where in published.items())
        entries.extend((name, r.part, None) for r in current if r.table_name == name and r.location and r.part not in published)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        while waiting := [name for name in LOAD_ORDER if name not in frames]:
            # All tables whose parents are stored are loaded side by side.
            ready = [name for name in waiting if not any(
                child == name and parent in waiting for child, _, parent, _ in FOREIGN_KEYS)]
            list(pool.map(load, ready, [dict(frames)] * len(ready)))
    store.commit(entries, tag="load")
    return t.spark.createDataFrame([(name, *report[name]) for name in LOAD_ORDER],
                                   "table_name string, stored_rows bigint, refused_rows bigint, parentless_rows bigint")


def run_load_consistent_tables(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    return load_consistent_tables(load_tables(spark, path), TableStore(spark, store or scratch_path(spark, "consistent-tables")))
