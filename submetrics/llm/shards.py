"""Balanced sharding by vector bin packing over bytes, tokens and rows.

Equal texts form a group and stay together. Small groups are gathered into items by a
hash of their text, a large group is an item of its own, and only a group too large for
a shard is divided. Each item goes to the shard where the dot product of its sizes with
the shard's residual capacity is highest. The number of items depends on the number of
shards, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.llm.encoding import byte_bpe
from submetrics.llm.inputs import read, slices, vocabulary_file
from submetrics.sources.storage import reliable_checkpoint

SHARDS = 24
ROW_OVERHEAD = 8
ITEMS_PER_SHARD = 1000


def place_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item: largest in the first dimension first, to the highest dot product with what is still free.

    ``sizes`` has one row per item and one column per dimension, the first being the
    one to keep nearly equal. Among the shards that can still take the item within
    their even share of that dimension, the dot product decides; when none can, the
    item goes where most of it is free.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    free = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share[:, 0], kind="stable"):
        need = share[item]
        fits = free[:, 0] >= need[0]
        score = np.where(fits, free @ need, -np.inf) if fits.any() else free[:, 0]
        placed[item] = shard = int(np.argmax(score))
        free[shard] -= need
    return placed


def measure(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes, tokens and checksum of every text: (id, size, tokens, text_crc32, text_hash).

    ``size`` is the UTF-8 length plus 8 bytes of row overhead; a null text has no bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for part in slices(batch, 1):
                tokens = np.diff(bpe.encode(part.column(1))[1])
                yield pa.record_batch([part.column(0), pa.array(tokens), *part.columns[2:]],
                                      names=[id_column, "tokens", "size", "text_crc32", "text_hash"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(id_column, text.alias("_text"),
                       (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(count, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, "
                                  "tokens long, size long, text_crc32 long, text_hash long")


def assign_shards(measured: DataFrame, shards: int = SHARDS, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to measured rows.

    Shards get nearly equal ``size``; tokens and rows are balanced as far as that
    allows. Equal texts share a shard unless they exceed its even share. Repeated rows
    get slots of their own. An empty input gives no rows.
    """
    rows = reliable_checkpoint(measured)
    bins = shards * ITEMS_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, total // bins)
    # Fewer than a quarter as many groups as bins can exceed four times a bin's even share.
    large = (rows.groupBy("text_hash").agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
             .where(F.col("_size") > 4 * share)
             .select("text_hash", F.least(F.ceil(F.col("_size") / share), "_rows").alias("_parts"),
                     (F.col("_size") * shards > total).alias("_divided")))
    # Rows of a large group are numbered in parts, so that no task gets all of them.
    row_hash = F.xxhash64(F.col(id_column), F.col("text_hash"), F.lit(7))
    rows = rows.join(F.broadcast(large), "text_hash", "left").select(
        *measured.columns, F.col("_parts").isNotNull().alias("_large"), F.coalesce("_divided", F.lit(False)).alias("_divided"),
        F.when(F.col("_parts").isNull(), F.pmod("text_hash", F.lit(bins))).otherwise(F.col("text_hash")).alias("_item"),
        F.pmod(row_hash, F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"))

    # About 30,000 items in at most 55,000 parts for 24 shards.
    part = ["_large", "_item", "_part"]
    parts = (rows.groupBy(*part, "_divided").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
             .orderBy(*part).toPandas())
    parts["item"] = parts.groupby(["_large", "_item", parts["_part"].where(parts["_divided"], 0)]).ngroup()
    shard_of = place_items(parts.groupby("item")[["size", "tokens", "rows"]].sum().to_numpy(float), shards)
    parts["shard"] = shard_of[parts["item"]]
    parts["first_slot"] = parts.groupby("shard")["rows"].cumsum() - parts["rows"]
    plan = rows.sparkSession.createDataFrame(
        parts[[*part, "shard", "first_slot"]].astype(object).to_numpy().tolist(),
        "_large boolean, _item long, _part int, shard int, first_slot long")
    within = Window.partitionBy(*part).orderBy(id_column, "text_hash")
    return (rows.withColumn("_row", F.row_number().over(within) - 1).join(F.broadcast(plan), part)
            .withColumn("slot", F.col("first_slot") + F.col("_row"))
            .drop(*part, "_divided", "_row", "first_slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, id_column: str = "doc_id") -> None:
    """Write whole documents as one folder per shard, each in slot order within its files.

    The ids must be unique; the target folder must not exist yet.
    """
    rows = docs.drop("shard", "slot").join(assigned.select(id_column, "shard", "slot"), id_column)
    rows.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(folder)


def run_shard_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes."""
    path = vocabulary or vocabulary_file("byte_bpe_50k.json")
    return assign_shards(measure(read(spark, folder, "documents"), path)).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' law", "shard", "slot", "cast(null as int) grown_shard",
        "tokens")
