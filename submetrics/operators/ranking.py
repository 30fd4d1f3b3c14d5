"""Global numbering and exact quantiles without gathering rows on one machine.

``global_row_number`` numbers rows 1..N in a total order: the rows are
range-partitioned on the order and sorted within each partition, each
partition's row count is taken (one small row per partition), and every row
gets its partition's offset plus its position inside the partition.  Only the
per-partition counts, bounded by the partition count, are broadcast.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from submetrics.sources.storage import reliable_checkpoint

#: Parts into which a range of values is cut when a quantile is searched.
CELLS = 1024

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with a dense 1..N ``name`` column following ``order``.

    Rows that tie on the whole order may be numbered in either order among
    themselves.  The ordered rows are checkpointed, so a rerun stage sees the
    same partitions and the numbering stays stable.
    """
    spark = df.sparkSession
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the running total is computed over a bounded frame.
    offsets = counts.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_pid", "_pos", "_offset")


def quantile_ranks(n: int, quantiles) -> dict:
    """Rank of the smallest value with at least q*N values at or below it; q = 0 is the minimum."""
    ranks = {}
    for q in quantiles:
        k = math.ceil(Decimal(str(q)) * n)
        ranks[q] = max(1, min(n, k)) if n else None
    return ranks


def exact_quantiles(values: DataFrame, metric_cols: list[str], quantiles) -> DataFrame:
    """Rows (metric, quantile, value) with exact discrete quantiles of whole-number metric columns.

    Values are selected by counting: the range that holds a wanted rank is cut into equal
    cells, the rows of each cell are counted, and the cell with the rank is cut again
    until one value is left. All metrics and ranks share each pass, nothing is sorted, and
    a pass sends at most ``CELLS`` counts per range to the driver. NULLs rank lowest.
    ``values`` is read once per pass (a thousandfold narrower each time), so store it
    first if it is costly.
    """
    bounds = values.agg(F.count(F.lit(1)).alias("n"), *[
        part for m in metric_cols for part in (F.count(m).alias(f"n_{m}"), F.min(m).alias(f"low_{m}"), F.max(m).alias(f"high_{m}"))]).first()
    ranks = quantile_ranks(bounds["n"], quantiles)
    # The range that holds the value of each rank, and the value's rank within it.
    search = {}
    for metric in metric_cols:
        nulls = bounds["n"] - bounds[f"n_{metric}"]
        for rank in {r for r in ranks.values() if r is not None and r > nulls}:
            search[metric, rank] = (bounds[f"low_{metric}"], bounds[f"high_{metric}"], rank - nulls)
    while ranges := sorted({(metric, low, high) for (metric, _), (low, high, _) in search.items() if low < high}):
        width = {span: -(-(span[2] - span[1] + 1) // CELLS) for span in ranges}
        cells = []
        for metric in dict.fromkeys(span[0] for span in ranges):
            cell = F.lit(None)
            for i, span in enumerate(ranges):
                if span[0] == metric:
                    place = F.expr(f"(`{metric}` - {span[1]}L) div {width[span]}L")
                    cell = F.when(F.col(metric).between(span[1], span[2]), F.struct(F.lit(i).alias("range"), place.alias("cell"))).otherwise(cell)
            cells.append(cell)
        counted = (values.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.range", "c.cell")
                   .count().orderBy("range", "cell").collect())
        for (metric, rank), (low, high, within) in search.items():
            if low == high:
                continue
            span = (metric, low, high)
            for row in counted:
                if row["range"] == ranges.index(span):
                    if within <= row["count"]:
                        low += row["cell"] * width[span]
                        search[metric, rank] = (low, min(high, low + width[span] - 1), within)
                        break
                    within -= row["count"]
    found = [(metric, float(q), search.get((metric, ranks[q]), (None,))[0]) for metric in metric_cols for q in quantiles]
    return values.sparkSession.createDataFrame(found, "metric string, quantile double, value bigint")
