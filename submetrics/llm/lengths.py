"""Exact histogram of encoded lengths, and the totals it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.llm.encoding import encode_texts
from submetrics.llm.inputs import read, vocabulary_file
from submetrics.sources.storage import reliable_checkpoint

BAND = 1024
#: Common context limits, 512 to 1,048,576 tokens.
CONTEXT_LIMITS = tuple(1 << n for n in range(9, 21))


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """Number of rows per length; null lengths count as 0."""
    return (lengths.groupBy(F.coalesce(F.col(column), F.lit(0)).cast("long").alias("length"))
            .agg(F.count("*").alias("n_docs")))


def limit_totals(histogram: DataFrame, limits: Iterable[int] = ()) -> DataFrame:
    """What each context limit keeps, for every length that occurs and for the given ``limits``.

    A given limit may lie between two lengths or above all of them. Columns: ``length``
    (the limit), ``n_docs`` of exactly that length, ``docs_at_least`` and
    ``tokens_at_least`` (suffix sums), ``truncated_tokens`` (tokens left when every
    document is cut at the limit), ``total_tokens`` and ``quantile`` (share of
    documents no longer than the limit). An empty histogram gives no rows.

    Suffix sums run within bands of 1,024 lengths; one row per band carries the sums
    of the bands above, so no task sees the whole histogram.
    """
    if limits := [(int(limit), 0) for limit in limits]:
        # A limit is a length that no document adds to, so the suffix sums answer it like any other.
        asked = histogram.sparkSession.createDataFrame(limits, "length long, n_docs long")
        histogram = (histogram.select("length", "n_docs").unionByName(asked)
                     .groupBy("length").agg(F.sum("n_docs").alias("n_docs")))
    histogram = reliable_checkpoint(histogram)
    rows = histogram.withColumn("band", F.floor(F.col("length") / BAND))
    tokens = F.col("length") * F.col("n_docs")
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = (rows.groupBy("band").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
             .select("band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("docs_above"),
                     F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                     F.sum("d").over(everywhere).alias("all_docs"),
                     F.sum("t").over(everywhere).alias("total_tokens")))
    within = Window.partitionBy("band").orderBy(F.desc("length"))
    return (rows.join(bands.where("all_docs > 0"), "band")
            .withColumn("docs_at_least", F.col("docs_above") + F.sum("n_docs").over(within))
            .withColumn("tokens_at_least", F.col("tokens_above") + F.sum(tokens).over(within))
            .select("length", "n_docs", "docs_at_least", "tokens_at_least",
                    (F.col("total_tokens") - F.col("tokens_at_least") + F.col("length") * F.col("docs_at_least"))
                    .alias("truncated_tokens"),
                    "total_tokens",
                    ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs"))
                    .alias("quantile")))


def totals_at(histogram: DataFrame, limits: Iterable[int]) -> DataFrame:
    """The row of ``limit_totals`` for each of any ``limits``; its stored result serves as the histogram too."""
    limits = list(limits)
    return limit_totals(histogram, limits).where(F.col("length").isin(limits))


def run_limit_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Document and token totals of the corpus for every length that occurs and the common context limits."""
    encoded = encode_texts(read(spark, folder, "documents"), vocabulary or vocabulary_file("byte_bpe_50k.json"))
    return limit_totals(length_histogram(encoded.selectExpr("octet_length(ids) div 4 n_tokens")), CONTEXT_LIMITS)
