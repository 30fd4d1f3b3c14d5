"""Clean a document corpus and pack it into training sequences.

Each stage takes what the one before it kept: quality rules, a learned quality
classifier, one document per group of near duplicates, and packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.llm import classifier, jaccard, packing, quality
from submetrics.llm.bitmaps import keep_marked
from submetrics.llm.inputs import read, vocabulary_file
from submetrics.sources.storage import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and the tokeniser-fertility bands."""
    return quality.keep_good(docs, vocabulary_file("piece_bpe_32k.model"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good text; labels come from the corpus folder."""
    model = classifier.fit_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return classifier.keep_scored(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group of near duplicates: the one with the smallest id.

    A row without an id counts like any other, but comes after those with one. Of rows
    that repeat an id in a group, one stays; texts that are not alike stay even under one id.
    """
    # Ids can be missing or repeated, so each row gets a key, stored so that every reader sees the same.
    target, key = scratch_path(spark, "keyed-documents"), "_row"
    while key in map(str.lower, docs.columns):
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(target)
    keyed = spark.read.parquet(target)
    groups = jaccard.similar_texts(keyed, key).select(key, "component_id")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("best")
    first = keyed.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(best)
    # These keys are dense, so the texts need no shuffle.
    return keep_marked(keyed, F.col(key), first.select(f"best.{key}")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("n-gram Jaccard join", near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        target = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
