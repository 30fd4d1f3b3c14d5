"""Shared reading rules for the operators of this subpackage."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 8_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, text_column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; one long text stays whole."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_pylist()
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and total + length > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield batch.slice(start)


def size_in_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the frame's size, taken from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
