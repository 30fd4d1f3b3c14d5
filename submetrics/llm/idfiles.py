"""Token-id files: frequency-ranked ids in byte-aligned variable-length codes.

Ids are replaced by their frequency rank in the corpus, so that common tokens have
small numbers. A number takes one to four bytes; its length is stored apart from the
data, four lengths to a control byte. Decoding looks the control bytes up in a table
and gathers the data with array operations.

Blocks of whole documents are the unit of storage. Spark writes them as binary columns,
so the files can lie in any store Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.llm.encoding import binary_column, byte_bpe, close_documents
from submetrics.llm.inputs import read, slices, vocabulary_file
from submetrics.sources.storage import scratch_path

END_OF_DOCUMENT = 2
_LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    codes = ((numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF))
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[:len(codes)] = codes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers behind control and data bytes."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = source[start].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        numbers[longer] |= source[start[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def token_ranking(docs: DataFrame, path: str, text_column: str = "text") -> np.ndarray:
    """All token ids of the vocabulary, most frequent in the whole corpus first, ties by id.

    Each task sends one count per token it met, so the driver gets at most one row per
    entry of the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        total = np.zeros(bpe.size, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                total += np.bincount(bpe.encode(part.column(0))[0], minlength=bpe.size)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met), pa.array(total[met])], names=["token", "n"])

    counted = docs.select(text_column).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    frequency = np.zeros(byte_bpe(path).size, np.int64)
    for token, n in counted.collect():
        frequency[token] = n
    return np.argsort(-frequency, kind="stable").astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, path: str, ranking: np.ndarray, end: int = END_OF_DOCUMENT,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write every document's ids and the ``end`` id, in ascending order of document id.

    A null or empty text is the end id alone; repeated ids stay side by side. ``file``
    numbers the files in id order and ``start`` counts the ids before a block in its file.
    """
    rank_of = np.argsort(ranking).astype(np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        file, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, 1):
                ids, bounds = close_documents(*bpe.encode(part.column(1)), end)
                control, data = encode_numbers(rank_of[ids])
                yield pa.record_batch(
                    [pa.array([file]), pa.array([start]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(bounds)], pa.list_(pa.int64())), pa.array([control], pa.binary()),
                     pa.array([data], pa.binary())], names=["file", "start", "ids", "sizes", "control", "data"])
                start += len(ids)

    rows = docs.select(F.col(id_column).cast("long").alias(id_column), text_column)
    (rows.repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
     .mapInArrow(write, "file long, start long, ids array<long>, sizes array<long>, control binary, data binary")
     .write.option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str, ranking: np.ndarray, id_column: str = "doc_id") -> DataFrame:
    """Decode token files: (id, ``start`` ids before it in the corpus, ``n_tokens``, ``ids`` binary)."""
    blocks = spark.read.parquet(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (blocks.groupBy("file").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                ids, sizes, control, data, first = (batch.column(i)[block].as_py() for i in range(5))
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                tokens = ranking[decode_numbers(control, data, int(bounds[-1]))]
                yield pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(first + bounds[:-1]), pa.array(sizes, pa.int64()),
                     binary_column(tokens, bounds)],
                    names=[id_column, "start", "n_tokens", "ids"])

    located = blocks.join(F.broadcast(files), "file").select(
        "ids", "sizes", "control", "data", (F.col("start") + F.col("file_start")).alias("start"))
    return located.mapInArrow(decode, f"`{id_column}` long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as token files in the shared scratch folder and check what they read back."""
    path, docs = vocabulary or vocabulary_file("byte_bpe_50k.json"), read(spark, folder, "documents")
    ranking, target = token_ranking(docs, path), scratch_path(spark, "token-files")
    write_token_files(docs, target, path, ranking)
    return read_token_files(spark, target, ranking).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) ids_crc32")
