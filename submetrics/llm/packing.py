"""Best-fit-decreasing packing of token sequences into fixed-size training sequences.

Documents of equal length are interchangeable, so the packing is decided on the exact
histogram of piece lengths: at most ``capacity`` numbers, whatever the size of the
corpus. A segment tree over remaining capacities finds the tightest open sequence for
a length in logarithmic time. Once it holds a piece, it is tighter than the others, so it
takes as many pieces of that length as it can before the next one; equally tight sequences
are filled in one step. The result is a short list of runs, which the tasks look up to
place each piece.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.llm.encoding import binary_column, byte_bpe, close_documents
from submetrics.llm.inputs import read, slices, vocabulary_file
from submetrics.sources.storage import reliable_checkpoint

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
RANK_BUCKETS = 4096


class OpenSequences:
    """Open sequences grouped by remaining capacity, with a segment tree over the groups."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.groups = [deque() for _ in range(capacity + 1)]

    def _mark(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.any_open[node] = bool(self.groups[remaining])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, remaining: int, first: int, count: int) -> None:
        self.groups[remaining].append((first, count))
        self._mark(remaining)

    def take(self, remaining: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences with this remaining capacity, as (first id, count)."""
        first, count = self.groups[remaining].popleft()
        taken = min(most, count)
        if taken < count:
            self.groups[remaining].appendleft((first + taken, count - taken))
        self._mark(remaining)
        return first, taken

    def tightest(self, length: int) -> int | None:
        """Smallest remaining capacity of at least ``length`` that an open sequence has."""
        node = self.leaves + length
        if self.any_open[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.any_open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.any_open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of every length, longest first, each in its tightest fit.

    Returns rows (length, first rank, first sequence, offset): pieces of that length
    from that rank on go to consecutive sequences from the first one on, at the offset.
    """
    open_sequences, runs, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            remaining = open_sequences.tightest(length)
            fit = (remaining or capacity) // length
            if remaining is None:
                remaining, first, count = capacity, opened, -(-left // fit)
                opened += count
            else:
                first, count = open_sequences.take(remaining, -(-left // fit))
            # All are filled, but for the last one if the pieces run out.
            full = min(count, left // fit)
            for some, pieces in ((full, fit), (count - full, left % fit)):
                if not some:
                    continue
                for k in range(pieces):
                    runs.append((length, rank, first, capacity - remaining + k * length))
                    rank += some
                open_sequences.add(remaining - pieces * length, first, some)
                first, left = first + some, left - some * pieces
    return np.array(runs, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, order_by: list[str], length_column: str = "length",
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order_by`` names columns that identify a piece; rows equal in them get distinct
    places in any order. All other columns are kept; columns that already have the
    result's names are replaced, and columns named ``_bucket``, ``_n``, ``_start`` or
    ``_rank`` are dropped. Pieces of a null length or none are left out, and a
    longer piece is an error. An empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "_bucket", "_n", "_start", "_rank").where(F.col(length_column) > 0)
    pieces = reliable_checkpoint(
        pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(RANK_BUCKETS)).cast("int")))
    sizes = pieces.groupBy(length_column, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(length_column).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(length_column, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    counts = {row[0]: row[1] for row in pieces.groupBy(length_column).count().collect()}
    if counts and max(counts) > capacity:
        raise ValueError(f"a piece has {max(counts)} tokens; a sequence holds {capacity}")
    runs = plan_runs(counts, capacity)
    shift = 1 << 40
    keys = runs[:, 0] * shift + runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    within = Window.partitionBy(length_column, "_bucket").orderBy(*order_by)
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(starts, [length_column, "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_start")))
    kept = [c for c in pieces.columns if c != "_bucket"]
    ranked = ranked.select(*kept, "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(kept.index(length_column)).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column(len(kept)).to_numpy(zero_copy_only=False)
            run = runs[np.searchsorted(keys, length * shift + rank, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.record_batch(columns, names=[*kept, "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def cut_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode documents, close each with the ``end`` id and cut those longer than ``capacity``.

    Columns: id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (binary, little-endian unsigned 32-bit). The first piece takes the remainder, so
    that all later ones fill a sequence. A null or empty text is the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for part in slices(batch, 1):
                ids, bounds = close_documents(*bpe.encode(part.column(1)), end)
                total = np.diff(bounds)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = (total - 1) % capacity + 1
                start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[row])
                yield pa.record_batch(
                    [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), binary_column(ids, np.concatenate([[0], np.cumsum(length)]))],
                    names=[id_column, "piece", "start", "length", "ids"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(cut, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, "
                                "piece int, start long, length long, ids binary")


def run_pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Place every document's pieces in training sequences of at most 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), vocabulary)


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The placement of all pieces, with a checksum of the ids in place of the ids themselves."""
    pieces = cut_documents(docs, vocabulary or vocabulary_file("byte_bpe_50k.json"))
    return pack(pieces.selectExpr("doc_id", "piece", "start", "length", "crc32(ids) ids_crc32"),
                ["doc_id", "piece", "ids_crc32"])
