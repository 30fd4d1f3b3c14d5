"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, the graph is cut into
balanced parts that keep neighbours together, and a small network learns to tell a
vector's part. Every vector is filed under its most probable part; a query visits its
several most probable parts, and their vectors are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from submetrics.llm.inputs import read
from submetrics.sources.storage import reliable_checkpoint

#: Vectors used for learning the partitions; every vector is indexed and searched.
SAMPLE = 12_000
PARTS = 24
GRAPH_NEIGHBOURS = 12
HIDDEN = 96
#: Vectors of the sample kept out of learning, to find how many parts a query must visit.
HELD_OUT = 1_000
RECALL = 0.94
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Row numbers of each vector's nearest others by inner product, in blocks of rows."""
    found = []
    for start in range(0, len(vectors), 256):
        scores = vectors[start:start + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours].copy())
    return np.concatenate(found)


def partition_graph(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size that keep linked rows together.

    The first cut halves the rows again and again along the direction in which they
    spread most. Then rows move, in rounds, to the part that holds most of their
    neighbours, the most eager first, as long as that part has room.
    """
    rows, room = len(graph), int(np.ceil(1.1 * len(graph) / parts))
    part, pieces = np.zeros(rows, np.int64), [(np.arange(rows), 0, parts)]
    while pieces:
        members, first, count = pieces.pop()
        if count == 1 or not len(members):
            part[members] = first
            continue
        centred = vectors[members] - vectors[members].mean(axis=0)
        direction = centred[0] + 1e-6
        for _ in range(10):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) + 1e-12
        order, half = np.argsort(centred @ direction, kind="stable"), len(members) * (count // 2) // count
        pieces += [(members[order[:half]], first, count // 2), (members[order[half:]], first + count // 2, count - count // 2)]
    linked = np.concatenate([np.stack([np.repeat(np.arange(rows), graph.shape[1]), graph.ravel()]),
                             np.stack([graph.ravel(), np.repeat(np.arange(rows), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        votes = np.bincount(linked[0] * parts + part[linked[1]], minlength=rows * parts).reshape(rows, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(rows), best] - votes[np.arange(rows), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives the log-odds of each part for a vector."""

    scale: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum(vectors.astype(np.float32) * self.scale @ first + first_bias, 0) @ second + second_bias


def learn_router(vectors: np.ndarray, parts: int = PARTS, seed: int = 0, epochs: int = 30) -> Router:
    """Partition a sample's neighbour graph and learn to predict where a vector's neighbours lie."""
    rng = np.random.default_rng(seed)
    parts = max(1, min(parts, len(vectors) // 50))
    scale = float(1 / (np.sqrt((vectors ** 2).mean()) + 1e-12))
    neighbours = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    inputs, width = (vectors * scale).astype(np.float32), vectors.shape[1]
    layers = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
              rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)).astype(np.float32), np.zeros(parts, np.float32)]
    if parts == 1:
        return Router(scale, tuple(layers))
    graph = neighbour_graph(vectors.astype(np.float32), neighbours)
    part = partition_graph(graph, inputs, parts)
    near = np.eye(parts, dtype=np.float32)[part[graph]].mean(axis=1)
    target = 0.5 * near + 0.5 * np.eye(parts, dtype=np.float32)[part]
    speed = [np.zeros_like(layer) for layer in layers]
    for epoch in range(epochs):
        rate = 0.05 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // 128)):
            hidden = np.maximum(inputs[rows] @ layers[0] + layers[1], 0)
            odds = hidden @ layers[2] + layers[3]
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ layers[2].T) * (hidden > 0)
            for i, slope in enumerate((inputs[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                speed[i] = 0.9 * speed[i] - rate * slope
                layers[i] += speed[i]
    return Router(scale, tuple(layers))


def probes_needed(router: Router, vectors: np.ndarray, queries: np.ndarray, recall: float = RECALL, k: int = 20) -> int:
    """Fewest parts a query must visit to find this share of its nearest vectors.

    Clustered vectors need few; where near vectors are spread evenly in all directions,
    no partition helps much and most parts have to be visited.
    """
    parts = len(router.layers[3])
    if parts == 1 or len(vectors) <= k or not len(queries):
        return parts
    near = np.concatenate([np.argpartition(-(queries[i:i + 128] @ vectors.T), k - 1, axis=1)[:, :k].copy()
                           for i in range(0, len(queries), 128)])
    order = np.argsort(np.argsort(-router.scores(queries), axis=1, kind="stable"), axis=1)
    visit = np.take_along_axis(order, router.scores(vectors).argmax(axis=1)[near], axis=1)
    found = np.cumsum(np.bincount(visit.ravel(), minlength=parts)) / visit.size
    return int(np.searchsorted(found, recall)) + 1


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) that can be compared: finite, not null, not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _smallest_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows to keep so that each distinct vector has its ``copies`` smallest ids; more can never be among the answers."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[by_group[place < copies]]


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of a block, itself left out; ties go to smaller ids."""
    results = []
    keep = _smallest_copies(ids, vectors, k + 1)
    vectors, ids = vectors[keep], ids[keep]
    for start in range(0, len(queries), 256):
        part, own = queries[start:start + 256], query_ids[start:start + 256]
        scores = part @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
            # Products of equal vectors can differ in the last bit here; keep a margin.
            near = scores >= least - 1e-9 * np.maximum(1, np.abs(least))
        else:
            near = np.ones(scores.shape, bool)
        row, column = np.nonzero(near & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", part[row], vectors[column])
        found = pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": exact})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        results.append(found[found.groupby("query_id").cumcount() < k])
    return pd.concat(results)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = PARTS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``embedding``; rows whose embedding is
    null, zero, not finite or of another length than most take no part, and other
    columns are not read. Nearness is
    the inner product in double precision, ties go to the smaller id, and a query's own
    id is never an answer. A repeated query id is answered once; without vectors or
    queries there are no rows.
    """
    base = usable(vectors)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return base.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    lengths = pc.list_value_length(sample.column(1))
    width = pc.mode(lengths)[0]["mode"].as_py()
    known = _matrix(sample.column(1).filter(pc.equal(lengths, width)).combine_chunks())
    apart = min(HELD_OUT, len(known) // 10)
    router = learn_router(known[apart:], parts)
    probes = probes_needed(router, known[apart:], known[:apart], recall, k)

    def route(top: int, copies: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = _matrix(batch.column(1))
                if copies:
                    keep = _smallest_copies(batch.column(0).to_numpy(), rows, copies)
                    batch, rows = batch.take(pa.array(keep)), rows[keep]
                best = np.argsort(-router.scores(rows), axis=1, kind="stable")[:, :top]
                yield pa.record_batch([*batch.columns, pa.array(list(best.astype(np.int32)), pa.list_(pa.int32()))],
                                      names=["vec_id", "embedding", "parts"])
        return run

    kind = "vec_id long, embedding array<double>, parts array<int>"
    same_width = F.size("embedding") == width
    filed = reliable_checkpoint(base.where(same_width).mapInArrow(route(1, k + 1), kind)
                                .select("vec_id", "embedding", F.col("parts")[0].alias("part")))
    asked = reliable_checkpoint(usable(queries).where(same_width).dropDuplicates(["vec_id"]).mapInArrow(route(probes, None), kind)
                                .select("vec_id", "embedding", F.explode("parts").alias("part")))
    # Parts with many vectors or queries are cut into blocks; every pair of blocks meets once.
    blocks = (filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("across"))
              .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("down")), "part"))
    blocks = F.broadcast(blocks)
    down, across = (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))("down"), F.pmod(F.xxhash64("vec_id"), "across")
    left = filed.join(blocks, "part").select("part", across.cast("int").alias("a"), down.alias("d"), "vec_id", "embedding")
    right = asked.join(blocks, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("a"),
        F.pmod(F.xxhash64("vec_id"), "down").cast("int").alias("d"), "vec_id", "embedding")

    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        else:
            (ids, rows), (query_ids, asked_rows) = (
                (table.column("vec_id").to_numpy(), _matrix(table.column("embedding").combine_chunks()))
                for table in (vectors, queries))
            found = best_of_block(asked_rows, query_ids, rows, ids, k)
        return pa.Table.from_pandas(found, preserve_index=False)

    keys = ["part", "a", "d"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
