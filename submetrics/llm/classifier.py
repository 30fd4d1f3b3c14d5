"""Quality classifier: supervised subword embeddings with a softmax output.

Every word, every character n-gram of a word and every pair of neighbouring words is
hashed to a row of a small embedding table. A document is the average of its rows, and
a softmax layer turns the average into class probabilities. The table and the layer
are learned together by stochastic gradient descent in numpy.

Scoring needs only each feature's product with the output layer, so a feature is worth
one number. Features are hashed by numpy over the whole text, slice by slice: a long
word, such as an unbroken run of Chinese or an encoded blob, counts with every letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.llm.inputs import read, slices

#: At most so many labelled rows are used for fitting, each with its whole text.
FIT_ROWS = 5_000
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
SLICE_LETTERS = 1 << 18
#: Multiplier that tells the letters of an n-gram apart by their place.
NEXT_LETTER = 1_664_525
_AGAIN = b"\x00again"


def _rows(keys: np.ndarray) -> np.ndarray:
    """Embedding rows of 32-bit keys, by the upper bits of a product."""
    return keys * np.uint32(2_654_435_761) >> np.uint32(33 - BUCKETS.bit_length())


def features(words: list[bytes]) -> Iterator[np.ndarray]:
    """Hashed rows of all words, of pairs of neighbouring words, and of the words' character n-grams, in slices.

    N-grams have 2 to 4 characters of any script and mark the edges of a word.
    """
    keys = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    yield _rows(keys)
    yield _rows(keys[:-1] * np.uint32(2_246_822_519) ^ keys[1:])
    # No word has a space, so spaces mark the edges, and an n-gram with one inside belongs to no word.
    text = b" ".join([b"", *words, b""]).decode()
    for start in range(0, len(text), SLICE_LETTERS):
        letters = np.frombuffer(text[start:start + SLICE_LETTERS + 3].encode("utf-32-le"), np.uint32)
        grams, inside = letters[:SLICE_LETTERS], np.ones(min(len(letters), SLICE_LETTERS), bool)
        for n in (1, 2, 3):
            last = letters[n:n + SLICE_LETTERS]
            grams, inside = grams[:len(last)] * np.uint32(NEXT_LETTER) + last, inside[:len(last)]
            yield _rows(grams[inside])
            inside = inside & (last != ord(" "))


def words_of(text: str) -> list[bytes]:
    """Words of a text; a word equal to the one before it reads as a repeat mark."""
    words = text.encode().split()
    return [_AGAIN if word == before else word for before, word in zip([b"", *words], words, strict=False)]


@dataclass(frozen=True)
class Model:
    """Each feature's evidence for class 1 (its embedding times the output layer), and the bias."""

    evidence: np.ndarray
    bias: float


def feature_counts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed rows of all words together, and how often each occurs."""
    counts = sum(np.bincount(rows, minlength=BUCKETS) for rows in features(words))
    rows = np.flatnonzero(counts)
    return rows.astype(np.int32), counts[rows]


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 0) -> Model:
    """Learn embeddings and softmax weights from the feature counts of texts with labels 0 and 1.

    Classes weigh the same however rare one is. With a single class the model answers
    that class's share for every text; with no rows it answers one half.
    """
    labels = np.asarray(labels, np.int64)
    share = np.bincount(labels, minlength=2)
    if not share.all():
        return Model(np.zeros(BUCKETS, np.float32), float(np.sign(share[1] - share[0])) * 4.0)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    weight = len(labels) / (2 * share)
    steps, step = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            rate, step = RATE * (1 - step / steps), step + 1
            rows, counts = texts[i]
            if not len(rows):
                continue
            part = (counts / counts.sum()).astype(np.float32)
            vector = part @ table[rows]
            logits = vector @ output + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            error *= rate * min(weight[labels[i]], 4.0)
            back = output @ error
            output -= np.outer(vector, error)
            bias -= error
            # Averages of thousands of features have tiny gradients per row; they are
            # scaled by the number of distinct rows so that short and long texts learn alike.
            table[rows] -= np.outer(part * min(len(rows), 200), back)
    return Model(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def probabilities(texts: list[str | None], model: Model) -> np.ndarray:
    logits = np.full(len(texts), model.bias)
    for i, text in enumerate(texts):
        total = found = 0
        for rows in features(words_of(text or "")):
            total, found = total + float(model.evidence[rows].sum()), found + len(rows)
        logits[i] += total / max(found, 1)
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability of class 1 for every whole text: (id, score). Null and empty texts get the bias alone."""
    rows = docs.select(id_column, text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.record_batch([part.column(0), pa.array(probabilities(part.column(1).to_pylist(), model))],
                                      names=[id_column, "score"])

    return rows.mapInArrow(score, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_scored(docs: DataFrame, model: Model, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns unchanged."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(probabilities(part.column(at).to_pylist(), model) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a row is kept apart for testing: a third of all ids, by their checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``FIT_ROWS`` labelled rows outside the held-out third, chosen by id hash."""
    chosen = (labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(FIT_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [feature_counts(words_of(text or "")) for text in batch.column(1).to_pylist()]
            rows, counts = zip(*counted, strict=True) if counted else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int32())),
                                   pa.array([c.astype(np.int32) for c in counts], pa.list_(pa.int32())), batch.column(2)],
                                  names=["doc_id", "rows", "counts", "quality"])

    kind = "doc_id long, rows array<int>, counts array<int>, quality int"
    sample = rows.mapInArrow(count, kind).toArrow().combine_chunks()
    texts = [(r.values.to_numpy(), c.values.to_numpy()) for r, c in zip(sample["rows"], sample["counts"], strict=True)]
    # The same order on every run, whichever task answered first.
    order = sorted(range(len(texts)), key=lambda i: (sample["doc_id"][i].as_py(), sample["quality"][i].as_py(),
                                                     texts[i][0].tobytes(), texts[i][1].tobytes()))
    return fit([texts[i] for i in order], sample["quality"].to_numpy()[order])


def run_classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier learned from two thirds of the labels."""
    docs = read(spark, folder, "documents")
    scored = score_documents(docs, fit_quality(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
