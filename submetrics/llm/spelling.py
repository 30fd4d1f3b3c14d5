"""Spelling variants: words that differ in one letter, found through a reduced alphabet.

Letters are hashed to a few symbols, so that a word becomes a reduced word. Two words
that differ in one letter have reduced words that are equal or differ in one symbol.
For each word the full neighbourhood of its reduced word is generated (each deletion,
replacement and insertion of a symbol, and the reduced word itself) and joined with the
reduced vocabulary. The original words then decide. A small alphabet keeps the
neighbourhood small; a large one keeps the chance matches few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from submetrics.llm import spans
from submetrics.llm.inputs import slices
from submetrics.sources.storage import reliable_checkpoint, scratch_path

SMALLEST_LENGTH = 6
SMALLEST_COUNT = 5
#: A form occurs at least so many times as often as its variant.
DOMINANCE = 5

_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
NEIGHBOUR_LETTERS = 200_000
#: Longer words are compared in a way that takes linear time and space.
LONG_WORD = 64


def count_words(docs: DataFrame, text_column: str = "text", length: int = SMALLEST_LENGTH) -> DataFrame:
    """Words of at least ``length`` letters with their occurrences in all texts: (word, n).

    A word is an unbroken run of the letters A to Z and U+00C0 to U+00FF, with only A to Z
    in lower case. Whole texts are read; a null text has no words.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{length},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                               names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Bytes are lowered in A to Z alone.
                counts.update(runs.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    texts = docs.select(F.col(text_column).cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def alphabet_size(words: int) -> int:
    """Number of symbols with which about one reduced word of eight letters falls to each word."""
    return min(32, max(2, round(words ** (1 / 8))))


def reduced_keys(words: pa.Array, symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words, and the row of the word that each belongs to.

    With ``neighbours``, these are the reduced word and everything one edit away from it,
    each once; otherwise the reduced word alone.
    """
    letters = words.to_pylist()
    size = np.fromiter(map(len, letters), np.int64, len(letters))
    # All letters of a word have one byte in this encoding.
    codes = np.frombuffer("".join(letters).encode("latin-1"), np.uint8)
    value = spans.mix(np.arange(1, symbols + 1, dtype=np.uint64))
    symbol = (spans.LETTERS[codes] >> np.uint64(33)).astype(np.int64) % symbols
    owner = np.repeat(np.arange(len(size)), size)
    first = np.cumsum(size) - size
    place = np.arange(len(codes)) - first[owner]
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(size.max(initial=0)), _BASE)]))
    own = value[symbol] * power[place]
    total = np.concatenate([[np.uint64(0)], np.cumsum(own)])
    whole = total[first + size] - total[first]
    if not neighbours:
        return spans.mix(whole + size.astype(np.uint64)), np.arange(len(size))
    before = total[:-1] - total[first][owner]
    after = whole[owner] - before - own
    last = np.zeros(len(codes) + 1, bool)
    last[first + size] = True
    # Symbols of a run give the same word when deleted, or when one more is inserted among them.
    run_end = last[1:] | np.append(symbol[1:] != symbol[:-1], True)
    keys, owners = [whole + size.astype(np.uint64)], [np.arange(len(size))]
    keys.append((before + after * _INVERSE + (size[owner] - 1).astype(np.uint64))[run_end])
    owners.append(owner[run_end])
    for c in range(symbols):
        other = symbol != c
        keys.append((before + value[c] * power[place] + after + size[owner].astype(np.uint64))[other])
        keys.append((before + value[c] * power[place] + (own + after) * _BASE + (size[owner] + 1).astype(np.uint64))[other])
        keys.append(whole + value[c] * power[size] + (size + 1).astype(np.uint64))
        owners += [owner[other], owner[other], np.arange(len(size))]
    return spans.mix(np.concatenate(keys)), np.concatenate(owners)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: (word, near, near_n), in both directions."""
    def keys(neighbours: bool):
        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 0, NEIGHBOUR_LETTERS):
                    key, owner = reduced_keys(part.column(0), symbols, neighbours)
                    for start in range(0, len(key), 1_000_000):
                        rows = pa.array(owner[start:start + 1_000_000])
                        yield pa.record_batch([pa.array(key[start:start + 1_000_000].view(np.int64)),
                                               *(column.take(rows) for column in part.columns[1:])],
                                              names=["key", *part.schema.names[1:]])
        return describe

    reduced = (vocabulary.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
               .mapInArrow(keys(False), "key long, near string, near_n long"))

    def candidates(words: DataFrame, name: Column) -> DataFrame:
        # Spark can't foresee that a word has hundreds of neighbours; without the hint it may broadcast them all.
        generated = words.select("word", name.alias("name")).mapInArrow(keys(True), "key long, name string")
        return generated.join(reduced.hint("merge"), "key").drop("key")

    short, long = vocabulary.where(F.length("word") <= LONG_WORD), vocabulary.where(F.length("word") > LONG_WORD)
    near = (candidates(short, F.col("word")).withColumnRenamed("name", "word")
            .where(F.levenshtein("word", "near", 1) == 1))
    # A long word has as many neighbours as letters, so these travel under its digest.
    name = F.sha2("word", 256)
    near_long = (candidates(long, name).join(long.select(name.alias("name"), "word").hint("merge"), "name")
                 .select("word", "near", "near_n").mapInArrow(_keep_one_apart, near.schema))
    return near.unionByName(near_long)


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal; takes linear time."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = len(commonprefix([a, b]))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def _keep_one_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        yield batch.filter(pa.array([one_apart(a, b) for a, b in pairs], pa.bool_()))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: (word, root). Each pass doubles the steps followed.

    A form is several times as frequent as its variant, so chains are short and end.
    """
    steps = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reliable_checkpoint(steps.join(further, "root", "left"))
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return steps


def group_spellings(docs: DataFrame, text_column: str = "text", length: int = SMALLEST_LENGTH,
                    occurrences: int = SMALLEST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Assign each word of a corpus the common form that it is a variant of.

    One row per word with at least ``length`` letters and ``occurrences``: ``word``;
    ``form``, the most frequent word one letter away (the first in code-point order among
    equals) if it is at least ``dominance`` times as frequent, else null; ``root``, where
    following the forms ends, the word itself if it has none; ``n``, its occurrences;
    ``n_near``, the number of words one letter away; and ``form_n``, the form's
    occurrences. Texts without such words, null and empty texts add nothing, repeated rows
    count again, and other columns are not read.
    """
    spark = docs.sparkSession
    target = scratch_path(spark, "vocabulary")
    count_words(docs, text_column, length).where(F.col("n") >= occurrences).write.parquet(target)
    vocabulary = spark.read.parquet(target)
    near = near_words(vocabulary, alphabet_size(vocabulary.count())).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= dominance * F.col("n")
    words = reliable_checkpoint(vocabulary.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")))
    return words.join(_roots(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
