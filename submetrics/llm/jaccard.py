"""Exact n-gram Jaccard self-join that uses the relations between sets.

Links between texts that share at least 80 % of their word shingles are found without
comparing all pairs and without losing any:

1. Equal sets collapse into one.
2. A set can only link if 80 % of its shingles occur in another set. Tasks exchange
   shingle hashes by range, and most sets drop out here.
3. The remaining sets are gathered by the rare shingles they share: two linked sets
   always share one of the rarest fifth of their shingles. All shingles are counted for
   this, since passages that many texts share would join unlike texts to ever larger
   gatherings.
4. Each gathering is joined with inverted lists. Lists are ordered by position, so that
   the part that cannot reach the threshold is skipped; and a set that is very similar
   to one already answered takes over its answers, correcting them by the lists of the
   few shingles in which the two differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from submetrics.llm import spans
from submetrics.llm.bitmaps import keep_marked
from submetrics.operators.components import connected_components
from submetrics.llm.inputs import read, size_in_bytes, slices
from submetrics.llm.shingles import shingle_sets
from submetrics.sources.storage import reliable_checkpoint

#: Two sets link when 9 * common >= 4 * (size + size), which is a Jaccard similarity of 0.8.
BATCH_TEXT_BYTES = 24_000_000
BUCKET_INPUT_BYTES = 8_000_000
#: Spark's estimate for frames that do not come from files.
UNKNOWN_SIZE = 1 << 60
BUCKET_SHINGLES = 1_000_000
#: Bits per set in the filter of texts that are read again; about one other text in so many passes it.
FILTER_BITS = 32
BLOCK_SHINGLES = 4_000_000


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their differences, lowest bytes first, which compress to about a byte each."""
    return np.diff(numbers.astype(np.uint32), prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


class SetIndex:
    """Inverted lists over a block of sets, for finding its components of linked sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rarity = np.empty(len(count), np.int64)
        rarity[np.argsort(count, kind="stable")] = np.arange(len(count))
        token = rarity[token]
        order = np.lexsort((token, owner))
        self.tokens, self.first = token[order], np.concatenate([[0], np.cumsum(self.sizes)])
        position = np.arange(len(owner)) - self.first[owner]
        # Full lists: the owners of each shingle.
        by_token = np.argsort(self.tokens, kind="stable")
        self.owners = owner[by_token]
        self.list_size = np.bincount(self.tokens, minlength=len(count))
        self.list_start = np.cumsum(self.list_size) - self.list_size
        # Prefix lists, ordered by shingle and position.
        self.prefix = self.sizes - -(-4 * self.sizes // 5) + 1
        self.width = int(self.sizes.max()) + 1
        kept = position < self.prefix[owner]
        key = self.tokens[kept] * self.width + position[kept]
        order = np.argsort(key, kind="stable")
        self.prefix_keys, self.prefix_owners = key[order], owner[kept][order]

    def tokens_of(self, s: int) -> np.ndarray:
        return self.tokens[self.first[s]:self.first[s + 1]]

    def candidates(self, s: int) -> np.ndarray:
        """Sets that share an early shingle with ``s``, skipping list parts whose position rules a link out.

        Before their first common shingle, linked sets differ in every position, and they
        differ in at most a ninth of their joint size, which is a quarter of ``s``.
        """
        tokens, at = self.tokens_of(s)[:self.prefix[s]], np.arange(self.prefix[s])
        start = np.searchsorted(self.prefix_keys, tokens * self.width)
        last = np.minimum(self.sizes[s] // 4 - at, self.width - 1)
        end = np.searchsorted(self.prefix_keys, tokens * self.width + last, side="right")
        return self.prefix_owners[spans.gather(start, np.maximum(end - start, 0))]

    def common(self, tokens: np.ndarray) -> np.ndarray:
        """For each set of the block, how many of these shingles it has."""
        return np.bincount(self.owners[spans.gather(self.list_start[tokens], self.list_size[tokens])], minlength=len(self.sizes))

    def components(self) -> np.ndarray:
        """For each set, the smallest row of the sets it is linked with, directly or through others."""
        label, left = np.arange(len(self.sizes)), np.ones(len(self.sizes), bool)
        for seed in range(len(self.sizes)):
            if not left[seed]:
                continue
            left[seed], waiting = False, [seed]
            while waiting:
                s = waiting.pop()
                if not left[self.candidates(s)].any():
                    continue
                common, joint = self.common(self.tokens_of(s)), self.sizes + self.sizes[s]
                near = np.flatnonzero(left & (9 * common >= 4 * joint))
                label[near], left[near] = seed, False
                others = np.flatnonzero(left)
                similar = common[others] / (joint[others] - common[others])
                for y in near:
                    # Jaccard distance is a metric: y can only link to sets this close to s.
                    reach = similar >= 0.8 - (1 - common[y] / (joint[y] - common[y])) - 1e-9
                    reach &= left[others]
                    if not reach.any():
                        continue
                    own, seen = self.tokens_of(y), self.tokens_of(s)
                    answer = (common + self.common(np.setdiff1d(own, seen, True))
                              - self.common(np.setdiff1d(seen, own, True)))
                    found = others[reach]
                    found = found[9 * answer[found] >= 4 * (self.sizes[found] + self.sizes[y])]
                    label[found], left[found] = seed, False
                    waiting += found.tolist()
        return label


def _describe(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """(id, n_shingles, set_key, shared) of every text; ``shared`` counts the shingles other sets have too."""
    # More text means more buckets, not larger ones; a batch sends only those it has shingles for.
    total = size_in_bytes(docs)
    if total >= UNKNOWN_SIZE:
        total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = max(4, int(total / BUCKET_INPUT_BYTES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1, BATCH_TEXT_BYTES):
                sets = shingle_sets(part.column(1), size)
                keys = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
                places = {key: i for i, key in enumerate(dict.fromkeys(keys))}
                distinct = dict(zip(keys, sets, strict=True))
                sizes = np.array([len(s) for s in distinct.values()])
                tokens = np.concatenate(list(distinct.values()))
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                order = np.argsort(tokens)
                first = np.concatenate([[True], tokens[order][1:] != tokens[order][:-1]])[:len(order)]
                again = ~first | np.concatenate([~first[1:], [False]])[:len(order)]
                known = np.bincount(owner[order[again]], minlength=len(sizes))
                # Shingles of one set here are asked about; those of several go along once, unowned.
                single, several = np.sort(order[~again]), order[again & first]
                tokens = np.concatenate([tokens[single], tokens[several]])
                owner = np.concatenate([owner[single], np.full(len(several), len(sizes), np.uint32)])
                bucket = (tokens >> np.uint64(64 - bits)).astype(np.uint32)
                order = np.argsort(bucket, kind="stable")
                bucket, owner = bucket[order], owner[order]
                # Three bytes tell the shingles of a bucket apart well enough: a chance match costs time, never a link.
                short = (tokens[order] >> np.uint64(40 - bits)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
                met, start = np.unique(bucket, return_index=True)
                if not len(met):
                    met, start = np.zeros(1, np.uint32), np.zeros(1, np.int64)
                ends = np.append(start[1:], len(bucket))
                about = [[{"id": i, "at": places[key], "key": key, "n": len(s), "known": int(known[places[key]])}
                          for i, key, s in zip(part.column(0).to_pylist(), keys, sets, strict=True)]]
                yield pa.record_batch(
                    [pa.array(met.astype(np.int64)), pa.array(np.full(len(met), number)),
                     pa.array([short[i:j].tobytes() for i, j in zip(start, ends, strict=True)], pa.binary()),
                     pa.array([_pack(owner[i:j]) for i, j in zip(start, ends, strict=True)], pa.binary()),
                     pa.array(about + [None] * (len(met) - 1), pa.list_(_ABOUT))],
                    names=["bucket", "batch", "shingles", "owners", "about"])
                number += 1

    def answer(table: pa.Table) -> pa.Table:
        short = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint8).reshape(-1, 3)
        joined = np.zeros((len(short), 4), np.uint8)
        joined[:, :3] = short
        joined = joined.view("<u4").ravel()
        order = np.argsort(joined)
        same = joined[order][1:] == joined[order][:-1]
        shared = np.zeros(len(joined), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        found, start = [], 0
        for data in table.column("owners").to_pylist():
            owners = _unpack(data)
            found.append(_pack(owners[shared[start:start + len(owners)]]))
            start += len(owners)
        return pa.table([table.column("batch"), pa.array(found, pa.binary()), table.column("about")],
                        names=["batch", "found", "about"])

    def gather(table: pa.Table) -> pa.Table:
        found = np.zeros(1, np.int64)
        for data in table.column("found").to_pylist():
            more = np.bincount(_unpack(data), minlength=len(found))
            more[:len(found)] += found
            found = more
        rows = next(x for x in table.column("about").to_pylist() if x is not None)
        return pa.table([pa.array([r["id"] for r in rows], pa.int64()), pa.array([r["n"] for r in rows], pa.int64()),
                         pa.array([r["key"] for r in rows], pa.binary()),
                         pa.array([r["known"] + (int(found[r["at"]]) if r["at"] < len(found) else 0) for r in rows], pa.int64())],
                        names=["id", "n_shingles", "set_key", "shared"])

    about = "array<struct<id: long, at: int, key: binary, n: long, known: long>>"
    rows = docs.select(F.col(id_column).cast("long"), text_column)
    sent = rows.mapInArrow(send, f"bucket long, batch long, shingles binary, owners binary, about {about}")
    answered = sent.groupBy("bucket").applyInArrow(answer, f"batch long, found binary, about {about}")
    return answered.groupBy("batch").applyInArrow(gather, "id long, n_shingles long, set_key binary, shared long")


_ABOUT = pa.struct([("id", pa.int64()), ("at", pa.int32()), ("key", pa.binary()), ("n", pa.int64()), ("known", pa.int64())])
_SIZES = pa.struct([("id", pa.int64()), ("n", pa.int64())])


def _meetings(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets which share one of their rarest shingles."""
    total = sets.agg(F.sum(F.octet_length("shingles") / 8)).first()[0] or 0
    bits = max(4, int(total / BUCKET_SHINGLES).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1, BATCH_TEXT_BYTES):
                sizes = np.array([len(x) // 8 for x in part.column(1).to_pylist()])
                tokens = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint64)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                bucket = (tokens >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                tokens, owner = tokens[order], owner[order]
                met, start = np.unique(bucket[order], return_index=True)
                ends = np.append(start[1:], len(order))
                about = [[{"id": i, "n": n} for i, n in zip(part.column(0).to_pylist(), sizes.tolist(), strict=True)]]
                yield pa.record_batch(
                    [pa.array(met), pa.array(np.full(len(met), number)),
                     pa.array([tokens[i:j].tobytes() for i, j in zip(start, ends, strict=True)], pa.binary()),
                     pa.array([_pack(owner[i:j]) for i, j in zip(start, ends, strict=True)], pa.binary()),
                     pa.array(about + [None] * (len(met) - 1), pa.list_(_SIZES))],
                    names=["bucket", "batch", "shingles", "owners", "about"])
                number += 1

    def count(table: pa.Table) -> pa.Table:
        """Keep the shingles that several sets have, with the number of these sets."""
        tokens = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        _, which, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        counts, rows, start = counts[which].astype("<u4"), [], 0
        for own, owners in zip(tokens, table.column("owners").to_pylist(), strict=True):
            n = counts[start:start + len(own)]
            kept, start = n > 1, start + len(own)
            rows.append((own[kept].tobytes(), _pack(_unpack(owners)[kept]), n[kept].tobytes()))
        return pa.table([table.column("batch"), *(pa.array(x, pa.binary()) for x in zip(*rows, strict=True)), table.column("about")],
                        names=["batch", "shingles", "owners", "counts", "about"])

    def choose(table: pa.Table) -> pa.Table:
        about = next(x for x in table.column("about").to_pylist() if x is not None)
        ids, sizes = np.array([x["id"] for x in about]), np.array([x["n"] for x in about])
        token = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.int64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), "<u4")
        owner = np.concatenate([_unpack(x) for x in table.column("owners").to_pylist()]).astype(np.int64)
        order = np.lexsort((token, counts, owner))
        token, owner = token[order], owner[order]
        # Shingles that no other set has are the rarest and come first, but meet nothing.
        several = np.bincount(owner, minlength=len(ids))
        place = np.arange(len(owner)) - (np.cumsum(several) - several)[owner] + (sizes - several)[owner]
        early = place < (sizes - -(-4 * sizes // 5) + 1)[owner]
        token, owner = token[early], ids[owner[early]]
        by = np.lexsort((owner, token))
        token, owner = token[by], owner[by]
        new = np.concatenate([[True], token[1:] != token[:-1]])[:len(token)]
        least = owner[new][np.cumsum(new) - 1]
        # Sets that meet here are linked here; each shingle travels once per batch.
        pairs = np.unique(np.stack([owner[~new], least[~new]]), axis=1)
        return pa.table([pa.array([*token[new].tolist(), *[None] * pairs.shape[1]], pa.int64()),
                         pa.array(np.concatenate([owner[new], pairs[0]]), pa.int64()),
                         pa.array(np.concatenate([owner[new], pairs[1]]), pa.int64())], names=["token", "a", "b"])

    about = "array<struct<id: long, n: long>>"
    sent = sets.select("id", "shingles").mapInArrow(send, f"bucket long, batch long, shingles binary, owners binary, about {about}")
    counted = sent.groupBy("bucket").applyInArrow(
        count, f"batch long, shingles binary, owners binary, counts binary, about {about}")
    met = reliable_checkpoint(counted.groupBy("batch").applyInArrow(choose, "token long, a long, b long"))
    across = met.where("token is not null")
    least = across.groupBy("token").agg(F.min("a").alias("m"), F.max("a").alias("x")).where("m < x").select("token", "m")
    return (across.join(least, "token").select("a", F.col("m").alias("b"))
            .unionByName(met.where("token is null").select("a", "b")).where("a <> b").distinct())


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the sets which Jaccard links connect."""
    groups = connected_components(_meetings(sets)).withColumnRenamed("node", "id")
    # A large gathering is divided, and each pair of its parts is joined by a task of its own.
    parts = (sets.select("id", F.octet_length("shingles").alias("bytes")).join(groups, "id").groupBy("component")
             .agg(F.ceil(F.sum("bytes") / 8 / BLOCK_SHINGLES).cast("int").alias("parts")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (sets.join(reliable_checkpoint(groups.join(parts, "component")), "id")
              .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn("other", other)
              .select("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                      "id", "shingles"))

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        data = table.column("shingles").to_pylist()
        label = SetIndex([np.frombuffer(data[i], np.int64) for i in order]).components()
        linked = label != np.arange(len(label))
        return pa.table([ids[order][linked], ids[order][label[linked]]], names=["a", "b"])

    return blocks.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: the id as long, ``n_shingles`` and ``component_id``,
    the smallest id that the row reaches through links, itself included. Words are in
    lower case (A to Z); a text of fewer than ``size`` words is one shingle. A null text
    or one without words has no shingles and links with nothing. Rows that repeat an id
    are judged by their own text. Other columns are not read.
    """
    described = reliable_checkpoint(_describe(docs, id_column, text_column, size))
    classes = reliable_checkpoint(
        described.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("id").alias("first_id"), F.max("shared").alias("shared"), F.max("n_shingles").alias("n")))
    promising = classes.where("5 * shared >= 4 * n").select(F.col("first_id").alias("id"), "set_key")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of a repeated row, one is enough
        for batch in batches:
            for part in slices(batch, 1, BATCH_TEXT_BYTES):
                rows = {i: s.tobytes() for i, s, key in zip(
                    part.column(0).to_pylist(), shingle_sets(part.column(1), size), part.column(2).to_pylist(),
                    strict=True) if i not in seen and hashlib.md5(s.tobytes()).digest() == key}
                seen.update(rows)
                yield pa.record_batch([pa.array(rows.keys(), pa.int64()), pa.array(rows.values(), pa.binary())],
                                      names=["id", "shingles"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Most texts are not needed again; a filter holds them back before the shuffle.
    places = FILTER_BITS * max(1, promising.count())
    place = F.pmod(F.xxhash64("id"), F.lit(places))
    texts = keep_marked(texts, place, promising.select(place))
    sets = reliable_checkpoint(texts.join(promising.hint("shuffle_hash"), "id").select("id", "text", "set_key")
                               .mapInArrow(rebuild, "id long, shingles binary"))
    groups = connected_components(_links(sets)).withColumnRenamed("node", "first_id")
    named = classes.join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(named, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def run_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_texts(read(spark, folder, "documents"))
