import itertools

import numpy as np
import pyarrow as pa

from submetrics.llm import jaccard
from submetrics.llm.bitmaps import keep_marked
from submetrics.operators.components import connected_components


def shingles(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_force(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    label = {i: i for i, _ in sets}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return sorted((i, len(s), label[i]) for i, s in sets)


def found(frame):
    return sorted(tuple(r) for r in jaccard.similar_texts(frame).collect())


def test_odd_texts_match_brute_force(texts):
    rows, frame = texts
    assert found(frame) == brute_force(rows)
    assert found(frame.limit(0)) == []


def test_chains_around_the_threshold_match_brute_force(spark, monkeypatch):
    rng, rows = np.random.default_rng(11), []
    for group in range(12):
        words = [f"g{group}w{i}" for i in range(int(rng.integers(20, 90)))] + [f"shared{i}" for i in range(12)]
        for _ in range(int(rng.integers(2, 25))):
            # Made-up near copies that drift away from the first one, word by word.
            words = [f"n{rng.integers(1 << 30)}" if rng.random() < 0.012 else w for w in words]
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows)
    assert len({c for _, _, c in expected}) > 12
    assert found(frame) == expected
    # Large gatherings are divided into blocks; the answer stays the same.
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 300)
    # A large corpus has many buckets: here about as many as shingles.
    monkeypatch.setattr(jaccard, "BUCKET_INPUT_BYTES", 10)
    assert found(frame) == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7), (None, 3)]
    rows = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert rows == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400}


def test_common_passages_do_not_gather_unlike_texts(spark):
    # Made-up shingles: each pair of near copies has some of its own and shares passages with the next two pairs.
    rows = []
    for pair in range(40):
        own = [pair * 1000 + i for i in range(100)]
        passages = [10**6 + (pair + k) * 1000 + i for k in range(3) for i in range(60)]
        for copy in range(2):
            hashes = np.array(own + passages, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            rows.append((pair * 2 + copy, bytearray(np.sort(hashes).tobytes())))
    sets = spark.createDataFrame(rows, "id long, shingles binary").repartition(80, "id")
    groups = connected_components(jaccard._meetings(sets)).collect()
    assert sorted(tuple(r) for r in groups) == [(i, i - i % 2) for i in range(80)]


def test_exchanged_owners_stay_small_and_exact():
    owners = np.sort(np.random.default_rng(3).integers(0, 10_000, 4000)).astype(np.uint32)
    packed = jaccard._pack(owners)
    assert (jaccard._unpack(packed) == owners).all()
    assert len(pa.compress(packed, "lz4_raw", asbytes=True)) < 1.1 * len(owners)
    assert len(jaccard._unpack(jaccard._pack(owners[:0]))) == 0


def test_marked_rows_equal_a_semi_join(spark):
    marked = [0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, (3 << 33) + 5, None]
    rows = [*range(20), *range(32_760, 32_775), 65_535, 65_536, 65_537, (3 << 33) + 4, (3 << 33) + 5, None, 7]
    frame = spark.createDataFrame([(x,) for x in rows], "run long")
    kept = keep_marked(frame, frame["run"], spark.createDataFrame([(x,) for x in marked], "id long"))
    assert sorted(r.run for r in kept.collect()) == sorted(x for x in rows if x is not None and x in marked)
