import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from submetrics.llm import idfiles, packing, shards
from submetrics.llm.encoding import ByteBpe
from submetrics.sources.storage import scratch_path


@pytest.fixture(scope="module")
def path(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json")


def ids_of(rows, path, end):
    encoding = ByteBpe(path).encoding
    return sorted((i, np.array([*encoding.encode_ordinary(t or ""), end], "<u4").tobytes()) for i, t in rows)


def test_packing_equals_best_fit_decreasing():
    rng = np.random.default_rng(5)
    lengths = sorted(rng.integers(1, 101, 3000).tolist(), reverse=True)
    open_bins = []
    for length in lengths:
        fitting = [b for b in open_bins if b[0] >= length]
        best = min(fitting, key=lambda b: b[0]) if fitting else open_bins.append([100]) or open_bins[-1]
        best[0] -= length
    counts = {n: lengths.count(n) for n in set(lengths)}
    runs = packing.plan_runs(counts, 100)
    bins = defaultdict(int)
    for i, (length, rank, first, offset) in enumerate(runs.tolist()):
        following = runs[i + 1] if i + 1 < len(runs) and runs[i + 1][0] == length else None
        until = int(following[1]) if following is not None else counts[length]
        for k in range(until - rank):
            assert bins[first + k] == offset
            bins[first + k] += length
    assert len(bins) == len(open_bins) and max(bins.values()) <= 100


@pytest.mark.parametrize("counts", [{500: 5, 380: 4}, {1000: 3, 400: 4, 90: 7}, None])
def test_packing_equals_placing_pieces_one_by_one(counts):
    rng = np.random.default_rng(8)
    for _ in range(1 if counts else 200):
        case = counts or {int(n): int(rng.integers(1, 12)) for n in rng.integers(1, 2049, rng.integers(1, 30))}
        left = []
        for length in sorted(case, reverse=True):
            for _ in range(case[length]):
                fitting = [i for i, room in enumerate(left) if room >= length]
                best = min(fitting, key=left.__getitem__) if fitting else left.append(2048) or len(left) - 1
                left[best] -= length
        runs, filled = packing.plan_runs(case, 2048).tolist(), defaultdict(int)
        for (length, rank, first, offset), following in zip(runs, [*runs[1:], [0] * 4], strict=True):
            for k in range((following[1] if following[0] == length else case[length]) - rank):
                assert filled[first + k] == offset
                filled[first + k] += length
        assert sorted(2048 - n for n in filled.values()) == sorted(left)


def test_packed_pieces_hold_every_document(texts, path):
    rows, frame = texts
    pieces = packing.cut_documents(frame, path)
    placed = packing.pack(pieces, ["doc_id", "piece", "ids"]).toPandas()
    whole = sorted((doc, b"".join(g.sort_values("piece").ids)) for doc, g in placed[placed.doc_id != 16].groupby("doc_id"))
    assert whole == [row for row in ids_of(rows, path, 0) if row[0] != 16]
    assert (placed.doc_id == 16).sum() == 2
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS
    assert packing.pack(pieces.limit(0), ["doc_id"]).collect() == []


def test_numbers_survive_every_width():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for size in range(len(numbers) + 1):
        control, data = idfiles.encode_numbers(numbers[:size])
        assert idfiles.decode_numbers(control, data, size).tolist() == numbers[:size].tolist()


def test_token_files_read_back_in_id_order(spark, texts, path):
    rows, frame = texts
    ranking, folder = idfiles.token_ranking(frame, path), scratch_path(spark, "test-token-files")
    idfiles.write_token_files(frame, folder, path, ranking)
    found = sorted(idfiles.read_token_files(spark, folder, ranking).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in found] == ids_of(rows, path, 2)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()


def test_shards_are_even_even_with_one_hot_text(spark, path):
    rows = [(i, "the same text again and again") for i in range(3000)] + [(i, f"text {i} " * (i % 9)) for i in range(3000, 9000)]
    rows += [(9000, None), (9001, ""), (9001, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = shards.assign_shards(shards.measure(frame, path), 24).toPandas()
    assert sorted(zip(found.doc_id, found["size"], found.text_crc32, strict=True)) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert shards.assign_shards(shards.measure(frame.limit(0), path)).collect() == []


def test_equal_texts_share_a_shard_unless_too_large(spark, path):
    # Made-up groups: one of a third of all rows, one of half a shard, many small ones.
    texts = ["hot text"] * 4000 + ["warm text"] * 250 + [f"text {i // 7} {'x' * (i % 700 // 7)}" for i in range(7750)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shards.assign_shards(shards.measure(frame, path), 24).toPandas()
    found["text"] = [texts[i] for i in found.doc_id]
    spread = found.groupby("text").shard.nunique()
    assert spread["hot text"] > 1 and (spread.drop("hot text") == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_items_go_where_the_dot_product_is_highest():
    sizes = np.random.default_rng(9).integers(1, 100, (400, 3)).astype(float)
    free, even = [[1.0] * 3 for _ in range(5)], sizes.sum(axis=0) / 5
    expected = {}
    for item in sorted(range(400), key=lambda i: -sizes[i][0]):
        need = [a / b for a, b in zip(sizes[item], even, strict=True)]
        fitting = [s for s in range(5) if free[s][0] >= need[0]]
        best = (max(fitting, key=lambda s: sum(a * b for a, b in zip(free[s], need, strict=True))) if fitting
                else max(range(5), key=lambda s: free[s][0]))
        free[best] = [a - b for a, b in zip(free[best], need, strict=True)]
        expected[item] = best
    assert shards.place_items(sizes, 5).tolist() == [expected[i] for i in range(400)]
