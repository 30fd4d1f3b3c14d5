import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from submetrics.llm import encoding
from submetrics.llm.encoding import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, load_ranks
from submetrics.llm.lengths import length_histogram, limit_totals, totals_at


@pytest.fixture(scope="module")
def bpe(vocabularies):
    return ByteBpe(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sét 1.!\n\t\r  　\u0085—語 "), max_size=30), min_size=1, max_size=8))
def test_cut_texts_encode_like_whole_texts(bpe, texts):
    ids, bounds = bpe.encode(pa.array(texts, pa.string()))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    assert found == [bpe.encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("space", [" ", "\n", " \n\t\r", "\u3000 \x85"])
@pytest.mark.parametrize("around", [("", ""), ("a", "b"), ("It's", " 12"), ("\x1f", "\x1f"), (" x\n", "\n")])
def test_long_white_space_encodes_like_short(bpe, monkeypatch, space, around):
    text = around[0] + space * 30 + around[1] + space * 25 + "end" + space * 40
    monkeypatch.setattr(encoding, "LONG_SPACE", re.compile(encoding.LONG_SPACE.pattern.replace("10000", "20")))
    assert bpe.encode_text(text) == bpe.encoding.encode_ordinary(text)


def test_millions_of_white_space_characters(bpe):
    texts = [f"a{space * (10_000_000 // len(space))}b" for space in (" ", "\n", " \n\t\r")]
    ids, bounds = bpe.encode(pa.array([*texts, "c"], pa.string()))
    decoded, ends = bpe.decode(ids, bounds)
    assert [decoded[a:b].tobytes().decode() for a, b in zip(ends, ends[1:], strict=False)] == [*texts, "c"]


def test_round_trip_of_odd_texts(texts, vocabularies):
    rows, frame = texts
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    found = sorted((r.doc_id, bytes(r.decoded), np.frombuffer(r.ids, "<u4").tolist())
                   for r in decode_ids(encode_texts(frame, path), path).collect())
    assert found == sorted((i, (t or "").encode(), whole.encode_ordinary(t or "")) for i, t in rows)


def test_json_vocabulary_gives_the_ids_of_its_own_library(texts, vocabularies):
    rows, frame = texts
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    found = sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in encode_texts(frame, path).collect())
    assert found == sorted((i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows)


def test_limit_totals_match_a_direct_count(spark):
    lengths = np.random.default_rng(3).integers(0, 5000, 400)
    frame = spark.createDataFrame([(int(n),) for n in lengths] + [(None,)], "n_tokens long")
    lengths = np.append(lengths, 0)
    rows = limit_totals(length_histogram(frame)).collect()
    assert len(rows) == len(set(lengths.tolist()))
    for r in rows:
        assert (r.docs_at_least, r.tokens_at_least) == ((lengths >= r.length).sum(), lengths[lengths >= r.length].sum())
        assert r.truncated_tokens == np.minimum(lengths, r.length).sum()
        assert r.quantile == pytest.approx((lengths <= r.length).mean())
    assert limit_totals(length_histogram(frame.limit(0))).collect() == []


def test_any_limit_is_answered(spark):
    lengths = np.array([0, 1000, 1000, 10_000])
    histogram = length_histogram(spark.createDataFrame([(int(n),) for n in lengths], "n_tokens long"))
    limits = [0, 1, 999, 1000, 2048, 10_000, 10_001, 1 << 20]
    totals = limit_totals(histogram, [4096])
    assert sorted(r.length for r in totals.collect()) == [0, 1000, 4096, 10_000]
    for source in (histogram, totals):
        rows = sorted(totals_at(source, limits).collect())
        assert [r.length for r in rows] == limits
        for r in rows:
            assert (r.n_docs, r.docs_at_least) == ((lengths == r.length).sum(), (lengths >= r.length).sum())
            assert (r.truncated_tokens, r.total_tokens) == (np.minimum(lengths, r.length).sum(), lengths.sum())
            assert r.quantile == pytest.approx((lengths <= r.length).mean())
    assert totals_at(histogram.limit(0), limits).collect() == []
