"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by the ``tiktoken`` library. They are first cut at safe boundaries: a
space that follows a character other than white space always starts a new match of the
split pattern, so the pieces on both sides can be encoded on their own. A piece that
occurs often is encoded once, and each worker remembers pieces up to a fixed number.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from submetrics.llm import spans
from submetrics.llm.inputs import read, slices, vocabulary_file

#: The split pattern published with the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that the split pattern would run out of room; the pattern's own white space characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

REMEMBERED_PIECES = 2_000_000
_LAST_BUT_ONE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a ``.tiktoken`` rank file or a ``tokenizers`` JSON file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["content"] for token in vocabulary.get("added_tokens", [])}
    # JSON vocabularies show each byte as a printable character: itself where that
    # is printable, otherwise the next free code point from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return {bytes(byte_of[c] for c in token): rank
            for token, rank in vocabulary["model"]["vocab"].items() if token not in special}


class ByteBpe:
    """A byte-level BPE vocabulary that encodes many texts at a time."""

    def __init__(self, path: str):
        ranks = load_ranks(path)
        self.size = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        # Takes a whole text as one match of the split pattern.
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(token) for token in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        # Remembered pieces, ordered by hash, and their ids one after the other.
        self.known = np.zeros(0, np.uint64)
        self.check = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_text(self, text: str) -> list[int]:
        """Ids of one text of any kind.

        Long white space is one match of the split pattern, but for its last character
        where visible text follows: that one belongs to what comes next.
        """
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at:space.start()]) + self.unsplit.encode_ordinary(text[space.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (one more than texts)."""
        data, bounds = spans.text_buffer(texts)
        first = _piece_starts(data, bounds)
        last = np.append(first[1:], len(data))
        ordered, loose = spans.hashes(data, first, last)
        piece, distinct = pd.factorize(ordered)
        sample = np.empty(len(distinct), np.int64)
        sample[piece[::-1]] = np.arange(len(piece) - 1, -1, -1)
        if (loose[sample][piece] != loose).any():
            # Two different pieces share a hash: encode the texts one by one.
            ids = [self.encode_text(text or "") for text in texts.to_pylist()]
            return np.array([*chain.from_iterable(ids)], np.uint32), np.cumsum([0, *map(len, ids)])
        start, length, ids = self._look_up(distinct, loose[sample], data, first[sample], last[sample])
        sizes = length[piece]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[spans.gather(start[piece], sizes)], total[np.searchsorted(first, bounds)]

    def _look_up(self, pieces: np.ndarray, check: np.ndarray, data: np.ndarray, first: np.ndarray,
                 last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of each distinct piece's ids, and the ids they point into."""
        order = np.argsort(pieces)
        at = np.empty(len(pieces), np.int64)
        at[order] = np.searchsorted(self.known, pieces[order])
        near = np.minimum(at, max(len(self.known) - 1, 0))
        old = (self.known[near] == pieces) & (self.check[near] == check) if len(self.known) else np.zeros(len(pieces), bool)
        start, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        start[old], length[old] = self.start[near[old]], self.length[near[old]]
        new = np.flatnonzero(~old)
        length[new], ids = self._encode_pieces(data, first[new], last[new])
        start[new] = len(self.ids) + np.cumsum(length[new]) - length[new]
        every = np.concatenate([self.ids, ids])
        if len(self.known) + len(new) <= REMEMBERED_PIECES:
            new = order[~old[order]]
            self.known, self.check = np.insert(self.known, at[new], pieces[new]), np.insert(self.check, at[new], check[new])
            self.start, self.length = np.insert(self.start, at[new], start[new]), np.insert(self.length, at[new], length[new])
            self.ids = every
        return start, length, every

    def _encode_pieces(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all their ids one after the other.

        Pieces that begin with a space and end visibly can follow each other in one text;
        the tokens' sizes in bytes tell them apart again.
        """
        if not len(first):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        apart = (data[first] != 32) | (data[last - 1] <= 32) | (data[last - 1] >= 127)
        text = data[spans.gather(first[~apart], (last - first)[~apart])].tobytes().decode()
        joined = np.array(self.encode_text(text), np.uint32)
        ends = np.searchsorted(np.cumsum(self.token_sizes[joined]), np.cumsum((last - first)[~apart]), side="right")
        single = [self.encode_text(data[a:b].tobytes().decode())
                  for a, b in zip(first[apart].tolist(), last[apart].tolist(), strict=True)]
        length, start = np.empty(len(first), np.int64), np.empty(len(first), np.int64)
        length[~apart] = np.diff(ends, prepend=0)
        length[apart] = np.fromiter(map(len, single), np.int64, len(single))
        start[~apart] = ends - length[~apart]
        start[apart] = len(joined) + np.cumsum(length[apart]) - length[apart]
        ids = np.concatenate([joined, np.fromiter(chain.from_iterable(single), np.uint32, int(length[apart].sum()))])
        return length, ids[spans.gather(start, length)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The raw bytes of the tokens, and where each text's begin; they need not be valid UTF-8."""
        sizes = self.token_sizes[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.token_bytes[spans.gather(self.token_starts[ids], sizes)], total[bounds]


def _piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, and at each space that surely follows no white space."""
    before = np.concatenate([np.zeros(2, np.uint8), data])
    previous, earlier = before[1:-1], before[:-2]
    # White space beyond ASCII has one of these as its last byte but one.
    visible = (previous > 32) & (previous < 127) | (previous > 127) & ~_LAST_BUT_ONE[earlier]
    start = (data == 32) & visible
    start[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(start)


def close_documents(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the ``end`` id behind each text's ids."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per stretch of ``values``, without copying; ids are little-endian 32-bit."""
    values = np.ascontiguousarray(values, "<u4" if values.dtype != np.uint8 else np.uint8)
    offsets = (bounds * values.itemsize).astype(np.int64)
    whole = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return whole.cast(pa.binary())


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per worker process."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: one row (id, ``ids`` binary) per input row.

    A null text counts as empty and gives no ids; repeated rows stay; other columns
    of the input are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.record_batch([part.column(0), binary_column(*bpe.encode(part.column(1)))],
                                      names=[id_column, "ids"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(encode, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, path: str, id_column: str = "doc_id") -> DataFrame:
    """Turn ``ids`` back into the raw bytes they stand for: (id, ``decoded`` binary, ``ids``)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = spans.text_buffer(part.column(1))
                decoded = binary_column(*bpe.decode(data.view("<u4"), bounds // 4))
                yield pa.record_batch([part.column(0), decoded, part.column(1)], names=[id_column, "decoded", "ids"])

    rows = encoded.select(id_column, "ids")
    return rows.mapInArrow(
        decode, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, decoded binary, ids binary")


def run_encode_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes decoded from them."""
    path = vocabulary or vocabulary_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read(spark, folder, "documents"), path), path)
    return decoded.selectExpr("doc_id", "cast(octet_length(ids) / 4 as bigint) n_tokens",
                              "sha2(ids, 256) ids_sha256", "sha2(decoded, 256) decoded_sha256")
