"""Byte-level BPE encoding and decoding with a given rank file.

Merging a long pre-token needs the lowest-ranked adjacent pair again and again.
Here every merge rank has a bucket of positions, and a bitmap of three levels
says which buckets are in use, so the next rank is found with three
find-first-set steps whatever the pre-token's length. Pairs that a merge has
destroyed stay in their buckets and are skipped when they come up.
"""

from __future__ import annotations

import base64
import struct
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.texts import map_texts, spliced
from tessera.session import ship_package

#: How texts are cut into pre-tokens: English endings, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pre-tokens that a task remembers; longer ones than KEPT_CHARS are not kept.
REMEMBERED = 1_000_000
KEPT_CHARS = 64


class RankQueue:
    """Positions by merge rank; gives the lowest rank, then the leftmost position."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * (ranks // 64 + 1)
        self.middle = [0] * (ranks // 4096 + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, int]:
        a = (self.top & -self.top).bit_length() - 1
        word = self.middle[a]
        b = a << 6 | (word & -word).bit_length() - 1
        word = self.low[b]
        rank = b << 6 | (word & -word).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.low[b] &= ~(1 << (rank & 63))
            if not self.low[b]:
                self.middle[a] &= ~(1 << (b & 63))
                if not self.middle[a]:
                    self.top &= ~(1 << a)
        return rank, position


class Vocabulary:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines.splitlines() if line)}
        self.size = max(self.ranks.values(), default=0) + 1
        self.tokens = [b""] * self.size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(self.size)  # empty again after each merge

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        ranks, queue, n = self.ranks, self.queue, len(word)
        if word in ranks:
            return [ranks[word]]
        # The part that begins at i ends at after[i], and the one before it begins at before[i].
        after, before = list(range(1, n + 2)), list(range(-1, n))
        pair = [ranks.get(word[i : i + 2]) for i in range(n - 1)] + [None]
        for i, rank in enumerate(pair):
            if rank is not None:
                queue.push(rank, i)
        while queue.top:
            rank, i = queue.pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            after[i] = end = after[gone]
            pair[gone] = pair[i] = None
            if end < n:
                before[end] = i
                pair[i] = rank = ranks.get(word[i : after[end]])
                if rank is not None:
                    queue.push(rank, i)
            i = before[i]
            if i >= 0:
                pair[i] = rank = ranks.get(word[i:end])
                if rank is not None:
                    queue.push(rank, i)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i : after[i]]])
            i = after[i]
        return ids


class _Packed(dict):
    """Pre-token to its packed ids, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = self.vocabulary.merge(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= KEPT_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = packed
        return packed


def encode(
    spark: SparkSession,
    docs: DataFrame,
    rank_file: str,
    text: str = "text",
    ids: str = "ids",
    pattern: str = SPLIT_PATTERN,
    keep: list[str] | None = None,
    decoded: str | None = None,
) -> DataFrame:
    """``docs`` with the binary column ``ids``: each text's token ids as little-endian 32-bit integers.

    Every match of ``pattern`` is merged on its own, as the tiktoken library does
    without special tokens; their names in a text are ordinary text. A null or empty
    text gives no ids. ``rank_file`` is read once, by the driver. ``keep`` names the
    columns to return, all by default; one already named ``ids`` is replaced. With
    ``decoded``, the ids are decoded again in the same task, into a binary column of
    that name, to compare with the text.
    """
    ship_package(spark)
    lines = _lines(spark, rank_file)

    def make():
        vocabulary = Vocabulary(lines.value)
        packed, split = _Packed(vocabulary), regex.compile(pattern)
        bytes_of = _decoder(vocabulary.tokens) if decoded else None

        def coded(texts):
            found = pa.array([b"".join(map(packed.__getitem__, split.findall(t.as_py() or ""))) for t in texts], pa.binary())
            return [found, *(bytes_of(found) if decoded else [])]

        return coded

    return map_texts(docs, text, make, f"`{ids}` binary" + (f", `{decoded}` binary" if decoded else ""), keep)


def _decoder(tokens: list[bytes]):
    lengths = np.array([len(t) for t in tokens])
    starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def bytes_of(packed: pa.Array) -> list[pa.Array]:
        rows = [row or b"" for row in packed.to_pylist()]
        ids = np.frombuffer(b"".join(rows), dtype="<u4")
        data, begins = spliced(flat, starts[ids], lengths[ids])
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
        return [pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(begins[ends].astype(np.int32)), pa.py_buffer(data)])]

    return bytes_of


def decode(spark: SparkSession, docs: DataFrame, rank_file: str, ids: str = "ids", out: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the binary column ``out``: the bytes that the packed ``ids`` stand for.

    Null ids give no bytes. ``keep`` names the columns to return, all by default; one
    already named ``out`` is replaced.
    """
    ship_package(spark)
    lines = _lines(spark, rank_file)

    return map_texts(docs, ids, lambda: _decoder(Vocabulary(lines.value).tokens), f"`{out}` binary", keep)


def _lines(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
