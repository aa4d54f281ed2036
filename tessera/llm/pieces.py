"""SentencePiece BPE encoding and decoding by a table of distinct words.

No piece of such a model reaches from a word into the white space after it. So a text
falls into words, each with the white space before it, that are segmented on their own.
Each slice of texts is turned into a table of its distinct words, every one of them is
segmented once, all at a time, and the ids are joined back by the words' positions.
"""

from __future__ import annotations

import codecs
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tessera.llm.texts import map_texts, spliced
from tessera.session import ship_package

#: Stands for a space in pieces.
MARK = "▁"
#: White space and the word after it.
WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Longer words are segmented one by one, with an agenda.
SHORT = 40
#: So many words are segmented at a time, which keeps their arrays in a core's cache.
TOGETHER = 2048


class Pieces:
    """The pieces of a model file: merge costs and ids of the ordinary ones, byte ids, and all surfaces."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.found: dict[str, tuple[float, int]] = {}
        self.bytes = [0] * 256
        self.surfaces = [b""] * len(model)
        for k in range(len(model)):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[1:-1], 16)
                self.bytes[value], self.surfaces[k] = k, bytes([value])
            elif model.is_unknown(k):
                self.surfaces[k] = " ⁇ ".encode()
            elif not model.is_control(k):
                self.found[piece] = -model.get_score(k), k
                self.surfaces[k] = piece.encode()
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.found):
            raise ValueError("the model has pieces that reach across white space, so words cannot be segmented alone")

    def segment(self, word: str) -> list[int]:
        """The ids of one word: of all adjacent parts, the pair with the best score merges first, then the leftmost."""
        found, parts, n = self.found, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(found[pair][0], i, 2) for i, pair in enumerate(map("".join, zip(word, word[1:], strict=False))) if pair in found]
        heapify(agenda)
        while agenda:
            _, i, size = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has merged with another since
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = end = after[j]
            if end < n:
                before[end] = i
            for a, b in ((before[i], i), (i, end)):
                if a >= 0 and b < n and (pair := parts[a] + parts[b]) in found:
                    heappush(agenda, (found[pair][0], a, len(pair)))
        return [k for part in parts if part for k in self.ids(part)]

    def ids(self, part: str) -> list[int]:
        """The id of a piece, or those of the bytes of a character that is none."""
        return [self.found[part][1]] if part in self.found else [self.bytes[b] for b in part.encode()]


class WordTable:
    """Segments many short words at once: in each round, every word merges its best pair."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        # Parts are numbered: first the pieces, then the other characters.
        self.parts = list(pieces.found)
        number = {part: k for k, part in enumerate(self.parts)}
        self.character = np.arange(0x110000) + len(self.parts)
        for part in filter(lambda p: len(p) == 1, self.parts):
            self.character[ord(part)] = number[part]
        pairs = {}
        for part, merged in number.items():
            for k in range(1, len(part)):
                a, b = part[:k], part[k:]
                a, b = (number.get(x, self.character[ord(x)] if len(x) == 1 else None) for x in (a, b))
                if a is not None and b is not None:
                    pairs[int(a) << 32 | int(b)] = merged
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.cost, self.id = np.array(list(pieces.found.values())).T
        self.id = self.id.astype(np.int32)

    def _merge(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the parts ``a`` merge to with the parts ``b`` after them (-1: none), and at what cost; infinite if they do not."""
        key = a << 32 | b
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        merged = self.merged[place]
        return merged, np.where(self.keys[place] == key, self.cost[merged], np.inf)

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all words, one word after the other, and the number of each word's parts.

        Every word has a row of parts with at least one free place (-1) at its end.
        """
        lengths = np.array([len(w) for w in words])
        width = lengths.max() + 1
        part = np.full((len(words), width), -1)
        part[np.arange(width) < lengths[:, None]] = self.character[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        merged, cost = self._merge(part[:, :-1].ravel(), part[:, 1:].ravel())
        merged, cost = merged.reshape(-1, width - 1), cost.reshape(-1, width - 1)
        after = np.tile(np.arange(1, width + 1), (len(words), 1))
        before = after - 2
        row = np.arange(len(words))
        while True:
            at = cost[row].argmin(axis=1)
            open_ = np.isfinite(cost[row, at])
            if not open_.any():
                break
            row, at = row[open_], at[open_]
            gone = after[row, at]
            end = after[row, gone]
            part[row, at] = merged[row, at]
            part[row, gone] = -1
            cost[row, gone] = np.inf
            after[row, at], before[row, end] = end, at
            merged[row, at], cost[row, at] = self._merge(part[row, at], part[row, end])
            first = before[row, at]
            inner = first >= 0
            r, first, at = row[inner], first[inner], at[inner]
            merged[r, first], cost[r, first] = self._merge(part[r, first], part[r, at])
        return part[part >= 0], (part >= 0).sum(axis=1)

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after the other, and the number of each word's ids."""
        found = [self.segment(words[k : k + TOGETHER]) for k in range(0, len(words), TOGETHER)]
        part, count = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        if (part < len(self.parts)).all():
            return self.id[part], count
        codes, used = pd.factorize(part)
        flat, size = _joined([self.pieces.ids(self.parts[k] if k < len(self.parts) else chr(k - len(self.parts))) for k in used.tolist()])
        ids, begins = spliced(flat, (np.cumsum(size) - size)[codes], size[codes])
        return ids, np.diff(begins[np.concatenate([[0], np.cumsum(count)])])


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([k for ids in lists for k in ids], dtype=np.int32), np.array([len(ids) for ids in lists], dtype=np.int64)


def _encoder(pieces: Pieces):
    table = WordTable(pieces)

    def ids_of(texts: pa.Array) -> list[pa.Array]:
        words, ends = [], [0]
        for text in texts.to_pylist():
            if text:
                words += WORD.findall(MARK + text.replace(" ", MARK))
            ends.append(len(words))
        place, words = pd.factorize(np.array(words, dtype=object))
        # The table has the words by length, so that those segmented together are alike.
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        words, short = words[order].tolist(), int((lengths <= SHORT).sum())
        parts = table.ids(words[:short]), _joined([pieces.segment(w) for w in words[short:]])
        flat, counts = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
        row = np.argsort(order)[place]
        ids, begins = spliced(flat, (np.cumsum(counts) - counts)[row], counts[row])
        return [pa.ListArray.from_arrays(pa.array(begins[ends], pa.int32()), pa.array(ids, pa.int32()))]

    return ids_of


def encode(spark: SparkSession, docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array<int>): each text's ids, as the sentencepiece library gives them.

    For BPE models that leave texts as they are but for a space put before them. No
    begin or end ids are added. Characters without a piece become bytes. A null or
    empty text gives no ids. ``model_file`` is read once, by the driver. ``keep`` names
    the columns to return, all by default; one already named ``ids`` is replaced.
    """
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(Pieces(model_file))
    return map_texts(docs, text, lambda: _encoder(pieces.value), f"`{ids}` array<int>", keep)


def _decoder(surfaces: list[bytes]):
    # Bytes that are no UTF-8 become one replacement character each.
    codecs.register_error("each byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))
    lengths = np.array([len(s) for s in surfaces])
    starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(surfaces), dtype=np.uint8)

    def texts_of(ids: pa.Array) -> list[list[str]]:
        values = np.asarray(ids.flatten())
        count = np.array([len(row) if row.is_valid else 0 for row in ids], dtype=np.int64)
        data, begins = spliced(flat, starts[values], lengths[values])
        data, begins = data.tobytes(), begins[np.concatenate([[0], np.cumsum(count)])].tolist()
        texts = (data[a:b].decode("utf-8", "each byte") for a, b in zip(begins, begins[1:], strict=False))
        return [[text.removeprefix(MARK).replace(MARK, " ") for text in texts]]

    return texts_of


def decode(spark: SparkSession, docs: DataFrame, model_file: str, ids: str = "ids", out: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the string column ``out``: the text that ``ids`` (array<int>) stand for.

    Null ids give an empty text. ``keep`` names the columns to return, all by default;
    one already named ``out`` is replaced.
    """
    ship_package(spark)
    surfaces = spark.sparkContext.broadcast(Pieces(model_file).surfaces)
    return map_texts(docs, ids, lambda: _decoder(surfaces.value), f"`{out}` string", keep)
