"""Find passages of benchmark items in training documents, changed words included.

Hashes of whole word runs miss a passage with every few words replaced. A spaced seed
hashes only some positions of a run, by a fixed mask, so changes at the others do not
matter; several masks cover changes at most places. A shared hash gives an item and an
alignment, which is then compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words
from tessera.session import ship_package

#: 1: the word counts, 0: it is ignored.
MASKS = ("11111", "1101011", "11001011", "1010011001")
#: A passage has at least so many words, of which this share agrees with the item.
LEAST_WORDS = 13
LEAST_SHARE = 0.8
#: Text of benchmark items that is compared in one pass over the documents.
PASS_BYTES = 32_000_000


class Index:
    """The word hashes of some items, and where each masked run occurs in them."""

    def __init__(self, items: list[int], texts: list[str]):
        self.items = items
        self.words, self.bounds = word_hashes(pa.array(texts, pa.string()))
        self.owner = np.repeat(np.arange(len(items)), np.diff(self.bounds))
        self.keys, self.places = [], []
        for mask in MASKS:
            keys = masked(self.words, mask)
            inside = np.flatnonzero(self.owner[: len(keys)] == self.owner[len(mask) - 1 :][: len(keys)])
            order = np.argsort(keys[inside], kind="stable")
            self.keys.append(keys[inside][order])
            self.places.append(inside[order])
        self.known = [np.zeros(1 << 20, dtype=bool) for _ in MASKS]
        for known, keys in zip(self.known, self.keys, strict=True):
            known[keys >> np.uint64(44)] = True


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-cased texts, ASCII punctuation ignored, and where each text begins."""
    return words.hash_words(pc.utf8_lower(texts), words.WHITE_OR_PUNCTUATION)


def masked(hashes: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each run of words, over the positions that the mask keeps."""
    total = np.zeros(max(0, len(hashes) - len(mask) + 1), dtype=np.uint64)
    for k, keep in enumerate(mask):
        if keep == "1":
            total = words.mix(total + hashes[k : k + len(total)])
    return total


def longest_passage(same: np.ndarray, least_share: float) -> tuple[int, int]:
    """Start and end of the longest run in which at least ``least_share`` of the words agree."""
    # A run has that share if this sum is no lower at its end than at its start.
    total = np.concatenate([[0], np.cumsum(same)]) - (least_share - 1e-9) * np.arange(len(same) + 1)
    highest_after = np.maximum.accumulate(total[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -total, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(total))))
    return start, int(ends[start])


def find_passages(index: Index, doc: np.ndarray, hits: list[tuple[np.ndarray, np.ndarray]], least_words: int, least_share: float) -> list[tuple]:
    """The passage of each item in one document with the most agreeing words; ``hits`` pairs places in the document and in the items."""
    at, place = (np.concatenate(x) for x in zip(*hits, strict=True))
    found: dict[int, tuple] = {}
    for shift, owner in set(zip((at - place).tolist(), index.owner[place].tolist(), strict=True)):
        a, b = index.bounds[owner], index.bounds[owner + 1]
        start, end = max(a, -shift), min(b, len(doc) - shift)
        same = index.words[start:end] == doc[start + shift : end + shift]
        x, y = longest_passage(same, least_share)
        agreeing = x + np.flatnonzero(same[x:y])
        # A short item counts when all of it is there.
        if y - x >= min(least_words, b - a) and len(agreeing) > found.get(owner, (0, 0, 0, 0))[3]:
            first, last = int(agreeing[0]), int(agreeing[-1])
            found[owner] = (index.items[owner], int(start + shift + first), last + 1 - first, len(agreeing))
    return sorted(found.values())


def contaminated_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """The rows of ``docs`` that hold a passage of a benchmark item, one row per item found.

    ``benchmark`` has item_id and text. Adds item_id, ``start`` (number of words before
    the passage in the document), ``words`` (its length) and ``matched`` (words that
    agree). A passage has ``least_words`` words or all of a shorter item, and at least
    ``least_share`` of its words agree with the item's; changed words at its ends count
    for this, but ``start`` and ``words`` leave them out. Null and blank texts on either
    side match nothing. Columns that already have these names are replaced.

    The items are compared in blocks of about PASS_BYTES, each in one pass over the
    documents, so what the tasks hold does not grow with the benchmark.
    """
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // PASS_BYTES + 1
    free = "_" * (1 + max(map(len, docs.columns))) + "text"
    given = docs.withColumn(free, F.col(text).cast("string")).drop("item_id", "start", "words", "matched")
    names = given.columns[:-1]
    schema = given.drop(free).selectExpr("*", "0L as item_id", "0 as start", "0 as words", "0 as matched").schema
    out = None
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(Index([r.item_id for r in rows], [r.text for r in rows]))
        found = given.mapInArrow(_scan(index, names, least_words, least_share), schema)
        out = found if out is None else out.union(found)
    return out


def _scan(shared, names: list[str], least_words: int, least_share: float):
    def run(batches):
        index = shared.value
        for batch in batches:
            for first, part in words.slices(batch.column(batch.num_columns - 1)):
                hashes, bounds = word_hashes(part)
                hits: dict[int, list] = {}
                for mask, known, keys, places in zip(MASKS, index.known, index.keys, index.places, strict=True):
                    own = masked(hashes, mask)
                    maybe = np.flatnonzero(known[own >> np.uint64(44)])
                    low, high = (np.searchsorted(keys, own[maybe], side=s) for s in ("left", "right"))
                    counts = high - low
                    at = np.repeat(maybe, counts)
                    place = places[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())] if len(at) else at
                    doc = np.searchsorted(bounds, at, side="right") - 1
                    for d in np.unique(doc):
                        own_hits = doc == d
                        hits.setdefault(int(d), []).append((at[own_hits] - bounds[d], place[own_hits]))
                rows, passages = [], []
                for d, pairs in sorted(hits.items()):
                    found = find_passages(index, hashes[bounds[d] : bounds[d + 1]], pairs, least_words, least_share)
                    rows += [first + d] * len(found)
                    passages += found
                kept = batch.take(pa.array(rows, pa.int64())).columns[:-1]
                new = [pa.array([p[i] for p in passages], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=[*names, "item_id", "start", "words", "matched"])

    return run
