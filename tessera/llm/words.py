"""Vectorised hashing of the words of many texts at once.

The texts of an Arrow batch lie in one buffer, so word borders and word hashes
come from a few numpy passes over its bytes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, which bounds the arrays below.
SLICE_BYTES = 2_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def _lower_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = _lower_ascii()
#: True for the bytes that separate words: space and tab to carriage return.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: The same plus ASCII punctuation, for matching that ignores punctuation.
WHITE_OR_PUNCTUATION = WHITE | np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


#: A code for each byte, the same for both cases of a letter from A to Z.
_LOWER_CODES = _BYTE_CODES[LOWER]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base^0 to base^(size-1), modulo 2^64."""
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) parts of an array of texts or lists, each of about SLICE_BYTES or one long row."""
    lengths = _lengths(texts)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    found = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
    return np.asarray(pc.fill_null(found, 0)).astype(np.int64)


def hash_words(texts: pa.Array, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z lower-cased.

    ``breaks`` says which of the 256 byte values separate words. Returns the word
    hashes in text order and, per text, where its words begin, with one more
    entry for the end. A null text has no words.
    """
    lengths = _lengths(texts)
    # A break after each text keeps its last word apart from the next text's first.
    data = np.frombuffer(b"\n".join(x or b"" for x in texts.cast(pa.binary()).to_pylist()) + b"\n", dtype=np.uint8)
    first_byte = np.concatenate([[0], np.cumsum(lengths + 1)])
    white = breaks[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], white]).astype(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    size = 1 << (len(data) - 1).bit_length()
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[data] * _powers(int(_MULTIPLIER), size)[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _powers(int(_INVERSE), size)[starts])
    return hashes, np.searchsorted(starts, first_byte)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    for _, part in slices(texts):
        words, bounds = hash_words(part)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs = runs * _MULTIPLIER + words[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield distinct(runs[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    with np.errstate(over="ignore"):
                        short = short * _MULTIPLIER + w
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
