"""How common each word shingle of a corpus is, in a table of fixed size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import words

#: Shingles are counted in 2^BITS buckets, which are summed in 2^CHUNK_BITS parts.
BITS = 20
CHUNK_BITS = 6


def _sum_parts(pdf: pd.DataFrame) -> np.ndarray:
    total = np.zeros(1 << (BITS - CHUNK_BITS), dtype=np.int64)
    for part in pdf["counts"]:
        total += np.frombuffer(part, dtype=np.int32)
    return total


def _partial(pdf: pd.DataFrame) -> pd.DataFrame:
    counts = np.minimum(_sum_parts(pdf), np.iinfo(np.int32).max).astype(np.int32)
    return pd.DataFrame({"chunk": [pdf["chunk"].iloc[0]], "slot": [0], "counts": [counts.tobytes()]})


def _level(pdf: pd.DataFrame) -> pd.DataFrame:
    levels = np.minimum(255, 8 * np.log2(_sum_parts(pdf) + 1.0)).astype(np.uint8)
    return pd.DataFrame({"chunk": [pdf["chunk"].iloc[0]], "slot": [0], "counts": [levels.tobytes()]})


def shingle_levels(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """A commonness level from 0 to 255 for each bucket of shingle hashes.

    Every document counts once for each of its distinct shingles. A hash's bucket
    is its top BITS bits; a level is eight times the binary logarithm of the
    bucket's count. A shingle is at most as common as its bucket. Each task sends
    its 4 MB of counts in parts, and the parts are summed in two steps so that no
    task reads those of all others. The driver gets 1 MB, whatever the corpus.
    """

    def count(batches):
        counts = np.zeros(1 << BITS, dtype=np.int32)
        for batch in batches:
            for _, part in words.slices(batch.column(0)):
                found = [s >> np.uint64(64 - BITS) for s in words.shingle_sets(part, width)]
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=1 << BITS).astype(np.int32)
        parts = counts.reshape(1 << CHUNK_BITS, -1)
        slot = TaskContext.get().partitionId() // 32
        yield pa.RecordBatch.from_pydict(
            {
                "chunk": pa.array(range(len(parts)), pa.int32()),
                "slot": pa.array([slot] * len(parts), pa.int32()),
                "counts": pa.array([p.tobytes() for p in parts], pa.binary()),
            }
        )

    schema = "chunk int, slot int, counts binary"
    parts = docs.select(F.col(text).cast("string")).mapInArrow(count, schema)
    parts = parts.groupBy("chunk", "slot").applyInPandas(_partial, schema)

    rows = parts.groupBy("chunk").applyInPandas(_level, schema).collect()
    levels = np.zeros((1 << CHUNK_BITS, 1 << (BITS - CHUNK_BITS)), dtype=np.uint8)
    for row in rows:
        levels[row.chunk] = np.frombuffer(row.counts, dtype=np.uint8)
    return levels.reshape(-1)
