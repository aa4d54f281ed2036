"""Add columns computed from whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.words import slices


def map_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[pa.Array], Iterable[Iterable]]], added: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``added`` (a schema string), computed from the column ``text``.

    The column may also be binary or an array. ``make`` runs once in each task and
    returns the function that turns a slice of texts into the new columns' values. ``keep`` names the columns of ``docs`` to
    return, all by default; what is neither kept nor read is not sent to Python.
    Existing columns with the new names are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    source = docs[text]
    value = source if dict(docs.dtypes)[text].startswith(("string", "binary", "array")) else source.cast("string")
    rows = F.struct(*[docs[c] for c in kept]).alias("row")
    at = kept.index(text) if text in kept and value is source else None
    given = docs.select(rows) if at is not None else docs.select(rows, value.alias("value"))
    arrow = to_arrow_schema(new)

    def run(batches):
        values_of = make()
        for batch in batches:
            row = batch.column(0)
            texts = pc.struct_field(row, [at]) if at is not None else batch.column(1)
            for start, part in slices(texts):
                made = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values_of(part), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([row.slice(start, len(part)), *made], names=["row", *arrow.names])

    out = given.mapInArrow(run, StructType([given.schema["row"], *new.fields]))
    return out.select("row.*", *new.names)


def spliced(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``flat`` that begin at ``starts``, one after the other, and the place where each begins, with one more for the end."""
    begins = np.concatenate([[0], np.cumsum(lengths)])
    return flat[np.arange(begins[-1]) + np.repeat(starts - begins[:-1], lengths)], begins
