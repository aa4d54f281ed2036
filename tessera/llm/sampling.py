"""Bounded, repeatable samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved

#: A label's sample ends with the text that passes this many characters, so its size is bounded whatever the texts' lengths.
CHARS_PER_LABEL = 30_000_000


def labelled_sample(docs: DataFrame, rows_per_label: int, labels: DataFrame | None = None) -> pd.DataFrame:
    """Up to ``rows_per_label`` different texts of each label, those with the smallest hashes.

    ``docs`` has the columns ``text`` and ``label``. With ``labels`` (``doc_id``,
    ``label``), ``docs`` has ``doc_id`` instead of the label. Rows with a null in any
    of these are left out; long texts are as likely to be drawn as short ones. The
    number of labels must be small. The result does not depend on how the rows are stored.

    Only hashes are shuffled and joined; texts are fetched once the sample is known.
    """
    spark = docs.sparkSession
    usable = docs.filter("text is not null").withColumns({"mark": F.xxhash64("text"), "chars": F.length("text")})
    if labels is None:
        marks = usable.select("mark", "chars", "label")
    else:
        marks = usable.select("doc_id", "mark", "chars").distinct().join(labels.select("doc_id", "label").distinct(), "doc_id")
    marks = saved(spark, marks.select("mark", "chars", "label").filter("label is not null").distinct(), "marks")

    # Hashes are spread evenly, so the smallest lie below a bound that about twice as many pass.
    near = F.lit(False)
    for label, count in marks.groupBy("label").count().collect():
        share = min(1.0, (2 * rows_per_label + 100) / count)
        near |= (F.col("label") == label) & (F.col("mark") <= int(share * 2**64) - 2**63 - 1)
    chosen = marks.filter(near).toPandas().sort_values(["label", "mark"]).groupby("label").head(rows_per_label)
    before = chosen.groupby("label")["chars"].cumsum() - chosen["chars"]
    chosen = chosen[before < CHARS_PER_LABEL]

    chosen = F.broadcast(spark.createDataFrame(list(chosen.itertuples(index=False, name=None)), marks.schema))
    texts = usable.select("mark", "text").join(chosen.drop("chars"), "mark").groupBy("label", "mark").agg(F.min("text").alias("text"))
    return texts.toPandas().sort_values(["label", "mark"], ignore_index=True)[["text", "label"]]
