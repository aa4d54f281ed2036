"""Regression forests over tables with categories and missing numbers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a missing number, below all others.
MISSING_NUMBER = -1.0e30
#: Bins of a number at most; a category needs one for each of its values.
BINS = 64


@dataclass
class Forest:
    """A fitted regression forest with its category encoder."""

    indexer: StringIndexerModel
    model: RandomForestRegressionModel
    categorical: list[str]
    numeric: list[str]

    def save(self, path: str) -> None:
        self.indexer.write().overwrite().save(f"{path}/indexer")
        self.model.write().overwrite().save(f"{path}/forest")

    @classmethod
    def load(cls, path: str, categorical, numeric) -> Forest:
        return cls(StringIndexerModel.load(f"{path}/indexer"), RandomForestRegressionModel.load(f"{path}/forest"), list(categorical), list(numeric))

    def features(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the vector ``features``; a missing category is the category 'nan', an unknown one has a bin of its own."""
        return _assembled(self.indexer.transform(_plain(rows, self.categorical, self.numeric)), self.categorical, self.numeric)

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with the forecast as column ``name``; it is never null."""
        read = rows.withColumn("_row", F.struct(*rows.columns))
        return self.model.transform(self.features(read)).select("_row.*", F.col("prediction").alias(name))


def _plain(rows: DataFrame, categorical, numeric) -> DataFrame:
    numbers = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING_NUMBER)) for c in numeric}
    return rows.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in categorical} | numbers)


def _assembled(rows: DataFrame, categorical, numeric) -> DataFrame:
    columns = [*numeric, *(f"{c}__idx" for c in categorical)]
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep").transform(rows)


def fit_forest(rows: DataFrame, target: str, categorical, numeric, trees: int = 40, depth: int = 9, seed: int = 127) -> Forest:
    """A regression forest for ``target``; all its trees grow together, one pass per level."""
    categorical, numeric = list(categorical), list(numeric)
    plain = _plain(rows, categorical, numeric)
    names = [f"{c}__idx" for c in categorical]
    indexer = StringIndexer(inputCols=categorical, outputCols=names, handleInvalid="keep", stringOrderType="alphabetAsc").fit(plain)
    bins = max([BINS, *(len(labels) + 1 for labels in indexer.labelsArray)])
    forest = RandomForestRegressor(labelCol=target, numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed, featureSubsetStrategy="0.5")
    return Forest(indexer, forest.fit(_assembled(indexer.transform(plain), categorical, numeric)), categorical, numeric)
