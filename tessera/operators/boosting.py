"""Multiclass boosted trees from gradient histograms.

Every round adds one tree with a value per leaf and class. All nodes of a level share one
split, as in symmetric trees. A round tries a few random choices of one feature per level
and takes a pass over the rows for every two levels: every task sums the gradients of all
classes over the nodes found so far and the joint groups of the next features, and the
executors add the sums up and grow the trees of all choices. Only these trees reach the
driver, which keeps the one with the largest gain. The first pass also measures the
validation loss, so training can wait for a gain as long as it should.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_dir
from .sums import FAN_IN

#: The class scores of all rows are written down every so many rounds; in between, passes add the new trees.
ROUNDS_PER_TABLE = 25
#: A pass is cut into tasks of about so many rows.
ROWS_PER_TASK = 50_000
#: A pass tells so many groups of a feature's bins apart; the groups are drawn anew each round.
GROUPS = 8
#: Levels that a pass adds to the trees. The sums that its tasks send grow by GROUPS with each level.
LEVELS_PER_PASS = 2


@dataclass
class BoostingParams:
    """Rounds at most, levels of a tree, learning rate, rounds to wait for a validation gain, penalty, bins per feature, and choices of features tried in a round."""

    rounds: int = 500
    depth: int = 4
    learning_rate: float = 0.06
    patience: int = 50
    l2: float = 3.0
    bins: int = 64
    choices: int = 4
    seed: int = 127


@dataclass
class Encoder:
    """Bins of each feature: categories by value, numbers by borders. Bin 0 is for unknown categories and missing numbers."""

    categorical: dict[str, list[str]]
    numeric: dict[str, list[float]]

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(v) + 1 for v in self.categorical.values()] + [len(v) + 2 for v in self.numeric.values()])

    def columns(self) -> list:
        """The features as the encoder reads them; a missing category is the category 'nan'."""
        categories = [F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias(c) for c in self.categorical]
        return categories + [F.col(c).cast("double").alias(c) for c in self.numeric]

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """One column of bins per feature."""
        found = []
        for name, values in self.categorical.items():
            place = pc.fill_null(pc.index_in(batch.column(name), pa.array(values, pa.string())), -1)
            found.append(np.asarray(place) + 1)
        for name, borders in self.numeric.items():
            x = np.asarray(pc.fill_null(batch.column(name), np.nan))
            found.append(np.where(np.isnan(x), 0, np.searchsorted(borders, x) + 1))
        return np.stack(found, axis=1).astype(np.int64)


def fit_encoder(train: DataFrame, categorical, numeric, bins: int = 64) -> Encoder:
    """The ``bins`` most frequent values of each category, and borders that share out each number's rows evenly."""
    categories = {}
    for c in categorical:
        value = F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias("value")
        top = train.groupBy(value).count().orderBy(F.desc("count"), "value").limit(bins).collect()
        categories[c] = sorted(r["value"] for r in top)
    numbers = train.select(*(F.col(c).cast("double").alias(c) for c in numeric))
    borders = numbers.approxQuantile(list(numeric), [k / (bins - 1) for k in range(1, bins - 1)], 0.001)
    return Encoder(categories, {c: sorted(set(b)) for c, b in zip(numeric, borders, strict=True)})


@dataclass
class Tree:
    """Splits by level, each a feature and for every bin of it 0 (left) or 1 (right), and leaf values [leaf][class]."""

    splits: list = field(default_factory=list)
    values: list = field(default_factory=list)


def _places(tables: list, bins: np.ndarray, base: int) -> np.ndarray:
    """For each row, the digits that ``tables`` (feature, digit of each bin) give, as one number of that base."""
    place = np.zeros(len(bins), dtype=np.int64)
    for feature, digits in tables:
        place = base * place + np.asarray(digits)[bins[:, feature]]
    return place


def _scores(start: np.ndarray, trees: list, bins: np.ndarray) -> np.ndarray:
    scores = start.copy()
    for tree in trees:
        scores += np.asarray(tree.values)[_places(tree.splits, bins, 2)]
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def draw_groups(rng: np.random.Generator, sizes: np.ndarray, ordered: np.ndarray, depth: int) -> list:
    """One random feature per level with its bins in GROUPS groups: at random borders, or mixed if they have no order."""
    tables = []
    for feature in rng.choice(len(sizes), depth, replace=depth > len(sizes)).tolist():
        borders = np.sort(rng.choice(sizes[feature], min(GROUPS, sizes[feature]) - 1, replace=False))
        groups = np.searchsorted(borders, np.arange(sizes[feature]))
        tables.append((feature, (groups if ordered[feature] else rng.permutation(groups)).tolist()))
    return tables


def grow_tree(sums: np.ndarray, tables: list, l2: float, nodes: int = 1) -> tuple[list, list, np.ndarray]:
    """(splits, gain of each, statistics by leaf) of the best levels below ``nodes``, one after the other.

    ``sums`` has an axis of nodes if there are several, an axis of groups for each level,
    and last the statistics: gradients of all classes, then their curvatures.
    """

    def quality(part):
        g, h = np.split(part, 2, axis=-1)
        return (g * g / (h + l2)).sum(axis=-1)

    splits, gains = [], []
    sums = sums.reshape(nodes, *[GROUPS] * len(tables), sums.shape[-1])
    for level, (feature, groups) in enumerate(tables, 1):
        part = sums.sum(axis=tuple(range(level + 1, len(tables) + 1))).reshape(-1, GROUPS, sums.shape[-1])
        left = np.cumsum(part, axis=1)
        whole = left[:, -1:]
        gain = (quality(left) + quality(whole - left) - quality(whole)).sum(axis=0)
        cut = int(gain.argmax())
        splits.append([feature, [int(g > cut) for g in groups]])
        gains.append(float(gain[cut]))
        below, above = np.split(sums, [cut + 1], axis=level)
        sums = np.stack([below.sum(axis=level), above.sum(axis=level)], axis=level)
    return splits, gains, sums.reshape(nodes * 2 ** len(tables), -1)


def _sums_by_choice(batches) -> dict[int, np.ndarray]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for choice, values in zip(batch.column("choice").to_pylist(), batch.column("values"), strict=True):
            values = np.asarray(values.values)
            found[choice] = found[choice] + values if choice in found else values.copy()
    return found


def _add_up(batches):
    for choice, values in _sums_by_choice(batches).items():
        yield pa.RecordBatch.from_pydict({"choice": pa.array([choice], pa.int32()), "values": [values]})


def grown_trees(parts: DataFrame, tasks: int, choices: list, l2: float) -> list[dict]:
    """The next levels of each choice's tree, grown on the executors from the sums of ``tasks`` tasks.

    A choice has the splits found so far and the groups of the next levels. ``parts`` has the
    columns ``choice`` and ``values``: the validation loss, its rows, and the statistics by
    statistic and cell. Returns loss, held, splits, gains and leaves; the splits and gains
    are those of the new levels.
    """

    def grow(batches):
        for choice, values in _sums_by_choice(batches).items():
            above, tables = choices[choice]
            nodes = 2 ** len(above)
            sums = values[2:].reshape(-1, nodes * GROUPS ** len(tables)).T
            splits, gains, leaves = grow_tree(sums, tables, l2, nodes)
            tree = {"choice": choice, "loss": values[0], "held": values[1], "splits": splits, "gains": gains, "leaves": leaves.tolist()}
            yield pa.RecordBatch.from_pydict({"tree": [json.dumps(tree)]})

    if tasks > FAN_IN:  # in two steps, so that no task adds up the sums of all others
        groups = math.isqrt(tasks)
        parts = parts.repartition(groups, F.pmod(F.spark_partition_id(), F.lit(groups))).mapInArrow(_add_up, parts.schema)
    if tasks > 1:
        parts = parts.repartition(len(choices), "choice")
    return sorted((json.loads(r[0]) for r in parts.mapInArrow(grow, "tree string").collect()), key=lambda tree: tree["choice"])


@dataclass
class BoostedTrees:
    """A fitted classifier: encoder, classes in ascending order, starting scores, trees, and gain by feature."""

    encoder: Encoder
    classes: list
    start: list
    trees: list
    gains: list
    curve: list

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        bins = self.encoder.bins(batch)
        return softmax(_scores(np.tile(self.start, (len(bins), 1)), self.trees, bins))

    def importance(self) -> list:
        """(feature, share of all gain in percent) pairs."""
        gains = np.maximum(np.asarray(self.gains, dtype=float), 0)
        shares = 100 * gains / gains.sum() if gains.sum() > 0 else np.full(len(gains), 100 / len(gains))
        return list(zip(self.encoder.names, shares.tolist(), strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        saved = json.loads(spark.read.text(path).first()[0])
        return cls(**saved | {"encoder": Encoder(**saved["encoder"]), "trees": [Tree(**t) for t in saved["trees"]]})


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(rows, -1)


def fit_boosted_trees(rows: DataFrame, label: str, classes: list, categorical, numeric, params: BoostingParams = BoostingParams()) -> BoostedTrees:
    """Fit on the rows whose ``valid`` is false, and keep the trees up to the least loss on the others.

    Training stops after ``patience`` rounds without a smaller loss. Every one of
    ``classes`` gets a probability, even if no row to fit on has it. Rows with another
    or no label are left out.
    """
    spark = rows.sparkSession
    encoder = fit_encoder(rows.filter("not valid"), categorical, numeric, params.bins)
    classes, k, sizes = sorted(classes), len(classes), encoder.sizes
    target = (F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1).cast("int")
    given = rows.select(target.alias("target"), "valid", *encoder.columns()).filter("target >= 0")
    counts = dict(given.filter("not valid").groupBy("target").count().collect())
    tasks = max(1, -(-given.count() // ROWS_PER_TASK))
    start = np.log([counts.get(c, 0) + 1 for c in range(k)]) - np.log(sum(counts.values()) + k)

    def encode(batches):
        for batch in batches:
            bins, n = encoder.bins(batch), batch.num_rows
            scores = pa.FixedSizeListArray.from_arrays(np.tile(start, n), k).cast(pa.list_(pa.float64()))
            lists = pa.FixedSizeListArray.from_arrays(bins.ravel(), bins.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("target"), batch.column("valid"), lists, scores], names=["target", "valid", "bins", "scores"])

    schema = "target int, valid boolean, bins array<bigint>, scores array<double>"
    ship_package(spark)

    def written(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "boosting")
        df.write.parquet(path)
        # Reading may pack small files together, but never yields more tasks than were written.
        return spark.read.parquet(path).persist()

    def statistics(choices: list, recent: list):
        cells = max(2 ** len(above) * GROUPS ** len(tables) for above, tables in choices)

        def run(batches):
            sums, loss, held = np.zeros((len(choices), 2 * k, cells)), 0.0, 0
            for batch in batches:
                n = batch.num_rows
                bins, valid, y = _matrix(batch.column("bins"), n), np.asarray(batch.column("valid")), np.asarray(batch.column("target"))
                p = softmax(_scores(_matrix(batch.column("scores"), n), recent, bins))
                loss -= np.log(np.maximum(p[np.arange(n), y], 1e-300))[valid].sum()
                held += valid.sum()
                p, bins = p[~valid], bins[~valid]
                stats = np.concatenate([np.eye(k)[y[~valid]] - p, p * (1 - p)], axis=1).T
                for c, (above, tables) in enumerate(choices):
                    place = _places(above, bins, 2) * GROUPS ** len(tables) + _places(tables, bins, GROUPS)
                    sums[c] += [np.bincount(place, stat, cells) for stat in stats]
            for c in range(len(choices)):
                yield pa.RecordBatch.from_pydict({"choice": pa.array([c], pa.int32()), "values": [np.concatenate([[loss, held], sums[c].ravel()])]})

        return run

    table = written(given.repartition(tasks).mapInArrow(encode, schema))
    rng, ordered = np.random.default_rng(params.seed), np.arange(len(sizes)) >= len(categorical)
    trees, gains, curve, recent = [], np.zeros((params.rounds, len(sizes))), [], []
    # A pass sends one set of sums per task, so it has no more tasks than can run at a time, however many rows there are.
    passes = min(tasks, spark.sparkContext.defaultParallelism)

    def grown(drawn: list, found: list) -> list:
        """The trees ``found`` with the next levels of the features ``drawn`` for each."""
        level = len(found[0]["splits"])
        choices = [(tree["splits"], tables[level : level + LEVELS_PER_PASS]) for tree, tables in zip(found, drawn, strict=True)]
        parts = table.coalesce(passes).mapInArrow(statistics(choices, recent), "choice int, values array<double>")
        new = grown_trees(parts, passes, choices, params.l2)
        return [tree | {k: old[k] + tree[k] for k in ("splits", "gains")} for old, tree in zip(found, new, strict=True)]

    while True:
        drawn = [draw_groups(rng, sizes, ordered, params.depth) for _ in range(params.choices)]
        found = grown(drawn, [{"splits": [], "gains": []}] * len(drawn))
        curve.append(float(found[0]["loss"] / max(found[0]["held"], 1)))
        best = int(np.argmin(curve))
        if len(curve) - 1 - best >= params.patience or len(trees) == params.rounds:
            break
        while len(found[0]["splits"]) < params.depth:
            found = grown(drawn, found)
        tree = max(found, key=lambda tree: sum(tree["gains"]))
        np.add.at(gains[len(trees)], [feature for feature, _ in tree["splits"]], tree["gains"])
        g, h = np.split(np.asarray(tree["leaves"]), 2, axis=1)
        trees.append(Tree(tree["splits"], (params.learning_rate * g / (h + params.l2)).tolist()))
        recent = [*recent, trees[-1]]
        if len(recent) == ROUNDS_PER_TABLE:
            table, old = written(table.mapInArrow(_advance(recent), schema)), table
            old.unpersist()
            recent = []
    table.unpersist()
    return BoostedTrees(encoder, classes, start.tolist(), trees[:best], gains[:best].sum(axis=0).tolist(), curve)


def _advance(trees: list):
    """Adds the values of ``trees`` to the scores of all rows."""

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            scores = _scores(_matrix(batch.column("scores"), n), trees, _matrix(batch.column("bins"), n))
            column = pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1] if n else 1).cast(pa.list_(pa.float64()))
            yield batch.set_column(3, "scores", column)

    return run


def predict_classes(model: BoostedTrees, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, the most probable class (ties to the first name) and the probabilities of all classes."""

    def run(batches):
        for batch in batches:
            p = model.probabilities(batch)
            named = pa.array(model.classes, pa.string()).take(pa.array(p.argmax(axis=1)))
            lists = pa.FixedSizeListArray.from_arrays(p.ravel(), len(model.classes)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), named, lists], names=["kept", "predicted", "probabilities"])

    given = rows.select(F.struct(*keep).alias("kept"), *model.encoder.columns())
    ship_package(rows.sparkSession)
    kept = given.schema["kept"].dataType.simpleString()
    return given.mapInArrow(run, f"kept {kept}, predicted string, probabilities array<double>").select("kept.*", "predicted", "probabilities")
