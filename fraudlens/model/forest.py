"""Random forest for a yes-or-no label, fitted to the same blocks of binned rows as boosted trees.

For such a label, the split that lowers the Gini impurity most is the one with the highest gain of squared error, so trees grow as in
:mod:`fraudlens.model.boosting`. Each tree sees its own draw of the rows, and each node a draw of the inputs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from fraudlens.model.boosting import BinnedBoostedTreesModel, grow_tree, hold_blocks, pack_trees

#: Trees grown at the same time; the passes of one leave most of a cluster idle between them.
AT_ONCE = 4


def squared_error(weight: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derivatives for which the value of a leaf is the weighted share of label 1."""
    return -np.maximum(weight, 0).astype(np.float64), np.abs(weight).astype(np.float64)


def draw_rows(blocks: Iterator[tuple], seed: list[int], class_weights: list[float]) -> Iterator[tuple]:
    """Each row as often as drawn with replacement, times the weight of its class; ``blocks`` have numbers of rows as weights.

    A row that stands for n equal ones is drawn as often as these together.
    """
    rng = np.random.default_rng(seed)
    for bins, count, margin in blocks:
        drawn = rng.poisson(np.abs(count))
        kept = np.flatnonzero(drawn)
        weight = drawn[kept] * np.where(count[kept] > 0, class_weights[1], -class_weights[0])
        yield np.ascontiguousarray(bins[:, kept]), weight.astype(np.float32), margin[kept]


class BinnedForest(Estimator):
    """Estimator of a random forest on a vector of bin numbers, with a label of 0 or 1 and how many rows each row stands for."""

    featuresCol = Param(Params._dummy(), "featuresCol", "vector of bin numbers", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", typeConverter=TypeConverters.toString)
    countCol = Param(Params._dummy(), "countCol", "number of equal rows", typeConverter=TypeConverters.toString)
    classWeights = Param(Params._dummy(), "classWeights", "weights of label 0 and 1", typeConverter=TypeConverters.toListFloat)
    numTrees = Param(Params._dummy(), "numTrees", "trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of a tree", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the draws", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol: str = "features", labelCol: str = "label", countCol: str = "weight",
                 classWeights: list[float] | None = None, numTrees: int = 100, maxDepth: int = 10, seed: int = 42):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", countCol="weight", classWeights=[1.0, 1.0], numTrees=100,
                         maxDepth=10, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BinnedForestModel:
        features, label, count, weights, trees, depth, seed = (self.getOrDefault(p) for p in (
            self.featuresCol, self.labelCol, self.countCol, self.classWeights, self.numTrees, self.maxDepth, self.seed))
        rows, sizes = hold_blocks(dataset, features, label, count)
        taken = math.ceil(math.sqrt(len(sizes)))

        def grow(tree: int) -> tuple:
            rng = np.random.default_rng([seed, tree])
            drawn = rows.mapPartitionsWithIndex(lambda part, blocks: draw_rows(blocks, [seed, tree, part], weights)).persist(
                StorageLevel.MEMORY_AND_DISK)
            grown = grow_tree(drawn, depth, 1.0, sizes, squared_error, l2=1e-9, least=0.0,
                              draw_inputs=lambda nodes: rng.random((nodes, len(sizes))).argsort(axis=1) < taken)
            drawn.unpersist()
            return grown

        with ThreadPoolExecutor(AT_ONCE) as pool:
            grown = list(pool.map(grow, range(trees)))
        rows.unpersist()
        return BinnedForestModel(featuresCol=features, trees=pack_trees(grown))


def mean(total: np.ndarray, trees: int) -> np.ndarray:
    return np.clip(total / trees, 0, 1)


class BinnedForestModel(BinnedBoostedTreesModel):
    """Adds ``probability``, a vector with the mean shares of label 0 and 1 in the leaves that a row reaches."""

    _chance = staticmethod(mean)
