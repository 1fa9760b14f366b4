"""Gradient-boosted trees as a column expression, with thresholds calibrated on held-out rows.

The trees are trained with Spark's ``GBTClassifier``. Converting them to an expression allows array
elements to be scored in place, whereas the classifier would need an explode and a shuffle to regroup.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, lead, lit, struct, when


@dataclass(frozen=True)
class SplitNode:
    """A tree node that routes to ``low`` if the feature is at most the threshold, else ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = SplitNode | float


def fit_trees(
    train_df: DataFrame, trees: int, depth: int, learning_rate: float
) -> list[Tree]:
    """Train boosted trees on a ``features`` array and a Boolean ``label``.

    Returns an empty list if the input is empty.
    """
    if train_df.isEmpty():
        return []
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=5,
        seed=1,
    )
    model = classifier.fit(
        train_df.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
    )
    return [
        _convert_tree(tree._java_obj.rootNode(), weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]


def predict_probability(trees: Sequence[Tree], features: Column) -> Column:
    """Return the classifier's positive-class probability for a feature array.

    The resulting expression references ``features`` many times.
    """

    def evaluate_tree(tree: Tree) -> Column:
        if not isinstance(tree, SplitNode):
            return lit(tree)
        is_low = features[tree.feature] <= tree.threshold
        return when(is_low, evaluate_tree(tree.low)).otherwise(evaluate_tree(tree.high))

    return 1 / (1 + exp(-2 * reduce(operator.add, map(evaluate_tree, trees), lit(0.0))))


def calibrate_thresholds(holdout_df: DataFrame, precision: float) -> dict[str, float]:
    """Return the ``score`` threshold for each ``kind`` in a bounded holdout sample.

    Chooses the threshold that maximizes net gain, where one false positive cancels out
    ``precision / (1 - precision)`` true positives, so even the lowest-scoring accepted rows meet
    the target precision. The threshold is the midpoint between the lowest accepted score and the
    next lower one. Kinds whose net gain is never positive are omitted.
    """
    gain = when(col("label"), 1 - precision).otherwise(-precision)
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    thresholds_df = (
        holdout_df.groupBy("kind", "score")
        .agg(F.sum(gain).alias("worth"))
        .select(
            "kind",
            F.sum("worth").over(score_window).alias("balance"),
            ((col("score") + lead("score", 1, 0.0).over(score_window)) / 2).alias(
                "threshold"
            ),
        )
        .filter("balance > 0")
        .groupBy("kind")
        .agg(F.max(struct("balance", "threshold"))["threshold"])
    )
    return dict(sorted(thresholds_df.collect()))


def _convert_tree(node: JavaObject, weight: float) -> Tree:
    if node.numDescendants() == 0:
        return weight * node.prediction()
    split = node.split()
    low = _convert_tree(node.leftChild(), weight)
    high = _convert_tree(node.rightChild(), weight)
    return SplitNode(split.featureIndex(), split.threshold(), low, high)
