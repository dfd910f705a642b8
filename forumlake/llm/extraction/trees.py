"""Export MLlib boosted trees to arrays, so that a task can parse and score a page without a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from forumlake.sources.scratch import run_folder, unique_name


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble as flat node arrays. Leaves point to themselves, and values are scaled by their tree's weight."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each feature row."""
        total = np.zeros(len(rows))
        row_ids = np.arange(len(rows))
        for root in self.roots:
            nodes = np.full(len(rows), root)
            for _ in range(self.depth):
                nodes = self.children[
                    nodes,
                    (rows[row_ids, self.features[nodes]] > self.thresholds[nodes]).view(
                        np.uint8
                    ),
                ]
            total += self.values[nodes]
        return 2 * total


def export_trees(spark: SparkSession, model: GBTClassificationModel) -> BoostedTrees:
    """Convert an MLlib model to `BoostedTrees` by saving it and reading its nodes back from Parquet."""
    path = f"{run_folder(spark)}/{unique_name('trees')}"
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    nodes.sort(key=lambda node: (node.treeID, node.id))
    node_ids = np.array([[node.id] for node in nodes])
    child_ids = np.array([(node.leftChild, node.rightChild) for node in nodes])
    return BoostedTrees(
        roots=np.flatnonzero(node_ids == 0),
        features=np.array([max(0, node.split.featureIndex) for node in nodes]),
        thresholds=np.array(
            [sum(node.split.leftCategoriesOrThreshold) for node in nodes]
        ),
        children=np.arange(len(nodes))[:, None]
        + np.where(child_ids < 0, 0, child_ids - node_ids),
        values=np.take(model.treeWeights, [node.treeID for node in nodes])
        * [node.prediction for node in nodes],
        depth=model.getMaxDepth(),
    )
