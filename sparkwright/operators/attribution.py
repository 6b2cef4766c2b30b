"""Why a forest gave a row its risk: exact Shapley values of every feature.

With only some features known, a tree averages over the branches of the others,
weighted by the training rows that went each way. A leaf then adds its value
times one factor per feature on its path, so its Shapley values depend only on
which of those features lead to it. They are worked out once for each leaf and
each such set; scoring a row is a look-up per leaf, in any number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import work_dir

#: A leaf's table has 2 ** (features on its path) rows.
MOST_FEATURES_ON_A_PATH = 10


@dataclass
class Leaf:
    """The features on the way to a leaf with the range that leads there, and their Shapley values.

    ``shares[s]`` holds the values where bit i of s tells that feature i of the row lies in its range.
    """

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray


def leaf_shares(known: np.ndarray, value: float) -> np.ndarray:
    """Shapley values of the game in which a leaf counts ``value`` times one factor per feature.

    A feature in the coalition gives 1 or 0, as the row is in its range or not; one outside gives
    ``known``, the share of training rows that stayed on the path.
    """
    m = len(known)
    if m > MOST_FEATURES_ON_A_PATH:
        raise ValueError(f"a path uses {m} features; fit trees with a depth of at most {MOST_FEATURES_ON_A_PATH}")
    sets = np.arange(2**m)
    has = (sets[:, None] >> np.arange(m)) & 1 == 1
    worth = value * np.stack([np.where(has, inside, known).prod(axis=1) for inside in has])  # rows: range sets, columns: coalitions
    sizes = has.sum(axis=1)
    weight = np.array([math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m)])
    shares = np.empty((2**m, m))
    for i in range(m):
        without = sets[~has[:, i]]
        shares[:, i] = (worth[:, without + (1 << i)] - worth[:, without]) @ weight[sizes[without]]
    return shares


def read_forest(nodes: DataFrame) -> tuple[list[Leaf], float]:
    """The leaves of a stored two-class forest, and its mean probability of class 1 over the training rows.

    ``nodes`` is the node table that MLlib writes with a forest; it is as small as the model itself.
    """
    trees: dict[int, dict] = {}
    for row in nodes.collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    leaves, base = [], 0.0
    for tree in trees.values():
        open_paths = [(0, {})]
        size = sum(tree[0].impurityStats)
        while open_paths:
            at, path = open_paths.pop()
            node = tree[at]
            here = sum(node.impurityStats)
            if node.leftChild < 0:
                value = node.impurityStats[1] / here / len(trees)
                base += value * here / size
                low, high, known = (np.array([p[i] for p in path.values()]) for i in range(3))
                leaves.append(Leaf(np.array(list(path), int), low, high, leaf_shares(known, value)))
                continue
            feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            low, high, known = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, ends in ((node.leftChild, (low, min(high, cut))), (node.rightChild, (max(low, cut), high))):
                open_paths.append((child, {**path, feature: (*ends, known * sum(tree[child].impurityStats) / here)}))
    return leaves, base


def attribute(x: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """Shapley values of all features (columns) of the rows of ``x``."""
    found = np.zeros_like(x, dtype=float)
    for leaf in leaves:
        values = x[:, leaf.features]
        inside = (values > leaf.low) & (values <= leaf.high)
        found[:, leaf.features] += leaf.shares[inside @ (1 << np.arange(len(leaf.features)))]
    return found


def forest_attributions(rows: DataFrame, features: list[str], model: RandomForestClassificationModel) -> tuple[DataFrame, float]:
    """``rows`` with ``contributions``, one per feature in the order of ``features``, and the forest's base risk.

    A row's contributions and the base sum to the probability of class 1 that ``model``, fitted on continuous
    ``features`` without nulls, gives it. The model is stored below the work folder.
    """
    path = work_dir(rows.sparkSession, "forest")
    model.save(path)
    leaves, base = read_forest(rows.sparkSession.read.parquet(f"{path}/data"))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            values = attribute(x, leaves)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "contributions"])

    plain = rows.select(*[F.col(c).cast("double").alias(c) if c in features else F.col(c) for c in rows.columns])
    schema = ", ".join(f"`{n}` {t}" for n, t in plain.dtypes) + ", contributions array<double>"
    return plain.mapInArrow(explain, schema), base
