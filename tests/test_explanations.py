"""Shapley values of a forest against their definition, and the laws that a patient's risk attribution keeps."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from sparkwright.operators import attribution
from sparkwright.plans.cohort import cohort

NAMES = ["a", "b", "c", "d"]


def test_values_match_the_definition(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 4)).round(2)
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=400) / 2 > 0).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, d double, label double")
    vec = VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=4, maxDepth=5, seed=1).fit(vec)
    stored = []
    read = attribution.read_forest
    monkeypatch.setattr(attribution, "read_forest", lambda nodes: (stored.extend(nodes.collect()), read(nodes))[1])
    scored = model.transform(vec).select(*NAMES, vector_to_array("probability")[1].alias("risk")).limit(12)
    found, base = attribution.forest_attributions(scored, NAMES, model)

    trees: dict = {}
    for n in stored:
        trees.setdefault(n.treeID, {})[n.nodeData.id] = n.nodeData

    def worth(tree, at, row, known) -> float:
        """The tree's value with only some features known: other splits average both ways."""
        node = tree[at]
        if node.leftChild < 0:
            return node.impurityStats[1] / sum(node.impurityStats)
        ways = (node.leftChild, node.rightChild)
        if node.split.featureIndex in known:
            return worth(tree, ways[int(row[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0])], row, known)
        return sum(sum(tree[w].impurityStats) * worth(tree, w, row, known) for w in ways) / sum(node.impurityStats)

    for row in found.collect():
        value = {s: np.mean([worth(t, 0, row, s) for t in trees.values()]) for n in range(5) for s in itertools.combinations(range(4), n)}
        for i in range(4):
            want = sum(
                math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (value[tuple(sorted((*s, i)))] - value[s]) for s in value if i not in s)
            assert row.contributions[i] == pytest.approx(want, abs=1e-12)
        assert base == pytest.approx(value[()]) and base + sum(row.contributions) == pytest.approx(row.risk)
