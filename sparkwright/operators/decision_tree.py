"""A readable decision tree over categorical features, grown level by level from grouped counts.

Rows are first reduced to their distinct feature values with counts; each level
then costs one aggregation over those, for all of its nodes together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entropies this close count as equal, so that rounding never decides between two features.
TIE = 1e-9


def _plogp(part: Column, whole: Column) -> Column:
    """-part * log2(part / whole), 0 for an empty part."""
    return F.when(part > 0, -part * F.log2(part / whole)).otherwise(0.0)


def level_values(rows: DataFrame, features: list[str]) -> Column:
    """The features' values as text, by name; null is the value ``null``."""
    return F.array(*[F.coalesce(F.col(f).cast("string"), F.lit("null")) for f in features])


def grow_tree(rows: DataFrame, features: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by the unused feature that leaves the least entropy of ``label`` (0 or 1), until none is left.

    A node is a leaf if its rows share one label or every feature was used above it. Other nodes get a child
    for each value that occurs; among equal features the first in the list wins. Returns

    - the nodes: path (conditions from the root, joined by `` / ``), depth, patients, events, split_feature
      and prediction (the most frequent label, 0 on ties);
    - values (see :func:`level_values`) with the prediction of the leaf that they reach.
    """
    names = F.array(*map(F.lit, features))
    table = rows.groupBy(level_values(rows, features).alias("values")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("e"))
    level = table.withColumn("path", F.lit("")).withColumn("used", F.array().cast("array<string>")).checkpoint()
    nodes, leaves = [], []
    for depth in range(len(features) + 1):
        totals = level.groupBy("path").agg(F.sum("n").alias("patients"), F.sum("e").alias("events"))
        options = F.filter(F.arrays_zip(names.alias("feature"), F.col("values").alias("value")), lambda o: ~F.array_contains("used", o["feature"]))
        cells = level.select("path", "n", "e", F.explode(options).alias("o")).groupBy("path", "o.feature", "o.value").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
        entropy = F.sum(_plogp(F.col("e"), F.col("n")) + _plogp(F.col("n") - F.col("e"), F.col("n"))) / F.sum("n")
        found = cells.groupBy("path", "feature").agg(entropy.alias("h")).groupBy("path").agg(
            F.collect_list(F.struct(F.array_position(names, F.col("feature")).alias("place"), "h", "feature")).alias("h"))  # one entry per feature
        least = F.array_min(F.transform("h", lambda x: x["h"]))
        best = found.select("path", F.array_min(F.filter("h", lambda x: x["h"] <= least + TIE))["feature"].alias("best"))
        mixed = (F.col("events") > 0) & (F.col("events") < F.col("patients"))
        decided = totals.join(best, "path", "left").select(
            "path", F.lit(depth).alias("depth"), "patients", "events", F.when(mixed, F.col("best")).alias("split_feature"),
            (2 * F.col("events") > F.col("patients")).cast("int").alias("prediction")).checkpoint()
        nodes.append(decided)
        placed = level.join(decided.select("path", "split_feature", "prediction"), "path")
        leaves.append(placed.where("split_feature is null").select("values", "prediction"))
        condition = F.concat_ws("=", "split_feature", F.element_at("values", F.array_position(names, F.col("split_feature")).cast("int")))
        level = placed.where("split_feature is not null").select(
            F.when(F.col("path") == "", condition).otherwise(F.concat_ws(" / ", "path", condition)).alias("path"),
            "values", "n", "e", F.array_append("used", F.col("split_feature")).alias("used")).checkpoint()
        if level.isEmpty():
            break
    return reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, leaves)
