"""A decision tree of trial outcome that people can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.operators.decision_tree import grow_tree, level_values
from sparkwright.plans.trial import ENTROPY_FEATURES, trial
from sparkwright.session import work_dir


def trial_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of a tree over the categorical features; each patient's predicted outcome is written."""
    patients = trial(spark, data_dir)
    nodes, leaves = grow_tree(patients, ENTROPY_FEATURES, "outcome")
    path = work_dir(spark, "trial_decision_tree")
    known = patients.select("patient_id", "outcome", level_values(patients, ENTROPY_FEATURES).alias("values"))
    known.join(leaves, "values").select("patient_id", "outcome", "prediction").write.parquet(path)
    return nodes
