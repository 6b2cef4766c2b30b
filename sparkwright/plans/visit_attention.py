"""Predict a purchase in a user's last visit from the earlier ones, and show how much each visit counted."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import hash_unit, safe_div
from sparkwright.operators.evaluation import auc_table
from sparkwright.operators.linear import summed
from sparkwright.operators.pooling import attention_pool
from sparkwright.session import work_dir
from sparkwright.sources import read_table

log = logging.getLogger(__name__)

TARGET = "purchase"


def visit_histories(events: DataFrame) -> DataFrame:
    """user_id, split, label (whether the last daily visit holds the target) and the days and event types of earlier ones."""
    known = events.select("user_id", F.to_date("ts").alias("day"), "event_type").dropna()
    days = known.groupBy("user_id", "day").agg(F.sort_array(F.collect_set("event_type")).alias("types"))
    users = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "types"))).alias("visits")).where(F.size("visits") > 1)
    earlier = F.slice("visits", 1, F.size("visits") - 1)
    return users.select(
        "user_id", F.when(hash_unit(67, "user_id") < 0.8, "train").otherwise("test").alias("split"),
        F.array_contains(F.element_at("visits", -1)["types"], TARGET).cast("int").alias("label"),
        F.transform(earlier, lambda v: v["day"]).alias("days"), F.transform(earlier, lambda v: v["types"]).alias("types"))


class AttentionModel:
    """P(label) = sigmoid(bias + out . s), s being the sum of a user's visits weighted by softmax(score . visit).

    A visit is a row of zeros and ones, one column per event type. ``values`` holds score, out and bias.
    """

    def __init__(self, types: list[str], values: np.ndarray):
        self.types, self.values = types, values

    def visits(self, histories: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """All visits of all users, and where each user's begin."""
        sizes = histories.map(len).to_numpy()
        place = {t: i for i, t in enumerate(self.types)}
        rows = np.zeros((sizes.sum(), len(place)))
        for row, visit in enumerate(v for history in histories for v in history):
            rows[row, [place[t] for t in visit if t in place]] = 1
        return rows, np.cumsum(sizes) - sizes

    def predict(self, histories: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Probability per user, attention per visit, and the visits, their sums and their beginnings."""
        k = len(self.types)
        rows, starts = self.visits(histories)
        pooled, attention = attention_pool(rows, rows @ self.values[:k], starts)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.values[k:-1] + self.values[-1], -30, 30))), attention, rows, pooled, starts

    def slopes(self, batch: pd.DataFrame) -> np.ndarray:
        """Log-loss, its gradient and the sum of squared gradients of single users (an estimate of its curvature)."""
        k = len(self.types)
        chance, attention, rows, pooled, starts = self.predict(batch["types"])
        y = batch["label"].to_numpy(float)
        error = chance - y
        worth = rows @ self.values[k:-1]
        spread = np.add.reduceat(rows * (attention * worth)[:, None], starts) - pooled * (pooled @ self.values[k:-1])[:, None]
        each = np.column_stack([spread, pooled, np.ones(len(y))]) * error[:, None]
        loss = -np.log(np.where(y == 1, chance, 1 - chance)).sum()
        return np.concatenate([[loss], each.sum(axis=0), (each.T @ each).ravel()])


def fit_attention(train: DataFrame, most_passes: int = 60) -> AttentionModel:
    """Lower the train users' log-loss from that of their share of label 1; a step that raises it is halved."""
    found = train.select(F.explode("types").alias("v")).select(F.explode("v").alias("t")).distinct().collect()
    types = sorted(r["t"] for r in found)
    rows = train.select("types", "label").cache()
    n, positives = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (positives + 1e-6) / (n + 2e-6) if n else 0.5
    model = AttentionModel(types, np.zeros(2 * len(types) + 1))
    model.values[-1] = np.log(share / (1 - share))
    size, best, step = len(model.values), None, None
    for _ in range(most_passes if n else 0):
        sums = summed(rows, 1 + size + size * size, model.slopes)
        if best is None or sums[0] < best[0]:
            gain = np.inf if best is None else best[0] - sums[0]
            best = (sums[0], model.values)
            if gain < 1e-6 * n:
                break
            step = -np.linalg.solve(sums[1 + size:].reshape(size, size) + 1e-3 * n / 100 * np.eye(size), sums[1:1 + size])
        else:
            step = step / 2
            if np.abs(step).max() < 1e-6:
                break
        model = AttentionModel(types, best[1] + step)
    rows.unpersist()
    return AttentionModel(types, best[1] if best else model.values)


def visit_attention(histories: DataFrame) -> DataFrame:
    """user_id, visit_date, split, label, attention and probability of every earlier visit of ``histories``."""
    model = fit_attention(histories.where("split = 'train'"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chance, attention, _, _, starts = model.predict(batch["types"])
                yield batch.drop(columns="types").assign(attention=np.split(attention, starts[1:]), probability=chance)

    scored = histories.mapInPandas(score, "user_id long, split string, label int, days array<date>, attention array<double>, probability double")
    each = F.explode(F.arrays_zip(F.col("days").alias("day"), F.col("attention").alias("attention"))).alias("v")
    return scored.select("user_id", "split", "label", "probability", each).select("user_id", F.col("v.day").alias("visit_date"), "split", "label", F.col("v.attention").alias("attention"), "probability")


def user_visit_attention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each earlier visit counted for the predicted purchase; scores of the test users are written."""
    path = work_dir(spark, "user_visit_attention")
    visit_attention(visit_histories(read_table(spark, data_dir, "events")).checkpoint()).write.parquet(f"{path}/visits")
    found = spark.read.parquet(f"{path}/visits")
    test = found.where("split = 'test'").select("user_id", "label", "probability").distinct()
    hit, called = F.sum(F.expr("int(label = 1 and probability >= 0.5)")), F.sum(F.expr("int(probability >= 0.5)"))
    rates = test.agg(safe_div(hit, called).alias("precision"), safe_div(hit, F.sum("label")).alias("recall"), safe_div(2 * hit, called + F.sum("label")).alias("f1"))
    rates.join(auc_table(test, [], "label", "probability").select("auc"), how="left").write.parquet(f"{path}/metrics")  # one row each
    log.info("purchase after earlier visits: %s", spark.read.parquet(f"{path}/metrics").first())
    return found
