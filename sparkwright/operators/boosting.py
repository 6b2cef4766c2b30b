"""AdaBoost over axis-aligned decision stumps.

A stump (feature d, threshold b, sign s) predicts s when x_d > b and -s
otherwise. For one round the weighted error of every candidate is read from
running totals of positive and negative weight over each feature's sorted
distinct values: err(b, s=1) = W+(x <= b) + W-(x > b), and err(b, -1) = W - err(b, 1).
A round is therefore one aggregate per feature value plus a small ranking;
weights are updated in place by a projection and checkpointed between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import running_totals
from sparkwright.operators.profiling import unpivot_values


def stump_errors(df: DataFrame, features: Sequence[str], y: str, w: str) -> DataFrame:
    """(feature, d, threshold, sign, error) for every candidate stump, thresholds at distinct values."""
    long = unpivot_values(df.select(*features, y, w), [y, w], features, "feature", "x")
    order = {f: i for i, f in enumerate(features)}
    idx = F.create_map(*[v for f, i in order.items() for v in (F.lit(f), F.lit(i))])
    per = long.groupBy("feature", "x").agg(
        F.sum(F.when(F.col(y) > 0, F.col(w)).otherwise(0.0)).alias("wp"),
        F.sum(F.when(F.col(y) < 0, F.col(w)).otherwise(0.0)).alias("wn"))
    tot = per.groupBy("feature").agg(F.sum("wp").alias("tot_wp"), F.sum("wn").alias("tot_wn"))
    cum = running_totals(per.join(F.broadcast(tot), "feature"), ["feature"], "x", ["wp", "wn"])
    err_pos = F.col("cum_wp") + (F.col("tot_wn") - F.col("cum_wn"))
    total = F.col("tot_wp") + F.col("tot_wn")
    base = cum.select("feature", idx[F.col("feature")].alias("d"), F.col("x").alias("threshold"),
                      err_pos.alias("e1"), (total - err_pos).alias("e0"))
    return base.select("feature", "d", "threshold", F.lit(1).alias("sign"), F.col("e1").alias("error")).unionByName(
        base.select("feature", "d", "threshold", F.lit(-1).alias("sign"), F.col("e0").alias("error")))


def adaboost_stumps(df: DataFrame, features: Sequence[str], label: str, rounds: int = 10) -> DataFrame:
    """(round, feature, threshold, sign, error, beta) for each boosting round.

    ``label`` is +1/-1. Ties in error go to the smallest feature index, then
    threshold, then sign +1.
    """
    spark = df.sparkSession
    # rows with equal values keep equal weights, so a round handles distinct values with their summed weight
    cur = df.groupBy(*features, F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("_w"))
    cur = cur.withColumn("_w", F.col("_w") / F.lit(float(df.count()))).checkpoint()
    out = []
    for r in range(rounds):
        errs = stump_errors(cur, features, "_y", "_w")
        # Errors equal up to summation order tie; rounding makes the tie-break rule decide.
        best = errs.orderBy(F.round("error", 12), "d", "threshold", F.col("sign").desc()).first()
        e = float(best["error"])
        beta = 0.5 * math.log((1 - e) / e) if 0 < e < 1 else (float("inf") if e <= 0 else float("-inf"))
        out.append((r, best["feature"], float(best["threshold"]), int(best["sign"]), e, beta))
        if not math.isfinite(beta):
            break
        h = F.when(F.col(best["feature"]) > float(best["threshold"]), F.lit(best["sign"])).otherwise(-best["sign"])
        upd = cur.withColumn("_w", F.col("_w") * F.exp(F.lit(-beta) * F.col("_y") * h))
        s = upd.agg(F.sum("_w")).first()[0]
        cur = upd.withColumn("_w", F.col("_w") / F.lit(s)).checkpoint()
    return spark.createDataFrame(out, "round int, feature string, threshold double, sign int, error double, beta double")
