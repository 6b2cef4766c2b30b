"""Chest-image finding scores: diagnostic metrics, curves, calibration, leakage and recalibration.

The wide table (ten truth and ten score columns) is unpivoted once into long
rows (image, finding, truth, score); every metric is then grouped by finding,
so the ten findings are evaluated in one pass rather than ten.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import hash_unit
from sparkwright.operators.evaluation import (
    auc_table, calibration_bins, confusion_metrics, pr_points, roc_points,
)
from sparkwright.operators.linear import grouped_logistic_fit
from sparkwright.operators.ordering import drawn_row_number, grouped_quantiles, running_totals
from sparkwright.sources import read_table
from sparkwright.sources.tables import FINDINGS

SPLIT_ORDER = ["train", "valid", "test"]


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "finding_scores")


def long_scores(df: DataFrame) -> DataFrame:
    """(image_id, patient_id, split, view, finding, y, p), one row per image and finding."""
    arr = F.array(*[F.struct(F.lit(f).alias("finding"), F.col(f).cast("int").alias("y"),
                             F.col(f"{f}_pred").alias("p")) for f in FINDINGS])
    return df.select("image_id", "patient_id", "split", "view", F.explode(arr).alias("_f")).select(
        "image_id", "patient_id", "split", "view", "_f.finding", "_f.y", "_f.p"
    )


def held_out_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_scores(scores(spark, data_dir).where(F.col("split") == "test"))


def findings_diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence, accuracy, sensitivity, specificity, PPV, NPV and F1 per finding at 0.5."""
    m = confusion_metrics(held_out_rows(spark, data_dir), ["finding"], "y", "p", 0.5)
    return m.select("finding", "n", "tp", "tn", "fp", "fn", "prevalence", "accuracy", "sensitivity",
                    "specificity", "ppv", "npv", "f1")


def findings_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points (one per distinct score, plus the origin) and the exact AUC per finding."""
    return roc_points(held_out_rows(spark, data_dir), ["finding"], "y", "p").select(
        "finding", "threshold", "fpr", "tpr", "auc")


def findings_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score threshold per finding."""
    return pr_points(held_out_rows(spark, data_dir), ["finding"], "y", "p")


def findings_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against positive share in 20 equal-width score bins per finding."""
    return calibration_bins(held_out_rows(spark, data_dir), ["finding"], "y", "p", 20)


def findings_subgroup_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and AUC per finding within each view type."""
    return auc_table(held_out_rows(spark, data_dir), ["finding", "view"], "y", "p")


def findings_weighted_log_loss(spark: SparkSession, data_dir: str, eps: float = 1e-7) -> DataFrame:
    """Class-balanced cross-entropy per finding (weights from the training split) and its total."""
    long = long_scores(scores(spark, data_dir))
    freq = long.where(F.col("split") == "train").groupBy("finding").agg(
        F.avg(F.col("y").cast("double")).alias("pos_freq"))
    w = freq.select("finding", "pos_freq", (1 - F.col("pos_freq")).alias("w_pos"), F.col("pos_freq").alias("w_neg"))
    y, p = F.col("y"), F.col("p")
    term = -(F.col("w_pos") * y * F.log(p + eps) + F.col("w_neg") * (1 - y) * F.log(1 - p + eps))
    per = long.where(F.col("split") == "test").join(F.broadcast(w), "finding").groupBy(
        "finding", "pos_freq", "w_pos", "w_neg").agg(F.avg(term).alias("loss"))
    total = per.agg(F.sum("loss").alias("loss")).select(
        F.lit("total").alias("finding"), *[F.lit(None).cast("double").alias(c) for c in ("pos_freq", "w_pos", "w_neg")],
        "loss")
    return per.unionByName(total)


def findings_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients present in two splits, for each pair of splits."""
    per = scores(spark, data_dir).select("patient_id", "split").distinct()
    flags = per.groupBy("patient_id").agg(*[F.max((F.col("split") == s).cast("int")).alias(s) for s in SPLIT_ORDER])
    pairs = [(a, b) for i, a in enumerate(SPLIT_ORDER) for b in SPLIT_ORDER[i + 1:]]
    counts = flags.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs])
    arr = F.array(*[F.struct(F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
                             F.coalesce(F.col(f"{a}_{b}"), F.lit(0)).cast("long").alias("shared")) for a, b in pairs])
    return counts.select(F.explode(arr).alias("r")).select("r.*").withColumn("leaks", F.col("shared") > 0)


#: So many draws of a resample are listed at once.
DRAW_BLOCK = 10_000


def bootstrap_auc(long: DataFrame, reps: int = 100, size: int = 1000, seed: int = 2024) -> DataFrame:
    """Per finding: exact AUC and the mean, 5th and 95th percentiles of AUC over resamples.

    Each replicate draws floor(size x share) rows of each class with
    replacement. A draw is an index into the class's rows numbered 0..n-1;
    the drawn indices are counted per (replicate, row) and joined back, so a
    replicate is a weighted table and its AUC comes from running totals.
    """
    spark = long.sparkSession
    numbered = drawn_row_number(long, hash_unit(seed, "image_id", "finding"), "image_id", ["finding", "y"], "idx")
    sizes = long.groupBy("finding", "y").agg(F.count(F.lit(1)).alias("n_c"))
    tot = sizes.groupBy("finding").agg(F.sum("n_c").alias("n_all"))
    plan = sizes.join(tot, "finding").withColumn("draws", F.floor(F.lit(size) * F.col("n_c") / F.col("n_all")).cast("long"))
    tasks = math.ceil(reps * size / 250_000)
    reps_df = spark.range(reps).select(F.col("id").cast("int").alias("rep"))
    # The draws of a replicate are listed in blocks of bounded length, which spread over the tasks.
    blocks = plan.crossJoin(F.broadcast(reps_df)).where(F.col("draws") > 0).select(
        "finding", "y", "rep", "n_c", "draws", F.explode(F.sequence(F.lit(1), F.col("draws"), F.lit(DRAW_BLOCK))).alias("first"))
    draws = blocks.repartition(tasks, "finding", "y", "rep", "first").select(
        "finding", "y", "rep", "n_c", F.explode(F.sequence("first", F.least("draws", F.col("first") + (DRAW_BLOCK - 1)))).alias("k"))
    picked = draws.select(
        "finding", "y", "rep",
        F.floor(hash_unit(seed, "finding", "y", "rep", "k") * F.col("n_c")).cast("long").alias("idx"),
    ).repartition(tasks, "finding", "y", "idx").groupBy("finding", "y", "rep", "idx").agg(F.count(F.lit(1)).alias("w"))
    # Drawn rows take little room in a shuffle and much in memory, so their number decides on the partitions, not their bytes.
    known = numbered.select("finding", "y", "idx", "p").repartition(tasks, "finding", "y", "idx")
    sample = picked.hint("merge").join(known, ["finding", "y", "idx"])
    per = sample.repartition(tasks, "finding", "rep", "p").groupBy("finding", "rep", "p").agg(
        F.sum(F.when(F.col("y") == 1, F.col("w")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y") == 0, F.col("w")).otherwise(0)).alias("neg"),
    )
    cum = running_totals(per.checkpoint(), ["finding", "rep"], "p", ["neg"])  # read several times
    part = F.col("pos") * (F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("pos") * F.col("neg")
    rep_auc = cum.groupBy("finding", "rep").agg(
        F.try_divide(F.sum(part), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))
    q = grouped_quantiles(rep_auc.where(F.col("auc").isNotNull()), ["finding"], "auc", [0.05, 0.95], ["lo", "hi"])
    mean = rep_auc.groupBy("finding").agg(F.avg("auc").alias("mean_auc"))
    exact = auc_table(long, ["finding"], "y", "p").select("finding", "auc")
    return exact.join(mean, "finding", "left").join(q, "finding", "left").select("finding", "auc", "mean_auc", "lo", "hi")


def findings_bootstrap_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 90% interval of each finding's test AUC from 100 class-stratified resamples of 1000."""
    return bootstrap_auc(held_out_rows(spark, data_dir))


def findings_platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores recalibrated per finding by a logistic fit of truth on score over the validation split.

    The ten one-feature fits advance together: one grouped aggregate per Newton step.
    """
    long = long_scores(scores(spark, data_dir))
    valid = long.where(F.col("split") == "valid").select("finding", "p", "y")
    coefs = grouped_logistic_fit(valid, "finding", ["p"], "y", max_iter=100)
    test = long.where(F.col("split") == "test")
    # One coefficient row per finding, so the broadcast is bounded by the finding list.
    out = test.join(F.broadcast(coefs), "finding")
    return out.select("image_id", "finding", (1 / (1 + F.exp(-(F.col("_b0") + F.col("_b1") * F.col("p"))))).alias(
        "calibrated"))


def findings_pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Projections of the centred ten-score vector on its two leading principal axes, and the
    mean squared reconstruction error. The 10 x 10 covariance is one aggregate; the
    eigen-decomposition of that small matrix is done on the driver."""
    df = scores(spark, data_dir)
    cols = [f"{f}_pred" for f in FINDINGS]
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    r = df.agg(*aggs).first()
    n = r["n"]
    mean = np.array([r[f"s{i}"] for i in range(d)]) / n
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals)
    comps = vecs[:, order[:k]].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    centred = [F.col(c) - F.lit(float(mean[i])) for i, c in enumerate(cols)]
    pcs = [sum((centred[i] * F.lit(float(comp[i])) for i in range(d)), F.lit(0.0)) for comp in comps]
    proj = df.select("image_id", *[(centred[i]).alias(f"x{i}") for i in range(d)],
                     *[pc.alias(f"pc{j + 1}") for j, pc in enumerate(pcs)])
    recon = [sum((F.col(f"pc{j + 1}") * F.lit(float(comps[j][i])) for j in range(k)), F.lit(0.0)) for i in range(d)]
    mse = sum(((F.col(f"x{i}") - recon[i]) ** 2 for i in range(d)), F.lit(0.0)) / d
    return proj.select("image_id", "pc1", "pc2", mse.alias("mse_2"))


_LONG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT image_id, patient_id, split, view, '{f}' AS finding, {f} AS y, {f}_pred AS p FROM finding_scores"
    for f in FINDINGS
) + ")"
_TEST_SQL = f"(SELECT * FROM ({_LONG_SQL}) WHERE split = 'test')"

DIAGNOSTIC_REPORT_SQL = f"""
WITH c AS (
  SELECT finding, count(*) AS n,
    count(*) FILTER (WHERE y = 1 AND p >= 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND p < 0.5) AS tn,
    count(*) FILTER (WHERE y = 0 AND p >= 0.5) AS fp, count(*) FILTER (WHERE y = 1 AND p < 0.5) AS fn,
    avg(y::DOUBLE) AS prevalence
  FROM {_TEST_SQL} GROUP BY finding
)
SELECT finding, n, tp, tn, fp, fn, prevalence,
  (tp + tn)::DOUBLE / NULLIF(n, 0) AS accuracy, tp::DOUBLE / NULLIF(tp + fn, 0) AS sensitivity,
  tn::DOUBLE / NULLIF(tn + fp, 0) AS specificity, tp::DOUBLE / NULLIF(tp + fp, 0) AS ppv,
  tn::DOUBLE / NULLIF(tn + fn, 0) AS npv, (2 * tp)::DOUBLE / NULLIF(2 * tp + fp + fn, 0) AS f1
FROM c
"""

ROC_AUC_SQL = f"""
WITH t AS {_TEST_SQL},
auc AS (
  SELECT finding, CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END)
     FROM t a JOIN t b ON a.finding = b.finding WHERE a.finding = g.finding AND a.y = 1 AND b.y = 0)
     / (sum(y) * sum(1 - y)) END AS auc
  FROM t g GROUP BY finding
), th AS (SELECT DISTINCT finding, p AS threshold FROM t),
pts AS (
  SELECT th.finding, th.threshold,
    (SELECT count(*) FILTER (WHERE y = 0 AND p >= th.threshold) FROM t WHERE t.finding = th.finding)::DOUBLE
      / (SELECT count(*) FILTER (WHERE y = 0) FROM t WHERE t.finding = th.finding) AS fpr,
    (SELECT count(*) FILTER (WHERE y = 1 AND p >= th.threshold) FROM t WHERE t.finding = th.finding)::DOUBLE
      / (SELECT count(*) FILTER (WHERE y = 1) FROM t WHERE t.finding = th.finding) AS tpr
  FROM th
  UNION ALL SELECT finding, NULL, 0.0, 0.0 FROM auc
)
SELECT pts.finding, threshold, fpr, tpr, auc FROM pts JOIN auc USING (finding) WHERE auc IS NOT NULL
"""

PR_CURVE_SQL = f"""
WITH t AS {_TEST_SQL}, th AS (SELECT DISTINCT finding, p AS threshold FROM t)
SELECT th.finding, th.threshold,
  (SELECT count(*) FILTER (WHERE y = 1 AND p >= th.threshold) FROM t WHERE t.finding = th.finding)::DOUBLE
    / NULLIF((SELECT count(*) FILTER (WHERE p >= th.threshold) FROM t WHERE t.finding = th.finding), 0) AS precision,
  (SELECT count(*) FILTER (WHERE y = 1 AND p >= th.threshold) FROM t WHERE t.finding = th.finding)::DOUBLE
    / NULLIF((SELECT count(*) FILTER (WHERE y = 1) FROM t WHERE t.finding = th.finding), 0) AS recall
FROM th
"""

CALIBRATION_SQL = f"""
SELECT finding, CAST(least(floor(p * 20), 19) AS INTEGER) AS bin, count(*) AS rows, avg(p) AS mean_score,
       avg(y::DOUBLE) AS positive_share
FROM {_TEST_SQL} GROUP BY ALL
"""

SUBGROUP_AUC_SQL = f"""
WITH t AS {_TEST_SQL}
SELECT finding, view, count(*) AS rows, sum(y) AS positives,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
    (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END)
     FROM t a JOIN t b ON a.finding = b.finding AND a.view = b.view
     WHERE a.finding = g.finding AND a.view = g.view AND a.y = 1 AND b.y = 0) / (sum(y) * sum(1 - y)) END AS auc
FROM t g GROUP BY finding, view
"""

WEIGHTED_LOG_LOSS_SQL = f"""
WITH l AS ({_LONG_SQL}),
w AS (SELECT finding, avg(y::DOUBLE) AS pos_freq FROM l WHERE split = 'train' GROUP BY finding),
per AS (
  SELECT finding, pos_freq, 1 - pos_freq AS w_pos, pos_freq AS w_neg,
    avg(-((1 - pos_freq) * y * ln(p + 1e-7) + pos_freq * (1 - y) * ln(1 - p + 1e-7))) AS loss
  FROM l JOIN w USING (finding) WHERE split = 'test' GROUP BY finding, pos_freq
)
SELECT * FROM per
UNION ALL SELECT 'total', NULL, NULL, NULL, sum(loss) FROM per
"""

SPLIT_LEAKAGE_SQL = """
WITH p AS (SELECT DISTINCT patient_id, split FROM finding_scores),
pairs AS (SELECT * FROM (VALUES ('train', 'valid', 1), ('train', 'test', 2), ('valid', 'test', 3)) v(a, b, o))
SELECT a AS split_a, b AS split_b,
  (SELECT count(*) FROM p x JOIN p y ON x.patient_id = y.patient_id WHERE x.split = a AND y.split = b) AS shared,
  (SELECT count(*) FROM p x JOIN p y ON x.patient_id = y.patient_id WHERE x.split = a AND y.split = b) > 0 AS leaks
FROM pairs
"""
