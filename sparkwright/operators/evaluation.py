"""Model evaluation on scored tables: confusion counts, ROC and PR curves, AUC, calibration.

Curves and areas are built from counts per distinct score and running totals
over the score order (see :func:`running_totals`), so an AUC is exact
(ties count one half) without forming positive-negative pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.operators.ordering import running_totals


def score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """(by..., score, pos, neg) per distinct score, with per-group totals P and N."""
    by = list(by)
    per = df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    tot = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return per.join(tot, by, "inner") if by else per.crossJoin(F.broadcast(tot))


def auc_table(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """(by..., rows, positives, auc): P(score of a positive > a negative), ties one half; null without both classes."""
    by = list(by)
    counts = score_counts(df, by, label, score)
    cum = running_totals(counts, by, "score", ["neg"])
    part = F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")) + F.lit(0.5) * F.col("neg"))  # pairs overflow a long
    agg = cum.groupBy(*by).agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(part).alias("_num")
    )
    return agg.select(
        *by, (F.col("P") + F.col("N")).cast("long").alias("rows"), F.col("P").cast("long").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / (F.col("P").cast("double") * F.col("N"))).alias("auc"),
    )


def c_index(df: DataFrame, label: str, score: str) -> float | None:
    """Concordance of a score with a binary label, as one number."""
    return auc_table(df, [], label, score).first()["auc"]


def roc_points(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """(by..., threshold, fpr, tpr, auc): a point per distinct score, descending, plus (null, 0, 0)."""
    by = list(by)
    counts = score_counts(df, by, label, score)
    cum = running_totals(counts, by, "score", ["pos", "neg"], descending=True)
    auc = auc_table(df, by, label, score).select(*by, "auc")
    pts = cum.select(*by, F.col("score").alias("threshold"),
                     F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
                     F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"))
    start = auc.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                       F.lit(0.0).alias("tpr"))
    out = pts.unionByName(start).join(auc, by, "inner") if by else pts.unionByName(start).crossJoin(auc)
    return out.where(F.col("auc").isNotNull())


def pr_points(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """(by..., threshold, precision, recall) at every distinct score; recall null without positives."""
    by = list(by)
    counts = score_counts(df, by, label, score)
    cum = running_totals(counts, by, "score", ["pos", "neg"], descending=True)
    return cum.select(
        *by, F.col("score").alias("threshold"),
        safe_div(F.col("cum_pos").cast("double"), (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
    )


def confusion_metrics(df: DataFrame, by: Sequence[str], label: str, score: str, threshold: float = 0.5,
                      zero: float | None = None) -> DataFrame:
    """TP, TN, FP, FN and the usual ratios per group; a zero denominator gives ``zero`` (null by default)."""
    by = list(by)
    y = F.col(label) == 1
    p = F.col(score) >= threshold
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y & p).alias("tp"), F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"),
        F.avg(F.col(label).cast("double")).alias("prevalence"),
    )

    def ratio(num, den):
        out = safe_div(num.cast("double"), den.cast("double"))
        return out if zero is None else F.coalesce(out, F.lit(float(zero)))

    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))  # products of counts overflow a long
    mcc_den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return agg.select(
        *by, "n", "tp", "tn", "fp", "fn", "prevalence",
        ratio(tp + tn, F.col("n")).alias("accuracy"), ratio(tp, tp + fn).alias("sensitivity"),
        ratio(tn, tn + fp).alias("specificity"), ratio(tp, tp + fp).alias("ppv"), ratio(tn, tn + fn).alias("npv"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ratio(tp * tn - fp * fn, mcc_den).alias("mcc"),
    )


def calibration_bins(df: DataFrame, by: Sequence[str], label: str, score: str, bins: int = 20) -> DataFrame:
    """Mean score and positive share per non-empty equal-width bin of [0, 1]; score 1 falls in the last bin."""
    by = list(by)
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_share"),
    )
