"""Treatment-effect evaluation: risk reduction, benefit bins, matched-pair C-for-benefit.

All statistics are grouped aggregates or running totals; matched pairs are
formed by an equi-join on rank, and the concordance over pairs of pairs is a
Mann-Whitney count between the three observed-benefit levels (-1, 0, 1), so
no pair of pairs is ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import drawn_row_number, global_row_number, grouped_quantiles, range_bucket, running_totals


def absolute_risk_reduction(risk: Column, odds_ratio: float) -> Column:
    """Risk minus the risk under a constant odds ratio: p - OR p / (1 - p + OR p)."""
    treated = F.lit(odds_ratio) * risk / (1 - risk + F.lit(odds_ratio) * risk)
    return risk - treated


def arm_difference(treated: Column, outcome: Column) -> tuple[Column, Column]:
    """Aggregates for the event rate of untreated minus treated (null if an arm is empty)."""
    untreated_rate = F.avg(F.when(~treated, outcome.cast("double")))
    treated_rate = F.avg(F.when(treated, outcome.cast("double")))
    return untreated_rate, treated_rate


def arr_by_risk_bins(df: DataFrame, risk: str, treated: str, outcome: str, bins: int = 10) -> DataFrame:
    """(bin, mean_risk, observed_arr) over equal-width bins of baseline risk; the last bin is closed."""
    r = df.agg(F.min(risk).alias("lo"), F.max(risk).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, mean_risk double, observed_arr double")
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col(risk) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    u, t = arm_difference(F.col(treated), F.col(outcome))
    return df.where(F.col(risk).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.avg(risk).alias("mean_risk"), (u - t).alias("observed_arr"))


def benefit_by_quantile(df: DataFrame, benefit: str, treated: str, outcome: str, q: int = 10) -> DataFrame:
    """(bin, rows, mean_predicted, observed) per quantile bin of predicted benefit, plus an overall row.

    Edges are the 1/q .. (q-1)/q quantiles with linear interpolation; a row's
    bin is the number of edges strictly below its value.
    """
    probs = [i / q for i in range(1, q)]
    edges = grouped_quantiles(df.withColumn("_g", F.lit(1)), ["_g"], benefit, probs,
                              [f"e{i}" for i in range(1, q)]).first()
    cuts = [edges[f"e{i}"] for i in range(1, q)]
    b = sum((F.when(F.col(benefit) > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    u, t = arm_difference(F.col(treated), F.col(outcome))
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(benefit).alias("mean_predicted"), (u - t).alias("observed")]
    per_bin = df.groupBy(b.alias("bin")).agg(*aggs)
    overall = df.agg(*aggs).select(F.lit(None).cast("int").alias("bin"), "rows", "mean_predicted", "observed")
    return per_bin.unionByName(overall)


def match_pairs(df: DataFrame, key: str, benefit: str, treated: str, outcome: str) -> DataFrame:
    """Pair treated and control patients by benefit rank after cutting the larger arm.

    The larger arm keeps its rows with the smallest hash of the key; each arm is
    ranked by (benefit, key); equal ranks pair. Returns (rank, predicted, observed).
    """
    arms = df.select(key, benefit, F.col(treated).cast("boolean").alias("_t"), outcome,
                     F.xxhash64(F.col(key)).alias("_h"))
    sizes = {r["_t"]: r["n"] for r in arms.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = min(sizes.get(True, 0), sizes.get(False, 0))
    draw = (F.shiftright("_h", 11) + F.lit(2**52)) / F.lit(2.0**53)  # the hash as a number from 0 to 1
    kept = drawn_row_number(arms, draw, key, ["_t"], "_hr").where(F.col("_hr") < m)
    kept = kept.withColumn("_bv", F.col(benefit).cast("double"))
    ranked = global_row_number(kept, ["_bv", key], range_bucket(kept, "_bv"), by=["_t"], name="_br")
    tr = ranked.where("_t").select("_br", F.col(benefit).alias("_bt"), F.col(outcome).alias("_ot"))
    co = ranked.where(~F.col("_t")).select("_br", F.col(benefit).alias("_bc"), F.col(outcome).alias("_oc"))
    pairs = tr.join(co, "_br")
    return pairs.select(F.col("_br").alias("rank"), ((F.col("_bt") + F.col("_bc")) / 2).alias("predicted"),
                        (F.col("_oc") - F.col("_ot")).cast("int").alias("observed"))


def c_for_benefit(pairs: DataFrame) -> DataFrame:
    """(pairs, c): concordance of predicted with observed benefit over pairs of pairs with
    different observed benefit; predicted ties count one half.

    Pairs are counted per predicted value and observed level (-1, 0, 1); one
    running total over the predicted order gives, for each value, how many
    pairs of each lower level have a smaller prediction.
    """
    per = pairs.groupBy("predicted").agg(
        *[F.count_if(F.col("observed") == v).cast("double").alias(n) for v, n in ((-1, "a"), (0, "b"), (1, "c"))])
    cum = running_totals(per, [], "predicted", ["a", "b"])
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    below_a, below_b = F.col("cum_a") - a, F.col("cum_b") - b
    conc = c * (below_a + below_b) + b * below_a + 0.5 * (c * (a + b) + b * a)
    tot = cum.agg(F.sum(conc).alias("num"), F.sum("a").alias("n_a"), F.sum("b").alias("n_b"),
                   F.sum("c").alias("n_c"))
    n_pairs = F.col("n_c") * (F.col("n_a") + F.col("n_b")) + F.col("n_b") * F.col("n_a")
    return tot.select(F.coalesce(n_pairs, F.lit(0)).cast("long").alias("pairs"),
                      F.try_divide(F.col("num"), n_pairs.cast("double")).alias("c"))
