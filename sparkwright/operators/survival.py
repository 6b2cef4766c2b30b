"""Survival analysis on (time, event) tables.

Every estimator first compresses rows to counts per distinct time (and
group), then reads risk sets as suffix sums with :func:`running_totals`, so
the work after the first aggregate is proportional to the number of distinct
times, never to the number of pairs of patients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.ordering import range_bucket, running_totals


def kaplan_meier(df: DataFrame, time: str, event: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., time, at_risk, events, survival), plus a row at time 0 with survival 1 per group."""
    by = list(by)
    per_time = df.groupBy(*by, time).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col(event).cast("long")).alias("_d")
    )
    risk = running_totals(per_time, by, time, ["_c"], descending=True)
    factor = 1.0 - F.col("_d") / F.col("cum__c")
    steps = risk.select(
        *by, time, F.col("cum__c").alias("at_risk"), F.col("_d").alias("events"),
        F.when(factor <= 0, F.lit(1)).otherwise(F.lit(0)).alias("_zero"),
        F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)).alias("_lg"),
    )
    prod = running_totals(steps, by, time, ["_zero", "_lg"])
    curve = prod.select(
        *by, F.col(time).cast("double").alias("time"), F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.when(F.col("cum__zero") > 0, F.lit(0.0)).otherwise(F.exp(F.col("cum__lg"))).alias("survival"),
    )
    start = df.groupBy(*by).agg(F.count(F.lit(1)).alias("at_risk")).select(
        *by, F.lit(0.0).alias("time"), F.col("at_risk").cast("long"), F.lit(0).cast("long").alias("events"),
        F.lit(1.0).alias("survival"),
    )
    return curve.unionByName(start)


def survival_at(curves: DataFrame, horizons: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Step-function value per group at each horizon: survival at the largest time <= h."""
    by = list(by)
    aggs = [
        F.max_by(F.when(F.col("time") <= h, F.col("survival")), F.when(F.col("time") <= h, F.col("time"))).alias(
            f"_h{i}"
        )
        for i, h in enumerate(horizons)
    ]
    wide = curves.groupBy(*by).agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(float(h)).alias("horizon"), F.col(f"_h{i}").alias("survival"))
                  for i, h in enumerate(horizons)])
    ).alias("_s")
    return wide.select(*by, stacked).select(*by, "_s.horizon", "_s.survival")


def naive_survival(df: DataFrame, time: str, event: str) -> DataFrame:
    """count(T > t) / count(T > t or event), at each distinct time, with the censored share."""
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col(event) == 0).cast("double")).alias("cs")).first()
    n, censored = totals["n"], totals["cs"]
    per_time = df.groupBy(time).agg(
        F.count(F.lit(1)).alias("_c"), F.sum((F.col(event) == 1).cast("long")).alias("_e")
    )
    cum = running_totals(per_time, [], time, ["_c", "_e"])
    later = F.lit(n) - F.col("cum__c")
    return cum.select(
        F.col(time).cast("double").alias("time"),
        F.try_divide(later.cast("double"), (later + F.col("cum__e")).cast("double")).alias("naive"),
        F.lit(censored).alias("censored_share"),
    )


def logrank_test(df: DataFrame, time: str, event: str, in_a) -> DataFrame:
    """Two-sample log-rank chi-square (1 df) and its p-value, in one row."""
    per_time = df.groupBy(time).agg(
        F.sum(F.when(in_a, 1).otherwise(0)).alias("_ca"),
        F.count(F.lit(1)).alias("_c"),
        F.sum(F.when(in_a & (F.col(event) == 1), 1).otherwise(0)).alias("_da"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).alias("_d"),
    )
    risk = running_totals(per_time, [], time, ["_ca", "_c"], descending=True)
    n, na, d, da = (F.col("cum__c").cast("double"), F.col("cum__ca").cast("double"),
                    F.col("_d").cast("double"), F.col("_da").cast("double"))
    e = na * d / n
    v = F.when(n > 1, na * (n - na) * d * (n - d) / (n * n * (n - 1))).otherwise(F.lit(0.0))
    sums = risk.where(F.col("_d") > 0).agg(F.sum(da - e).alias("_o"), F.sum(v).alias("_v"))
    row = sums.first()
    chi2 = row["_o"] ** 2 / row["_v"] if row["_v"] else None
    return df.sparkSession.createDataFrame(
        [(chi2, None if chi2 is None else math.erfc(math.sqrt(chi2 / 2)))], "chi2 double, p_value double")


def cox_fit(df: DataFrame, time: str, event: str, covariates: Sequence[str], max_iter: int = 50,
            tol: float = 1e-9) -> DataFrame:
    """Cox proportional hazards with Efron ties by Newton steps.

    Each step is one distributed pass: rows are aggregated per distinct time
    into the sums of w, w x and w x x' (all rows) and the same over events;
    suffix sums over time give the risk-set moments. Only d-sized vectors and
    d x d matrices reach the driver, where the step is solved. Covariates are
    centred first for stability; coefficients are unaffected. Raises if the
    steps don't settle within ``max_iter``.
    """
    cov = list(covariates)
    k = len(cov)
    means = df.agg(*[F.avg(c).alias(c) for c in cov]).first()
    x = df.select(F.col(time).cast("double").alias("t"), F.col(event).cast("int").alias("e"),
                  *[(F.col(c) - F.lit(means[c])).alias(c) for c in cov])
    # Time buckets for the risk-set suffix sums are fixed across Newton steps; find them once.
    x = x.withColumn("_negt", -F.col("t"))
    x = x.withColumn("_tb", range_bucket(x, "_negt")).drop("_negt").cache()
    beta = np.zeros(k)
    info = np.eye(k)
    for _ in range(max_iter):
        eta = sum((F.col(c) * float(b) for c, b in zip(cov, beta)), F.lit(0.0))
        w = F.exp(eta)
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        aggs = [F.sum(w).alias("s0"), F.sum(F.when(F.col("e") == 1, w).otherwise(0.0)).alias("e0"),
                F.sum(F.col("e")).alias("d"), F.sum(F.when(F.col("e") == 1, eta).otherwise(0.0)).alias("eeta")]
        aggs += [F.sum(w * F.col(c)).alias(f"s1_{i}") for i, c in enumerate(cov)]
        aggs += [F.sum(F.when(F.col("e") == 1, w * F.col(c)).otherwise(0.0)).alias(f"e1_{i}") for i, c in enumerate(cov)]
        aggs += [F.sum(F.when(F.col("e") == 1, F.col(c)).otherwise(0.0)).alias(f"x1_{i}") for i, c in enumerate(cov)]
        aggs += [F.sum(w * F.col(cov[i]) * F.col(cov[j])).alias(f"s2_{i}_{j}") for i, j in pairs]
        aggs += [F.sum(F.when(F.col("e") == 1, w * F.col(cov[i]) * F.col(cov[j])).otherwise(0.0)).alias(f"e2_{i}_{j}")
                 for i, j in pairs]
        per_time = x.groupBy("t", "_tb").agg(*aggs)
        sum_cols = ["s0"] + [f"s1_{i}" for i in range(k)] + [f"s2_{i}_{j}" for i, j in pairs]
        risk = running_totals(per_time, [], "t", sum_cols, descending=True, bucket="_tb")
        # Efron: the d tied events at a time see the risk set minus l/d of their own weight.
        ev = risk.where(F.col("d") > 0).withColumn("_l", F.explode(F.sequence(F.lit(0), F.col("d") - 1)))
        f = F.col("_l") / F.col("d")
        s0 = F.col("cum_s0") - f * F.col("e0")
        s1 = [F.col(f"cum_s1_{i}") - f * F.col(f"e1_{i}") for i in range(k)]
        terms = [F.sum(F.when(F.col("_l") == 0, F.col("eeta")).otherwise(0.0) - F.log(s0)).alias("ll")]
        terms += [F.sum(F.when(F.col("_l") == 0, F.col(f"x1_{i}")).otherwise(0.0) - s1[i] / s0).alias(f"g{i}")
                  for i in range(k)]
        terms += [F.sum((F.col(f"cum_s2_{i}_{j}") - f * F.col(f"e2_{i}_{j}")) / s0 - s1[i] * s1[j] / (s0 * s0))
                  .alias(f"h{i}_{j}") for i, j in pairs]
        tot = ev.agg(*terms).first()
        grad = np.array([tot[f"g{i}"] for i in range(k)])
        hess = np.zeros((k, k))
        for i, j in pairs:
            hess[i, j] = hess[j, i] = tot[f"h{i}_{j}"]
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        info = hess
        if np.max(np.abs(step)) < tol:
            break
    else:
        raise ValueError(f"the Cox fit has not converged after {max_iter} steps")
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    x.unpersist()
    spark = df.sparkSession
    rows = [(c, float(b), float(s), float(np.exp(b))) for c, b, s in zip(cov, beta, se)]
    return spark.createDataFrame(rows, "covariate string, coef double, se double, hazard_ratio double")


def cox_baseline(df: DataFrame, time: str, event: str, covariates: Sequence[str], coefs: dict[str, float],
                 means: dict[str, float]) -> DataFrame:
    """Breslow baseline cumulative hazard (time, baseline_hazard) at each event time, for
    covariates centred at ``means``: H0(t) = sum over event times u <= t of d(u) / sum_{T >= u} exp(b.x)."""
    eta = sum((F.col(c) - F.lit(means[c])) * F.lit(coefs[c]) for c in covariates)
    per_time = df.groupBy(F.col(time).cast("double").alias("t")).agg(
        F.sum(F.exp(eta)).alias("_w"), F.sum(F.col(event).cast("long")).alias("_d"))
    risk = running_totals(per_time, [], "t", ["_w"], descending=True)
    steps = risk.where(F.col("_d") > 0).select("t", (F.col("_d") / F.col("cum__w")).alias("_h"))
    return running_totals(steps, [], "t", ["_h"]).select(F.col("t").alias("time"),
                                                         F.col("cum__h").alias("baseline_hazard"))


def cox_curves(baseline: DataFrame, coefs: dict[str, float], means: dict[str, float],
               profiles: DataFrame) -> DataFrame:
    """Survival S(t | x) = exp(-H0(t) exp(b.(x - mean))) for each profile row at each baseline time.

    ``profiles`` has a ``profile`` key and one column per covariate; it is a
    short list of covariate settings, so it is broadcast.
    """
    eta = sum((F.col(c) - F.lit(means[c])) * F.lit(coefs[c]) for c in coefs)
    prof = profiles.select("profile", F.exp(eta).alias("_r"))
    return baseline.crossJoin(F.broadcast(prof)).select(
        "profile", "time", F.exp(-F.col("baseline_hazard") * F.col("_r")).alias("survival"))
