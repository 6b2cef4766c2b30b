"""Clinical cohort: profiling, imputation, scaling, splits, clustering and risk models.

Training statistics (means, standard deviations, regression weights) are one
aggregate pass each and reach the driver as a handful of numbers; every
per-patient step is a projection, so the work scales with the cohort.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.columns import hash_unit
from sparkwright.operators.cleaning import any_null
from sparkwright.operators.evaluation import c_index
from sparkwright.operators.linear import summed
from sparkwright.operators.sampling import holdout_split
from sparkwright.operators.profiling import describe_columns, missing_profile, unpivot_values
from sparkwright.session import work_dir
from sparkwright.sources import read_table

log = logging.getLogger(__name__)

COVARIATES = [
    "age", "systolic_bp", "diastolic_bp", "cholesterol", "bmi", "poverty_index", "albumin", "bilirubin",
    "platelets",
]
DOUBLE_COLUMNS = COVARIATES + ["time_days"]
SHIFT_COVARIATES = ["age", "systolic_bp", "cholesterol", "bmi", "poverty_index"]
LOG_COVARIATES = ["age", "systolic_bp", "diastolic_bp", "cholesterol"]
CLUSTER_COVARIATES = ["age", "systolic_bp", "cholesterol", "bmi"]
RIDGE_COVARIATES = ["age", "systolic_bp", "cholesterol", "bmi"]
RIDGE_LAMBDAS = [0.0, 0.1, 1.0, 10.0, 100.0]


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_patients")


def is_training(patient_id: Column, modulus: int = 4) -> Column:
    """The fixed training rule used across cohort jobs: pmod(id, modulus) != 0."""
    return F.pmod(patient_id, F.lit(modulus)) != 0


# -- profiling ---------------------------------------------------------------------------------


def cohort_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and the share of patients with any missing value."""
    return missing_profile(cohort(spark, data_dir))


def cohort_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, exact quartiles and population skew of each double column."""
    return describe_columns(cohort(spark, data_dir), DOUBLE_COLUMNS)


def missingness_shift(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Share of each covariate's values per equal-width bin, over all rows and over incomplete rows.

    Bins span the covariate's non-null range over all rows; the last is closed.
    """
    flagged = df.select(*cols, any_null(df).alias("_incomplete"))
    long = unpivot_values(flagged, ["_incomplete"], cols, "covariate", "v").where(F.col("v").isNotNull())
    ranges = long.groupBy("covariate").agg(
        F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.count_if("_incomplete").alias("_ni"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("_lo")) / width), F.lit(bins - 1))
    ).cast("int")
    # One range row per covariate, so the broadcast is bounded by the column list.
    counts = long.join(F.broadcast(ranges.select("covariate", "_lo", "_hi")), "covariate").groupBy(
        "covariate", idx.alias("bin")
    ).agg(F.count(F.lit(1)).alias("_c"), F.count_if("_incomplete").alias("_ci"))
    grid = ranges.select("covariate", "_lo", "_hi", "_n", "_ni",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["covariate", "bin"], "left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return out.select(
        "covariate", F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * w).alias("lo"), (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
        (F.coalesce("_c", F.lit(0)) / F.col("_n")).alias("share_all"),
        F.when(F.col("_ni") > 0, F.coalesce("_ci", F.lit(0)) / F.col("_ni")).alias("share_incomplete"),
    )


def cohort_missingness_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether incomplete rows look like all rows, covariate by covariate (missing-not-at-random check)."""
    return missingness_shift(cohort(spark, data_dir), SHIFT_COVARIATES)


# -- imputation and scaling ---------------------------------------------------------------------


def impute_mean(df: DataFrame, train: Column, cols: list[str]) -> DataFrame:
    """Fill nulls with training means and count the filled values per row."""
    means = df.where(train).agg(*[F.avg(c).alias(c) for c in cols]).first()
    filled = [F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in cols]
    n_imp = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)).cast("int")
    return df.select("patient_id", *filled, n_imp.alias("n_imputed"))


def cohort_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariates with gaps filled by training means, and how many were filled per patient."""
    df = cohort(spark, data_dir)
    return impute_mean(df, is_training(F.col("patient_id")), COVARIATES)


def log_standardise(df: DataFrame, train: Column, cols: list[str]) -> DataFrame:
    """ln, then z-score with the training mean and sample std, plus every unordered pair product."""
    logged = df.select("patient_id", train.alias("_train"), *[F.log(F.col(c)).alias(c) for c in cols])
    stats = logged.where("_train").agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]
    ).first()
    z = [((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(c) for c in cols]
    scaled = logged.select("patient_id", "_train", *z)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return scaled.select("patient_id", "_train", *cols, *[(F.col(a) * F.col(b)).alias(f"{a}_x_{b}") for a, b in pairs])


def positive_complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return df.where(cond)


def cohort_log_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-normal covariates put on a common scale with training statistics, with interactions."""
    df = positive_complete(cohort(spark, data_dir), LOG_COVARIATES)
    return log_standardise(df, is_training(F.col("patient_id")), LOG_COVARIATES).drop("_train")


def impute_iterative(df: DataFrame, train: Column, cols: list[str], rounds: int = 3) -> DataFrame:
    """Start from training means, then in each round regress every column on the others
    (least squares with intercept on training rows where the column was observed) and
    refill its gaps with the prediction. Each regression is one aggregate of X'X and X'y.
    """
    spark = df.sparkSession
    base = df.select("patient_id", train.alias("_train"), *[F.col(c).isNull().alias(f"_m_{c}") for c in cols],
                     *cols)
    means = base.where("_train").agg(*[F.avg(c).alias(c) for c in cols]).first()
    cur = base.select("patient_id", "_train", *[f"_m_{c}" for c in cols],
                      *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in cols])
    for _ in range(rounds):
        for c in cols:
            others = [o for o in cols if o != c]
            feats = [F.lit(1.0)] + [F.col(o) for o in others]
            k = len(feats)
            fit_rows = cur.where(F.col("_train") & ~F.col(f"_m_{c}"))
            aggs = [F.sum(feats[i] * feats[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)]
            aggs += [F.sum(feats[i] * F.col(c)).alias(f"b{i}") for i in range(k)]
            r = fit_rows.agg(*aggs).first()
            if r["a0_0"] is None:
                continue
            a = np.zeros((k, k))
            for i in range(k):
                for j in range(i, k):
                    a[i, j] = a[j, i] = r[f"a{i}_{j}"]
            b = np.array([r[f"b{i}"] for i in range(k)])
            w = np.linalg.lstsq(a, b, rcond=None)[0]
            pred = sum((feats[i] * F.lit(float(w[i])) for i in range(k)), F.lit(0.0))
            cur = cur.withColumn(c, F.when(F.col(f"_m_{c}"), pred).otherwise(F.col(c)))
        cur = cur.checkpoint()
    return cur.select("patient_id", *cols)


def cohort_impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate gaps filled by chained regressions on the other covariates, fitted on training rows."""
    df = cohort(spark, data_dir)
    return impute_iterative(df, is_training(F.col("patient_id")), COVARIATES)


# -- splits -------------------------------------------------------------------------------------


def cohort_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test patients, 60/20/20 within each event value."""
    return holdout_split(cohort(spark, data_dir), "patient_id", "event")


# -- clustering ---------------------------------------------------------------------------------


def zscored(df: DataFrame, cols: list[str]) -> DataFrame:
    """Complete rows z-scored by mean and population std."""
    comp = df.dropna(subset=cols)
    st = comp.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return comp.select("patient_id", *[((F.col(c) - st[f"m_{c}"]) / st[f"s_{c}"]).alias(c) for c in cols])


def lloyd_refine(x: DataFrame, cols: list[str], centres: np.ndarray, max_iter: int = 1000) -> tuple[DataFrame, np.ndarray]:
    """Exact Lloyd iterations from given centres until no row changes its cluster.

    An iteration is one scan that returns the sums of each cluster; ties go to the first centre.
    """
    x = x.cache()
    k = len(centres)

    def nearest(points: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = ((points[:, None, :] - to) ** 2).sum(2)
        return squares.argmin(1), np.sqrt(squares.min(1))

    def step(before: np.ndarray | None, now: np.ndarray) -> np.ndarray:
        """Per cluster: sums of its rows, their number, and how many were in another one before."""
        def add(batch: pd.DataFrame) -> np.ndarray:
            points = batch[cols].to_numpy(float)
            at = nearest(points, now)[0]
            moved = np.ones(len(at)) if before is None else nearest(points, before)[0] != at
            return (np.eye(k)[at].T @ np.column_stack([points, np.ones(len(at)), moved])).ravel()
        return summed(x, k * (len(cols) + 2), add).reshape(k, -1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster, distance = nearest(batch[cols].to_numpy(float), centres)
            yield batch.assign(cluster=cluster, distance=distance)

    before = None
    for _ in range(max_iter):
        found = step(before, centres)
        if not found[:, -1].any():
            x.unpersist()
            schema = T.StructType([*x.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])
            return x.mapInPandas(assign, schema), centres
        sizes = found[:, -2:-1]
        before, centres = centres, np.where(sizes > 0, found[:, :-2] / np.maximum(sizes, 1), centres)
    raise ValueError(f"rows still change their cluster after {max_iter} iterations")


def kmeans_clusters(df: DataFrame, cols: list[str], k: int = 4, seed: int = 11) -> tuple[DataFrame, np.ndarray]:
    x = zscored(df, cols)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(x)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centres = np.array([list(c) for c in model.clusterCenters()])
    return lloyd_refine(x, cols, centres)


def cohort_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four patient clusters on z-scored age, blood pressure, cholesterol and BMI (a Lloyd fixed point)."""
    assign, _ = kmeans_clusters(cohort(spark, data_dir), CLUSTER_COVARIATES)
    return assign.select("patient_id", F.col("cluster").cast("int"), "distance")


def cohort_gmm(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 5) -> DataFrame:
    """Full-covariance Gaussian mixture on z-scored covariates.

    Returns each patient's most likely component and membership probabilities;
    the component weights, means and covariances are written beside the work
    folder as a small table and logged.
    """
    x = zscored(cohort(spark, data_dir), CLUSTER_COVARIATES)
    vec = VectorAssembler(inputCols=CLUSTER_COVARIATES, outputCol="features").transform(x)
    model = GaussianMixture(k=k, seed=seed, maxIter=200, tol=1e-6).fit(vec)
    comps = [
        (i, float(w), [float(v) for v in g["mean"]], [float(v) for v in g["cov"].toArray().ravel()])
        for i, (w, g) in enumerate(zip(model.weights, model.gaussiansDF.collect()))
    ]
    table = spark.createDataFrame(comps, "component int, weight double, mean array<double>, covariance array<double>")
    path = work_dir(spark, "cohort_gmm")
    table.write.mode("overwrite").parquet(path)
    for c in comps:
        log.info("gmm component %d weight %.4f mean %s", c[0], c[1], c[2])
    scored = model.transform(vec)
    return scored.select("patient_id", F.col("prediction").cast("int").alias("component"),
                         vector_to_array("probability").alias("probabilities"))


# -- linear models ------------------------------------------------------------------------------


def ridge_path(train: DataFrame, valid: DataFrame, cols: list[str], label: str, lambdas: list[float]) -> DataFrame:
    """Solve (X'X + lambda I) w = X'y per lambda (intercept column penalised too) from one
    aggregate of X'X and X'y; validation MSE of every lambda in one more pass."""
    feats = [F.lit(1.0)] + [F.col(c) for c in cols]
    k = len(feats)
    aggs = [F.sum(feats[i] * feats[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(feats[i] * F.col(label)).alias(f"b{i}") for i in range(k)]
    r = train.agg(*aggs).first()
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = r[f"a{i}_{j}"]
    b = np.array([r[f"b{i}"] for i in range(k)])
    ws = [np.linalg.solve(a + lam * np.eye(k), b) for lam in lambdas]
    errs = []
    for n, w in enumerate(ws):
        pred = sum((feats[i] * F.lit(float(w[i])) for i in range(k)), F.lit(0.0))
        errs.append(F.avg((pred - F.col(label)) ** 2).alias(f"e{n}"))
    e = valid.agg(*errs).first()
    mses = [e[f"e{n}"] for n in range(len(lambdas))]
    best = int(np.argmin(mses))
    rows = [(float(lam), float(m), n == best) for n, (lam, m) in enumerate(zip(lambdas, mses))]
    return train.sparkSession.createDataFrame(rows, "lambda double, val_mse double, chosen boolean")


def cohort_ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge fits of log survival time for several penalties; the penalty with least validation error wins."""
    df = cohort(spark, data_dir).where(F.col("event") == 1).dropna(subset=RIDGE_COVARIATES)
    df = df.withColumn("y", F.log("time_days"))
    train = df.where(is_training(F.col("patient_id"), 5))
    valid = df.where(~is_training(F.col("patient_id"), 5))
    return ridge_path(train, valid, RIDGE_COVARIATES, "y", RIDGE_LAMBDAS)


def risk_label(horizon_days: float = 3650.0) -> Column:
    return ((F.col("event") == 1) & (F.col("time_days") <= horizon_days)).cast("int")


def cohort_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year event risk from a logistic model on log-standardised covariates and their interactions.

    Scaling is fitted on the training 75%; coefficients ranked by absolute size
    are written to a small table; the test C-index is logged.
    """
    df = cohort(spark, data_dir).dropna(subset=LOG_COVARIATES)
    df = df.where(F.greatest(*[F.col(c) <= 0 for c in LOG_COVARIATES]) == F.lit(False))
    train_flag = hash_unit("cohort-risk", "patient_id") < 0.75
    feats = log_standardise(df.withColumn("_t", train_flag), F.col("_t"), LOG_COVARIATES)
    names = [c for c in feats.columns if c not in ("patient_id", "_train")]
    data = feats.join(df.select("patient_id", risk_label().alias("label")), "patient_id")
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(data)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=200,
                               tol=1e-10).fit(vec.where("_train"))
    coefs = sorted(zip(names, model.coefficients.toArray().tolist()), key=lambda t: -abs(t[1]))
    table = spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(coefs)],
                                  "feature string, coef double, rank int")
    table.write.mode("overwrite").parquet(work_dir(spark, "cohort_risk_coefficients"))
    test = model.transform(vec.where(~F.col("_train"))).select(
        "patient_id", "label", vector_to_array("probability")[1].alias("risk")
    )
    return test


def risk_concordance(scored: DataFrame) -> float:
    """C-index of ``risk`` against ``label`` (equal to the AUC of the scores)."""
    return c_index(scored, "label", "risk")


def _cohort_columns_sql() -> list[str]:
    from sparkwright.sources.tables import SCHEMAS
    return [f.name for f in SCHEMAS["cohort_patients"].fields]


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"(SELECT avg(CASE WHEN {' OR '.join(f'{x} IS NULL' for x in _cohort_columns_sql())} THEN 1.0 ELSE 0.0 END) "
    f"FROM cohort_patients) AS incomplete_share FROM cohort_patients"
    for c in _cohort_columns_sql()
)

DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max, "
    f"CASE WHEN stddev_pop({c}) > 0 THEN avg(power({c} - (SELECT avg({c}) FROM cohort_patients), 3)) "
    f"/ power(stddev_pop({c}), 3) END AS skew FROM cohort_patients"
    for c in DOUBLE_COLUMNS
)

MISSINGNESS_SHIFT_SQL = (
    "WITH f AS (SELECT *, ("
    + " OR ".join(f"{x} IS NULL" for x in _cohort_columns_sql())
    + ") AS inc FROM cohort_patients), long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS covariate, {c} AS v, inc FROM f WHERE {c} IS NOT NULL" for c in SHIFT_COVARIATES)
    + """), r AS (
  SELECT covariate, min(v) AS lo, max(v) AS hi, count(*) AS n, count(*) FILTER (WHERE inc) AS ni FROM long GROUP BY covariate
), b AS (
  SELECT l.covariate, l.inc,
         CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((l.v - r.lo) / ((r.hi - r.lo) / 10)), 9) END AS bin
  FROM long l JOIN r USING (covariate)
), g AS (SELECT covariate, lo, hi, n, ni, unnest(range(10)) AS bin FROM r)
SELECT g.covariate, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 AS hi,
       (SELECT count(*) FROM b WHERE b.covariate = g.covariate AND b.bin = g.bin)::DOUBLE / g.n AS share_all,
       CASE WHEN g.ni > 0 THEN (SELECT count(*) FROM b WHERE b.covariate = g.covariate AND b.bin = g.bin AND b.inc)::DOUBLE
            / g.ni END AS share_incomplete
FROM g
"""
)

IMPUTE_MEAN_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"avg({c}) AS {c}" for c in COVARIATES)
    + " FROM cohort_patients WHERE patient_id % 4 != 0) SELECT patient_id, "
    + ", ".join(f"coalesce(p.{c}, m.{c}) AS {c}" for c in COVARIATES)
    + ", CAST(" + " + ".join(f"(p.{c} IS NULL)::INT" for c in COVARIATES) + " AS INTEGER) AS n_imputed "
    "FROM cohort_patients p CROSS JOIN m"
)

_LOG_PAIRS = [(a, b) for i, a in enumerate(LOG_COVARIATES) for b in LOG_COVARIATES[i + 1:]]
LOG_STANDARDISE_SQL = (
    "WITH k AS (SELECT patient_id, "
    + ", ".join(f"ln({c}) AS {c}" for c in LOG_COVARIATES)
    + " FROM cohort_patients WHERE "
    + " AND ".join(f"{c} IS NOT NULL AND {c} > 0" for c in LOG_COVARIATES)
    + "), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in LOG_COVARIATES)
    + " FROM k WHERE patient_id % 4 != 0), z AS (SELECT patient_id, "
    + ", ".join(f"(k.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in LOG_COVARIATES)
    + " FROM k CROSS JOIN s) SELECT patient_id, "
    + ", ".join(LOG_COVARIATES) + ", "
    + ", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in _LOG_PAIRS)
    + " FROM z"
)
