"""How many patient clusters there are, and how sure a risk model's concordance is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.columns import safe_div
from sparkwright.operators.mixtures import fit_mixtures
from sparkwright.plans.cohort import CLUSTER_COVARIATES, cohort, cohort_risk_model
from sparkwright.plans.findings import bootstrap_auc
from sparkwright.session import work_dir

MOST_CLUSTERS = 6


def _zscored(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with finite values, by mean and population deviation; 0 in a column that never varies."""
    usable = df.select(*cols).where(" and ".join(f"abs({c}) < double('infinity')" for c in cols))
    s = usable.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return usable.select(*[F.coalesce(safe_div(F.col(c) - F.lit(s[f"m_{c}"]), F.lit(s[f"s_{c}"])), F.lit(0.0)).alias(c) for c in cols])


def mixture_selection(df: DataFrame, cols: list[str], most: int = MOST_CLUSTERS) -> DataFrame:
    """k, patients, log_likelihood, bic and chosen for mixtures of 1 to ``most`` normal distributions.

    The lowest bic is chosen, the smallest k on ties; its weights, means and covariances are written below
    the work folder. Without usable rows there is no likelihood and no choice.
    """
    spark = df.sparkSession
    rows = _zscored(df, cols).checkpoint()
    n, d = rows.count(), len(cols)
    schema = "k int, patients long, log_likelihood double, bic double, chosen boolean"
    if n == 0:
        return spark.createDataFrame([(k, 0, None, None, False) for k in range(1, most + 1)], schema)
    fits = fit_mixtures(rows, cols, most)
    parameters = lambda k: k * (d + d * (d + 1) // 2 + 1) - 1
    bics = [parameters(k) * math.log(n) - 2 * score for k, (_, score) in enumerate(fits, 1)]
    best = bics.index(min(bics))
    mixture = fits[best][0]
    components = [(i, float(w), m.tolist(), c.ravel().tolist()) for i, (w, m, c) in enumerate(zip(mixture.weights, mixture.means, mixture.covariances))]
    spark.createDataFrame(components, "component int, weight double, mean array<double>, covariance array<double>").write.parquet(work_dir(spark, "cohort_gmm_selection"))
    return spark.createDataFrame([(k + 1, n, score, bic, k == best) for k, ((_, score), bic) in enumerate(zip(fits, bics))], schema)


def cohort_gmm_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of patient clusters in age, blood pressure, cholesterol and BMI with the best likelihood for its size."""
    return mixture_selection(cohort(spark, data_dir), CLUSTER_COVARIATES)


def concordance_interval(scored: DataFrame) -> DataFrame:
    """patients, events, c_index of ``scored`` (patient_id, label, risk), and mean, 5th and 95th percentile over resamples.

    Each of 100 resamples draws as many patients of each label as there are, with replacement. Without both
    labels the last four are null.
    """
    rows = scored.select(F.lit("risk").alias("finding"), F.col("patient_id").alias("image_id"), F.col("label").alias("y"), F.col("risk").alias("p")).checkpoint()
    counts = rows.agg(F.count(F.lit(1)).alias("patients"), F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias("events"))
    found = bootstrap_auc(rows, size=max(1, rows.count())).select(F.col("auc").alias("c_index"), F.col("mean_auc").alias("mean_c_index"), "lo", "hi")
    return counts.join(found, how="left")  # one row each


def cohort_concordance_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of the test C-index of the logistic ten-year risk model."""
    return concordance_interval(cohort_risk_model(spark, data_dir))
