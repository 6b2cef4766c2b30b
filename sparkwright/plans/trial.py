"""Randomised trial: arm summaries, treatment effect, benefit evaluation, folds, SMOTE,
boosting and nested cross-validation.

Outcome models are logistic regressions (MLlib, or joint Newton steps
when many fits share one pass) and random forests. Benefit evaluation reads
the predicted benefit from a table, so any model's benefit can be scored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.columns import hash_unit
from sparkwright.operators.boosting import adaboost_stumps
from sparkwright.operators.evaluation import c_index, confusion_metrics
from sparkwright.operators.linear import logistic, overlapping_logistic_fits
from sparkwright.operators.ordering import drawn_row_number
from sparkwright.operators.sampling import smote, stratified_folds
from sparkwright.operators.treatment import (
    absolute_risk_reduction, arr_by_risk_bins, benefit_by_quantile, c_for_benefit, match_pairs,
)
from sparkwright.session import work_dir
from sparkwright.sources import read_table

log = logging.getLogger(__name__)

ENTROPY_FEATURES = ["sex", "obstruct", "perfor", "adhere", "node4", "differ", "extent", "treated"]
COVARIATES = ["sex", "age", "obstruct", "perfor", "adhere", "nodes", "node4", "extent"]
MODEL_FEATURES = ["treated_f"] + COVARIATES + ["differ_2", "differ_3"]
ALL_COLUMNS = ["treated", "sex", "age", "obstruct", "perfor", "adhere", "nodes", "node4", "differ", "extent"]
BOOST_FEATURES = ["age", "nodes", "extent"]


def trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_patients")


def complete(df: DataFrame) -> DataFrame:
    return df.dropna()


def design(df: DataFrame) -> DataFrame:
    """Model columns as doubles: treated as 0/1 and differ as dummies for 2 and 3 (1 dropped)."""
    return df.select(
        "patient_id", "treated", "outcome", F.col("treated").cast("double").alias("treated_f"),
        *[F.col(c).cast("double").alias(c) for c in COVARIATES],
        *[(F.col("differ") == v).cast("double").alias(f"differ_{v}") for v in (2, 3)],
    )


# -- descriptive --------------------------------------------------------------------------------


def trial_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and event rate per arm, and the share treated."""
    df = trial(spark, data_dir)
    share = df.agg(F.avg(F.col("treated").cast("double")).alias("share_treated"))
    per = df.groupBy("treated").agg(F.count(F.lit(1)).alias("patients"),
                                    F.avg(F.col("outcome").cast("double")).alias("event_rate"))
    return per.crossJoin(share)


def conditional_entropy(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """H(label | feature) in bits per feature; a null level is a level. One pass over unpivoted rows."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in features])
    long = df.select(F.col(label).alias("_y"), F.explode(arr).alias("_f")).select("_f.feature", "_f.level", "_y")
    cell = long.groupBy("feature", "level", "_y").agg(F.count(F.lit(1)).alias("_c"))
    # The cell table is features x levels x labels; windows over it keep a null level as a group.
    j = cell.select("*", F.sum("_c").over(Window.partitionBy("feature", "level")).alias("_nv"),
                    F.sum("_c").over(Window.partitionBy("feature")).alias("_n"))
    # -P(v) sum_y P(y|v) log2 P(y|v) = -(c/n) log2(c/nv), summed over cells with c > 0.
    term = -(F.col("_c") / F.col("_n")) * F.log2(F.col("_c") / F.col("_nv"))
    return j.groupBy("feature").agg(F.sum(term).alias("entropy"))


def trial_split_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional entropy of outcome given each categorical feature (lower means more informative)."""
    return conditional_entropy(trial(spark, data_dir), ENTROPY_FEATURES, "outcome")


def trial_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds per patient, balanced within each outcome value."""
    return stratified_folds(trial(spark, data_dir), "patient_id", "outcome", 5)


# -- treatment effect from one logistic model ----------------------------------------------------


def fit_outcome_model(rows: DataFrame, features: list[str]):
    """An unpenalised logistic model of outcome, fitted until it converges; raises if it doesn't."""
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    fit = LogisticRegression(featuresCol="features", labelCol="outcome", regParam=0.0, maxIter=1000, tol=1e-10, standardization=False)
    model = fit.fit(vec.withColumn("outcome", F.col("outcome").cast("double")))
    if model.summary.totalIterations >= fit.getMaxIter():
        raise ValueError(f"the outcome model has not converged after {fit.getMaxIter()} iterations")
    return model


def treatment_odds_ratio(df: DataFrame) -> tuple[float, object]:
    model = fit_outcome_model(design(complete(df)), MODEL_FEATURES)
    coef = float(model.coefficients[MODEL_FEATURES.index("treated_f")])
    return coef, model


def trial_treatment_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment coefficient of a logistic outcome model adjusted for covariates, and its odds ratio."""
    coef, _ = treatment_odds_ratio(trial(spark, data_dir))
    return spark.createDataFrame([(coef, float(np.exp(coef)))], "coef double, odds_ratio double")


def counterfactual_risk(df: DataFrame, model, features: list[str]) -> DataFrame:
    """(patient_id, treated, outcome, risk_control, risk_treated, benefit) from one fitted model."""
    d = design(complete(df))
    out = d
    for arm, name in ((0.0, "risk_control"), (1.0, "risk_treated")):
        forced = VectorAssembler(inputCols=features, outputCol="features").transform(
            d.withColumn("treated_f", F.lit(arm)))
        scored = model.transform(forced).select("patient_id", vector_to_array("probability")[1].alias(name))
        out = out.join(scored, "patient_id")
    return out.select("patient_id", "treated", "outcome", "risk_control", "risk_treated",
                      (F.col("risk_control") - F.col("risk_treated")).alias("benefit"))


def trial_counterfactual_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's predicted risk with and without treatment from one logistic model, and the difference."""
    df = trial(spark, data_dir)
    _, model = treatment_odds_ratio(df)
    return counterfactual_risk(df, model, MODEL_FEATURES)


def baseline_risk(df: DataFrame) -> tuple[DataFrame, float]:
    """Control-arm risk per patient from the adjusted logistic model, and the model's odds ratio."""
    coef, model = treatment_odds_ratio(df)
    return counterfactual_risk(df, model, MODEL_FEATURES), float(np.exp(coef))


def trial_absolute_risk_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute risk reduction per patient from the baseline risk and the model's constant odds ratio."""
    risks, odds = baseline_risk(trial(spark, data_dir))
    return risks.select("patient_id", absolute_risk_reduction(F.col("risk_control"), odds).alias("arr"))


def trial_arr_by_risk_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed risk reduction (untreated minus treated event rate) in ten bins of baseline risk."""
    risks, _ = baseline_risk(trial(spark, data_dir))
    return arr_by_risk_bins(risks, "risk_control", "treated", "outcome", 10)


def trial_benefit_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed benefit against predicted benefit by decile of the prediction, and overall."""
    risks, _ = baseline_risk(trial(spark, data_dir))
    return benefit_by_quantile(risks, "benefit", "treated", "outcome", 10)


def trial_c_for_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-for-benefit of the model's predicted benefit over matched treated-control pairs."""
    risks, _ = baseline_risk(trial(spark, data_dir))
    return c_for_benefit(match_pairs(risks, "patient_id", "benefit", "treated", "outcome"))


# -- T-learner ------------------------------------------------------------------------------------

FOREST_GRID = [{"numTrees": 50, "maxDepth": 3}, {"numTrees": 50, "maxDepth": 6}]


def _forest(rows: DataFrame, features: list[str], params: dict, seed: int = 17):
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    return RandomForestClassifier(featuresCol="features", labelCol="outcome", seed=seed, minInstancesPerNode=2,
                                  **params).fit(vec.withColumn("outcome", F.col("outcome").cast("double")))


def _risk(model, rows: DataFrame, features: list[str], name: str) -> DataFrame:
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    return model.transform(vec).select("patient_id", vector_to_array("probability")[1].alias(name))


def tuned_forest(train: DataFrame, valid: DataFrame, features: list[str]):
    """The forest of the grid with the best validation C-index."""
    best, best_c = None, -1.0
    for params in FOREST_GRID:
        model = _forest(train, features, params)
        scored = _risk(model, valid, features, "risk").join(valid.select("patient_id", "outcome"), "patient_id")
        c = c_index(scored, "outcome", "risk") or 0.0
        if c > best_c:
            best, best_c = model, c
    return best


def t_learner(train: DataFrame, valid: DataFrame, score: DataFrame) -> DataFrame:
    """Per-arm forests tuned on validation rows; benefit = control risk - treated risk on ``score``."""
    feats = COVARIATES + ["differ_2", "differ_3"]
    treated_m = tuned_forest(train.where("treated"), valid.where("treated"), feats)
    control_m = tuned_forest(train.where(~F.col("treated")), valid.where(~F.col("treated")), feats)
    out = score.select("patient_id", "treated", "outcome").join(
        _risk(control_m, score, feats, "risk_control"), "patient_id").join(
        _risk(treated_m, score, feats, "risk_treated"), "patient_id")
    return out.withColumn("benefit", F.col("risk_control") - F.col("risk_treated"))


def split_by_hash(df: DataFrame, seed: str, share: float) -> tuple[DataFrame, DataFrame]:
    u = hash_unit(seed, "patient_id")
    return df.where(u < share), df.where(u >= share)


def trial_t_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted benefit per patient from separate outcome forests for each arm."""
    d = design(complete(trial(spark, data_dir)))
    train, valid = split_by_hash(d, "t-learner", 0.8)
    return t_learner(train, valid, d).select("patient_id", "risk_control", "risk_treated", "benefit")


def treatment_effect_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-learner benefit on a 25% test split, with its benefit-decile table and C-for-benefit
    written beside the work folder (and logged)."""
    d = design(complete(trial(spark, data_dir)))
    dev, test = split_by_hash(d, "treatment-effect", 0.75)
    train, valid = split_by_hash(dev, "treatment-effect-valid", 0.8)
    scored = t_learner(train, valid, test).select("patient_id", "treated", "outcome", "benefit").cache()
    deciles = benefit_by_quantile(scored, "benefit", "treated", "outcome", 10)
    cfb = c_for_benefit(match_pairs(scored, "patient_id", "benefit", "treated", "outcome"))
    path = work_dir(spark, "treatment_effect_evaluation")
    deciles.write.mode("overwrite").parquet(f"{path}/benefit_deciles")
    cfb.write.mode("overwrite").parquet(f"{path}/c_for_benefit")
    row = spark.read.parquet(f"{path}/c_for_benefit").first()
    log.info("test C-for-benefit %.4f over %d pairs", row["c"] or float("nan"), row["pairs"])
    return scored


# -- resampling and boosting ------------------------------------------------------------------------


def feature_vector(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("patient_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), "outcome")


def trial_smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows plus SMOTE points of the minority outcome until both outcomes are equally common."""
    d = feature_vector(complete(trial(spark, data_dir)), ALL_COLUMNS)
    return smote(d, "patient_id", "features", "outcome", k=5)


def trial_adaboost_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten AdaBoost rounds of decision stumps on age, nodes and extent predicting outcome."""
    d = complete(trial(spark, data_dir)).select(
        *[F.col(c).cast("double").alias(c) for c in BOOST_FEATURES],
        F.when(F.col("outcome") == 1, 1.0).otherwise(-1.0).alias("y"))
    return adaboost_stumps(d, BOOST_FEATURES, "y", 10)


# -- nested cross-validation ------------------------------------------------------------------------

L2_GRID = [0.1, 1.0, 10.0]
FOLDS = 5


def _left(n, fold: int):
    """How many of the ranks 0 .. n-1 are left when every rank of a fold (rank mod FOLDS) is taken out."""
    gone = (n - fold + FOLDS - 1) / FOLDS
    return n - (F.floor(gone) if isinstance(n, Column) else math.floor(gone))


def training_sets(rows: DataFrame, seed: int = 101) -> DataFrame:
    """``rows`` with fold, inner (fold inside each other outer fold's training set) and copies.

    ``copies`` says how often a row counts in each training set: all rows first, then for each outer fold
    the rows outside it, then those less each of its inner folds. The rarer outcome is oversampled until
    both are equally common; a row outside the training set counts 0 times. One random ranking within
    each outcome decides everything: folds are ranks mod FOLDS, and the first ranks get the odd extra copy.
    """
    ranked = drawn_row_number(rows, hash_unit(seed, "patient_id"), "patient_id", ["outcome"], "_rank")
    n = {r["outcome"]: r["count"] for r in rows.groupBy("outcome").count().collect()}
    rank = F.col("_rank")

    def copies(member: Column, rank: Column, sizes: dict) -> Column:
        common, out = max(sizes.values()), F.lit(0)
        for outcome, size in sizes.items():
            each, extra = divmod(common, size) if size else (0, 0)
            out = F.when(F.col("outcome") == outcome, each + (rank < extra).cast("int")).otherwise(out)
        return F.when(member, out).otherwise(0)

    found, inner = [copies(F.lit(True), rank, n)], []
    for o in range(FOLDS):
        outside, outer_rank, outer_n = rank % FOLDS != o, _left(rank, o), {k: _left(v, o) for k, v in n.items()}
        found.append(copies(outside, outer_rank, outer_n))
        inner.append(F.when(outside, outer_rank % FOLDS))
        for i in range(FOLDS):
            found.append(copies(outside & (outer_rank % FOLDS != i), _left(outer_rank, i), {k: _left(v, i) for k, v in outer_n.items()}))
    return ranked.select(*rows.columns, (rank % FOLDS).cast("int").alias("fold"), F.array(*inner).cast("array<int>").alias("inner"),
                         F.array(*found).cast("array<int>").alias("copies"))


def _set_number(outer: int, inner: int | None = None) -> int:
    return 1 + outer * (FOLDS + 1) + (0 if inner is None else 1 + inner)


def nested_cv(rows: DataFrame, feats: list[str], path: str) -> DataFrame:
    """Metrics of each outer fold by a model whose penalty the inner folds choose.

    Scaling and oversampling are learnt from training rows only. All fits of all folds and penalties
    advance together; the model refitted on every row is saved with its scaling.
    """
    spark = rows.sparkSession
    data = training_sets(rows).checkpoint()
    beta, means, scales = overlapping_logistic_fits(data, feats, "outcome", "copies", L2_GRID)

    def probability(x: np.ndarray, s: int, g: int) -> np.ndarray:
        return logistic(beta[s, g, 0] + (x - means[s]) / scales[s] @ beta[s, g, 1:])

    def validate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, inner = batch[feats].to_numpy(float), batch["inner"].to_numpy()
            for o in range(FOLDS):
                own = np.array([-1 if v[o] is None or np.isnan(v[o]) else v[o] for v in inner], int)
                for i in range(FOLDS):
                    here = own == i
                    for g in range(len(L2_GRID)):
                        yield pd.DataFrame({"fold": o, "i": i, "g": g, "outcome": batch["outcome"][here], "p": probability(x[here], _set_number(o, i), g)})

    scored = data.select(*feats, "outcome", "inner").mapInPandas(validate, "fold int, i int, g int, outcome int, p double")
    f1 = confusion_metrics(scored, ["fold", "i", "g"], "outcome", "p", 0.5, zero=0.0)
    best: dict[int, int] = {}
    for r in sorted(f1.groupBy("fold", "g").agg(F.avg("f1").alias("f1")).collect(), key=lambda r: (-r["f1"], r["g"])):
        best.setdefault(r["fold"], r["g"])

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for o, part in batch.groupby("fold"):
                yield pd.DataFrame({"fold": o, "outcome": part["outcome"], "p": probability(part[feats].to_numpy(float), _set_number(o), best[o])})

    metrics = confusion_metrics(data.select(*feats, "outcome", "fold").mapInPandas(test, "fold int, outcome int, p double"),
                                ["fold"], "outcome", "p", 0.5, zero=0.0)
    votes = list(best.values())
    g = max(set(votes), key=lambda v: (votes.count(v), -v))
    model = [("intercept", None, None, float(beta[0, g, 0]), L2_GRID[g])]
    model += [(c, float(m), float(s), float(b), L2_GRID[g]) for c, m, s, b in zip(feats, means[0], scales[0], beta[0, g, 1:])]
    spark.createDataFrame(model, "term string, mean double, scale double, coef double, l2 double").write.parquet(f"{path}/final_model")
    return metrics.select("fold", F.col("n").cast("long"), (F.col("tp") + F.col("fn")).cast("long").alias("positives"),
                          "accuracy", F.col("ppv").alias("precision"), F.col("sensitivity").alias("recall"),
                          "specificity", "f1", "mcc")


def nested_cv_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-fold metrics of a nested cross-validated logistic outcome classifier."""
    d = complete(trial(spark, data_dir))
    feats = [c for c in d.columns if c not in ("patient_id", "outcome")]
    rows = d.select("patient_id", "outcome", *[F.col(c).cast("double").alias(c) for c in feats])
    return nested_cv(rows, feats, work_dir(spark, "nested_cv_outcome"))


ARM_SUMMARY_SQL = """
SELECT treated, count(*) AS patients, avg(outcome::DOUBLE) AS event_rate,
       (SELECT avg(treated::INT::DOUBLE) FROM trial_patients) AS share_treated
FROM trial_patients GROUP BY treated
"""

SPLIT_ENTROPY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, sum(-(c::DOUBLE / n) * log2(c::DOUBLE / nv)) AS entropy FROM (
  SELECT count(*) AS c, sum(count(*)) OVER (PARTITION BY CAST({f} AS VARCHAR)) AS nv,
         sum(count(*)) OVER () AS n FROM trial_patients GROUP BY CAST({f} AS VARCHAR), outcome)"""
    for f in ENTROPY_FEATURES
)


# -- classical learners compared -------------------------------------------------------------------


def classifier_candidates(n_features: int) -> dict:
    from pyspark.ml.classification import (
        DecisionTreeClassifier, LinearSVC, MultilayerPerceptronClassifier, OneVsRest,
    )
    return {
        "logistic": LogisticRegression(featuresCol="z", labelCol="label", regParam=0.01, maxIter=200),
        "linear_svm": LinearSVC(featuresCol="z", labelCol="label", regParam=0.01, maxIter=200),
        "tree_gini": DecisionTreeClassifier(featuresCol="z", labelCol="label", maxDepth=4, impurity="gini", seed=3),
        "tree_entropy": DecisionTreeClassifier(featuresCol="z", labelCol="label", maxDepth=4, impurity="entropy",
                                               seed=3),
        "one_vs_rest_logistic": OneVsRest(featuresCol="z", labelCol="label",
                                          classifier=LogisticRegression(regParam=0.01, maxIter=200)),
        "mlp": MultilayerPerceptronClassifier(featuresCol="z", labelCol="label", layers=[n_features, 8, 2],
                                              maxIter=200, seed=7),
    }


def classifier_comparison(df: DataFrame, path: str) -> DataFrame:
    """Fit each classical learner on a 75% split (features z-scored with training statistics),
    save and reload each fitted pipeline, and report held-out metrics of the reloaded model."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import StandardScaler
    feats = [c for c in df.columns if c not in ("patient_id", "outcome")]
    rows = df.select("patient_id", F.col("outcome").cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in feats])
    train, test = split_by_hash(rows, "classifier-comparison", 0.75)
    out = None
    for name, est in classifier_candidates(len(feats)).items():
        pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="x"),
                                StandardScaler(inputCol="x", outputCol="z", withMean=True, withStd=True), est])
        model_path = f"{path}/{name}"
        pipe.fit(train).write().overwrite().save(model_path)
        pred = PipelineModel.load(model_path).transform(test)
        m = confusion_metrics(pred.withColumn("_p", F.col("prediction")), [], "label", "_p", 0.5, zero=0.0)
        m = m.select(F.lit(name).alias("model"), "n", "accuracy", F.col("ppv").alias("precision"),
                     F.col("sensitivity").alias("recall"), "specificity", "f1", "mcc")
        out = m if out is None else out.unionByName(m)
    return out


def trial_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of logistic regression, a linear SVM, decision trees, one-vs-rest and a small
    perceptron network predicting trial outcome, each scored after a save and reload."""
    d = complete(trial(spark, data_dir))
    return classifier_comparison(d, work_dir(spark, "trial_classifier_comparison"))
