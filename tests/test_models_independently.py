"""Fitted models against calculations that don't share their code."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkwright.operators.survival import cox_fit
from sparkwright.operators.treatment import arr_by_risk_bins
from sparkwright.plans import cohort, trial
from sparkwright.plans.complaint_model import permutation_importance


def test_treatment_coefficient_matches_newton(spark, mid_dir):
    rows = trial.design(trial.complete(trial.trial(spark, mid_dir))).toPandas()
    x, y = np.column_stack([np.ones(len(rows)), rows[trial.MODEL_FEATURES]]).astype(float), rows.outcome.to_numpy()
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    got = trial.trial_treatment_odds_ratio(spark, mid_dir).first()
    assert got["coef"] == pytest.approx(w[1 + trial.MODEL_FEATURES.index("treated_f")], abs=1e-5)


def test_chained_imputation_matches_numpy(spark, small_dir):
    rows = cohort.cohort(spark, small_dir).toPandas().sort_values("patient_id")
    x = rows[cohort.COVARIATES].to_numpy(float)
    gaps, train = np.isnan(x), (rows.patient_id % 4 != 0).to_numpy()
    x = np.where(gaps, np.nanmean(x[train], axis=0), x)
    for _ in range(3):
        for c in range(x.shape[1]):
            others = np.column_stack([np.ones(len(x)), np.delete(x, c, axis=1)])
            seen = train & ~gaps[:, c]
            w = np.linalg.lstsq(others[seen], x[seen, c], rcond=None)[0]
            x[gaps[:, c], c] = others[gaps[:, c]] @ w
    got = cohort.cohort_impute_iterative(spark, small_dir).toPandas().sort_values("patient_id")
    assert np.allclose(got[cohort.COVARIATES], x, rtol=1e-5)


def test_risk_reduction_per_bin_matches_pandas(spark):
    rng = np.random.default_rng(3)
    data = pd.DataFrame({"risk": rng.random(500).round(3), "treated": rng.random(500) < 0.5, "outcome": rng.integers(2, size=500)})
    width = (data.risk.max() - data.risk.min()) / 10
    data["bin"] = np.minimum(((data.risk - data.risk.min()) / width).astype(int), 9)
    got = arr_by_risk_bins(spark.createDataFrame(data), "risk", "treated", "outcome").toPandas().set_index("bin")
    for b, part in data.groupby("bin"):
        assert got.mean_risk[b] == pytest.approx(part.risk.mean())
        assert got.observed_arr[b] == pytest.approx(part.outcome[~part.treated].mean() - part.outcome[part.treated].mean())


def made_up_trial(spark, n: int = 1500):
    """Patients made up so that treatment helps only where ``nodes`` is high, and outcome follows ``age``."""
    rng = np.random.default_rng(4)
    data = pd.DataFrame({c: rng.integers(0, 10, n).astype(float) for c in [*trial.COVARIATES, "differ_2", "differ_3"]})
    data["treated"] = rng.random(n) < 0.5
    chance = 0.2 + 0.06 * data.age - np.where(data.treated & (data.nodes > 4), 0.2 + 0.05 * data.age, 0)
    return spark.createDataFrame(data.assign(patient_id=range(n), outcome=(rng.random(n) < chance).astype(int)))


def test_learner_per_arm_finds_who_benefits(spark):
    rows = made_up_trial(spark)
    train, valid = trial.split_by_hash(rows, "x", 0.8)
    got = trial.t_learner(train, valid, rows).join(rows.select("patient_id", "nodes"), "patient_id").toPandas()
    helped = got.nodes > 4
    assert got.benefit[helped].mean() > 0.25 and abs(got.benefit[~helped].mean()) < 0.1


def test_search_takes_the_best_candidate(spark, monkeypatch):
    rows = made_up_trial(spark, 600).withColumn("outcome", (F.col("age") > 4).cast("int"))
    monkeypatch.setattr(trial, "_forest", lambda train, features, params: params["name"])
    order = {"bad": -F.col("age"), "good": F.col("age"), "fair": F.rand(1)}
    monkeypatch.setattr(trial, "_risk", lambda model, valid, features, name: valid.select("patient_id", order[model].alias(name)))
    monkeypatch.setattr(trial, "FOREST_GRID", [{"name": n} for n in order])
    assert trial.tuned_forest(rows, rows, ["age"]) == "good"


def test_reloaded_classifiers_learn_a_clear_rule(spark, tmp_path):
    rows = made_up_trial(spark, 800).select("patient_id", "age", "nodes", ((F.col("age") > 4)).cast("int").alias("outcome"))
    got = trial.classifier_comparison(rows, str(tmp_path)).toPandas().set_index("model")
    assert set(got.index) == set(trial.classifier_candidates(2)) and (got.accuracy > 0.95).all() and (got.mcc > 0.9).all()
    assert (got.n == trial.split_by_hash(rows, "classifier-comparison", 0.75)[1].count()).all()


def test_unconverged_cox_fit_raises(spark):
    rows = spark.createDataFrame([(float(t), 1, float(-t)) for t in range(1, 9)], "t double, e int, x double")
    with pytest.raises((ValueError, np.linalg.LinAlgError)):
        cox_fit(rows, "t", "e", ["x"], max_iter=5)


@pytest.mark.parametrize("rows_per_chunk", [100_000, 300])
def test_shuffled_feature_loses_its_share(spark, rows_per_chunk):
    rng = np.random.default_rng(5)
    a, noise = rng.normal(size=1200), rng.normal(size=1200)
    y = (a + rng.normal(size=1200) / 3 > 0).astype(int)
    rows = spark.createDataFrame([(i, int(t), float(u), float(v)) for i, (t, u, v) in enumerate(zip(y, a, noise / 10))], "id long, y int, a double, b double")
    got = permutation_importance(rows, "id", "y", ["a", "b"], reps=30, rows_per_chunk=rows_per_chunk).toPandas().set_index("feature")
    area = lambda s: np.mean(np.sign(s[y == 1][:, None] - s[y == 0]) / 2 + 0.5)
    want = np.mean([area(rng.permutation(a) + noise / 10) for _ in range(30)])
    assert got.baseline_auc["a"] == pytest.approx(area(a + noise / 10)) and got.permuted_auc["a"] == pytest.approx(want, abs=0.02)
    assert abs(got.importance["b"]) < 0.02 and np.allclose(got.baseline_auc - got.permuted_auc, got.importance)
