"""Jobs without an exact SQL statement, checked against brute force, closed forms or invariants."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sparkwright.operators.hmm import forward_backward_loglik, viterbi
from sparkwright.operators.survival import cox_fit
from sparkwright.operators.treatment import (
    absolute_risk_reduction, benefit_by_quantile, c_for_benefit, match_pairs,
)
from sparkwright.plans import cohort, findings, trial


def _cox_newton(t, e, x):
    """Efron partial likelihood maximised by Newton steps over all patients (brute force)."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        grad = np.zeros_like(beta)
        hess = np.zeros((len(beta), len(beta)))
        w = np.exp(x @ beta)
        for time in np.unique(t[e == 1]):
            risk = t >= time
            dead = (t == time) & (e == 1)
            d = dead.sum()
            s0, s1, s2 = w[risk].sum(), (w[risk, None] * x[risk]).sum(0), (w[risk, None, None] * np.einsum(
                "ij,ik->ijk", x[risk], x[risk])).sum(0)
            e0, e1, e2 = w[dead].sum(), (w[dead, None] * x[dead]).sum(0), (w[dead, None, None] * np.einsum(
                "ij,ik->ijk", x[dead], x[dead])).sum(0)
            grad += x[dead].sum(0)
            for l in range(d):
                f = l / d
                a0, a1, a2 = s0 - f * e0, s1 - f * e1, s2 - f * e2
                grad -= a1 / a0
                hess += a2 / a0 - np.outer(a1, a1) / a0 ** 2
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-10:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(hess)))


def test_cox_matches_brute_force_newton(spark):
    rng = np.random.default_rng(5)
    n = 120
    x = rng.normal(size=(n, 2))
    t = np.round(rng.exponential(10 * np.exp(-0.5 * x[:, 0]), n)) + 1  # rounded so times tie
    e = (rng.random(n) < 0.7).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"t": t, "e": e, "a": x[:, 0], "b": x[:, 1]}))
    got = cox_fit(df, "t", "e", ["a", "b"]).toPandas().set_index("covariate")
    beta, se = _cox_newton(t, e, x - x.mean(0))
    assert np.allclose(got.loc[["a", "b"], "coef"], beta, atol=1e-6)
    assert np.allclose(got.loc[["a", "b"], "se"], se, atol=1e-6)


def test_holdout_split_counts(spark, odd_dir):
    df = cohort.cohort(spark, odd_dir)
    out = cohort.cohort_holdout_split(spark, odd_dir).join(df.select("patient_id", "event"), "patient_id").toPandas()
    assert len(out) == df.count() and out.patient_id.is_unique
    for _, grp in out.groupby("event"):
        for name, share in (("train", 0.6), ("valid", 0.2), ("test", 0.2)):
            assert abs((grp.split == name).sum() - share * len(grp)) <= 1


def test_stratified_folds_balanced(spark, odd_dir):
    out = trial.trial_stratified_folds(spark, odd_dir).join(
        trial.trial(spark, odd_dir).select("patient_id", "outcome"), "patient_id").toPandas()
    assert set(out.fold) == set(range(5))
    for _, grp in out.groupby("outcome"):
        sizes = grp.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_kmeans_is_a_fixed_point(spark, small_dir):
    assign = cohort.cohort_kmeans(spark, small_dir).toPandas()
    x = cohort.zscored(cohort.cohort(spark, small_dir), cohort.CLUSTER_COVARIATES).toPandas()
    m = x.merge(assign, on="patient_id")
    cols = cohort.CLUSTER_COVARIATES
    centres = m.groupby("cluster")[cols].mean()
    d = np.stack([((m[cols].to_numpy() - centres.loc[k].to_numpy()) ** 2).sum(1) for k in centres.index], 1)
    assert (centres.index.to_numpy()[d.argmin(1)] == m.cluster.to_numpy()).all()
    assert np.allclose(np.sqrt(d.min(1)), m.distance, atol=1e-9)


def test_ridge_path_matches_numpy(spark, small_dir):
    got = cohort.cohort_ridge_path(spark, small_dir).toPandas()
    df = cohort.cohort(spark, small_dir).where("event = 1").dropna(subset=cohort.RIDGE_COVARIATES).toPandas()
    x = np.column_stack([np.ones(len(df))] + [df[c] for c in cohort.RIDGE_COVARIATES])
    y = np.log(df.time_days.to_numpy())
    tr = (df.patient_id % 5 != 0).to_numpy()
    for _, r in got.iterrows():
        w = np.linalg.solve(x[tr].T @ x[tr] + r["lambda"] * np.eye(x.shape[1]), x[tr].T @ y[tr])
        assert math.isclose(r.val_mse, float(np.mean((x[~tr] @ w - y[~tr]) ** 2)), rel_tol=1e-6)
    assert got.chosen.sum() == 1 and got.loc[got.chosen, "val_mse"].iloc[0] == got.val_mse.min()


def test_impute_iterative_fills_every_gap(spark, odd_dir):
    out = cohort.cohort_impute_iterative(spark, odd_dir).toPandas()
    assert len(out) == cohort.cohort(spark, odd_dir).count()
    assert not out[cohort.COVARIATES].isna().any().any()


def test_risk_model_concordance(spark, mid_dir):
    scored = cohort.cohort_risk_model(spark, mid_dir)
    assert cohort.risk_concordance(scored) > 0.6


def test_pca_matches_numpy(spark, small_dir):
    got = findings.findings_pca(spark, small_dir).toPandas().set_index("image_id").sort_index()
    df = findings.scores(spark, small_dir).toPandas().set_index("image_id").sort_index()
    x = df[[f"{f}_pred" for f in findings.FINDINGS]].to_numpy()
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    comps = vecs[:, np.argsort(-vals)[:2]].T
    comps *= np.sign(comps[np.arange(2), np.abs(comps).argmax(1)])[:, None]
    proj = xc @ comps.T
    assert np.allclose(got[["pc1", "pc2"]].to_numpy(), proj, atol=1e-8)
    assert np.allclose(got.mse_2, ((xc - proj @ comps) ** 2).mean(1), atol=1e-10)


def test_platt_scaling_matches_newton(spark, small_dir):
    got = findings.findings_platt_scaling(spark, small_dir).toPandas()
    long = findings.long_scores(findings.scores(spark, small_dir)).toPandas()
    f = findings.FINDINGS[0]
    v = long[(long.split == "valid") & (long.finding == f)]
    x = np.column_stack([np.ones(len(v)), v.p])
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (v.y - p))
    t = long[(long.split == "test") & (long.finding == f)].merge(got[got.finding == f], on=["image_id", "finding"])
    assert np.allclose(t.calibrated, 1 / (1 + np.exp(-(w[0] + w[1] * t.p))), atol=1e-4)


def test_resamples_do_not_depend_on_the_blocks_of_their_draws(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "risk", int(i % 3 == 0), (i * 37 % 50) / 50) for i in range(60)], "image_id long, finding string, y int, p double")
    whole = findings.bootstrap_auc(rows, reps=5, size=60).collect()
    monkeypatch.setattr(findings, "DRAW_BLOCK", 7)
    assert findings.bootstrap_auc(rows, reps=5, size=60).collect() == whole


def test_bootstrap_interval_brackets_auc(spark, mid_dir):
    out = findings.findings_bootstrap_auc(spark, mid_dir).toPandas()
    assert len(out) == len(findings.FINDINGS)
    ok = out.dropna()
    assert ((ok.mean_auc - ok.auc).abs() < 0.05).all()
    assert ((ok.lo <= ok.mean_auc) & (ok.mean_auc <= ok.hi)).all()


def test_absolute_risk_reduction_examples(spark):
    df = spark.createDataFrame([(1, 0.75), (2, 0.04), (3, None)], "patient_id long, risk double")
    a = df.select("patient_id", absolute_risk_reduction(F.col("risk"), 0.5).alias("a")).orderBy("patient_id").collect()
    b = df.select(absolute_risk_reduction(F.col("risk"), 1.2).alias("b")).collect()
    assert math.isclose(a[0]["a"], 0.15, abs_tol=1e-12)
    assert math.isclose(b[1]["b"], -0.0076190476, abs_tol=1e-9)
    assert a[2]["a"] is None


def _made_up_trial(n=301, seed=9):
    """Invented patients with a benefit score, made up for the test."""
    rng = np.random.default_rng(seed)
    return pd.DataFrame({"patient_id": np.arange(n) * 7 + 1, "treated": rng.random(n) < 0.4,
                         "outcome": (rng.random(n) < 0.3).astype(int),
                         "benefit": np.round(rng.normal(0, 0.1, n), 2)})


def test_c_for_benefit_matches_brute_force(spark):
    pdf = _made_up_trial()
    df = spark.createDataFrame(pdf)
    pairs = match_pairs(df, "patient_id", "benefit", "treated", "outcome").toPandas()
    got = c_for_benefit(spark.createDataFrame(pairs)).first()
    m = min(pdf.treated.sum(), (~pdf.treated).sum())
    assert len(pairs) == m
    num = den = 0.0
    for a, b in itertools.combinations(pairs.itertuples(), 2):
        if a.observed == b.observed:
            continue
        den += 1
        hi, lo = (a, b) if a.observed > b.observed else (b, a)
        num += 1.0 if hi.predicted > lo.predicted else 0.5 if hi.predicted == lo.predicted else 0.0
    assert got["pairs"] == den and math.isclose(got["c"], num / den, rel_tol=1e-12)


def test_benefit_deciles_match_pandas(spark):
    pdf = _made_up_trial()
    got = benefit_by_quantile(spark.createDataFrame(pdf), "benefit", "treated", "outcome").toPandas()
    edges = np.quantile(pdf.benefit, [i / 10 for i in range(1, 10)])
    pdf["bin"] = (pdf.benefit.to_numpy()[:, None] > edges[None, :]).sum(1)
    for b, grp in pdf.groupby("bin"):
        row = got[got.bin == b].iloc[0]
        assert row.rows == len(grp)
        obs = grp[~grp.treated].outcome.mean() - grp[grp.treated].outcome.mean()
        assert (pd.isna(row.observed) and pd.isna(obs)) or math.isclose(row.observed, obs, abs_tol=1e-12)
    assert got.bin.isna().sum() == 1 and got[got.bin.isna()].rows.iloc[0] == len(pdf)


def test_smote_balances_with_points_on_segments(spark, small_dir):
    out = trial.trial_smote_oversample(spark, small_dir).toPandas()
    counts = out.outcome.value_counts()
    assert counts.nunique() == 1
    orig = out[~out.synthetic]
    assert orig.patient_id.notna().all() and out[out.synthetic].patient_id.isna().all()
    minority = np.stack(orig[orig.outcome == out[out.synthetic].outcome.iloc[0]].features.to_numpy())
    for f in out[out.synthetic].features.head(20):
        f = np.asarray(f)
        # The point lies between some minority row and another minority row.
        ok = False
        for a in minority:
            for b in minority:
                d = b - a
                if np.allclose(d, 0):
                    continue
                t = np.dot(f - a, d) / np.dot(d, d)
                if -1e-9 <= t <= 1 + 1e-9 and np.allclose(a + t * d, f, atol=1e-7):
                    ok = True
                    break
            if ok:
                break
        assert ok


def test_adaboost_matches_brute_force(spark, small_dir):
    got = trial.trial_adaboost_stumps(spark, small_dir).toPandas()
    df = trial.complete(trial.trial(spark, small_dir)).toPandas()
    x = df[trial.BOOST_FEATURES].to_numpy(float)
    y = np.where(df.outcome == 1, 1.0, -1.0)
    w = np.full(len(y), 1 / len(y))
    for r in range(len(got)):
        best = None
        for d in range(x.shape[1]):
            for b in np.unique(x[:, d]):
                for s in (1, -1):
                    h = np.where(x[:, d] > b, s, -s)
                    e = w[h != y].sum()
                    if best is None or e < best[0] - 1e-12:
                        best = (e, d, b, s)
        e, d, b, s = best
        row = got.iloc[r]
        assert row.feature == trial.BOOST_FEATURES[d] and row.threshold == b and row.sign == s
        assert math.isclose(row.error, e, abs_tol=1e-9)
        beta = 0.5 * math.log((1 - e) / e)
        w = w * np.exp(-beta * y * np.where(x[:, d] > b, s, -s))
        w /= w.sum()


def test_nested_cv_fold_sizes(spark, small_dir):
    out = trial.nested_cv_outcome(spark, small_dir).toPandas().sort_values("fold")
    df = trial.complete(trial.trial(spark, small_dir)).toPandas()
    assert list(out.fold) == [0, 1, 2, 3, 4]
    assert out.n.sum() == len(df) and out.positives.sum() == df.outcome.sum()
    assert out[["accuracy", "precision", "recall", "specificity", "f1"]].apply(lambda c: c.between(0, 1)).all().all()


def test_training_sets_leave_out_their_test_folds_and_balance(spark, small_dir):
    rows = trial.complete(trial.trial(spark, small_dir))
    sets = trial.training_sets(rows).toPandas()
    copies = np.stack(sets.copies)
    assert (copies[:, 0] > 0).all()
    for o in range(5):
        inner = np.array([v[o] if v[o] is not None else -1 for v in sets.inner], float)
        for i in (None, *range(5)):
            n = copies[:, trial._set_number(o, i)]
            held_out = (sets.fold == o) | (False if i is None else inner == i)
            assert ((n == 0) == held_out).all()
            per_outcome = pd.Series(n).groupby(sets.outcome.to_numpy()).agg(["sum", "max"])
            assert per_outcome["sum"].nunique() == 1 and per_outcome["max"].min() == 1


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000])
def test_order_does_not_depend_on_buckets(spark, rows_per_bucket):
    from sparkwright.functions.columns import hash_unit
    from sparkwright.operators.ordering import drawn_row_number, running_totals
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame({"id": np.arange(150), "g": rng.integers(0, 3, 150), "v": rng.integers(-9, 9, 150) / 4, "n": 1})
    df = spark.createDataFrame(pdf)
    got = running_totals(df, ["g"], "v", ["n"], rows_per_bucket=rows_per_bucket).toPandas()
    for r in got.itertuples():
        assert r.cum_n == ((pdf.g == r.g) & (pdf.v <= r.v)).sum()
    ranked = drawn_row_number(df.withColumn("u", hash_unit(1, "id")), F.col("u"), "id", ["g"], rows_per_bucket=rows_per_bucket).toPandas()
    assert (ranked["rank"] == ranked.groupby("g").u.rank() - 1).all()


def test_odds_ratio_and_counterfactual_agree(spark, small_dir):
    orow = trial.trial_treatment_odds_ratio(spark, small_dir).first()
    cf = trial.trial_counterfactual_risk(spark, small_dir).toPandas()
    arr = trial.trial_absolute_risk_reduction(spark, small_dir).toPandas().merge(cf, on="patient_id")
    # With one logistic model the benefit is exactly the risk reduction at a constant odds ratio.
    assert math.isclose(orow["odds_ratio"], math.exp(orow["coef"]))
    assert np.allclose(arr.arr, arr.benefit, atol=1e-9)


def test_hmm_forward_backward_match_path_enumeration():
    rng = np.random.default_rng(1)
    k, a = 2, 3
    start = np.array([0.6, 0.4])
    trans = rng.dirichlet(np.ones(k), size=k)
    emit = rng.dirichlet(np.ones(a), size=k)
    seqs = [[0, 2, 1], [1, 1, 0, 2, 2], [2]]
    width = max(map(len, seqs))
    codes = np.zeros((len(seqs), width), dtype=int)
    for i, s in enumerate(seqs):
        codes[i, : len(s)] = s
    f, b = forward_backward_loglik(codes, np.array(list(map(len, seqs))), start, trans, emit)
    for i, s in enumerate(seqs):
        total = 0.0
        for path in itertools.product(range(k), repeat=len(s)):
            p = start[path[0]] * emit[path[0], s[0]]
            for t in range(1, len(s)):
                p *= trans[path[t - 1], path[t]] * emit[path[t], s[t]]
            total += p
        assert math.isclose(f[i], math.log(total), rel_tol=1e-10)
        assert math.isclose(b[i], math.log(total), rel_tol=1e-10)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_treatment_effect_evaluation_bounds(spark, request, which):
    out = trial.treatment_effect_evaluation(spark, request.getfixturevalue(which)).toPandas()
    assert out.patient_id.is_unique and out.benefit.between(-1, 1).all()


def test_viterbi_matches_path_enumeration():
    rng = np.random.default_rng(2)
    k, a = 3, 4
    start = rng.dirichlet(np.ones(k))
    trans = rng.dirichlet(np.ones(k), size=k)
    emit = rng.dirichlet(np.ones(a), size=k)
    seqs = [[0, 3, 1, 2], [2, 2], [1, 0, 3, 3, 0], [3]]
    width = max(map(len, seqs))
    codes = np.zeros((len(seqs), width), dtype=int)
    for i, s in enumerate(seqs):
        codes[i, : len(s)] = s
    paths, lp = viterbi(codes, np.array(list(map(len, seqs))), start, trans, emit)
    for i, s in enumerate(seqs):
        best, best_p = None, -1.0
        for path in itertools.product(range(k), repeat=len(s)):
            p = start[path[0]] * emit[path[0], s[0]]
            for t in range(1, len(s)):
                p *= trans[path[t - 1], path[t]] * emit[path[t], s[t]]
            if p > best_p:
                best, best_p = path, p
        assert list(paths[i]) == list(best) and math.isclose(lp[i], math.log(best_p), rel_tol=1e-10)
