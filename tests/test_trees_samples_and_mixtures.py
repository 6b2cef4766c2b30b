"""Decision tree, per-group samples, mixture selection and concordance intervals against plain Python and NumPy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.operators import mixtures
from sparkwright.plans import cohort_selection, complaints, trial_tree
from sparkwright.plans.cohort import CLUSTER_COVARIATES, cohort
from sparkwright.plans.trial import ENTROPY_FEATURES, trial


def text(v) -> str:
    return "null" if v is None else str(v).lower() if isinstance(v, bool) else str(v)


def tree(rows: list, unused: list[str], path: str = "", depth: int = 0) -> dict:
    events = sum(r["outcome"] for r in rows)
    node = (depth, len(rows), events)
    prediction = int(2 * events > len(rows))
    if events in (0, len(rows)) or not unused:
        return {path: (*node, None, prediction)}

    def entropy(feature: str) -> float:
        total = 0.0
        for value in {r[feature] for r in rows}:
            part = [r["outcome"] for r in rows if r[feature] == value]
            total -= sum(c / len(rows) * math.log2(c / len(part)) for c in Counter(part).values())
        return total

    h = [entropy(f) for f in unused]
    best = next(f for f, x in zip(unused, h) if x <= min(h) + 1e-9)
    found = {path: (*node, best, prediction)}
    for value in {r[best] for r in rows}:
        below = f"{path} / " if path else ""
        found |= tree([r for r in rows if r[best] == value], [f for f in unused if f != best], f"{below}{best}={text(value)}", depth + 1)
    return found


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_tree_matches_recursion(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {r["path"]: tuple(r)[1:] for r in trial_tree.trial_decision_tree(spark, data_dir).collect()}
    assert got == tree(trial(spark, data_dir).collect(), ENTROPY_FEATURES)


def test_review_sample(spark, small_dir):
    got = complaints.complaint_review_sample(spark, small_dir).toPandas()
    want = complaints._complaints(spark, small_dir).where("narrative is not null").toPandas().groupby("product").size()
    assert (got.groupby("product").size() == want.clip(upper=200)).all() and np.allclose(got.groupby("product").weight.sum(), want)


def test_mixture_density_matches_numpy_even_when_nearly_singular():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 3)) * 30
    narrow = mixtures.well_conditioned(np.diag([1.0, 1e-12, 0.0]))
    assert np.linalg.cond(narrow) < mixtures.WORST_CONDITION
    m = mixtures.Mixture(np.array([0.3, 0.7]), rng.normal(size=(2, 3)), np.stack([np.eye(3) * 2, narrow]))
    logs = [[math.log(w) - d @ np.linalg.inv(c) @ d / 2 - np.log(np.linalg.det(2 * np.pi * c)) / 2 for w, d, c in zip(m.weights, r - m.means, m.covariances)] for r in x]
    assert np.allclose(m.log_densities(x), np.logaddexp.reduce(logs, axis=1)) and np.isfinite(m.log_densities(x)).all()
    assert np.allclose(m.with_half().log_densities(x), m.log_densities(x))


def test_mixture_selection(spark, small_dir):
    rows = cohort(spark, small_dir)
    got = cohort_selection.cohort_gmm_selection(spark, small_dir).toPandas()
    x = rows.select(*CLUSTER_COVARIATES).toPandas().dropna().to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    single = mixtures.Mixture(np.ones(1), z.mean(0)[None], np.cov(z.T, bias=True)[None])
    assert got.log_likelihood[0] == pytest.approx(single.log_densities(z).sum()) and (got.patients == len(z)).all()
    assert (got.log_likelihood.diff().dropna() >= -1e-6).all() and got.chosen.sum() == 1
    assert np.allclose(got.bic, (15 * got.k - 1) * np.log(len(z)) - 2 * got.log_likelihood) and got.chosen[got.bic.idxmin()]
    empty = cohort_selection.mixture_selection(rows.limit(0), CLUSTER_COVARIATES).toPandas()
    assert len(empty) == 6 and empty.bic.isna().all() and not empty.chosen.any()
    flat = cohort_selection.mixture_selection(rows.withColumn("bmi", F.lit(20.0)), CLUSTER_COVARIATES, 2).toPandas()
    assert np.isfinite(flat.log_likelihood).all()


def test_concordance_interval(spark):
    rng = np.random.default_rng(9)
    y = (rng.random(800) < 0.3).astype(int)
    p = np.round(rng.normal(size=800) + y, 2)
    rows = spark.createDataFrame([(i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, p))], "patient_id long, label int, risk double")
    r = cohort_selection.concordance_interval(rows).first()
    c = np.mean(np.sign(p[y == 1][:, None] - p[y == 0]) / 2 + 0.5)
    resampled = [np.mean(np.sign(rng.choice(p[y == 1], y.sum())[:, None] - rng.choice(p[y == 0], (1 - y).sum())) / 2 + 0.5) for _ in range(400)]
    assert (r.patients, r.events) == (800, y.sum()) and r.c_index == pytest.approx(c)
    assert abs(r.mean_c_index - c) < (r.hi - r.lo) / 4 and np.allclose([r.lo, r.hi], np.quantile(resampled, [0.05, 0.95]), atol=0.015)
    alone = cohort_selection.concordance_interval(rows.where("label = 1")).first()
    assert tuple(alone) == (y.sum(), y.sum(), None, None, None, None)
