"""Gaussian mixtures: exact log-likelihoods, and fits that never lose to a smaller mixture."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.linear import summed

#: While a covariance's condition number reaches this, its diagonal grows by RIDGE.
WORST_CONDITION = math.exp(16) / 3
RIDGE = 0.001
#: Fits start on so many rows and end when a step gains less than GAIN per row.
START_ROWS = 50_000
GAIN = 1e-5


def well_conditioned(covariance: np.ndarray) -> np.ndarray:
    """The covariance with its diagonal raised until it can be inverted safely."""
    covariance = covariance.copy()
    while not np.linalg.cond(covariance) < WORST_CONDITION:
        covariance += RIDGE * np.eye(len(covariance))
    return covariance


@dataclass
class Mixture:
    """Weights, means and covariances of normal distributions."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def log_parts(self, x: np.ndarray) -> np.ndarray:
        """ln of what each component (rows) adds to the density of each row of ``x`` (columns)."""
        parts = []
        for weight, mean, covariance in zip(self.weights, self.means, self.covariances):
            lower = np.linalg.cholesky(covariance)
            scaled = np.linalg.solve(lower, (x - mean).T)
            parts.append(np.log(weight) - (scaled**2).sum(axis=0) / 2 - np.log(np.diag(lower)).sum() - len(mean) * np.log(2 * np.pi) / 2)
        return np.stack(parts)

    def log_densities(self, x: np.ndarray) -> np.ndarray:
        """ln p(x) of each row, with the largest part taken out of the sum so that none underflows."""
        return np.logaddexp.reduce(self.log_parts(x), axis=0)

    def moments(self, x: np.ndarray) -> np.ndarray:
        """Log-likelihood of the rows, then each component's share of them: number, sums and sums of products."""
        parts = self.log_parts(x)
        total = np.logaddexp.reduce(parts, axis=0)
        shares = np.exp(parts - total)
        products = np.einsum("kn,ni,nj->kij", shares, x, x, optimize=True)
        return np.concatenate([[total.sum()], shares.sum(axis=1), (shares @ x).ravel(), products.ravel()])

    def moved(self, moments: np.ndarray) -> Mixture:
        """The mixture of highest likelihood given each component's share of the rows."""
        k, d = self.means.shape
        sizes = np.maximum(moments[1:1 + k], 1e-9)
        means = moments[1 + k:1 + k + k * d].reshape(k, d) / sizes[:, None]
        products = moments[1 + k + k * d:].reshape(k, d, d) / sizes[:, None, None]
        return Mixture(sizes / sizes.sum(), means, np.stack([well_conditioned(p - np.outer(m, m)) for p, m in zip(products, means)]))

    def with_half(self) -> Mixture:
        """The same distribution with its heaviest component split in two equal ones."""
        i = int(self.weights.argmax())
        weights = np.append(self.weights, self.weights[i] / 2)
        weights[i] /= 2
        return Mixture(weights, np.vstack([self.means, self.means[i:i + 1]]), np.concatenate([self.covariances, self.covariances[i:i + 1]]))


def _climb(mixture: Mixture, moments: Callable[[Mixture], np.ndarray], rows: int, most: int) -> tuple[Mixture, float]:
    """Expectation-maximisation steps until one gains less than ``GAIN`` per row."""
    found = moments(mixture)
    for _ in range(most):
        after = mixture.moved(found)
        sums = moments(after)
        if sums[0] <= found[0]:
            break
        gain, mixture, found = sums[0] - found[0], after, sums
        if gain < GAIN * rows:
            break
    return mixture, float(found[0])


def fit_mixtures(rows: DataFrame, cols: list[str], most: int, seed: int = 5) -> list[tuple[Mixture, float]]:
    """The mixture and log-likelihood for each number of components from 1 to ``most``.

    One component has the mean and population covariance of the rows. Larger fits settle on a bounded sample
    first and then take steps over all rows. One that ends below the next smaller mixture is replaced by that
    mixture with a component split in two.
    """
    data, d = rows.select(*cols).cache(), len(cols)
    n = data.count()
    sample = data.orderBy(F.xxhash64(*cols), *cols).limit(START_ROWS).toPandas().to_numpy(float)
    over_all = lambda m: summed(data, 1 + len(m.weights) * (1 + d + d * d), lambda batch: m.moments(batch[cols].to_numpy(float)))
    single = Mixture(np.ones(1), np.zeros((1, d)), np.eye(d)[None])
    single = single.moved(over_all(single))
    found = [(single, float(over_all(single)[0]))]
    rng = np.random.default_rng(seed)
    for k in range(2, most + 1):
        start = Mixture(np.full(k, 1 / k), sample[rng.integers(len(sample), size=k)], np.repeat(single.covariances, k, axis=0))
        settled, _ = _climb(start, lambda m: m.moments(sample), len(sample), 500)
        mixture, score = _climb(settled, over_all, n, 100)
        found.append((mixture, score) if score >= found[-1][1] else (found[-1][0].with_half(), found[-1][1]))
    data.unpersist()
    return found
