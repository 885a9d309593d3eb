"""Gaussian mixture clustering by EM, as Spark jobs.

Full covariance matrices with a small ridge (``reg_covar``) added to every
diagonal, so zero-filled feature blocks never make a component singular.
Components start from a single seeded K-means labelling; then each EM
iteration is one pass: an Arrow batch kernel computes every wallet's
component responsibilities under the current parameters (log densities via
Cholesky factors) and folds them into per-component weights, first and second
moments and the log-likelihood, which Spark sums exactly (see ``moments``).
The Spark driver updates only the k means and 18 x 18 covariances. EM stops
when the mean log-likelihood gains less than ``tol``; each wallet's label is its most likely component.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgerscore import config
from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.operators.moments import blocks, fit_frame, matrix, squared_distances, summed_statistics
from ledgerscore.operators.kmeans import distinct_vectors, fit_kmeans

ship_with_tasks(__name__)

WALLET = "userWallet"
_EPS = 10 * np.finfo(np.float64).eps


@dataclass
class Mixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def precision_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Upper factors P_k with P_k P_k^T = inverse covariance, and log det P_k."""
        k, d = self.means.shape
        factors = np.empty((k, d, d))
        logdet = np.empty(k)
        for i in range(k):
            cov = self.covariances[i]
            lower = np.linalg.cholesky(cov)
            factors[i] = np.linalg.inv(lower).T
            logdet[i] = np.log(np.diag(factors[i])).sum()
        return factors, logdet


@dataclass
class MixtureResult:
    """``labels``: userWallet, cluster (most likely component), probability
    (ARRAY<DOUBLE> over components)."""

    labels: DataFrame
    model: Mixture
    iterations: int
    converged: bool
    lower_bound: float


def _log_resp(x: np.ndarray, weights, means, factors, logdet) -> tuple[np.ndarray, np.ndarray]:
    """Log responsibilities (n, k) and per-row log-likelihood (n)."""
    n, d = x.shape
    k = means.shape[0]
    logp = np.empty((n, k))
    for i in range(k):
        y = (x - means[i]) @ factors[i]
        logp[:, i] = -0.5 * (d * np.log(2 * np.pi) + (y * y).sum(axis=1)) + logdet[i]
    logp += np.log(weights)[None, :]
    top = logp.max(axis=1, keepdims=True)
    lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
    return logp - lse[:, None], lse


def _moments(data: DataFrame, dims: int, model: Mixture | None, labels_of=None, k: int = 0):
    """Summed responsibilities, first and second moments, log-likelihood.
    With ``labels_of`` the responsibilities are the given hard labels."""
    if model is not None:
        k = model.means.shape[0]
        factors, logdet = model.precision_factors()
        weights, means = model.weights, model.means
    size = k + k * dims + k * dims * dims + 1

    def fold(pdf: pd.DataFrame) -> np.ndarray:
        return sum(folded(x) for x in blocks(pdf, dims))

    def folded(x: np.ndarray) -> np.ndarray:
        if model is None:
            resp = np.zeros((len(x), k))
            resp[np.arange(len(x)), labels_of(x)] = 1.0
            ll = 0.0
        else:
            log_resp, lse = _log_resp(x, weights, means, factors, logdet)
            resp = np.exp(log_resp)
            ll = float(lse.sum())
        nk = resp.sum(axis=0)
        sk = resp.T @ x
        qk = np.stack([(x * resp[:, i][:, None]).T @ x for i in range(k)])
        return np.concatenate([nk, sk.ravel(), qk.ravel(), [ll]])

    flat = summed_statistics(data, fold, size)
    nk = flat[:k]
    sk = flat[k : k + k * dims].reshape(k, dims)
    qk = flat[k + k * dims : -1].reshape(k, dims, dims)
    return nk, sk, qk, float(flat[-1])


def _m_step(nk, sk, qk, n: float, reg: float) -> Mixture:
    nk = nk + _EPS
    means = sk / nk[:, None]
    d = means.shape[1]
    covs = qk / nk[:, None, None] - np.einsum("ki,kj->kij", means, means)
    covs = 0.5 * (covs + np.transpose(covs, (0, 2, 1))) + reg * np.eye(d)[None, :, :]
    for i in range(covs.shape[0]):
        w, v = np.linalg.eigh(covs[i])
        if w.min() < reg:
            covs[i] = (v * np.maximum(w, reg)) @ v.T
    return Mixture(weights=nk / max(n, _EPS), means=means, covariances=covs)


def gaussian_mixture(
    scaled: DataFrame,
    k: int = config.JOB_CLUSTERS,
    seed: int = config.SEED,
    dims: int = len(config.CLUSTER_FEATURES),
    tol: float = 1e-3,
    reg_covar: float = 1e-6,
) -> MixtureResult:
    data = fit_frame(scaled, dims)
    n = scaled.count()
    if n == 0:
        data.unpersist()
        empty = Mixture(np.ones(1), np.zeros((1, dims)), np.eye(dims)[None, :, :])
        return MixtureResult(labels=_label(scaled, dims, empty), model=empty, iterations=0, converged=True, lower_bound=0.0)
    k = max(1, min(k, distinct_vectors(scaled, dims)))
    start = fit_kmeans(data, k, [seed], dims)[0]
    centres = np.array(start.centres)

    def nearest_centre(x: np.ndarray) -> np.ndarray:
        return np.argmin(squared_distances(x, centres), axis=1)

    nk, sk, qk, _ = _moments(data, dims, None, labels_of=nearest_centre, k=k)
    model = _m_step(nk, sk, qk, n, reg_covar)
    lower = -np.inf
    converged = False
    iterations = 0
    while not converged:
        iterations += 1
        nk, sk, qk, ll = _moments(data, dims, model)
        bound = ll / max(n, 1)
        model = _m_step(nk, sk, qk, n, reg_covar)
        if abs(bound - lower) < tol:
            converged = True
        lower = bound
    data.unpersist()
    labels = _label(scaled, dims, model)
    return MixtureResult(labels=labels, model=model, iterations=iterations, converged=converged, lower_bound=lower)


def _label(scaled: DataFrame, dims: int, model: Mixture) -> DataFrame:
    factors, logdet = model.precision_factors()
    weights, means = model.weights, model.means
    cols = [WALLET, *[f"s{j}" for j in range(dims)]]

    def kernel(batches):
        for pdf in batches:
            x = matrix(pdf, dims)
            log_resp, _ = _log_resp(x, weights, means, factors, logdet)
            resp = np.exp(log_resp)
            yield pd.DataFrame(
                {
                    WALLET: pdf[WALLET].to_numpy(),
                    "cluster": np.argmax(log_resp, axis=1).astype(np.int32),
                    "probability": list(resp),
                }
            )

    return scaled.select(*cols).mapInPandas(kernel, "userWallet string, cluster int, probability array<double>")
