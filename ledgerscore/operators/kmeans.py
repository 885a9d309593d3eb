"""K-means with seeded restarts, all starts advancing together.

Every start gets its own k-means++ seeding (D^2-weighted draws, made with
exponential keys ``-ln(u) / D^2`` so that one aggregate picks the next centre
of every start at once) and then Lloyd iterations. One pass over the cached
vectors serves all starts: an Arrow batch kernel assigns each wallet to the
nearest centre of every start and folds counts, coordinate sums and costs,
which Spark sums exactly (see ``moments``). A start stops when its centres
are the means of their own members, which makes both laws exact: every centre
is the mean of its cluster and every wallet is at its nearest centre.

The kept start has the least cost (sum of squared distances to own centres),
ties to the lower start. Only k x 18 numbers per start reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.operators.moments import blocks, fit_frame, squared_distances, summed_statistics, uniform

ship_with_tasks(__name__)

WALLET = "userWallet"



@dataclass
class KMeansRun:
    start: int
    centres: list[list[float]]
    cost: float
    iterations: int


@dataclass
class KMeansResult:
    labels: DataFrame
    runs: list[KMeansRun]
    chosen: int

    @property
    def centres(self) -> list[list[float]]:
        return self.runs[self.chosen].centres


def _sq_dist(dims: int, centre: Sequence[float]) -> Column:
    total = None
    for j in range(dims):
        diff = F.col(f"s{j}") - F.lit(float(centre[j]))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(dims: int, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties go to the
    lower index, so wallets with equal vectors share a label."""
    best = F.array_min(
        F.array(*[F.struct(_sq_dist(dims, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)])
    )
    return best["i"].cast("int"), best["d"]


def _seed_step(data: DataFrame, dims: int, chosen: list[np.ndarray], seeds: list[int], step: int) -> list[np.ndarray]:
    """Draw the next k-means++ centre of every start."""

    def kernel(batches):
        best = {}
        for x, h in ((x, np.frombuffer(h, np.int64)) for pdf in batches for x, h in zip(blocks(pdf, dims), pdf["h"])):
            for s, seed in enumerate(seeds):
                u = uniform(h, seed * 1_000_003 + step)
                if step == 0:
                    key = -np.log(u)
                else:
                    d2 = squared_distances(x, chosen[s]).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                i = int(np.argmin(key))
                cand = (float(key[i]), int(h[i]), x[i].tolist())
                if np.isfinite(cand[0]) and (s not in best or cand[:2] < best[s][:2]):
                    best[s] = cand
        yield pd.DataFrame(
            {
                "start": pd.Series(list(best.keys()), dtype="int32"),
                "key": [b[0] for b in best.values()],
                "h": pd.Series([b[1] for b in best.values()], dtype="int64"),
                "vec": [b[2] for b in best.values()],
            }
        )

    candidates = data.mapInPandas(kernel, "start int, key double, h long, vec array<double>")
    rows = candidates.groupBy("start").agg(F.min(F.struct("key", "h", "vec")).alias("b")).collect()
    picked = {r["start"]: np.array(r["b"]["vec"]) for r in rows}
    return [
        np.vstack([chosen[s], picked[s][None, :]]) if step else picked[s][None, :]
        for s in range(len(seeds))
    ]


def assigned(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(starts, n) index of the nearest centre of each start, ties to the lower index.

    One matrix product gives all squared distances up to rounding, less the wallet's own
    square; wallets for which rounding could decide are measured feature by feature."""
    starts, k, dims = centres.shape
    flat = centres.reshape(-1, dims)
    squares = (flat * flat).sum(axis=1)
    d2 = (-2 * flat) @ x.T
    d2 += squares[:, None]
    d2 = d2.reshape(starts, k, -1)
    doubt = 1e-14 * (dims + 8) * (np.square(x).sum(axis=1).max() + squares.max())
    out = np.empty((starts, len(x)), dtype=np.int64)
    for s in range(starts):
        least = d2[s].min(axis=0)
        close = d2[s] <= least + doubt
        out[s] = close.argmax(axis=0)
        if np.count_nonzero(close) > len(x):
            unsure = np.flatnonzero(np.count_nonzero(close, axis=0) > 1)
            out[s, unsure] = np.argmin(squared_distances(x[unsure], centres[s]), axis=1)
    return out


def _lloyd_statistics(data: DataFrame, dims: int, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Member counts (starts, k) and coordinate sums (starts, k, dims) of the assignment."""
    starts, k, _ = centres.shape

    def fold(pdf: pd.DataFrame) -> np.ndarray:
        out = np.zeros((dims + 1, starts * k))
        for x in blocks(pdf, dims):
            idx = assigned(x, centres)
            for s in range(starts):
                own = slice(s * k, (s + 1) * k)
                out[0, own] += np.bincount(idx[s], minlength=k)
                for j in range(dims):
                    out[j + 1, own] += np.bincount(idx[s], weights=x[:, j], minlength=k)
        return out.ravel()

    flat = summed_statistics(data, fold, (dims + 1) * starts * k).reshape(dims + 1, starts, k)
    return flat[0], np.moveaxis(flat[1:], 0, -1)


def _costs(data: DataFrame, dims: int, centres: np.ndarray) -> list[float]:
    """Per start: the sum of squared distances to the nearest centres."""

    def fold(pdf: pd.DataFrame) -> np.ndarray:
        return sum(np.array([squared_distances(x, c).min(axis=1).sum() for c in centres]) for x in blocks(pdf, dims))

    return summed_statistics(data, fold, len(centres)).tolist()


def distinct_vectors(data: DataFrame, dims: int) -> int:
    return data.select(*[f"s{j}" for j in range(dims)]).distinct().count()


def fit_kmeans(
    data: DataFrame,
    k: int,
    seeds: Sequence[int],
    dims: int,
    tolerance: float = 1e-7,
) -> list[KMeansRun]:
    """Fit one K-means per seed over the prepared ``fit_frame`` rows.

    A start ends when no coordinate of a centre is further than ``tolerance`` from its
    members' mean; it keeps the centres that its last assignment and cost used."""
    seeds = list(seeds)
    centres: list[np.ndarray] = []
    for step in range(k):
        centres = _seed_step(data, dims, centres, seeds, step)
    active = set(range(len(seeds)))
    iterations = [0] * len(seeds)
    while active:
        order = sorted(active)
        stats = _lloyd_statistics(data, dims, np.stack([centres[s] for s in order]))
        for s, counts, sums in zip(order, *stats):
            iterations[s] += 1
            means = centres[s].copy()
            filled = counts > 0
            means[filled] = sums[filled] / counts[filled][:, None]
            if np.abs(means - centres[s]).max() <= tolerance:
                active.discard(s)
            else:
                centres[s] = means
    costs = _costs(data, dims, np.stack(centres))
    return [KMeansRun(i, centres[i].tolist(), costs[i], iterations[i]) for i in range(len(seeds))]


def kmeans(
    scaled: DataFrame,
    k: int = config.JOB_CLUSTERS,
    starts: int = config.KMEANS_STARTS,
    seed: int = config.SEED,
    dims: int = len(config.CLUSTER_FEATURES),
) -> KMeansResult:
    """Best-of-``starts`` K-means over scaled wallets (columns s0..s{dims-1}).

    k is capped at the number of distinct vectors. Start ``i`` is seeded with
    ``seed + i``.
    """
    data = fit_frame(scaled, dims)
    distinct = distinct_vectors(scaled, dims)
    if distinct == 0:
        data.unpersist()
        empty = scaled.select(
            WALLET, F.lit(0).alias("cluster"), F.array(*[F.col(f"s{j}") for j in range(dims)]).alias("scaled"),
            F.array(*[F.col(f"s{j}") for j in range(dims)]).alias("centre"),
        )
        return KMeansResult(labels=empty, runs=[], chosen=-1)
    k = max(1, min(k, distinct))
    runs = fit_kmeans(data, k, [seed + i for i in range(starts)], dims)
    data.unpersist()
    chosen = min(range(len(runs)), key=lambda i: (runs[i].cost, i))
    centres = runs[chosen].centres
    idx, _ = nearest(dims, centres)
    centre_of = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    labels = scaled.select(
        WALLET, idx.alias("cluster"), F.array(*[F.col(f"s{j}") for j in range(dims)]).alias("scaled")
    ).withColumn("centre", centre_of[F.col("cluster")])
    return KMeansResult(labels=labels, runs=runs, chosen=chosen)
