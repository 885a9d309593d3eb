"""Shared machinery of the iterative model fits (K-means, Gaussian mixture).

Each iteration is one pass over the cached wallet vectors: an Arrow batch
kernel folds the rows of a partition into fixed-size sufficient statistics
(counts, sums, cross-products, costs). The per-partition vectors are added
either on the Spark driver with ``math.fsum`` (while partitions x statistics
is small) or by Spark as exact DECIMAL sums; both are independent of the order
in which partial results arrive, so a fixed seed gives bit-identical models.
Only statistics of fixed size (a few thousand numbers per partition or in
total, independent of the number of wallets) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

WALLET = "userWallet"



# Wallets per fit partition: large enough that a small table is one task per
# pass, small enough that a pass over a larger one keeps all cores busy.
ROWS_PER_PARTITION = 20_000


def fit_frame(scaled: DataFrame, dims: int) -> DataFrame:
    """Wallet vectors in a fixed layout: hash-partitioned on the wallet and
    sorted inside each partition, with a 64-bit wallet hash for seeded draws.
    A row is a block of wallets, its numbers packed feature by feature: a fit reads
    them many times, and single values would cost more to hand over than to use.
    Persisted; recomputation after a lost executor rebuilds the same layout.
    The partition count grows with the wallet count, up to the session's
    shuffle partitions."""
    most = int(scaled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scaled.count()
    partitions = max(1, min(most, -(-rows // ROWS_PER_PARTITION)))
    cols = [F.col(f"s{j}").cast("double").alias(f"s{j}") for j in range(dims)]
    laid_out = (
        scaled.select(F.col(WALLET), F.xxhash64(WALLET).alias("h"), *cols)
        .repartition(partitions, WALLET)
        .sortWithinPartitions(WALLET)
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"h": [pdf["h"].to_numpy().tobytes()], "x": [matrix(pdf, dims).tobytes(order="F")]})

    return laid_out.drop(WALLET).mapInPandas(pack, "h binary, x binary").persist()


def blocks(pdf: pd.DataFrame, dims: int) -> Iterator[np.ndarray]:
    """The wallet vectors of each block, one row per wallet."""
    for x in pdf["x"]:
        yield np.frombuffer(x).reshape(dims, -1).T


def matrix(pdf: pd.DataFrame, dims: int) -> np.ndarray:
    return pdf[[f"s{j}" for j in range(dims)]].to_numpy(dtype=np.float64)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """(n, m) squared Euclidean distances, summed feature by feature in order,
    the same arithmetic as the SQL expression used to label wallets."""
    # Laid out by centre, so that the long axis is contiguous.
    d2 = np.zeros((centres.shape[0], x.shape[0]))
    diff = np.empty_like(d2)
    for j in range(x.shape[1]):
        np.subtract(x[:, j][None, :], centres[:, j][:, None], out=diff)
        diff *= diff
        d2 += diff
    return d2.T


def uniform(h: np.ndarray, salt: int) -> np.ndarray:
    """Seeded uniform draws in (0, 1) from 64-bit wallet hashes (SplitMix64)."""
    with np.errstate(over="ignore"):
        z = h.astype(np.int64).view(np.uint64) ^ np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


# Rows are folded in at most this many tasks, so that many vectors reach the driver.
FOLDED_PARTITIONS = 2_000


def summed_statistics(
    data: DataFrame, fold: Callable[[pd.DataFrame], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``fold(batch)`` (a vector of ``size`` numbers) over all rows.

    ``fold`` runs in the tasks on each Arrow batch and folds a partition into one
    vector; the vectors are added with ``math.fsum``, which rounds once, so the total
    does not depend on their order. A statistic that is not finite is an error."""

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                total += fold(pdf)
        yield pd.DataFrame({"v": [total.tobytes()]})

    numbers = data.drop("h")  # hashes would only cost the tasks time
    rows = numbers.coalesce(FOLDED_PARTITIONS).mapInPandas(partials, "v binary").collect()
    vectors = [np.frombuffer(r["v"]).tolist() for r in rows]
    total = np.array([math.fsum(column) for column in zip(*vectors)]) if vectors else np.zeros(size)
    if not np.isfinite(total).all():
        raise ValueError(f"statistics {np.flatnonzero(~np.isfinite(total)).tolist()} of {size} are not finite")
    return total
