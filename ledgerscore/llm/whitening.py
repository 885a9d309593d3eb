"""Whitening of embeddings on their leading principal directions, by Jacobi-Davidson.

Components are rounded down to a lattice (``floor(scale * c)``), so counts, sums and
deviations are exact whole numbers. The covariance is that of the distinct lattice
vectors and is never built: a pass over the data returns its products with a few
columns, each vector centred before it is multiplied.

The eigenvectors come from a growing search space. A round takes the best vectors of
the space (Rayleigh-Ritz) and extends it by corrections, which a few steps of MINRES
find on the space orthogonal to all found so far; the corrections of a round share
their passes. A vector is locked once its residual is at the rounding error of double
precision, and later ones stay orthogonal to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.operators.moments import summed_statistics
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

BLOCK_BYTES = 4_000_000
EPSILON = float(np.finfo(np.float64).eps)
SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """Directions to keep, lattice points per unit, and the search: MINRES steps of a
    correction, corrections of a round and columns of the search space at most, both
    in multiples of ``components``."""

    components: int = 4
    scale: float = 256.0
    steps: int = 3
    corrections: int = 2
    space: int = 20
    seed: int = 3


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of ``new`` without its parts inside ``against``."""
    for _ in range(2):
        for q in against:
            new = new - q @ (q.T @ new)
        new = np.linalg.qr(new)[0]
    return new


def minres(product: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int, enough: float = 0.3) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``b``, in lockstep.
    Stops after ``steps`` products, or when all residuals have shrunk to ``enough``."""
    divided = lambda x, by: x / np.where(by > 0, by, 1)
    norm = np.linalg.norm(b, axis=0)
    v, v_old, w, w_old, x = divided(b, norm), 0 * b, 0 * b, 0 * b, 0 * b
    cos, cos_old = np.ones(len(norm)), np.ones(len(norm))
    sin, sin_old, beta, left = 0 * norm, 0 * norm, 0 * norm, norm
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        rest = image - alpha * v - beta * v_old
        beta_new = np.linalg.norm(rest, axis=0)
        # The new column of the tridiagonal matrix after the last two rotations.
        pivot = cos * alpha - cos_old * sin * beta
        above, top = sin * alpha + cos_old * cos * beta, sin_old * beta
        size = np.hypot(pivot, beta_new)
        cos_old, sin_old, cos, sin = cos, sin, divided(pivot, size), divided(beta_new, size)
        w, w_old = np.where(size > 0, divided(v - top * w_old - above * w, size), 0), w
        x = x + cos * left * w
        left = -sin * left
        if (np.abs(left) <= enough * norm).all():
            break
        v, v_old, beta = divided(rest, beta_new), v, beta_new
    return x


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], dims: int, how: Whitening = Whitening()
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors (columns) of a symmetric
    matrix without negative eigenvalues, known by its products with blocks of columns."""
    wanted = min(how.components, dims)
    start = np.random.default_rng(how.seed).standard_normal((dims, min(dims, 4 * wanted)))
    space, locked, values = _orthonormal(start), np.zeros((dims, 0)), np.zeros(0)
    images = product(space)
    while True:
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = images - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        exact = 8 * dims * EPSILON * max(ritz.max(initial=0), values.max(initial=0))
        whole = space.shape[1] + locked.shape[1] == dims
        done = (np.linalg.norm(residuals, axis=0) <= exact) | whole
        # A larger value that turns up late is locked too; the largest are chosen at the end.
        missing = (np.arange(len(ritz)) < wanted - len(values)) | (ritz > values.min(initial=np.inf) + exact)
        take = np.cumprod(done & missing).astype(bool)
        locked, values = np.hstack([locked, space[:, take]]), np.concatenate([values, ritz[take]])
        if not (missing & ~take).any():
            order = np.argsort(-values)[:wanted]
            return values[order], locked[:, order]
        space, images, residuals, ritz = space[:, ~take], images[:, ~take], residuals[:, ~take], ritz[~take]
        if space.shape[1] > how.space * wanted:
            space, images = space[:, : how.space * wanted // 2], images[:, : how.space * wanted // 2]
        m = min(how.corrections * wanted, len(ritz), dims - locked.shape[1] - space.shape[1])
        near, shift = space[:, :m], ritz[:m]

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - locked @ (locked.T @ t)
            return t - near * (near * t).sum(axis=0)

        more = minres(lambda t: projected(product(t) - shift * t), -projected(residuals[:, :m]), how.steps)
        more = _orthonormal(more, locked, space)
        space, images = np.hstack([space, more]), np.hstack([images, product(more)])


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` in whole numbers: 64-bit where its squares fit, else unbounded."""
    most = max(n * int(np.abs(x).max(initial=0)), *map(abs, sums)) if len(x) else 0
    kind = np.int64 if 4 * most * most * len(sums) < 1 << 63 else object
    return x.astype(kind) * n - np.array(sums, kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lattice vectors of one length, many to a row."""
    for batch in batches:
        if batch.num_rows:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            step = max(1, BLOCK_BYTES // (8 * x.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[at : at + step].tobytes() for at in range(0, len(x), step)], pa.binary())], names=["block"]
            )


def _whitened(vectors: DataFrame, dims: int, folder: str, how: Whitening) -> DataFrame:
    blocks = written(vectors.select("x").distinct().mapInArrow(_blocks, "block binary"), folder).persist()
    matrices = lambda pdf: (np.frombuffer(b, np.int64).reshape(-1, dims) for b in pdf["block"])

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums = 0, [0] * dims
        for pdf in batches:
            for x in matrices(pdf):
                safe = int(np.abs(x).max()) * len(x) < 1 << 62
                sums = [a + int(b) for a, b in zip(sums, x.sum(axis=0, dtype=np.int64 if safe else object), strict=True)]
                n += len(x)
        yield pd.DataFrame({"n": [n], "sums": [[str(s) for s in sums]]})

    parts = blocks.coalesce(2000).mapInPandas(totals, "n long, sums array<string>").collect()
    n, sums = sum(p.n for p in parts), [sum(map(int, column)) for column in zip(*(p.sums for p in parts), strict=True)]

    def over_blocks(term: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
        """The mean over the fit list of a statistic of centred vectors."""
        fold = lambda pdf: sum(term(_deviations(x, n, sums).astype(np.float64) / n).ravel() for x in matrices(pdf))
        return summed_statistics(blocks, fold, size) / n

    def product(columns: np.ndarray) -> np.ndarray:
        return over_blocks(lambda x: x.T @ (x @ columns), columns.size).reshape(columns.shape)

    trace = float(over_blocks(lambda x: np.array([(x * x).sum()]), 1)[0])
    values, directions = leading_eigenvectors(product, dims, how) if trace > 0 else (np.zeros(0), np.zeros((dims, 0)))
    real = values > 8 * dims * EPSILON * trace
    values, directions = values[real], directions[:, real] / np.sqrt(values[real])
    k = len(values)
    spread = over_blocks(lambda x: (x @ directions).T @ (x @ directions), k * k).reshape(k, k) if k else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(k)).max(initial=0))
    blocks.unpersist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _deviations(batch["x"].flatten().to_numpy().reshape(batch.num_rows, dims), n, sums)
            square = [s if s < 1 << 63 else None for s in (x * x).sum(axis=1).tolist()]
            repeat = np.repeat(np.arange(len(x)), k)
            columns = [
                batch["vec_id"].take(pa.array(repeat)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeat), n)),
                pa.array(square, pa.int64()).take(pa.array(repeat)),
                pa.array((x.astype(np.float64) / n @ directions).ravel()),
                pa.array(np.tile(values / trace if k else values, len(x))),
                pa.array(np.full(len(repeat), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])

    return vectors.select("vec_id", "x").mapInArrow(run, SCHEMA)


def whitened_vectors(vectors: DataFrame, how: Whitening = Whitening()) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: one row
    per row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) and
    component, numbered from 1 by falling variance.

    ``n`` is the number of distinct lattice vectors, ``deviation`` the squared distance
    from their mean times ``n`` squared (null beyond 64 bits), ``whitened`` the centred
    vector's coordinate over its standard deviation, ``explained`` the component's share
    of the variance, ``identity_error`` the largest entry of the whitened covariance
    minus the identity.

    Rows whose vector is null, empty, or has a null or non-finite entry are left out.
    Vectors of different lengths are whitened apart. Components without variance are left
    out, so equal vectors alone return nothing. Repeated rows count once in the fit and
    are each returned."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    lattice = lambda c: F.floor(c * how.scale)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("e"))
    rows = rows.where((F.size("e") > 0) & F.forall("e", finite)).select("vec_id", F.transform("e", lattice).alias("x"))
    rows = written(rows, f"{folder}/points")
    out = spark.createDataFrame([], SCHEMA)
    for (dims,) in rows.select(F.size("x")).distinct().collect():
        out = out.unionByName(_whitened(rows.where(F.size("x") == dims), dims, f"{folder}/distinct-{dims}", how))
    return out


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four leading directions."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
