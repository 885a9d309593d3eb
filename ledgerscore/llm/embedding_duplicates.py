"""Near-duplicate embeddings by random-hyperplane sign hashing, with every link
confirmed by its exact cosine.

A vector's sketch holds the signs of its projections on 512 random hyperplanes. A
table hashes it to some of these signs; vectors that share a hash in any table meet.
The number of signs in a hash grows with the logarithm of the number of vectors, so
buckets keep their size, and the number of tables follows from the recall asked for.

Only sketches are dealt to the tables. Where two of them differ in so few signs that
the vectors may be near, the vectors are fetched and compared in double precision.

Equal vectors count as one with a weight. Buckets are cut into tiles and compared
tile by tile, so no task holds a whole bucket; a pair that meets in several tables
is compared in the first of them. A tile pair returns link counts and a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.operators.components import component_roots
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)


SIGNS = 512
MEETING = ["dims", "bucket_table", "bucket", "tile_a", "tile_b"]


@dataclass(frozen=True)
class SignHashing:
    """Least cosine of a link, the share of links at that cosine that may be
    missed, vectors expected in a bucket by chance, and vectors per tile."""

    cosine: float = 0.9
    missed: float = 0.001
    bucket: int = 256
    tile: int = 1024
    seed: int = 7

    def planes(self, vectors: int) -> int:
        return max(4, min(30, math.ceil(math.log2(max(2, vectors) / self.bucket))))

    def tables(self, vectors: int) -> int:
        """The fewest tables that miss no more than the allowed share, over all numbers
        of signs in which two sketches at the least cosine may differ."""
        differ, turn = np.arange(SIGNS + 1), math.acos(self.cosine) / math.pi
        ways = np.array([math.lgamma(SIGNS + 1) - math.lgamma(d + 1) - math.lgamma(SIGNS - d + 1) for d in differ])
        chance = np.exp(ways + differ * math.log(turn) + (SIGNS - differ) * math.log(1 - turn))
        apart = 1 - np.prod([np.maximum(SIGNS - differ - k, 0) / (SIGNS - k) for k in range(self.planes(vectors))], axis=0)
        tables = 1
        while chance @ apart**tables > self.missed:
            tables += 1
        return tables

    def most_different(self) -> int:
        """Signs in which sketches of linked vectors differ at most: five standard
        deviations above the mean at the least cosine."""
        turn = math.acos(self.cosine) / math.pi
        return math.ceil(SIGNS * turn + 5 * math.sqrt(SIGNS * turn * (1 - turn)))

    def positions(self, vectors: int) -> np.ndarray:
        """The signs that make up the hash of each table."""
        rng = np.random.default_rng(self.seed)
        return np.array([rng.permutation(SIGNS)[: self.planes(vectors)] for _ in range(self.tables(vectors))])


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 as bytes of doubles; null where there is no
    direction: null, empty, zero, or with a null or non-finite component."""
    for batch in batches:
        out = []
        for v in batch["embedding"].to_pylist():
            x = np.array([np.nan if c is None else c for c in v or []], np.float64)
            top = np.abs(x).max() if len(x) and np.isfinite(x).all() else 0.0
            out.append((x / top / np.linalg.norm(x / top)).tobytes() if top > 0 else None)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(out, pa.binary())], names=["vec_id", "unit"])


def _sketches(how: SignHashing):
    """Add the sketch of each unit vector, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            units = batch["unit"].to_pylist()
            sketches = np.empty(len(units), object)
            sizes = np.array([len(u) // 8 for u in units])
            for dims in np.unique(sizes):
                if dims not in normals:
                    normals = {dims: np.random.default_rng(how.seed).standard_normal((dims, SIGNS))}
                rows = np.flatnonzero(sizes == dims)
                x = np.frombuffer(b"".join(units[r] for r in rows), np.float64).reshape(-1, dims)
                sketches[rows] = [signs.tobytes() for signs in np.packbits(x @ normals[dims] > 0, axis=1)]
            columns = [batch["node"], batch["weight"], batch["unit"], pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "weight", "unit", "dims", "sketch"])

    return run


def _tiles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Row numbers of the two tiles that meet, and whether they are one tile."""
    first, second = rows["tile_a"][0].as_py(), rows["tile_b"][0].as_py()
    side = rows["tile"].to_numpy() == first
    a = np.flatnonzero(side)
    return (a, a, True) if first == second else (a, np.flatnonzero(~side), False)


def _first_meetings(near: np.ndarray, a: np.ndarray, b: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Clear the pairs of sketches that agree in the signs of an earlier table."""
    for start in range(0, len(a), 64):
        i, j = np.nonzero(near[start : start + 64])
        i += start
        differ = a[i] ^ b[j]
        for mask in masks:
            if not len(i):
                break
            new = (differ & mask).any(axis=1)
            near[i[~new], j[~new]] = False
            i, j, differ = i[new], j[new], differ[new]
    return near


def _candidates(how: SignHashing, masks: np.ndarray):
    """The members of two tiles that have a near sketch in the other tile, in a pair
    that meets here first."""
    limit = how.most_different()

    def run(rows: pa.Table) -> pa.Table:
        a, b, same = _tiles(rows)
        x = _matrix(rows["sketch"], np.uint64, SIGNS // 64)
        differ = np.zeros((len(a), len(b)), np.uint16)
        for word in x.T:
            differ += np.bitwise_count(word[a][:, None] ^ word[b][None, :])
        near = differ <= limit
        if same:
            np.fill_diagonal(near, False)
        near = _first_meetings(near, x[a], x[b], masks[: rows["bucket_table"][0].as_py()])
        found = np.union1d(a[near.any(axis=1)], b[near.any(axis=0)])
        return rows.select([*MEETING, "tile", "node", "vector"]).take(pa.array(found, pa.int64()))

    return run


def _compare(how: SignHashing, masks: np.ndarray):
    """Links between the two tiles of a group (or inside one): rows ``u, v, links``
    with the link count of ``u``, or a link ``u, v`` of the spanning forest."""

    def run(rows: pa.Table) -> pa.Table:
        a, b, same = _tiles(rows)
        ids, weight = rows["node"].to_numpy(), rows["weight"].to_numpy()
        x = _matrix(rows["unit"], np.float64, rows["dims"][0].as_py())
        sketch = _matrix(rows["sketch"], np.uint64, SIGNS // 64)
        counts = np.zeros(len(x), np.int64)
        links: list[tuple[int, int]] = []
        near = x[a] @ x[b].T >= how.cosine
        if same:
            np.fill_diagonal(near, False)
        near = _first_meetings(near, sketch[a], sketch[b], masks[: rows["bucket_table"][0].as_py()])
        counts[a] += near @ weight[b]
        if not same:
            counts[b] += weight[a] @ near
        # Breadth-first search gives one link per vector that is reached.
        left = np.ones(len(b), bool)
        todo = set(np.flatnonzero(near.any(axis=1)))
        while todo:
            queue = [todo.pop()]
            if same:
                left[queue[0]] = False
            while queue:
                i = queue.pop()
                for k in np.flatnonzero(near[i] & left):
                    left[k] = False
                    links.append((ids[a[i]], ids[b[k]]))
                    if same:
                        more = [k] if k in todo else []
                    else:
                        more = [r for r in np.flatnonzero(near[:, k]) if r in todo]
                        links.extend((ids[a[r]], ids[b[k]]) for r in more)
                    todo.difference_update(more)
                    queue.extend(more)
        found = np.flatnonzero(counts)
        u = np.concatenate([ids[found], np.array([x for x, _ in links], np.int64)])
        v = pa.array([None] * len(found) + [int(y) for _, y in links], pa.int64())
        n = np.concatenate([counts[found], np.zeros(len(links), np.int64)])
        return pa.table({"u": pa.array(u, pa.int64()), "v": v, "links": pa.array(n, pa.int64())})

    return run


def near_duplicate_vectors(vectors: DataFrame, how: SignHashing = SignHashing()) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id``, ``embedding``; other columns are ignored).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the least
    vec_id reachable over links, ``kept`` marks that row. Vectors without a direction
    (null, empty, zero, or with a null or non-finite component) link with nothing, and
    vectors of different lengths never link. Rows without vec_id count as partners and
    are kept only when nothing they link with has an id. Repeated rows are copies;
    different vectors under one vec_id share their links."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = written(rows.mapInArrow(_unit_vectors, "vec_id long, unit binary"), f"{folder}/units")
    nodes = rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    nodes = nodes.where("node is not null").select("node", "weight", "unit")
    nodes = nodes.mapInArrow(_sketches(how), "node long, weight long, unit binary, dims int, sketch binary")
    nodes = written(nodes.withColumn("vector", F.xxhash64("unit")), f"{folder}/nodes")
    found = written(_links(nodes, how, folder), f"{folder}/links")
    roots = component_roots(found.where("v is not null").select("u", "v"))
    counts = found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    placed = nodes.join(roots, "node", "left").join(counts, "node", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "node").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(placed, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(nodes: DataFrame, how: SignHashing, folder: str) -> DataFrame:
    """Link counts and spanning links of every pair of tiles that meets."""
    positions = how.positions(nodes.count())
    signs = np.zeros((len(positions), SIGNS), bool)
    np.put_along_axis(signs, positions, True, axis=1)
    masks = np.packbits(signs, axis=1).view(np.uint64)

    @F.arrow_udf("array<long>")
    def buckets(sketches: pa.Array) -> pa.Array:
        signs = np.unpackbits(_matrix(sketches, np.uint8, SIGNS // 8), axis=1)
        powers = 1 << np.arange(positions.shape[1], dtype=np.int64)
        keys = np.stack([signs[:, of_table] @ powers for of_table in positions], axis=1)
        return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, len(positions), dtype=np.int32), keys.ravel())

    bucket = ["dims", "bucket_table", "bucket"]
    members = nodes.select("node", "vector", "dims", "sketch", F.posexplode(buckets("sketch")).alias("bucket_table", "bucket"))
    # Few buckets need more than one tile. Their sizes are a table, so Spark knows how large it is.
    large = members.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / how.tile).cast("int").alias("tiles")).where("tiles > 1")
    tiled = members.join(written(large, f"{folder}/large"), bucket, "left").fillna(1, ["tiles"])
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    # A tile meets every tile of its bucket, itself included, once.
    met = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with")
    met = tiled.select("node", "vector", "sketch", *bucket, "tile", met).select(
        "*", F.least("tile", "with").alias("tile_a"), F.greatest("tile", "with").alias("tile_b")
    )
    keys = "dims int, bucket_table int, bucket long, tile_a int, tile_b int"
    near = met.repartition(*MEETING).groupBy(*MEETING).applyInArrow(_candidates(how, masks), f"{keys}, tile int, node long, vector long")
    near = written(near, f"{folder}/candidates").join(nodes.drop("dims"), ["node", "vector"])
    return near.repartition(*MEETING).groupBy(*MEETING).applyInArrow(_compare(how, masks), "u long, v long, links long")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
