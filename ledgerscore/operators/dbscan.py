"""Exact density clustering (DBSCAN) as Spark jobs.

Rules: Euclidean distance, radius inclusive, a point counts as its own
neighbour and wallets with equal vectors count separately; a core wallet has at
least ``min_points`` neighbours; clusters are the connected groups of core
wallets, numbered 0, 1, ... in order of their least wallet; a non-core wallet
with a core neighbour joins the lowest-numbered such cluster; the rest is noise
(-1). The result is unique.

Plan (grid cells as in Gan and Tao, SIGMOD 2015):

1. Wallets with equal vectors collapse into one weighted point. Points fall into
   grid cells so small that all members of a cell are neighbours.
2. A cell that weighs ``min_points`` is all core without distance work. Only
   points of lighter cells, of which a cell has few, count their neighbours.
3. Core points of a cell are connected. One point per cell stands for it: links
   among these connect most cells, whatever the number of points. Cells that are
   still apart, and whose boxes come within the radius, compare their points.
4. Non-core points look for the lowest cluster number among core points in reach.

Points first meet a fixed number of others, the anchors. Where points are dense that
already finds ``min_points`` neighbours, and connects the cells; only points and cells
that it leaves open meet all others in reach. So distance work grows with the points,
not with their square, while few points lie apart.

Whatever has to meet meets in ``_meet``: points are dealt into rings around two
pivot points, only neighbouring rings are compared (triangle inequality), and
crowded rings are cut into hashed tiles, so each comparison is a bounded batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.operators.components import component_roots
from ledgerscore.operators.ledger import broadcast_if_small
from ledgerscore.operators.ordering import dense_rank_within
from ledgerscore.session import checkpoint

ship_with_tasks(__name__)

WALLET = "userWallet"
# Distances round in the last digits: cells are this much smaller, rings this much wider.
SLACK = 1e-9
# Exact counts take so many tiles at once: each point is sent to every tile in reach, so
# larger ones keep the shuffle small.
COUNTED_TILES = 16
# Cells of a tile where pairs of cells are returned, not only links or counts.
PAIRED_TILE = 512


@dataclass(frozen=True)
class DensityParams:
    radius: float = config.DBSCAN_RADIUS
    min_points: int = config.DBSCAN_MIN_POINTS
    tile_size: int = 2048


def _within(xa: np.ndarray, xb: np.ndarray, radius: float, chunk_cells: int = 250_000) -> np.ndarray:
    """Boolean matrix: Euclidean distance <= radius. One matrix product gives all squared
    distances up to rounding; pairs that rounding could decide are measured again by
    summing squared differences feature by feature."""
    out = np.empty((xa.shape[0], xb.shape[0]), dtype=bool)
    if not out.size:
        return out
    norms_a, norms_b = (xa * xa).sum(axis=1), (xb * xb).sum(axis=1)
    doubt = 1e-14 * (xa.shape[1] + 8) * (norms_a.max() + norms_b.max() + radius * radius)
    left = np.column_stack([xa, norms_a - radius * radius, np.ones(len(xa))])
    right = np.ascontiguousarray(np.column_stack([-2 * xb, np.ones(len(xb)), norms_b]).T)
    step = max(1, chunk_cells // len(xb))
    for lo in range(0, len(xa), step):
        over = left[lo : lo + step] @ right
        near = out[lo : lo + step]
        np.less_equal(over, 0, out=near)
        unsure = np.flatnonzero(np.abs(over, out=over) <= doubt)
        if len(unsure):
            i, k = np.divmod(unsure, len(xb))
            d2 = np.zeros(len(i))
            for j in range(xa.shape[1]):
                d2 += (xa[lo + i, j] - xb[k, j]) ** 2
            near[i, k] = np.sqrt(d2) <= radius
    return out


def _vectors(pdf: pd.DataFrame, dims: int, prefix: str = "s") -> np.ndarray:
    return pdf[[f"{prefix}{j}" for j in range(dims)]].to_numpy(dtype=np.float64)


def _columns(dims: int, prefix: str = "s") -> list[str]:
    return [f"{prefix}{j}" for j in range(dims)]


Kernel = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def _meet(queries: DataFrame, data: DataFrame, dims: int, reach: float, tile_size: int, kernel: Kernel, schema: str) -> DataFrame:
    """``kernel(queries, data)`` over batches in which every query meets every data row
    within ``reach`` (and others) exactly once. Both have ``pid`` and ``s0..``."""
    width = reach * (1 + SLACK)
    distance = lambda pivot: "sqrt(" + " + ".join(f"pow({c} - {pivot}, 2)" for c in _columns(dims)) + ")"
    ring = lambda pivot: F.expr(f"floor({distance(pivot)} / {width!r}D)")
    near = lambda pivot: F.explode(F.sequence(ring(pivot) - 1, ring(pivot) + 1))
    asked = queries.select("*", near(0).alias("r0")).select("*", near(1).alias("r1"))
    held = data.select("*", ring(0).alias("r0"), ring(1).alias("r1"))
    rings = ["r0", "r1"]
    tiles = lambda df, name: df.groupBy(*rings).agg(F.ceil(F.count(F.lit(1)) / tile_size).alias(name))
    sizes = broadcast_if_small(tiles(asked, "asked_tiles").join(tiles(held, "held_tiles"), rings))

    def dealt(df: DataFrame, own: str, other: str, side: int) -> DataFrame:
        tile = F.pmod(F.xxhash64("pid"), F.col(f"{own}_tiles"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_tiles") - 1))
        rows = df.join(sizes, rings).select(*df.columns, tile.alias(own), every.alias(other))
        return rows.withColumn("side", F.lit(side))

    both = dealt(asked, "asked", "held", 0).unionByName(dealt(held, "held", "asked", 1), allowMissingColumns=True)

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        asking = pdf["side"].to_numpy() == 0
        return kernel(pdf[asking], pdf[~asking])

    return both.groupBy(*rings, "asked", "held").applyInPandas(compare, schema)


def _meet_anchors(queries: DataFrame, data: DataFrame, number: int, kernel: Kernel, schema: str) -> DataFrame:
    """``kernel(queries, anchors)`` over batches of queries; the anchors are ``number``
    rows of ``data``, the same for all batches."""
    anchors = data.orderBy(F.xxhash64("pid"), "pid").limit(number).toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield kernel(pdf, anchors)

    return queries.mapInPandas(compare, schema)


def _counting(dims: int, radius: float, slice_size: int = 1024) -> Kernel:
    """The weight within the radius of each query."""

    def kernel(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        xa, xb, more = _vectors(asked, dims), _vectors(held, dims), held["weight"].to_numpy(dtype=np.float64) - 1
        repeated = np.flatnonzero(more)
        partial = np.zeros(len(asked), dtype=np.int64)
        for lo in range(0, len(asked), slice_size):
            near = _within(xa[lo : lo + slice_size], xb, radius)
            partial[lo : lo + slice_size] = np.count_nonzero(near, axis=1) + (near[:, repeated] @ more[repeated]).astype(np.int64)
        return pd.DataFrame({"pid": asked["pid"], "partial": partial})

    return kernel


def _linking(dims: int, radius: float) -> Kernel:
    """A spanning forest of the links between queries and data, never all pairs."""

    def kernel(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        near = _within(_vectors(asked, dims), _vectors(held, dims), radius)
        a, b = asked["pid"].to_numpy(), held["pid"].to_numpy()
        left, links = near.any(axis=1), []
        while left.any():
            start = int(np.argmax(left))
            rows, columns = np.zeros(len(a), bool), np.zeros(len(b), bool)
            rows[start] = True
            front = rows
            while front.any():
                new = near[front].any(axis=0) & ~columns
                columns |= new
                front = near[:, new].any(axis=1) & ~rows
                rows |= front
            links += [(a[start], x) for x in (*a[rows], *b[columns]) if x != a[start]]
            left &= ~rows
        return pd.DataFrame(links, columns=["u", "v"], dtype=object)

    return kernel


def _approaching(dims: int, radius: float) -> Kernel:
    """Pairs of cells in different groups whose boxes come within the radius. Cells of the
    ``main`` group only answer; of two others, the pair is found once."""

    def kernel(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        gap2 = np.zeros((len(asked), len(held)))
        for j in range(dims):
            low_a, high_a, low_b, high_b = (x[f"{p}{j}"].to_numpy(dtype=np.float64) for x in (asked, held) for p in ("lo", "hi"))
            gap = np.maximum(low_b[None, :] - high_a[:, None], low_a[:, None] - high_b[None, :])
            gap2 += np.maximum(gap, 0) ** 2
        codes = pd.factorize(pd.concat([asked["root"], held["root"]]), sort=True)[0]
        root_a, root_b = codes[: len(asked), None], codes[None, len(asked) :]
        apart = (root_a < root_b) | held["main"].to_numpy(dtype=bool)[None, :]
        i, k = np.nonzero(apart & (np.sqrt(gap2) <= radius * (1 + SLACK)))
        a, b = ({c: df[c].to_numpy() for c in ("cell", "root", "tiles")} for df in (asked, held))
        return pd.DataFrame({
            "cell_a": a["cell"][i], "cell_b": b["cell"][k], "u": a["root"][i], "v": b["root"][k],
            "tiles_a": a["tiles"][i], "tiles_b": b["tiles"][k],
        })

    return kernel


def _touching(dims: int, radius: float):
    """One link between the groups ``u`` and ``v`` if points of the two cells are in reach."""

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        x, first = _vectors(pdf, dims), pdf["side"].to_numpy() == 0
        return pdf[["u", "v"]].head(int(_within(x[first], x[~first], radius).any()))

    return kernel


def _lowest(dims: int, radius: float) -> Kernel:
    """The lowest cluster number within the radius of each query."""

    def kernel(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        near = _within(_vectors(asked, dims), _vectors(held, dims), radius)
        none = np.iinfo(np.int32).max
        best = np.where(near, held["cluster"].to_numpy(dtype=np.int64)[None, :], none).min(axis=1, initial=none)
        return pd.DataFrame({"pid": asked["pid"].to_numpy()[best < none], "border": best[best < none].astype(np.int32)})

    return kernel


def weighted_points(scaled: DataFrame, dims: int) -> DataFrame:
    """One row per distinct vector: its least wallet (``pid``) and weight."""
    return scaled.groupBy(*_columns(dims)).agg(F.min(WALLET).alias("pid"), F.count(F.lit(1)).alias("weight"))


def grid_cell(dims: int, radius: float) -> Column:
    """The name of a point's cell. Two points of a cell are within the radius."""
    side = radius / dims**0.5 * (1 - SLACK)
    return F.expr("concat_ws(','," + ", ".join(f"floor({c} / {side!r}D)" for c in _columns(dims)) + ")")


def _grouped(cells: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells with their group's ``root`` and whether it is the ``main`` group, the one
    with most cells; and the cells outside it."""
    roots = component_roots(links).withColumnRenamed("node", "pid")
    placed = checkpoint(cells.join(roots, "pid", "left").withColumn("root", F.coalesce("root", "pid")))
    largest = placed.groupBy("root").count().orderBy(F.desc("count"), "root").first()
    placed = placed.withColumn("main", F.col("root") == F.lit(largest["root"] if largest else None))
    return placed, placed.where(~F.col("main"))


def _connected_cells(core: DataFrame, dims: int, params: DensityParams) -> DataFrame:
    """``cell, root`` of every cell with core points (``core``): the least core point of
    the cells that are connected with it."""
    cols = _columns(dims)
    boxes = [f(c).alias(f"{p}{j}") for j, c in enumerate(cols) for f, p in ((F.min, "lo"), (F.max, "hi"))]
    cells = checkpoint(
        core.groupBy("cell")
        .agg(F.min(F.struct("pid", *cols)).alias("one"), F.ceil(F.count(F.lit(1)) / params.tile_size).alias("tiles"), *boxes)
        .select("cell", "one.*", "tiles", *_columns(dims, "lo"), *_columns(dims, "hi"))
    )
    ones = cells.select("pid", *cols)
    linking, link = _linking(dims, params.radius), "u string, v string"
    links = checkpoint(_meet_anchors(ones, ones, params.tile_size, linking, link))
    placed, apart = _grouped(cells, links)
    if cells.count() > params.tile_size and not apart.isEmpty():
        # Links inside the largest group change nothing, so only the other cells look for more.
        more = _meet(apart.select("pid", *cols), ones, dims, params.radius, params.tile_size, linking, link)
        placed, apart = _grouped(cells, links.unionByName(more))
    if apart.isEmpty():
        return placed.select("cell", "root")

    # Points of two cells in reach of each other are at most this far from the cells' ones.
    reach = params.radius * 3
    schema = "cell_a string, cell_b string, u string, v string, tiles_a long, tiles_b long"
    # A batch may return all its pairs, each with four names: smaller tiles bound that.
    tile_size = min(params.tile_size, PAIRED_TILE)
    pairs = checkpoint(_meet(apart, placed, dims, reach, tile_size, _approaching(dims, params.radius), schema))
    if pairs.isEmpty():
        return placed.select("cell", "root")
    tile = lambda tiles: F.pmod(F.xxhash64("pid"), F.col(tiles))
    every = lambda tiles: F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))
    points = core.select("cell", "pid", *cols)
    sides = [
        pairs.join(points.withColumnRenamed("cell", f"cell_{own}"), f"cell_{own}")
        .select("cell_a", "cell_b", "u", "v", *cols, tile(f"tiles_{own}").alias(f"at_{own}"), every(f"tiles_{other}").alias(f"at_{other}"), F.lit(side).alias("side"))
        for side, (own, other) in enumerate((("a", "b"), ("b", "a")))
    ]
    met = sides[0].unionByName(sides[1]).groupBy("cell_a", "cell_b", "at_a", "at_b")
    links = met.applyInPandas(_touching(dims, params.radius), "u string, v string").distinct()
    joined = component_roots(links).select(F.col("node").alias("root"), F.col("root").alias("joined"))
    return placed.select("cell", "root").join(joined, "root", "left").select("cell", F.coalesce("joined", "root").alias("root"))


@dataclass
class DensityResult:
    """Per distinct vector: role and cluster; and the component root and size of each
    core point."""

    points: DataFrame
    components: DataFrame


def density_cluster(scaled: DataFrame, dims: int, params: DensityParams = DensityParams()) -> DensityResult:
    """Run the density clustering over scaled wallets (columns s0..s{dims-1})."""
    cols, near = _columns(dims), (dims, params.radius, params.tile_size)
    points = checkpoint(weighted_points(scaled, dims).withColumn("cell", grid_cell(dims, params.radius)))
    light = points.groupBy("cell").agg(F.sum("weight").alias("weight")).where(F.col("weight") < params.min_points)
    open_points = points.join(light.select("cell"), "cell", "left_semi")
    counting, count = _counting(dims, params.radius), "pid string, partial long"
    few = F.col("partial") < params.min_points
    lonely = checkpoint(_meet_anchors(open_points, points, params.tile_size, counting, count).where(few))
    counts = _meet(open_points.join(lonely.select("pid"), "pid", "left_semi"), points, *near, counting, count)
    thin = counts.groupBy("pid").agg(F.sum("partial").alias("neighbours")).where(F.col("neighbours") < params.min_points)
    points = checkpoint(points.join(thin.select("pid", F.lit(True).alias("thin")), "pid", "left"))

    core = points.where("thin is null")
    rooted = core.select("pid", "weight", "cell").join(_connected_cells(core, dims, params), "cell").drop("cell")
    rooted = checkpoint(rooted)
    sizes = rooted.groupBy("root").agg(F.sum("weight").alias("size"))
    components = checkpoint(rooted.join(dense_rank_within(sizes, [], ["root"], out="cluster"), "root"))

    labelled = points.join(components.select("pid", "cluster"), "pid", "left")
    border = _meet(
        points.where("thin").select("pid", *cols), labelled.where("thin is null").select("pid", "cluster", *cols), *near,
        _lowest(dims, params.radius), "pid string, border int",
    )
    labelled = labelled.join(border.groupBy("pid").agg(F.min("border").alias("border")), "pid", "left")
    role = F.when(F.col("thin").isNull(), "core").when(F.col("border").isNotNull(), "border").otherwise("noise")
    result = labelled.select("pid", *cols, role.alias("role"), F.coalesce("cluster", "border", F.lit(-1)).cast("int").alias("cluster"))
    return DensityResult(points=checkpoint(result), components=components)


def neighbour_counts(scaled: DataFrame, dims: int, params: DensityParams = DensityParams()) -> DataFrame:
    """``userWallet, neighbours``: wallets within the radius of each wallet, itself
    included. Exact counts for all wallets compare all points in reach; clustering does
    not need them."""
    points = checkpoint(weighted_points(scaled, dims))
    counts = _meet(points, points, dims, params.radius, COUNTED_TILES * params.tile_size, _counting(dims, params.radius), "pid string, partial long")
    counts = counts.groupBy("pid").agg(F.sum("partial").alias("neighbours"))
    return scaled.join(points.join(counts, "pid").select(*_columns(dims), "neighbours"), _columns(dims)).select(WALLET, "neighbours")


def wallet_density(scaled: DataFrame, result: DensityResult, dims: int) -> DataFrame:
    """Each wallet with its vector's role and cluster."""
    return scaled.join(result.points.drop("pid"), _columns(dims))


def core_components(scaled: DataFrame, result: DensityResult, dims: int) -> DataFrame:
    """Each core wallet with its component root (least core wallet) and size."""
    cols = _columns(dims)
    comp = result.components.select("pid", "root", "size").join(result.points.select("pid", *cols), "pid")
    return scaled.join(comp.drop("pid"), cols).select(WALLET, "root", F.col("size").cast("bigint"))


def dbscan(
    scaled: DataFrame, dims: int = len(config.CLUSTER_FEATURES), params: DensityParams = DensityParams()
) -> DataFrame:
    """Wallet labels: ``userWallet, cluster`` (-1 for noise), plus role."""
    return wallet_density(scaled, density_cluster(scaled, dims, params), dims)
