"""A scoring model that is fitted once, saved, and applied to wallets without refitting.

Refitting moves cluster centres and bands, so scores of different days would not
compare. The model keeps everything that a score depends on besides the wallet's own
features: scaling bounds, cluster centres, and each cluster's band and proxy range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions import score as S
from ledgerscore.operators import kmeans as KM
from ledgerscore.operators import scaling as SC
from ledgerscore.operators import scoring as SG
from ledgerscore.session import checkpoint
from ledgerscore.sources.tables import read_current, write_next_version

WALLET = "userWallet"
MODEL_SCHEMA = (
    "features array<string>, lows array<double>, highs array<double>, "
    "clusters array<struct<cluster: int, band: int, min_proxy: double, max_proxy: double, centre: array<double>>>"
)


@dataclass(frozen=True)
class Cluster:
    """An occupied cluster: its number, band, range of behaviour proxies and centre."""

    cluster: int
    band: int
    min_proxy: float
    max_proxy: float
    centre: tuple[float, ...]


@dataclass(frozen=True)
class ScoreModel:
    bounds: SC.Bounds
    clusters: tuple[Cluster, ...]


def fit_score_model(features: DataFrame, n_clusters: int = config.JOB_CLUSTERS) -> ScoreModel:
    """Fit K-means on the wallets' features and hand out the score bands."""
    proxied = checkpoint(SG.with_behavior_proxy(features))
    bounds = SC.fit_bounds(proxied)
    scaled = checkpoint(SC.minmax_scale(proxied, bounds=bounds, keep=(WALLET, "behavior_proxy")))
    fitted = KM.kmeans(scaled, k=n_clusters)
    if not fitted.runs:
        raise ValueError("a scoring model needs at least one wallet")
    labels = fitted.labels.select(WALLET, "cluster").join(scaled.select(WALLET, "behavior_proxy"), WALLET)
    bands = SG.score_bands(SG.cluster_summary(labels)).orderBy("cluster").collect()
    clusters = (Cluster(b.cluster, b.band, b.min_proxy, b.max_proxy, tuple(fitted.centres[b.cluster])) for b in bands)
    return ScoreModel(bounds, tuple(clusters))


def save_score_model(spark: SparkSession, model: ScoreModel, path: str) -> None:
    """Write the model as the next version of the table at ``path``."""
    b = model.bounds
    clusters = [(c.cluster, c.band, c.min_proxy, c.max_proxy, list(c.centre)) for c in model.clusters]
    row = (list(b.names), list(b.lows), list(b.highs), clusters)
    write_next_version(spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1), path)


def load_score_model(spark: SparkSession, path: str) -> ScoreModel:
    """The newest model saved at ``path``."""
    table = read_current(spark, path)
    if table is None:
        raise FileNotFoundError(f"no scoring model is saved at {path}")
    row = table.first()
    clusters = (Cluster(c.cluster, c.band, c.min_proxy, c.max_proxy, tuple(c.centre)) for c in row.clusters)
    return ScoreModel(SC.Bounds(tuple(row.features), tuple(row.lows), tuple(row.highs)), tuple(clusters))


def apply_score_model(model: ScoreModel, features: DataFrame) -> DataFrame:
    """``userWallet, credit_score, cluster, scaled, centre`` of every wallet.

    A wallet joins the nearest centre (ties to the lowest number). Its behaviour proxy,
    clamped to the cluster's saved range, places it in the band. One narrow projection:
    scores of other wallets play no part."""
    dims = len(model.bounds.names)
    scaled = SC.minmax_scale(SG.with_behavior_proxy(features), model.bounds.names, model.bounds, keep=(WALLET, "behavior_proxy"))
    nearest, _ = KM.nearest(dims, [c.centre for c in model.clusters])
    saved = F.array(*[
        F.struct(
            F.lit(c.cluster).alias("cluster"), F.lit(c.band).alias("band"), F.lit(c.min_proxy).alias("low"),
            F.lit(c.max_proxy).alias("high"), F.array(*[F.lit(x) for x in c.centre]).alias("centre"),
        )
        for c in model.clusters
    ])
    placed = scaled.withColumn("_nearest", nearest).withColumn("_own", saved[F.col("_nearest")])
    low, high, proxy = F.col("_own.low"), F.col("_own.high"), F.col("behavior_proxy")
    t = F.when(high == low, F.lit(0.5)).otherwise(F.least(F.greatest((proxy - low) / (high - low), F.lit(0.0)), F.lit(1.0)))
    return placed.select(
        WALLET, S.band_score(F.col("_own.band"), t, F.lit(len(model.clusters))).alias("credit_score"),
        F.col("_own.cluster").alias("cluster"), "scaled", F.col("_own.centre").alias("centre"),
    )
