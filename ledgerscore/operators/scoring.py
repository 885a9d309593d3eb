"""Scores from cluster labels: bands per occupied cluster, linear placement
inside the band by behaviour proxy.

Input labels carry ``userWallet, cluster, behavior_proxy`` plus optional group
columns (``algorithm``), one row per wallet and group. Per-cluster work is an
aggregate with one row per cluster; the wallets then join their cluster's row
(broadcast at run time by adaptive execution while the cluster table is small).
A window partitioned by cluster would instead put a large cluster in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions import score as S
from ledgerscore.operators.features import feature_vector
from ledgerscore.operators.ordering import dense_rank_within

WALLET = "userWallet"
NOISE = -1


def with_behavior_proxy(features: DataFrame) -> DataFrame:
    """Adds the behaviour proxy computed from the zero-filled, unscaled features."""
    return features.withColumn(
        "behavior_proxy",
        S.behavior_proxy(
            F.col("repay_to_borrow_ratio_usd"), F.col("liquidation_ratio"), F.col("deposit_total_amount_usd")
        ),
    )


def cluster_summary(labels: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per occupied cluster (noise excluded): size, first wallet and proxy range."""
    return (
        labels.where(F.col("cluster") != NOISE)
        .groupBy(*groups, "cluster")
        .agg(
            F.count(F.lit(1)).alias("wallets"),
            F.min(WALLET).alias("first_wallet"),
            F.min("behavior_proxy").alias("min_proxy"),
            F.max("behavior_proxy").alias("max_proxy"),
            F.avg("behavior_proxy").alias("mean_proxy"),
        )
    )


def score_bands(
    summary: DataFrame, groups: Sequence[str] = (), band_order: str = "first_wallet"
) -> DataFrame:
    """One band per occupied cluster: 0-based rank by first wallet (or by mean
    proxy, ties by first wallet, with ``band_order="proxy"``), and its edges."""
    if band_order == "first_wallet":
        order = ["first_wallet"]
    elif band_order == "proxy":
        order = ["mean_proxy", "first_wallet"]
    else:
        raise ValueError(f"unknown band order {band_order!r}: use 'first_wallet' or 'proxy'")
    ranked = dense_rank_within(summary, groups, order, out="band")
    counts = summary.groupBy(*groups).agg(F.count(F.lit(1)).cast("int").alias("n_clusters"))
    if not groups:
        ranked, counts = ranked.withColumn("_all", F.lit(0)), counts.withColumn("_all", F.lit(0))
    keys = list(groups) or ["_all"]
    banded = ranked.join(F.broadcast(counts), keys).drop("_all")
    hi = float(config.SCORE_MAX)
    return banded.withColumns(
        {
            "low": F.lit(hi) * F.col("band") / F.col("n_clusters"),
            "high": F.lit(hi) * (F.col("band") + 1) / F.col("n_clusters"),
        }
    )


def score_in_band(
    labels: DataFrame, groups: Sequence[str] = (), band_order: str = "first_wallet"
) -> DataFrame:
    """Each wallet's credit score inside its cluster's band.

    t = 0.5 when the cluster's proxies are all equal, else the proxy's linear
    position in the cluster's range; score = floor(1000 * (band + t) / n),
    clamped to [0, 1000]. Noise, and every wallet when no cluster is occupied,
    scores 0 with a NULL band.
    """
    bands = score_bands(cluster_summary(labels, groups), groups, band_order).select(
        *groups, "cluster", "band", "n_clusters", "min_proxy", "max_proxy"
    )
    joined = labels.join(bands, [*groups, "cluster"], "left")
    pmin, pmax, proxy = F.col("min_proxy"), F.col("max_proxy"), F.col("behavior_proxy")
    t = F.when(pmax == pmin, F.lit(0.5)).otherwise((proxy - pmin) / (pmax - pmin))
    score = F.when(F.col("band").isNull(), F.lit(0)).otherwise(S.band_score(F.col("band"), t, F.col("n_clusters")))
    return joined.select(
        *groups,
        WALLET,
        "cluster",
        "behavior_proxy",
        "band",
        "n_clusters",
        score.cast("int").alias("credit_score"),
    )


def band_summary(labels: DataFrame, scores: DataFrame, groups: Sequence[str] = ("algorithm",)) -> DataFrame:
    """Per occupied cluster: size, first wallet, band and edges, proxy range and
    the range of the resulting scores."""
    summary = cluster_summary(labels, groups)
    bands = score_bands(summary, groups)
    score_range = (
        scores.where(F.col("cluster") != NOISE)
        .groupBy(*groups, "cluster")
        .agg(F.min("credit_score").alias("min_score"), F.max("credit_score").alias("max_score"))
    )
    return bands.join(score_range, [*groups, "cluster"], "left").select(
        *groups, "cluster", "wallets", "first_wallet", "band", "low", "high", "min_proxy", "max_proxy",
        "min_score", "max_score",
    )


def cluster_profile(labels: DataFrame, features: DataFrame, groups: Sequence[str] = ("algorithm",)) -> DataFrame:
    """Per labelled cluster: size, wallets with features, mean unscaled feature
    vector and mean proxy. Each wallet's features join its labels once."""
    feats = features.select(WALLET, feature_vector(features).alias("_vec"), F.lit(True).alias("_matched"))
    joined = labels.join(feats, WALLET, "left")
    n = len(config.CLUSTER_FEATURES)
    aggs = [F.avg(F.col("_vec")[i]).alias(f"_m{i}") for i in range(n)]
    grouped = joined.groupBy(*groups, "cluster").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.count("_matched").alias("matched"),
        F.avg("behavior_proxy").alias("mean_proxy"),
        *aggs,
    )
    return grouped.select(
        *groups,
        "cluster",
        "wallets",
        "matched",
        F.when(F.col("matched") > 0, F.array(*[F.col(f"_m{i}") for i in range(n)])).alias("mean_features"),
        "mean_proxy",
    )
