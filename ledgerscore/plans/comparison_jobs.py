"""Jobs that compare credit scores: between runs, between feature lists, and with what
happened to the wallets afterwards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerscore import config
from ledgerscore.functions import score as S
from ledgerscore.functions.time import epoch_to_timestamp
from ledgerscore.operators import features as FT
from ledgerscore.operators import scaling as SC
from ledgerscore.operators import scoring as SG
from ledgerscore.plans import clustering_jobs as CJ
from ledgerscore.plans.feature_jobs import features_of
from ledgerscore.plans.label_jobs import scores_from_labels
from ledgerscore.plans.ledger_jobs import ledger, raw_documents
from ledgerscore.session import checkpoint

WALLET = "userWallet"


def compare_runs(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """Two runs' scores (``algorithm, userWallet, cluster, credit_score``) side by side.

    Cluster numbers mean nothing across runs. ``matched_cluster`` is the earlier cluster that
    held most of the fresh cluster's wallets (the lowest number on ties); noise stays -1."""
    both = checkpoint(
        previous.select("algorithm", WALLET, F.col("cluster").alias("previous_cluster"), F.col("credit_score").alias("previous_score"))
        .join(fresh.select("algorithm", WALLET, "cluster", "credit_score"), ["algorithm", WALLET], "full")
    )
    shared = both.where((F.col("previous_cluster") != -1) & (F.col("cluster") != -1))
    matches = (
        shared.groupBy("algorithm", "cluster", "previous_cluster").count()
        .groupBy("algorithm", "cluster")
        .agg(F.max(F.struct("count", -F.col("previous_cluster")))["col2"].alias("_best"))
        .select("algorithm", "cluster", (-F.col("_best")).alias("_match"))
    )
    matched = F.when(F.col("cluster") == -1, F.lit(-1)).otherwise(F.col("_match"))
    in_both = F.col("previous_cluster").isNotNull() & F.col("cluster").isNotNull()
    return both.join(matches, ["algorithm", "cluster"], "left").withColumn("matched_cluster", matched).select(
        "algorithm", WALLET, "previous_cluster", "cluster", "matched_cluster",
        F.when(in_both, ~F.col("previous_cluster").eqNullSafe(F.col("matched_cluster"))).alias("cluster_changed"),
        "previous_score", "credit_score", (F.col("credit_score") - F.col("previous_score")).alias("score_change"),
    )


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet and algorithm: change of cluster and score between the labelled run and
    a fresh run over the ledger."""
    fresh = CJ.all_scores(CJ.scaled_of(spark, tables_dir))
    return compare_runs(scores_from_labels(spark, tables_dir), fresh)


def _without(*dropped: str) -> tuple[str, ...]:
    return tuple(f for f in config.CLUSTER_FEATURES if f not in dropped)


def _of_action(action: str) -> list[str]:
    return [f"{action}_{s}" for s in ("total_amount_usd", "num_actions", "frequency_days", "last_action_age_days")]


FEATURE_SETS = {
    "all": config.CLUSTER_FEATURES,
    "no_activity": _without("total_transactions", "wallet_age_days", "num_unique_assets"),
    "no_deposit": _without(*_of_action("deposit")),
    "no_borrow": _without(*_of_action("borrow")),
    "no_repay": _without(*_of_action("repay")),
    "no_repay_ratio": _without("repay_to_borrow_ratio_usd"),
    "no_liquidation": _without("liquidationcall_num_actions", "liquidation_ratio"),
}


def credit_scores_feature_sets(
    spark: SparkSession,
    tables_dir: str,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    algorithm: str = "kmeans",
    n_clusters: int = config.DEFAULT_CLUSTERS,
) -> DataFrame:
    """Wallets scored on each named list of features, with the change from their score on
    all clustering features. An unknown or non-numeric feature is an error."""
    features = features_of(spark, tables_dir)
    numeric = {f.name for f in features.schema if isinstance(f.dataType, NumericType)}
    unknown = sorted({f for names in feature_sets.values() for f in names} - numeric)
    if unknown:
        raise ValueError(f"not numeric wallet features: {', '.join(unknown)}")
    proxied = checkpoint(SG.with_behavior_proxy(features))

    def scored(names: Sequence[str]) -> DataFrame:
        scaled = checkpoint(SC.minmax_scale(proxied, names, keep=(WALLET, "behavior_proxy")))
        return checkpoint(CJ.score_scaled(scaled, algorithm, n_clusters, len(names)))

    full = scored(config.CLUSTER_FEATURES)
    base = full.select(WALLET, F.col("credit_score").alias("_base"))
    out = None
    for name, names in feature_sets.items():
        scores = full if tuple(names) == config.CLUSTER_FEATURES else scored(names)
        part = scores.withColumn("feature_set", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.join(base, WALLET).select(
        "feature_set", WALLET, "cluster", "credit_score", (F.col("credit_score") - F.col("_base")).alias("score_change")
    )


def score_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2023-05-01 00:00:00") -> DataFrame:
    """Do scores predict trouble? Wallets are scored from their transactions before ``cutoff``
    (UTC); each 100-point bucket then shows how many were liquidated from then on."""
    instant = F.lit(cutoff).cast("timestamp")
    past = FT.wallet_features(ledger(spark, tables_dir).where(F.col("ts") < instant), cutoff)
    scores = CJ.all_scores(CJ.scaled_wallets(past))
    later = (
        raw_documents(spark, tables_dir)
        .where((F.col("action") == "liquidationcall") & (epoch_to_timestamp(F.col("timestamp")) >= instant))
        .select(WALLET, F.lit(1).alias("_hit")).distinct()
    )
    counts = (
        scores.join(later, WALLET, "left")
        .groupBy("algorithm", S.score_bucket(F.col("credit_score"), include_max=True).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("wallets"), F.count("_hit").alias("liquidated"))
    )
    grid = spark.range(1).select(F.explode(F.array(*map(F.lit, config.ALGORITHMS))).alias("algorithm")).select(
        "algorithm", F.explode(F.sequence(F.lit(0), F.lit(config.BUCKETS - 1))).alias("bucket")
    )
    return grid.join(counts, ["algorithm", "bucket"], "left").select(
        "algorithm", "bucket", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("wallets", "liquidated")],
        F.try_divide("liquidated", "wallets").alias("liquidation_rate"),
    )
