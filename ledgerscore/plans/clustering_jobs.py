"""Jobs that cluster wallets on their scaled features and score them.

The feature table is built once per job; scaling fits 2 x 18 bounds; the
scaled table is materialised once and shared by the clusterings that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.operators import dbscan as DB
from ledgerscore.operators import features as FT
from ledgerscore.operators import gmm as GM
from ledgerscore.operators import kmeans as KM
from ledgerscore.operators import reports as R
from ledgerscore.operators import scaling as SC
from ledgerscore.operators import scoring as SG
from ledgerscore.plans.feature_jobs import features_of
from ledgerscore.session import checkpoint, job_dir, use_utc
from ledgerscore.sources.json_ledger import read_ledger_json
from ledgerscore.sources.scores import write_scores_by_algorithm, write_scores_csv

DIMS = len(config.CLUSTER_FEATURES)
WALLET = "userWallet"


def scaled_wallets(features: DataFrame) -> DataFrame:
    """Wallet, proxy, scaled columns s0..s17 and the ``scaled`` array; checkpointed,
    because every clustering reads it many times."""
    # Bounds and scaling both read the features; the ledger is read once for them.
    proxied = checkpoint(SG.with_behavior_proxy(features))
    return checkpoint(SC.minmax_scale(proxied, keep=(WALLET, "behavior_proxy")))


def behavior_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's behaviour proxy from its repay ratio, liquidation ratio
    and deposited USD."""
    return SG.with_behavior_proxy(features_of(spark, tables_dir)).select(WALLET, "behavior_proxy")


def scaled_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_wallets(features_of(spark, tables_dir))


def cluster_labels(
    scaled: DataFrame, algorithm: str, n_clusters: int = config.DEFAULT_CLUSTERS, dims: int = DIMS
) -> DataFrame:
    """``userWallet, cluster`` for one algorithm; any other name is an error."""
    if algorithm == "kmeans":
        return KM.kmeans(scaled, k=n_clusters, dims=dims).labels.select(WALLET, "cluster")
    if algorithm == "dbscan":
        return DB.dbscan(scaled, dims).select(WALLET, "cluster")
    if algorithm == "gmm":
        return GM.gaussian_mixture(scaled, k=n_clusters, dims=dims).labels.select(WALLET, "cluster")
    raise _unknown(algorithm)


def _unknown(algorithm: str) -> ValueError:
    return ValueError(f"no clustering is called {algorithm!r}; known are {', '.join(config.ALGORITHMS)}")


def score_scaled(
    scaled: DataFrame, algorithm: str, n_clusters: int = config.DEFAULT_CLUSTERS, dims: int = DIMS
) -> DataFrame:
    """Cluster and score: ``userWallet, credit_score, cluster``."""
    labels = cluster_labels(scaled, algorithm, n_clusters, dims)
    # Scoring reads the labels three times (cluster ranges, band ranking,
    # placement); they are computed once.
    labelled = scaled.select(WALLET, "behavior_proxy").join(labels, WALLET).persist()
    return SG.score_in_band(labelled).select(WALLET, "credit_score", "cluster")


def credit_scores(
    spark: SparkSession, tables_dir: str, algorithm: str = "kmeans", n_clusters: int = config.DEFAULT_CLUSTERS
) -> DataFrame:
    """Scale the wallet features, cluster with the named algorithm and score
    each wallet 0-1000 within its cluster's band."""
    if algorithm not in config.ALGORITHMS:
        raise _unknown(algorithm)
    return score_scaled(scaled_of(spark, tables_dir), algorithm, n_clusters)


def _exported(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    scores = credit_scores(spark, tables_dir, algorithm, config.JOB_CLUSTERS)
    return write_scores_csv(scores, job_dir(spark, tables_dir, f"scores/{algorithm}"))


def credit_scores_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (10 clusters, 10 seeded starts) scores, exported as CSV."""
    return _exported(spark, tables_dir, "kmeans")


def credit_scores_dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density-clustering scores (radius 0.5, 5 points), exported as CSV."""
    return _exported(spark, tables_dir, "dbscan")


def credit_scores_gmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian-mixture (10 components) scores, exported as CSV."""
    return _exported(spark, tables_dir, "gmm")


def scores_write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The density scores written as a CSV folder and read back."""
    scores = score_scaled(scaled_of(spark, tables_dir), "dbscan")
    return write_scores_csv(scores, job_dir(spark, tables_dir, "scores_csv"))


def cluster_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's K-means label (k = 10, best of 10 starts) and centre."""
    return KM.kmeans(scaled_of(spark, tables_dir)).labels


def kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cost of each of the ten seeded K-means starts and which is kept."""
    result = KM.kmeans(scaled_of(spark, tables_dir))
    rows = [(r.start, float(r.cost), i == result.chosen) for i, r in enumerate(result.runs)]
    return spark.createDataFrame(rows, "start int, cost double, chosen boolean")


def _density(spark: SparkSession, tables_dir: str):
    scaled = scaled_of(spark, tables_dir)
    return scaled, DB.density_cluster(scaled, DIMS)


def cluster_dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's density cluster (radius 0.5, 5 points); noise is -1."""
    scaled, result = _density(spark, tables_dir)
    return DB.wallet_density(scaled, result, DIMS).select(WALLET, "cluster")


def dbscan_neighbour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets within radius 0.5 of each wallet, itself included."""
    return DB.neighbour_counts(scaled_of(spark, tables_dir), DIMS)


def dbscan_point_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core, border or noise role of each wallet."""
    scaled, result = _density(spark, tables_dir)
    return DB.wallet_density(scaled, result, DIMS).select(WALLET, "role")


def dbscan_core_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each core wallet's connected group: its least wallet and size."""
    scaled, result = _density(spark, tables_dir)
    return DB.core_components(scaled, result, DIMS)


def cluster_gmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's most likely component of a 10-component mixture."""
    return GM.gaussian_mixture(scaled_of(spark, tables_dir)).labels.select(WALLET, "cluster")


def gmm_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's probability of belonging to each mixture component."""
    return GM.gaussian_mixture(scaled_of(spark, tables_dir)).labels.select(WALLET, "cluster", "probability")


def score_explain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: scaled features, proxy, density role, cluster, band and score."""
    scaled, result = _density(spark, tables_dir)
    dens = DB.wallet_density(scaled, result, DIMS)
    scored = SG.score_in_band(dens.select(WALLET, "behavior_proxy", "cluster"))
    n_clusters = result.components.select("cluster").distinct().count()
    return dens.select(WALLET, "scaled", "behavior_proxy", "role").join(
        scored.select(WALLET, "cluster", "band", "credit_score"), WALLET
    ).select(
        WALLET, "scaled", "behavior_proxy", "role", "cluster", F.lit(n_clusters).cast("int").alias("n_clusters"),
        "band", "credit_score",
    )


def all_scores(scaled: DataFrame) -> DataFrame:
    """K-means (10), density and mixture (10) scores of the same wallets."""
    parts = [
        score_scaled(scaled, a, config.JOB_CLUSTERS).withColumn("algorithm", F.lit(a)) for a in config.ALGORITHMS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("algorithm", WALLET, "credit_score", "cluster")


def credit_scores_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: ledger to features once, three clusterings and scores,
    one CSV folder per algorithm, the K-means histogram and the previews.

    Outputs are written with overwrite, so a rerun after a stop leaves each
    one complete and written once. Returns the union of the three score tables.
    """
    out_dir = job_dir(spark, tables_dir, "credit_scores_all")
    features = features_of(spark, tables_dir)
    scaled = scaled_wallets(features)
    scores = write_scores_by_algorithm(all_scores(scaled), f"{out_dir}/scores")
    R.score_histogram(scores.where(F.col("algorithm") == "kmeans")).write.mode("overwrite").parquet(
        f"{out_dir}/histogram_kmeans"
    )
    R.scores_head(scores).write.mode("overwrite").parquet(f"{out_dir}/preview")
    return scores


def score_ledger_files(spark: SparkSession, ledger_path: str, out_dir: str, multi_line: bool = True) -> DataFrame:
    """The whole job for JSON ledger files: reads ``ledger_path``, scores its wallets with
    all three algorithms and exports them under ``out_dir``, on any storage.

    Writes ``scored_wallets_<algorithm>`` and ``score_distribution`` (K-means) as CSV
    folders, replacing those of an earlier run. A missing or malformed file fails the job
    before anything is exported. ``multi_line=False`` reads JSON Lines."""
    use_utc(spark)
    features = FT.wallet_features(read_ledger_json(spark, ledger_path, multi_line=multi_line))
    scores = checkpoint(all_scores(scaled_wallets(features)))
    for algorithm in config.ALGORITHMS:
        write_scores_csv(scores.where(F.col("algorithm") == algorithm), f"{out_dir}/scored_wallets_{algorithm}")
    R.score_histogram(scores.where(F.col("algorithm") == "kmeans")).coalesce(1).write.mode("overwrite").csv(
        f"{out_dir}/score_distribution", header=True
    )
    return scores
