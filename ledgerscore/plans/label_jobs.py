"""Jobs that score wallets from given cluster labels, apart from clustering.

The labels table holds, per earlier run, each wallet's algorithm, cluster and
behaviour proxy. Exact repeats are counted once: rows that agree on
(algorithm, userWallet) are copies, so one row is kept per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions import score as S
from ledgerscore.operators import reports as R
from ledgerscore.operators import scoring as SG
from ledgerscore.plans.feature_jobs import features_of
from ledgerscore.session import job_dir, use_utc
from ledgerscore.sources.scores import write_scores_by_algorithm
from ledgerscore.sources.tables import LABELS_TABLE, read_table

GROUPS = ("algorithm",)


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return (
        read_table(spark, tables_dir, LABELS_TABLE)
        .select("algorithm", "userWallet", "cluster", "behavior_proxy")
        .dropDuplicates(["algorithm", "userWallet"])
    )


def score_clip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled proxy clamped to [0, 1000] and truncated to an integer."""
    return labels(spark, tables_dir).select(
        "userWallet", "algorithm", "behavior_proxy", S.clip_score(F.col("behavior_proxy")).alias("clipped")
    )


def score_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clipped scores placed into ten half-open 100-point buckets."""
    clipped = score_clip(spark, tables_dir).withColumnRenamed("clipped", "score")
    bucket = S.score_bucket(F.col("score"))
    return clipped.select(
        "userWallet", "algorithm", "score", bucket.alias("bucket"), S.bucket_label(bucket).alias("score_range")
    )


def cluster_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied clusters of each labelling with size and first wallet."""
    return SG.cluster_summary(labels(spark, tables_dir), GROUPS).select(
        "algorithm", "cluster", "wallets", "first_wallet"
    )


def cluster_proxy_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest behaviour proxy of each occupied cluster."""
    return SG.cluster_summary(labels(spark, tables_dir), GROUPS).select(
        "algorithm", "cluster", "min_proxy", "max_proxy"
    )


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal score bands handed to occupied clusters in first-wallet order."""
    summary = SG.cluster_summary(labels(spark, tables_dir), GROUPS)
    return SG.score_bands(summary, GROUPS).select("algorithm", "cluster", "n_clusters", "band", "low", "high")


def score_in_band(spark: SparkSession, tables_dir: str, algorithm: str = "dbscan") -> DataFrame:
    """Scores of one algorithm's labelled wallets inside their cluster bands."""
    one = labels(spark, tables_dir).where(F.col("algorithm") == algorithm).drop("algorithm")
    return SG.score_in_band(one).select("userWallet", "cluster", "behavior_proxy", "band", "credit_score")


def scores_from_labels(spark: SparkSession, tables_dir: str, band_order: str = "first_wallet") -> DataFrame:
    return SG.score_in_band(labels(spark, tables_dir), GROUPS, band_order).select(
        "algorithm", "userWallet", "credit_score", "cluster"
    )


def credit_scores_given_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for every algorithm of the labels table, each exported as a CSV
    folder; returns the scores."""
    scores = scores_from_labels(spark, tables_dir)
    return write_scores_by_algorithm(scores, job_dir(spark, tables_dir, "scores_given_labels"))


def credit_scores_proxy_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with bands handed out by cluster mean proxy, so clusters that
    behave better get higher bands."""
    return scores_from_labels(spark, tables_dir, band_order="proxy")


def cluster_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cluster: size, first wallet, band, edges, proxy range and
    the range of resulting scores."""
    lab = labels(spark, tables_dir)
    scores = SG.score_in_band(lab, GROUPS)
    return SG.band_summary(lab, scores, GROUPS)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets per 100-point bucket of the K-means scores, empty buckets included."""
    scores = scores_from_labels(spark, tables_dir).where(F.col("algorithm") == "kmeans")
    return R.score_histogram(scores)


def score_histogram_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets per 100-point bucket for each algorithm."""
    return R.score_histogram(scores_from_labels(spark, tables_dir), GROUPS)


def scores_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five scored wallets of each algorithm in wallet order."""
    return R.scores_head(scores_from_labels(spark, tables_dir), GROUPS)


def scores_by_algorithm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wallet's three algorithm scores side by side, with their spread."""
    return R.scores_side_by_side(scores_from_labels(spark, tables_dir))


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score deciles per algorithm."""
    return R.score_quantiles(scores_from_labels(spark, tables_dir), GROUPS)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled cluster: size, wallets with features, mean feature vector
    and mean proxy."""
    return SG.cluster_profile(labels(spark, tables_dir), features_of(spark, tables_dir), GROUPS)
