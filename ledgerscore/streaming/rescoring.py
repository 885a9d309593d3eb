"""Re-scoring after each micro-batch of the feature stream.

The hook runs on the Spark driver after a batch's features are merged: it
scales the current feature table, clusters it and writes that batch's score
table as ``batch=<id>``. A replayed batch overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerscore import config
from ledgerscore.plans.clustering_jobs import score_scaled, scaled_wallets


def rescoring_hook(
    scores_dir: str, algorithm: str = "kmeans", n_clusters: int = config.JOB_CLUSTERS
) -> Callable[[SparkSession, DataFrame, int], None]:
    def rescore(spark: SparkSession, features: DataFrame, batch_id: int) -> None:
        scores = score_scaled(scaled_wallets(features), algorithm, n_clusters)
        scores.write.mode("overwrite").parquet(f"{scores_dir}/batch={batch_id:08d}")

    return rescore


def latest_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """The score table written after the latest micro-batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(scores_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(
        str(s.getPath())
        for s in fs.listStatus(root)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    )
    return spark.read.parquet(done[-1])
