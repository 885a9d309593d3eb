"""Reports over score tables: histograms, previews, quantiles, side-by-side
scores and activity counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions import score as S
from ledgerscore.functions.time import month_start

WALLET = "userWallet"


def score_histogram(scores: DataFrame, groups: Sequence[str] = (), include_max: bool = False) -> DataFrame:
    """Wallets per 100-point bucket, ten rows per group (or ten rows in all),
    empty buckets included. A score of exactly 1000 falls in no bucket unless
    ``include_max``, which counts it in the top bucket.

    The bucket grid is made by exploding a fixed 10-element sequence, so there
    is no cross join; the counts are a partial + final aggregate.
    """
    counts = (
        scores.withColumn("bucket", S.score_bucket(F.col("credit_score"), include_max=include_max))
        .where(F.col("bucket").isNotNull())
        .groupBy(*groups, "bucket")
        .agg(F.count(F.lit(1)).alias("wallets"))
    )
    seq = F.explode(F.sequence(F.lit(0), F.lit(config.BUCKETS - 1))).alias("bucket")
    if groups:
        grid = scores.select(*groups).distinct().select(*groups, seq)
    else:
        grid = scores.sparkSession.range(1).select(seq)
    out = grid.join(counts, [*groups, "bucket"], "left").select(
        *groups,
        F.col("bucket").cast("int").alias("bucket"),
        S.bucket_label(F.col("bucket")).alias("score_range"),
        F.coalesce(F.col("wallets"), F.lit(0)).cast("bigint").alias("wallets"),
    )
    return out.orderBy(*groups, "bucket")


def scores_head(scores: DataFrame, groups: Sequence[str] = ("algorithm",), n: int = 5) -> DataFrame:
    """The first ``n`` wallets of each group in wallet order, ranked 1..n.
    The rank filter becomes a per-task top-n before the shuffle."""
    w = Window.partitionBy(*groups).orderBy(WALLET)
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(*groups, F.col("rank").cast("int").alias("rank"), WALLET, "credit_score", "cluster")
    )


def score_quantiles(
    scores: DataFrame, groups: Sequence[str] = ("algorithm",), accuracy: int = 10_000
) -> DataFrame:
    """Approximate deciles of the score per group (rank error about 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per = scores.groupBy(*groups).agg(
        F.percentile_approx("credit_score", qs, accuracy).alias("_scores")
    )
    return per.select(
        *groups,
        F.posexplode("_scores").alias("_i", "score"),
    ).select(*groups, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), F.col("score").cast("int"))


def scores_side_by_side(scores: DataFrame, algorithms: Sequence[str] = config.ALGORITHMS) -> DataFrame:
    """Each wallet's score under each algorithm, and the spread between them."""
    cols = [F.max(F.when(F.col("algorithm") == a, F.col("credit_score"))).alias(f"{a}_score") for a in algorithms]
    wide = scores.groupBy(WALLET).agg(*cols)
    named = [F.col(f"{a}_score") for a in algorithms]
    return wide.withColumn("spread", (F.greatest(*named) - F.least(*named)).cast("int"))


def active_wallets(ledger: DataFrame, actions: Sequence[str] = config.ACTIONS, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct wallets per UTC calendar month and listed action
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (
        ledger.where(F.col("ts").isNotNull() & F.col("action").isin(*actions))
        .groupBy(month_start(F.col("ts")).alias("month"), "action")
        .agg(F.approx_count_distinct(WALLET, rsd).alias("wallets"))
    )
