"""Scalar expressions of the scoring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscore import config


def behavior_proxy(
    repay_ratio: Column,
    liquidation_ratio: Column,
    deposit_usd: Column,
    repay_weight: float = config.REPAY_WEIGHT,
    liquidation_penalty: float = config.LIQUIDATION_PENALTY,
    deposit_divisor: float = config.DEPOSIT_DIVISOR,
) -> Column:
    """Repayment raises the proxy, liquidation lowers it, deposits add a little."""
    return repay_ratio * F.lit(repay_weight) - liquidation_ratio * F.lit(liquidation_penalty) + deposit_usd / F.lit(
        deposit_divisor
    )


def clip_score(x: Column, low: int = config.SCORE_MIN, high: int = config.SCORE_MAX) -> Column:
    """Clamp to [low, high], then truncate toward zero to an integer."""
    return F.floor(F.least(F.greatest(x, F.lit(float(low))), F.lit(float(high)))).cast("int")


def score_bucket(
    score: Column, width: int = config.BUCKET_WIDTH, buckets: int = config.BUCKETS, include_max: bool = False
) -> Column:
    """Half-open bucket index of a score; NULL outside [0, width * buckets).
    With ``include_max`` the top score (width * buckets) joins the last bucket."""
    top = width * buckets
    bucket = F.when((score >= 0) & (score < top), F.floor(score / F.lit(width)).cast("int"))
    if include_max:
        bucket = F.when(score == top, F.lit(buckets - 1)).otherwise(bucket)
    return bucket


def bucket_label(bucket: Column, width: int = config.BUCKET_WIDTH) -> Column:
    """'<low>-<high>' label of a bucket index, e.g. '0-100'."""
    label = F.concat_ws("-", (bucket * width).cast("string"), ((bucket + 1) * width).cast("string"))
    return F.when(bucket.isNotNull(), label)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0 when the denominator is 0 or the quotient
    is not finite."""
    q = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.when(q.isNotNull() & ~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q).otherwise(F.lit(0.0))


def band_score(band: Column, t: Column, n: Column, high: int = config.SCORE_MAX) -> Column:
    """floor(high * (band + t) / n), clamped to [0, high]."""
    return clip_score(F.lit(float(high)) * (band + t) / n, 0, high)
