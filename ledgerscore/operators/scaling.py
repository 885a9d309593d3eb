"""Min-max scaling of the clustering features.

Fitting is one global aggregate whose result is 2 x 18 numbers; they come back
to the Spark driver (as a fitted scaler's parameters always do) and enter the
transform as literals, so scaling is a narrow projection with no join.
A constant feature scales to 0 (not 0.5).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import config

WALLET = "userWallet"


@dataclass(frozen=True)
class Bounds:
    names: tuple[str, ...]
    lows: tuple[float | None, ...]
    highs: tuple[float | None, ...]


def fit_bounds(features: DataFrame, names: Sequence[str] = config.CLUSTER_FEATURES) -> Bounds:
    """Least and greatest value of each feature over all wallets."""
    aggs = []
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = features.agg(*aggs).first()
    return Bounds(
        tuple(names),
        tuple(row[f"lo{i}"] for i in range(len(names))),
        tuple(row[f"hi{i}"] for i in range(len(names))),
    )


def bounds_frame(spark: SparkSession, bounds: Bounds) -> DataFrame:
    rows = [(i, n, lo, hi) for i, (n, lo, hi) in enumerate(zip(bounds.names, bounds.lows, bounds.highs))]
    return spark.createDataFrame(rows, "position int, feature string, min_value double, max_value double")


def scaled_columns(bounds: Bounds, prefix: str = "s") -> list:
    cols = []
    for i, (n, lo, hi) in enumerate(zip(bounds.names, bounds.lows, bounds.highs)):
        x = F.coalesce(F.col(n).cast("double"), F.lit(0.0))
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(0.0).alias(f"{prefix}{i}"))
        else:
            cols.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(f"{prefix}{i}"))
    return cols


def minmax_scale(
    features: DataFrame,
    names: Sequence[str] = config.CLUSTER_FEATURES,
    bounds: Bounds | None = None,
    keep: Sequence[str] = (WALLET,),
) -> DataFrame:
    """Wallet, the scaled features as columns ``s0..s17`` and as ``scaled``."""
    bounds = bounds or fit_bounds(features, names)
    scaled = features.select(*keep, *scaled_columns(bounds))
    return scaled.withColumn("scaled", F.array(*[F.col(f"s{i}") for i in range(len(names))]))
