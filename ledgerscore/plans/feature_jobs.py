"""Jobs that build per-wallet features from the landed ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.operators import features as FT
from ledgerscore.operators import ledger as L
from ledgerscore.operators import scaling as SC
from ledgerscore.plans.ledger_jobs import ledger
from ledgerscore.session import checkpoint, job_dir
from ledgerscore.sources.tables import REGISTRY_TABLE, read_table, write_table


def features_of(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    return FT.wallet_features(ledger(spark, tables_dir), as_of)


def wallet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: transactions with a hash, first and last transaction time."""
    return FT.wallet_activity(ledger(spark, tables_dir))


def wallet_distinct_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: number of distinct asset symbols used."""
    return FT.wallet_distinct_assets(ledger(spark, tables_dir))


def wallet_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: whole days between first and last transaction."""
    return FT.wallet_age(FT.wallet_activity(ledger(spark, tables_dir)))


def wallet_last_tx_age(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Per wallet: whole days from the last transaction to ``as_of``."""
    return FT.wallet_last_tx_age(FT.wallet_activity(ledger(spark, tables_dir)), as_of)


def action_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet and listed action: USD sum, count, mean, first and last time."""
    return FT.action_stats(ledger(spark, tables_dir))


def action_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per wallet with the statistics of each listed action."""
    return FT.action_pivot(ledger(spark, tables_dir))


def wallet_action_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet activity with deposit, borrow and repay statistics joined on."""
    return FT.wallet_action_join(ledger(spark, tables_dir))


def action_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet and action: whole-day span divided by the number of actions."""
    return FT.action_frequency(FT.action_stats(ledger(spark, tables_dir)))


def action_recency(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Per wallet and action: whole days from the last action to ``as_of``."""
    return FT.action_recency(FT.action_stats(ledger(spark, tables_dir)), as_of)


def repay_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: repaid USD over borrowed USD, 0 when undefined."""
    return FT.repay_ratio(features_of(spark, tables_dir))


def liquidation_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wallet: liquidations over borrows, 0 when undefined."""
    return FT.liquidation_ratio(features_of(spark, tables_dir))


def features_fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-action pivot with missing numbers as 0 and missing times kept."""
    return FT.fill_zero(FT.action_pivot(ledger(spark, tables_dir)))


def wallet_features(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """The 43-column feature table, written as a table and read back."""
    return write_table(features_of(spark, tables_dir, as_of), job_dir(spark, tables_dir, "wallet_features"))


def wallet_features_canonical(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """The feature table over lower-cased addresses: the spellings of one address
    are one wallet, and its features come from all their rows."""
    merged = ledger(spark, tables_dir).withColumn("userWallet", F.lower("userWallet"))
    return FT.wallet_features(merged, as_of)


def wallet_features_scaled_usd(spark: SparkSession, tables_dir: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """The feature table with USD values scaled by each asset's decimals, so that
    amounts compare across assets. Rows of unlisted assets count as actions, but
    add nothing to totals and means."""
    valued = L.with_token_values(ledger(spark, tables_dir), read_table(spark, tables_dir, REGISTRY_TABLE))
    return FT.wallet_features(valued.withColumn("amount_usd", F.col("usd_scaled")), as_of)


def features_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 clustering features of each wallet as one vector."""
    return FT.features_select(features_of(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering vector of each wallet rescaled to [0, 1] per feature."""
    # Checkpointed, as the bounds are fitted before the features are scaled.
    return SC.minmax_scale(checkpoint(features_of(spark, tables_dir))).select("userWallet", "scaled")


def feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest value of each clustering feature over all wallets."""
    return SC.bounds_frame(spark, SC.fit_bounds(features_of(spark, tables_dir)))


def wallet_features_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering features per wallet at each month start from February to
    July 2023, from the transactions before that instant."""
    return FT.snapshot_features(ledger(spark, tables_dir), FT.month_starts("2023-02-01", 6))
