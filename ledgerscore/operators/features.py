"""Per-wallet behavioural features.

The whole feature table comes from one ``groupBy(userWallet)`` over the ledger:
every statistic is a conditional aggregate (``sum(when(action = a, ...))``), so
one partial aggregate per map task and one shuffle replace the pivot-and-join
plan of a per-action loop. Every aggregate merges (count, sum, min, max, set
union), so a wallet holding a third of all rows is pre-aggregated on the map
side and never concentrates raw rows in one task.

The same aggregate state serves the point-in-time snapshots (state per wallet
and snapshot interval, merged per snapshot) and the streaming upkeep of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.functions.payload import finite_or_null
from ledgerscore.functions.score import ratio_or_zero
from ledgerscore.functions.time import as_of_epoch, as_of_literal, whole_days

WALLET = "userWallet"


def _is(action: str) -> Column:
    return F.col("action") == F.lit(action)


def state_aggregates(actions: Sequence[str] = config.ACTIONS) -> list[Column]:
    """Mergeable aggregate state of a group of ledger rows."""
    aggs = [
        F.count("txHash").alias("tx_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.collect_set("asset").alias("assets"),
    ]
    for a in actions:
        aggs += [
            F.sum(F.when(_is(a), F.col("amount_usd"))).alias(f"{a}__usd_sum"),
            F.count(F.when(_is(a), F.lit(1))).alias(f"{a}__rows"),
            F.count(F.when(_is(a), F.col("amount_usd"))).alias(f"{a}__usd_rows"),
            F.min(F.when(_is(a), F.col("ts"))).alias(f"{a}__first"),
            F.max(F.when(_is(a), F.col("ts"))).alias(f"{a}__last"),
        ]
    return aggs


def merge_aggregates(actions: Sequence[str] = config.ACTIONS) -> list[Column]:
    """Aggregates that combine several state rows of one group into one."""
    aggs = [
        F.sum("tx_count").alias("tx_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.array_distinct(F.flatten(F.collect_list("assets"))).alias("assets"),
    ]
    for a in actions:
        aggs += [
            F.sum(f"{a}__usd_sum").alias(f"{a}__usd_sum"),
            F.sum(f"{a}__rows").alias(f"{a}__rows"),
            F.sum(f"{a}__usd_rows").alias(f"{a}__usd_rows"),
            F.min(f"{a}__first").alias(f"{a}__first"),
            F.max(f"{a}__last").alias(f"{a}__last"),
        ]
    return aggs


def with_finite_usd(ledger: DataFrame) -> DataFrame:
    """``ledger`` with USD values that overflowed as missing: one of them would make a
    wallet's sums infinite and leave no scale to compare wallets on."""
    return ledger.withColumn("amount_usd", finite_or_null(F.col("amount_usd")))


def wallet_state(ledger: DataFrame, actions: Sequence[str] = config.ACTIONS) -> DataFrame:
    return with_finite_usd(ledger).groupBy(WALLET).agg(*state_aggregates(actions))


def _action_values(a: str) -> dict[str, Column]:
    rows = F.col(f"{a}__rows")
    usd_sum = F.col(f"{a}__usd_sum")
    usd_rows = F.col(f"{a}__usd_rows")
    return {
        "total_amount_usd": F.when(rows > 0, F.coalesce(usd_sum, F.lit(0.0))),
        "num_actions": F.when(rows > 0, rows),
        "avg_amount_usd": F.try_divide(usd_sum, usd_rows.cast("double")),
        "first_action_time": F.col(f"{a}__first"),
        "last_action_time": F.col(f"{a}__last"),
    }


def finalize_features(
    state: DataFrame,
    as_of: str | Column = config.DEFAULT_AS_OF,
    keys: Sequence[str] = (WALLET,),
    actions: Sequence[str] = config.ACTIONS,
) -> DataFrame:
    """The 43-column feature table from aggregate state.

    Missing numeric values become 0 (a wallet that never borrowed has borrowed
    0); timestamps stay NULL. Frequency floors the action's span to whole days
    before dividing by the count; recency counts whole days to ``as_of``.
    """
    as_of_col = as_of_literal(as_of) if isinstance(as_of, str) else as_of
    zero = F.lit(0)
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [
        F.col("tx_count").cast("bigint").alias("total_transactions"),
        F.col("first_ts").alias("first_tx_time"),
        F.col("last_ts").alias("last_tx_time"),
        F.size("assets").cast("bigint").alias("num_unique_assets"),
        F.coalesce(whole_days(F.col("first_ts"), F.col("last_ts")), zero.cast("bigint")).alias("wallet_age_days"),
    ]
    for a in actions:
        v = _action_values(a)
        first, last = v["first_action_time"], v["last_action_time"]
        n = F.col(f"{a}__rows")
        cols += [
            F.coalesce(v["total_amount_usd"], F.lit(0.0)).alias(f"{a}_total_amount_usd"),
            n.cast("bigint").alias(f"{a}_num_actions"),
            F.coalesce(v["avg_amount_usd"], F.lit(0.0)).alias(f"{a}_avg_amount_usd"),
            first.alias(f"{a}_first_action_time"),
            last.alias(f"{a}_last_action_time"),
            F.coalesce(F.try_divide(whole_days(first, last).cast("double"), n.cast("double")), F.lit(0.0)).alias(
                f"{a}_frequency_days"
            ),
            F.coalesce(whole_days(last, as_of_col), zero.cast("bigint")).alias(f"{a}_last_action_age_days"),
        ]
    out = state.select(*cols)
    repay = "repay_total_amount_usd" if "repay" in actions else None
    borrow = "borrow_total_amount_usd" if "borrow" in actions else None
    repay_col = F.col(repay) if repay else F.lit(0.0)
    borrow_col = F.col(borrow) if borrow else F.lit(0.0)
    liq_col = F.col("liquidationcall_num_actions") if "liquidationcall" in actions else F.lit(0)
    borrow_n = F.col("borrow_num_actions") if "borrow" in actions else F.lit(0)
    return out.withColumns(
        {
            "repay_to_borrow_ratio_usd": ratio_or_zero(repay_col, borrow_col),
            "liquidation_ratio": ratio_or_zero(liq_col, borrow_n),
        }
    )


def wallet_features(ledger: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """One row per wallet: the full feature table, from one aggregation."""
    return finalize_features(wallet_state(ledger), as_of)


def wallet_activity(ledger: DataFrame) -> DataFrame:
    """Transactions with a hash, and first and last time, per wallet."""
    return ledger.groupBy(WALLET).agg(
        F.count("txHash").alias("total_transactions"),
        F.min("ts").alias("first_tx_time"),
        F.max("ts").alias("last_tx_time"),
    )


def wallet_distinct_assets(ledger: DataFrame) -> DataFrame:
    """Exact number of distinct non-null symbols per wallet, whatever the action.

    A wallet holds few distinct symbols, so a per-wallet set (merged map-side)
    costs one shuffle where a distinct count would take two.
    """
    return ledger.groupBy(WALLET).agg(F.size(F.collect_set("asset")).cast("bigint").alias("num_unique_assets"))


def wallet_age(activity: DataFrame) -> DataFrame:
    return activity.select(WALLET, whole_days(F.col("first_tx_time"), F.col("last_tx_time")).alias("wallet_age_days"))


def wallet_last_tx_age(activity: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    return activity.select(WALLET, whole_days(F.col("last_tx_time"), as_of_literal(as_of)).alias("last_tx_age_days"))


def action_stats(ledger: DataFrame, actions: Sequence[str] = config.ACTIONS) -> DataFrame:
    """USD sum, count, mean and first / last time per (wallet, listed action)."""
    return (
        ledger.where(F.col("action").isin(*actions))
        .groupBy(WALLET, "action")
        .agg(
            F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_amount_usd"),
            F.count(F.lit(1)).alias("num_actions"),
            F.avg("amount_usd").alias("avg_amount_usd"),
            F.min("ts").alias("first_action_time"),
            F.max("ts").alias("last_action_time"),
        )
    )


def action_frequency(stats: DataFrame) -> DataFrame:
    return stats.select(
        WALLET,
        "action",
        F.try_divide(
            whole_days(F.col("first_action_time"), F.col("last_action_time")).cast("double"),
            F.col("num_actions").cast("double"),
        ).alias("frequency_days"),
    )


def action_recency(stats: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    return stats.select(
        WALLET, "action", whole_days(F.col("last_action_time"), as_of_literal(as_of)).alias("last_action_age_days")
    )


def _pivot_columns(actions: Sequence[str]) -> list[Column]:
    cols = []
    for a in actions:
        v = _action_values(a)
        cols += [
            v["total_amount_usd"].alias(f"{a}_total_amount_usd"),
            v["num_actions"].cast("bigint").alias(f"{a}_num_actions"),
            v["avg_amount_usd"].alias(f"{a}_avg_amount_usd"),
            v["first_action_time"].alias(f"{a}_first_action_time"),
            v["last_action_time"].alias(f"{a}_last_action_time"),
        ]
    return cols


def action_pivot(ledger: DataFrame, actions: Sequence[str] = config.ACTIONS) -> DataFrame:
    """One wide row per wallet with action-prefixed statistics; NULL where the
    wallet has no row of that exact action. Conditional aggregates replace
    ``pivot``, which would take an extra pass to find the pivot values."""
    state = ledger.groupBy(WALLET).agg(*state_aggregates(actions)[4:])
    return state.select(F.col(WALLET), *_pivot_columns(actions))


def wallet_action_join(
    ledger: DataFrame, actions: Sequence[str] = ("deposit", "borrow", "repay")
) -> DataFrame:
    """Wallet activity left-joined with per-action statistics.

    Both sides are aggregates hash-partitioned on the wallet, so the join
    reuses that partitioning and adds no shuffle of its own.
    """
    activity = wallet_activity(ledger)
    stats = action_pivot(ledger.where(F.col("action").isin(*actions)), actions)
    return activity.join(stats, WALLET, "left")


def fill_zero(df: DataFrame) -> DataFrame:
    """NULL numeric values become 0; other columns are unchanged."""
    numeric = {"bigint", "int", "double", "float", "smallint", "tinyint"}
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name)
            if f.dataType.simpleString() in numeric
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def repay_ratio(features: DataFrame) -> DataFrame:
    return features.select(WALLET, "repay_total_amount_usd", "borrow_total_amount_usd", "repay_to_borrow_ratio_usd")


def liquidation_ratio(features: DataFrame) -> DataFrame:
    return features.select(WALLET, "liquidationcall_num_actions", "borrow_num_actions", "liquidation_ratio")


def feature_vector(features: DataFrame, names: Sequence[str] = config.CLUSTER_FEATURES) -> Column:
    """The clustering features as one ARRAY<DOUBLE>, in the fixed order."""
    return F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names])


def features_select(features: DataFrame, names: Sequence[str] = config.CLUSTER_FEATURES) -> DataFrame:
    return features.select(WALLET, feature_vector(features, names).alias("features"))


def month_starts(first: str, count: int) -> list[str]:
    """``count`` consecutive UTC month starts from ``first`` ('YYYY-MM-01')."""
    year, month = int(first[:4]), int(first[5:7])
    out = []
    for _ in range(count):
        out.append(f"{year:04d}-{month:02d}-01 00:00:00")
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out


def snapshot_features(
    ledger: DataFrame,
    snapshots: Sequence[str],
    names: Sequence[str] = config.CLUSTER_FEATURES,
) -> DataFrame:
    """Point-in-time feature vectors: for each snapshot time s, the features of
    the rows with ts < s, measured as of s.

    State is aggregated once per wallet and first snapshot that covers the row; it is then
    copied to the later snapshots and merged. The copies are of pre-aggregated state (at
    most one row per wallet and snapshot), never of raw rows.
    """
    times = F.array(*[F.timestamp_seconds(F.lit(as_of_epoch(s))) for s in snapshots])
    covered = with_finite_usd(ledger).withColumn("first", F.array_min(F.filter(times, lambda s: s > F.col("ts"))))
    state = covered.where(F.col("first").isNotNull()).groupBy(WALLET, "first").agg(*state_aggregates())
    spread = state.withColumn("as_of", F.explode(F.filter(times, lambda s: s >= F.col("first")))).drop("first")
    merged = spread.groupBy("as_of", WALLET).agg(*merge_aggregates())
    feats = finalize_features(merged, F.col("as_of"), keys=("as_of", WALLET))
    return feats.select("as_of", WALLET, feature_vector(feats, names).alias("features"))
