"""Fixed names and default parameters of the wallet credit-scoring job.

Every value here is a default: the functions that use them take them as
parameters, so a deployment can change them without editing code.
"""

from __future__ import annotations

# The five protocol actions that get their own per-wallet statistics, in the
# order their columns appear in the feature table. Matching is exact text.
ACTIONS: tuple[str, ...] = ("deposit", "borrow", "repay", "redeemunderlying", "liquidationcall")

# Per-action statistic suffixes, in column order.
ACTION_STATS: tuple[str, ...] = (
    "total_amount_usd",
    "num_actions",
    "avg_amount_usd",
    "first_action_time",
    "last_action_time",
)

# The 18 clustering features, in the fixed order of the feature vector.
CLUSTER_FEATURES: tuple[str, ...] = (
    "total_transactions",
    "wallet_age_days",
    "num_unique_assets",
    "deposit_total_amount_usd",
    "deposit_num_actions",
    "deposit_frequency_days",
    "deposit_last_action_age_days",
    "borrow_total_amount_usd",
    "borrow_num_actions",
    "borrow_frequency_days",
    "borrow_last_action_age_days",
    "repay_total_amount_usd",
    "repay_num_actions",
    "repay_frequency_days",
    "repay_last_action_age_days",
    "repay_to_borrow_ratio_usd",
    "liquidationcall_num_actions",
    "liquidation_ratio",
)

# The fixed point in time that recency features are measured against (UTC).
DEFAULT_AS_OF = "2023-07-01 00:00:00"

# Behaviour proxy: weight of the repay ratio, penalty per unit of liquidation
# ratio, and the divisor applied to deposited USD.
REPAY_WEIGHT = 1000.0
LIQUIDATION_PENALTY = 5000.0
DEPOSIT_DIVISOR = 1e9

# Score range and the width of one histogram bucket.
SCORE_MIN = 0
SCORE_MAX = 1000
BUCKET_WIDTH = 100
BUCKETS = 10

# Clustering defaults: K-means and mixture components, restarts and seed;
# density radius and minimum neighbourhood weight.
DEFAULT_CLUSTERS = 5
JOB_CLUSTERS = 10
KMEANS_STARTS = 10
SEED = 42
DBSCAN_RADIUS = 0.5
DBSCAN_MIN_POINTS = 5

ALGORITHMS: tuple[str, ...] = ("kmeans", "dbscan", "gmm")

# Validation codes of the quarantine table, in report order.
QUARANTINE_CODES: tuple[str, ...] = (
    "null_wallet",
    "null_time",
    "unlisted_action",
    "bad_payload",
    "bad_amount",
    "bad_price",
    "no_symbol",
)
