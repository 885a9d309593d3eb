"""Hand-derived cases: an edge-case ledger through the feature table, and
scores from given labels. Wallets, hashes and payloads are made up for the
tests, some deliberately malformed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import features as FT
from ledgerscore.operators import ledger as L
from ledgerscore.operators import reports as R
from ledgerscore.operators import scoring as SG

H0 = 1704067200  # 2024-01-01 00:00 UTC
AS_OF = "2024-01-11 00:00:00"  # hour 240

RAW = [
    (1, "a", "t1", 0, "deposit", '{"amount":"100","assetPriceUSD":"2","assetSymbol":"X"}'),
    (2, "a", "t2", 71, "deposit", '{"amount":50,"assetPriceUSD":2,"assetSymbol":"Y"}'),
    (3, "a", "t3", 96, "borrow", '{"amount":"80","assetPriceUSD":"1","assetSymbol":"X"}'),
    (4, "a", "t3", 120, "repay", '{"amount":"120","assetPriceUSD":"1","assetSymbol":"X"}'),
    (5, "b", "t5", 23, "borrow", '{"amount":"10","assetPriceUSD":"1","assetSymbol":"X"}'),
    (6, "b", "t6", 25, "borrow", '{"amount":"abc","assetPriceUSD":"1","assetSymbol":null}'),
    (7, "b", "t7", 26, "liquidationcall", "{}"),
    (8, "c", None, 0, "repay", '{"amount":"5","assetPriceUSD":"1","assetSymbol":"X"}'),
    (9, "c", "t9", 48, "liquidationcall", '"oops"'),
    (10, "d", "t10", 0, "redeemunderlying", '{"amount":"4","assetPriceUSD":"1","assetSymbol":"X"}'),
    (11, "d", "t11", 24, "redeemunderlying", '{"assetPriceUSD":"1","assetSymbol":"X"}'),
    (12, "d", "t12", 252, "redeemunderlying", '{"amount":null,"assetPriceUSD":"1","assetSymbol":"X"}'),
    (13, "e", "t13", 0, "Deposit", '{"amount":"9","assetPriceUSD":"1","assetSymbol":"X"}'),
    (14, None, "t14", 0, "deposit", '{"amount":"9","assetPriceUSD":"1","assetSymbol":"X"}'),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, w, t, H0 + 3600 * h, a, p) for i, w, t, h, a, p in RAW]
    return spark.createDataFrame(rows, "doc_id long, userWallet string, txHash string, timestamp long, action string, actionData string")


@pytest.fixture(scope="module")
def features(raw):
    return {r["userWallet"]: r for r in FT.wallet_features(L.normalize_ledger(raw), AS_OF).collect()}


def test_wallet_level_features(features):
    expected = {
        "a": (4, 2, 5, 1.5, 0.0),
        "b": (3, 2, 0, 0.0, 0.5),
        "c": (1, 2, 2, 0.0, 0.0),
        "d": (3, 1, 10, 0.0, 0.0),
        "e": (1, 1, 0, 0.0, 0.0),
    }
    assert set(features) == set(expected)
    for w, (tx, assets, age, repay, liq) in expected.items():
        f = features[w]
        assert (f["total_transactions"], f["num_unique_assets"], f["wallet_age_days"]) == (tx, assets, age)
        assert f["repay_to_borrow_ratio_usd"] == pytest.approx(repay)
        assert f["liquidation_ratio"] == pytest.approx(liq)


def test_per_action_features(features):
    expected = {
        ("a", "deposit"): (300, 2, 150, 1, 7),
        ("a", "borrow"): (80, 1, 80, 0, 6),
        ("a", "repay"): (120, 1, 120, 0, 5),
        ("b", "borrow"): (10, 2, 10, 0, 8),
        ("b", "liquidationcall"): (0, 1, 0, 0, 8),
        ("c", "repay"): (5, 1, 5, 0, 10),
        ("c", "liquidationcall"): (0, 1, 0, 0, 8),
        ("d", "redeemunderlying"): (4, 3, 2, 10 / 3, -1),
    }
    for w, f in features.items():
        for a in ("deposit", "borrow", "repay", "redeemunderlying", "liquidationcall"):
            got = (
                f[f"{a}_total_amount_usd"], f[f"{a}_num_actions"], f[f"{a}_avg_amount_usd"],
                f[f"{a}_frequency_days"], f[f"{a}_last_action_age_days"],
            )
            want = expected.get((w, a), (0, 0, 0, 0, 0))
            assert got == pytest.approx(want), (w, a)
            if (w, a) not in expected:
                assert f[f"{a}_first_action_time"] is None


def test_behavior_proxy(raw):
    df = FT.wallet_features(L.normalize_ledger(raw), AS_OF)
    got = {r["userWallet"]: r["behavior_proxy"] for r in SG.with_behavior_proxy(df).collect()}
    assert got["a"] == pytest.approx(1500.0000003)
    assert got["b"] == pytest.approx(-2500.0)


LABELS = [
    ("w1", 7, 10.0), ("w2", -1, 999.0), ("w3", 2, 5.0), ("w4", 7, 30.0),
    ("w5", 7, 15.0), ("w6", 4, -100.0), ("w7", 4, 100.0), ("w8", 2, 5.0),
]


def test_scores_from_given_labels(spark):
    labels = spark.createDataFrame(LABELS, "userWallet string, cluster int, behavior_proxy double")
    scores = SG.score_in_band(labels)
    got = {r["userWallet"]: r["credit_score"] for r in scores.collect()}
    assert got == {"w1": 0, "w2": 0, "w3": 500, "w4": 333, "w5": 83, "w6": 666, "w7": 1000, "w8": 500}
    hist = {r["score_range"]: r["wallets"] for r in R.score_histogram(scores).collect()}
    assert hist == {
        "0-100": 3, "100-200": 0, "200-300": 0, "300-400": 1, "400-500": 0,
        "500-600": 2, "600-700": 1, "700-800": 0, "800-900": 0, "900-1000": 0,
    }
    top = {r["score_range"]: r["wallets"] for r in R.score_histogram(scores, include_max=True).collect()}
    assert top["900-1000"] == 1 and sum(top.values()) == len(LABELS)
    renumbered = labels.withColumn("cluster", F.when(F.col("cluster") >= 0, F.col("cluster") * 3 + 11).otherwise(-1))
    again = {r["userWallet"]: r["credit_score"] for r in SG.score_in_band(renumbered).collect()}
    assert again == got
    noise = labels.withColumn("cluster", F.lit(-1))
    assert {r["credit_score"] for r in SG.score_in_band(noise).collect()} == {0}


def test_empty_scores_give_ten_zero_buckets(spark):
    empty = spark.createDataFrame([], "userWallet string, credit_score int, cluster int")
    rows = R.score_histogram(empty).collect()
    assert [r["bucket"] for r in rows] == list(range(10)) and {r["wallets"] for r in rows} == {0}
