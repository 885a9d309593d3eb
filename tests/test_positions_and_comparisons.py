"""Positions, liquidations, merged addresses and score comparisons, on ledgers made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerscore.plans import clustering_jobs as CJ
from ledgerscore.plans import comparison_jobs as CP
from ledgerscore.plans import feature_jobs as FJ

DOC = "doc_id long, userWallet string, txHash string, timestamp long, action string, actionData string, updatedAt long"
START = 1_680_000_000


def _paid(amount, price="2", symbol="AAA"):
    return json.dumps({"amount": amount, "assetPriceUSD": price, "assetSymbol": symbol})


def _seized(**fields):
    return json.dumps({"collateralAmount": "300", "collateralSymbol": "AAA", "collateralPriceUSD": "2",
                       "debtAmount": 50, "debtSymbol": "bbb ", "debtPriceUSD": "1"} | fields)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        ("0xAb", "deposit", _paid("1000")),
        ("0xab", "deposit", _paid("500", "4")),
        ("0xab", "redeemunderlying", _paid("200", "3")),
        ("0xab", "borrow", _paid(90, "1", "BBB")),
        ("0xab", "repay", _paid("10", "0", "BBB")),
        ("0xab", "liquidationcall", _seized()),
        ("0xab", "liquidationcall", _seized(collateralSymbol="unlisted", debtAmount=None)),
        ("0xcd", "liquidationcall", "[1]"),
        ("0xcd", "deposit", _paid("none", "9")),
        (None, "liquidationcall", _seized()),
    ]
    docs = [(i, w, f"h{i}", START + i, a, p, 1) for i, (w, a, p) in enumerate(rows)]
    late = [(0, "0xAb", "h0", START, "deposit", _paid("1100"), 2)]
    listed = dt.datetime(2020, 1, 1)
    out = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, DOC).write.parquet(f"{out}/lending_tx.parquet")
    spark.createDataFrame(late, DOC).write.parquet(f"{out}/lending_tx_updates.parquet")
    spark.createDataFrame(
        [(1, "AAA", 2, listed, None), (2, "BBB", 1, listed, None)],
        "asset_id long, symbol string, decimals int, listed_at timestamp, delisted_at timestamp",
    ).write.parquet(f"{out}/reserve_assets.parquet")
    return out


def test_spellings_of_an_address_are_one_wallet(spark, tables):
    got = {r.userWallet: r for r in FJ.wallet_features_canonical(spark, tables).collect()}
    assert set(got) == {"0xab", "0xcd"}
    assert (got["0xab"].total_transactions, got["0xab"].deposit_num_actions, got["0xab"].deposit_avg_amount_usd) == (7, 2, 2000.0)


def test_scaled_values_enter_the_features(spark, tables):
    plain = {r.userWallet: r for r in FJ.features_of(spark, tables).collect()}
    got = {r.userWallet: r for r in FJ.wallet_features_scaled_usd(spark, tables).collect()}
    assert got["0xAb"].deposit_total_amount_usd == 20.0
    assert (got["0xcd"].deposit_num_actions, got["0xcd"].deposit_total_amount_usd) == (1, 0.0)
    same = [c for c in plain["0xab"].asDict() if "_amount_usd" not in c and c != "repay_to_borrow_ratio_usd"]
    assert all(plain[w][c] == got[w][c] for w in plain for c in same)


def test_clusters_are_matched_across_runs(spark):
    schema = "algorithm string, userWallet string, cluster int, credit_score int"
    before = [("kmeans", w, c, 100) for w, c in (("a", 0), ("b", 0), ("c", 1), ("d", -1), ("gone", 1))]
    after = [("kmeans", w, c, 150) for w, c in (("a", 7), ("b", 7), ("c", 7), ("d", -1), ("new", 3))]
    rows = CP.compare_runs(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    got = {r.userWallet: (r.matched_cluster, r.cluster_changed, r.score_change) for r in rows}
    assert got == {
        "a": (0, False, 50), "b": (0, False, 50), "c": (0, True, 50), "d": (-1, False, 50),
        "gone": (None, None, None), "new": (None, None, None),
    }


def test_unknown_features_are_an_error(spark, tables):
    with pytest.raises(ValueError, match="first_tx_time, shoe_size"):
        CP.credit_scores_feature_sets(spark, tables, {"odd": ["shoe_size", "first_tx_time", "wallet_age_days"]})


def test_backtest_counts_each_wallet_once_per_algorithm(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = CP.score_backtest(spark, tables).collect()
    assert len(rows) == 30
    totals = {a: [sum(r[c] for r in rows if r.algorithm == a) for c in ("wallets", "liquidated")] for a in ("kmeans", "dbscan", "gmm")}
    assert totals["kmeans"] == totals["dbscan"] == totals["gmm"] and totals["kmeans"][0] > 0


def test_a_cut_ledger_file_fails_before_any_export(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.json").write_text('[{"userWallet": "0xab", "timestamp": 1680000000, "act')
    with pytest.raises(Exception, match="(?i)malformed"):
        CJ.score_ledger_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
