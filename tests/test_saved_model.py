"""A saved scoring model against the scores of the run that fitted it, and wallets made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import score_model as M
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.scaling import Bounds
from ledgerscore.plans import clustering_jobs as CJ
from ledgerscore.plans import model_jobs as MJ
from ledgerscore.plans.feature_jobs import features_of


def test_saved_model_repeats_the_scores_of_its_own_wallets(spark, sf001, tmp_path):
    features = features_of(spark, sf001)
    M.save_score_model(spark, M.fit_score_model(features), str(tmp_path / "model"))
    got = M.apply_score_model(M.load_score_model(spark, str(tmp_path / "model")), features)
    want = CJ.credit_scores_kmeans(spark, sf001)
    assert {tuple(r) for r in got.select("userWallet", "credit_score", "cluster").collect()} == {tuple(r) for r in want.collect()}


def test_current_wallets_are_scored_on_their_own(spark, sf001):
    rows = MJ.score_with_saved_model(spark, sf001).collect()
    centres = np.array(sorted({tuple(r.centre) for r in rows}))
    for r in rows:
        gaps = ((centres - np.array(r.scaled)) ** 2).sum(axis=1)
        assert ((np.array(r.centre) - np.array(r.scaled)) ** 2).sum() <= gaps.min() * (1 + 1e-12) and 0 <= r.credit_score <= 1000
    assert len(rows) == len({r.userWallet for r in rows})


def test_placement_in_the_saved_band(spark):
    names = ("repay_to_borrow_ratio_usd", "flat")
    model = M.ScoreModel(
        Bounds(names, (0.0, 3.0), (2.0, 3.0)),
        (M.Cluster(0, 1, 0.0, 1000.0, (0.0, 0.0)), M.Cluster(3, 0, 5.0, 5.0, (2.0, 0.0))),
    )
    rows = [("low", 0.0), ("mid", 0.5), ("tie", 2.0), ("over", 1.9), ("far", 9.0)]
    features = spark.createDataFrame(rows, "userWallet string, repay_to_borrow_ratio_usd double").select(
        "*", F.lit(8.0).alias("flat"), F.lit(0.0).alias("liquidation_ratio"), F.lit(0.0).alias("deposit_total_amount_usd")
    )
    got = {r.userWallet: (r.credit_score, r.cluster, r.scaled) for r in M.apply_score_model(model, features).collect()}
    assert got == {
        "low": (500, 0, [0.0, 0.0]), "mid": (750, 0, [0.25, 0.0]), "tie": (1000, 0, [1.0, 0.0]),
        "over": (1000, 0, [0.95, 0.0]), "far": (250, 3, [4.5, 0.0]),
    }
    with pytest.raises(FileNotFoundError):
        M.load_score_model(spark, "/nowhere/model")


def test_a_value_that_overflows_leaves_other_wallets_scored(spark):
    ledger = [(f"w{i:02d}", f"h{i}", "deposit", "AAA", float(i)) for i in range(12)] + [("w00", "h", "deposit", "AAA", float("inf"))]
    ledger = spark.createDataFrame(ledger, "userWallet string, txHash string, action string, asset string, amount_usd double")
    features = wallet_features(ledger.withColumn("ts", F.timestamp_seconds(F.lit(1_680_000_000))))
    scores = CJ.score_scaled(CJ.scaled_wallets(features), "kmeans", 3).collect()
    assert len(scores) == 12 and features.where("userWallet = 'w00'").first().deposit_total_amount_usd == 0
