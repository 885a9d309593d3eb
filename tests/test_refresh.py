"""Rescoring of the wallets that document updates touch."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerscore.plans import model_jobs as MJ
from ledgerscore.plans import refresh_jobs as RJ
from ledgerscore.session import job_dir
from ledgerscore.sources.bucketed import BucketedTable
from ledgerscore.sources.tables import current_version


def test_changed_wallets(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "doc_id long, userWallet string, updatedAt long")
    before = rows((1, "a", 5), (2, "a", 5), (3, "b", 5), (4, "c", 5), (5, None, 5), (6, "f", 5))
    # Made up: a correction, a move, a repeat, an older version, documents without a wallet.
    updates = rows(
        (1, "a", 6), (1, "a", 6), (2, "d", 9), (2, "x", 8), (3, "b", 5), (4, "c", 4), (5, "e", 6), (6, None, 7), (7, "a", 1), (8, None, 1), (9, "B", 1)
    )
    got = {r.userWallet: (r.new_documents, r.corrected_documents) for r in RJ.changed_wallets(before, updates).collect()}
    assert got == {"a": (1, 2), "d": (0, 1), "e": (0, 1), "f": (0, 1), "B": (1, 0)}


def test_refreshed_scores_equal_a_scoring_of_all_wallets(spark, sf001):
    want = {r.userWallet: r.credit_score for r in MJ.score_with_saved_model(spark, sf001).collect()}
    report = {r.userWallet: r for r in RJ.score_refresh(spark, sf001).collect()}
    assert report and all(r.credit_score == want.get(w) for w, r in report.items())
    assert any(r.previous_score != r.credit_score for r in report.values())
    path = job_dir(spark, sf001, f"wallet_scores/model-{current_version(spark, job_dir(spark, sf001, 'score_model'))}")
    table = BucketedTable(spark, path, "userWallet")
    scores = {r.userWallet: r.credit_score for r in table.read().where(F.col("credit_score").isNotNull()).collect()}
    assert scores == want
    again = {r.userWallet: r for r in RJ.score_refresh(spark, sf001).collect()}
    assert again == report and BucketedTable(spark, path, "userWallet").updates == table.updates
