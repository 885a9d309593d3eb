"""Jobs that score wallets with a model fitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators.score_model import apply_score_model, fit_score_model, load_score_model, save_score_model
from ledgerscore.plans.feature_jobs import features_of
from ledgerscore.plans.landing_jobs import wallet_features_current
from ledgerscore.session import job_dir


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the K-means scoring model on the landed ledger and save it; load it and score
    the wallets of the current ledger, corrections merged, without refitting."""
    path = job_dir(spark, tables_dir, "score_model")
    save_score_model(spark, fit_score_model(features_of(spark, tables_dir)), path)
    return apply_score_model(load_score_model(spark, path), wallet_features_current(spark, tables_dir))
