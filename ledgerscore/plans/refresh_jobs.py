"""The daily refresh: merge document updates and rescore the wallets they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore import config
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.ledger import normalize_ledger
from ledgerscore.operators.score_model import ScoreModel, apply_score_model, fit_score_model, load_score_model, save_score_model
from ledgerscore.operators.validation import latest_versions
from ledgerscore.plans.feature_jobs import features_of
from ledgerscore.plans.landing_jobs import LEDGER_INPUTS
from ledgerscore.session import job_dir, run_folder, use_utc, written
from ledgerscore.sources.bucketed import BucketedTable
from ledgerscore.sources.tables import LEDGER_TABLE, LEDGER_UPDATES_TABLE, current_version, read_table

WALLET = "userWallet"


def changed_wallets(before: DataFrame, updates: DataFrame) -> DataFrame:
    """``userWallet, new_documents, corrected_documents`` of every wallet that a changed
    document names, before or after the merge. A document changes when ``updates`` add it
    or have a later version of it; one that moves to another wallet counts for both."""
    columns = ["doc_id", WALLET, "updatedAt"]
    both = before.select(*columns, F.lit(True).alias("held")).unionByName(updates.select(*columns, F.lit(False).alias("held")))
    held, time = F.col("held"), F.col("updatedAt")
    documents = both.groupBy("doc_id").agg(
        F.max(F.when(held, time)).alias("old_time"), F.max(F.when(~held, time)).alias("new_time"),
        F.max_by(WALLET, F.when(held, time)).alias("old_wallet"), F.max_by(WALLET, F.when(~held, time)).alias("new_wallet"),
    )
    is_new = F.col("old_time").isNull()
    changed = documents.where(is_new | (F.col("new_time") > F.col("old_time")))
    # A new document has no old wallet, so it is named by one wallet only.
    named = changed.select(is_new.alias("new"), F.explode(F.array_distinct(F.array("old_wallet", "new_wallet"))).alias(WALLET))
    return named.where(F.col(WALLET).isNotNull()).groupBy(WALLET).agg(
        F.count_if("new").alias("new_documents"), F.count_if(~F.col("new")).alias("corrected_documents")
    )


def scores_of(model: ScoreModel, documents: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """``userWallet, credit_score`` of the wallets in ``documents`` (one row per document)."""
    return apply_score_model(model, wallet_features(normalize_ledger(documents), as_of)).select(WALLET, "credit_score")


def refresh_scores(model: ScoreModel, before: DataFrame, updates: DataFrame, table_path: str) -> DataFrame:
    """Rescore the wallets that ``updates`` touch, and put their scores into the score
    table of all wallets at ``table_path``, which is made from ``before`` if there is none.

    ``before`` has one row per document. Returns ``userWallet, new_documents,
    corrected_documents, previous_score, credit_score`` of the touched wallets; a score is
    null where the wallet has no documents. The same updates again leave the table as it is."""
    spark = before.sparkSession
    table = BucketedTable(spark, table_path, WALLET)
    if not table.buckets:
        table.create(scores_of(model, before))
    folder = run_folder(spark, "refresh")
    touched = written(changed_wallets(before, updates), f"{folder}/touched")
    # Both scorings read the documents of touched wallets only.
    theirs = lambda documents: documents.join(touched.select(WALLET), WALLET, "left_semi")
    old = scores_of(model, theirs(before)).withColumnRenamed("credit_score", "previous_score")
    new = scores_of(model, theirs(latest_versions(before, updates)))
    report = written(touched.join(old, WALLET, "left").join(new, WALLET, "left"), f"{folder}/report")
    listed = table.read_buckets_of(report).select(F.col(WALLET).alias("_listed"), F.col("credit_score").alias("_score"))
    same = (F.col(WALLET) == F.col("_listed")) & F.col("credit_score").eqNullSafe(F.col("_score"))
    table.replace(report.join(listed, same, "left_anti").select(WALLET, "credit_score"))
    return report


def score_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge new and corrected documents, rescore the wallets they touch with the saved
    model (fitted on the landed ledger in the first run), and report old and new scores."""
    use_utc(spark)
    model_path = job_dir(spark, tables_dir, "score_model")
    if current_version(spark, model_path) is None:
        save_score_model(spark, fit_score_model(features_of(spark, tables_dir)), model_path)
    # Scores of different models do not compare, so each model has a score table of its own.
    table_path = job_dir(spark, tables_dir, f"wallet_scores/model-{current_version(spark, model_path)}")
    before = latest_versions(read_table(spark, tables_dir, LEDGER_TABLE).select(*LEDGER_INPUTS))
    updates = read_table(spark, tables_dir, LEDGER_UPDATES_TABLE).select(*LEDGER_INPUTS)
    return refresh_scores(load_score_model(spark, model_path), before, updates, table_path)
