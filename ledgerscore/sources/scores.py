"""CSV export of score tables: one folder per algorithm, a header line
``userWallet,credit_score,cluster``, no index column, integers without
decimals. Writing again replaces the folder's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text comes back as it was: spaces, quotes and line breaks included.
EXACT_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
SCORE_COLUMNS = ("userWallet", "credit_score", "cluster")
SCORE_SCHEMA = "userWallet string, credit_score int, cluster int"


def write_scores_csv(scores: DataFrame, path: str) -> DataFrame:
    """Write one score table as a CSV folder and return it read back."""
    scores.select(*SCORE_COLUMNS).write.mode("overwrite").options(**EXACT_TEXT).csv(path)
    return read_scores_csv(scores.sparkSession, path)


def read_scores_csv(spark, path: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).options(**EXACT_TEXT, multiLine=True, enforceSchema=False).csv(path)


def write_scores_by_algorithm(scores: DataFrame, path: str) -> DataFrame:
    """Write ``algorithm=<name>`` CSV folders in one pass over the scores and
    return the scores read back with their algorithm."""
    (
        scores.select("algorithm", *SCORE_COLUMNS)
        .write.mode("overwrite")
        .partitionBy("algorithm")
        .options(**EXACT_TEXT)
        .csv(path)
    )
    spark = scores.sparkSession
    back = spark.read.schema(SCORE_SCHEMA + ", algorithm string").options(**EXACT_TEXT, multiLine=True).csv(path)
    return back.select("algorithm", *SCORE_COLUMNS).withColumn("credit_score", F.col("credit_score").cast("int"))
