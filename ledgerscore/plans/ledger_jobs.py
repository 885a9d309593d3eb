"""Jobs over the landed transaction documents: typed ledger rows and the
payload fields they come from. Each job takes the folder holding the input
tables and returns a DataFrame; nothing is computed until it is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions import payload as P
from ledgerscore.functions.time import epoch_to_timestamp as _epoch
from ledgerscore.operators import ledger as L
from ledgerscore.session import use_utc
from ledgerscore.sources.tables import LEDGER_TABLE, REGISTRY_TABLE, read_table


def raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, LEDGER_TABLE)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ledger rows of the landed documents (wallet known, repeats kept)."""
    return L.normalize_ledger(raw_documents(spark, tables_dir))


def ledger_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents to typed ledger rows: wallet, hash, time, action, amount,
    price, asset and USD value."""
    return ledger(spark, tables_dir)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block time from epoch seconds to a UTC timestamp, for every document."""
    raw = raw_documents(spark, tables_dir)
    return raw.select("doc_id", "timestamp", _epoch(F.col("timestamp")).alias("ts"))


def payload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, USD price and symbol of every document's payload, with the
    defaults for absent keys and non-object payloads."""
    raw = raw_documents(spark, tables_dir).select("doc_id", "actionData")
    return L.with_payload_values(raw).select("doc_id", "amount", "price_usd", "asset")


def numeric_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload amounts as written (raw) and as numbers (value), for the
    documents whose payload object holds a non-null amount."""
    raw = raw_documents(spark, tables_dir).select("doc_id", "actionData")
    parts = P.with_payload_parts(raw).select(
        "doc_id", (F.col("_obj") & P.part_present("_amt")).alias("_has"),
        P.part_raw_text("_amt", F.col("actionData"), "amount").alias("raw"), F.col("_amt_num").alias("value"),
    )
    return P.filter_after_projection(parts, F.col("_has")).drop("_has")


def usd_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD value of each ledger row as amount times price, unscaled."""
    return ledger(spark, tables_dir).select("doc_id", "amount", "price_usd", "amount_usd")


def action_filter(spark: SparkSession, tables_dir: str, action: str = "borrow") -> DataFrame:
    """Ledger rows of one action (default borrow), matched exactly."""
    return L.filter_action(ledger(spark, tables_dir), action)


def usd_value_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts in tokens, using the registry decimals valid at transaction
    time, and their USD value."""
    registry = read_table(spark, tables_dir, REGISTRY_TABLE)
    return L.usd_value_scaled(ledger(spark, tables_dir), registry)
