"""Raw transaction documents to typed ledger rows.

A ledger row is one transaction document with a known wallet:
``doc_id, userWallet, txHash, ts, action, amount, price_usd, asset, amount_usd``.
Normalisation is one narrow projection: the payload is parsed once per row and
every field is a native expression, so Catalyst pushes the wallet filter into
the Parquet scan and prunes every raw column it does not need.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerscore.functions import payload as P
from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.functions.time import epoch_to_timestamp

ship_with_tasks(__name__)

LEDGER_COLUMNS = ("doc_id", "userWallet", "txHash", "ts", "action", "amount", "price_usd", "asset", "amount_usd")


def with_payload_values(raw: DataFrame, column: str = "actionData") -> DataFrame:
    """Adds amount, price_usd and asset with their defaults, plus amount_usd,
    and the staged payload parts they come from (``_``-prefixed)."""
    parts = P.with_payload_parts(raw, column)
    values = parts.withColumns(
        {
            "amount": P.part_number("_amt"),
            "price_usd": P.part_number("_prc"),
            "asset": P.part_text("_sym"),
        }
    )
    return values.withColumn("amount_usd", F.col("amount") * F.col("price_usd"))


def normalize_ledger(raw: DataFrame, keep_doc_id: bool = True) -> DataFrame:
    """Typed ledger rows of the documents whose wallet is known; repeated
    documents stay. Accepts the payload as JSON text or as a VARIANT."""
    keys = ["doc_id"] if keep_doc_id and "doc_id" in raw.columns else []
    known = raw.where(F.col("userWallet").isNotNull()).select(
        *keys, "userWallet", "txHash", epoch_to_timestamp(F.col("timestamp")).alias("ts"), "action", "actionData"
    )
    return with_payload_values(known).select(*keys, *LEDGER_COLUMNS[1:])


def filter_action(ledger: DataFrame, action: str) -> DataFrame:
    """Ledger rows of one action, compared as exact, case-sensitive text."""
    return ledger.where(F.col("action") == F.lit(action))


@F.pandas_udf(StringType())
def canonical_symbol(symbols: pd.Series) -> pd.Series:
    """Trimmed, NFC-normalised, upper-case symbol, as the registry writes it."""
    return symbols.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).upper())


def registry_segments(registry: DataFrame) -> DataFrame:
    """Disjoint listing segments per symbol, each with the registry row that
    is valid throughout it.

    The segment boundaries are all listing and delisting times of a symbol.
    Within a segment no listing starts or ends, so a registry row covers all
    of it or none; of the rows covering it the one listed last wins. Segments
    make the ledger lookup an equality join plus a range test that matches at
    most one row, so the lookup never repeats or drops ledger rows.
    """
    bounds = (
        registry.select("symbol", F.col("listed_at").alias("start"))
        .unionByName(registry.where(F.col("delisted_at").isNotNull()).select("symbol", F.col("delisted_at").alias("start")))
        .distinct()
    )
    by_symbol = Window.partitionBy("symbol").orderBy("start")
    segments = bounds.withColumn("end", F.lead("start").over(by_symbol))
    r = registry.alias("r")
    s = segments.alias("s")
    covering = s.join(
        r,
        (F.col("s.symbol") == F.col("r.symbol"))
        & (F.col("r.listed_at") <= F.col("s.start"))
        & (
            F.col("r.delisted_at").isNull()
            | (F.col("s.end").isNotNull() & (F.col("r.delisted_at") >= F.col("s.end")))
        ),
    )
    return covering.groupBy(F.col("s.symbol").alias("symbol"), F.col("s.start").alias("start"), F.col("s.end").alias("end")).agg(
        F.max_by(F.col("r.decimals"), F.struct(F.col("r.listed_at"), F.col("r.asset_id"))).alias("decimals")
    )


# Registries above this many segments are joined by shuffle instead of broadcast.
BROADCAST_SEGMENTS_LIMIT = 100_000


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_SEGMENTS_LIMIT) -> DataFrame:
    """``table``, marked for broadcast only when it has at most ``limit`` rows."""
    table = table.cache()
    return F.broadcast(table) if table.count() <= limit else table


def with_token_values(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """``rows`` (with amount, price_usd, asset and ts) plus the registry row valid at
    transaction time (``listed_symbol``, ``decimals``), the amount in ``tokens`` and its
    value ``usd_scaled``; all four are NULL for assets not listed at that time."""
    segments = broadcast_if_small(registry_segments(registry).withColumnRenamed("symbol", "listed_symbol"))
    joined = rows.withColumn("_canonical", canonical_symbol(F.col("asset"))).join(
        segments,
        (F.col("_canonical") == F.col("listed_symbol"))
        & (F.col("ts") >= F.col("start"))
        & (F.col("end").isNull() | (F.col("ts") < F.col("end"))),
        "left",
    )
    tokens = F.col("amount") / F.pow(F.lit(10.0), F.col("decimals").cast("double"))
    return joined.select(
        *rows.columns, "listed_symbol", F.col("decimals").cast("int").alias("decimals"),
        tokens.alias("tokens"), (tokens * F.col("price_usd")).alias("usd_scaled"),
    )


def usd_value_scaled(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Base-unit amounts converted to tokens with the decimals of the registry
    row valid at transaction time, and valued in USD."""
    return with_token_values(ledger, registry).select(
        "doc_id", "userWallet", "ts", "asset", "decimals", "tokens", "usd_scaled"
    )
