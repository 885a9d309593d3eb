"""Structured Streaming jobs over arriving transaction documents.

Landing: JSON Lines files arriving in a folder are read as a stream with a
declared schema, normalised and appended to the ledger table by the file sink,
whose commit log makes each file land exactly once across stops and restarts.

Feature upkeep: the per-wallet aggregate state of the feature table (counts,
sums, minima, maxima, symbol sets) is kept by a streaming aggregation in the
checkpointed state store. After each micro-batch the wallets it touched are
finalised and merged into a versioned feature table; a replayed batch rewrites
the same version, so a restart neither loses nor double-counts rows. Late
documents need no watermark: state is kept per wallet, not per time window,
so a row counts whatever its delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerscore import config
from ledgerscore.functions.payload import is_object
from ledgerscore.operators import features as FT
from ledgerscore.operators.ledger import normalize_ledger
from ledgerscore.sources import tables as T
from ledgerscore.sources.json_ledger import DOCUMENT_SCHEMA_WITH_ID

WALLET = "userWallet"


def land_ledger_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    schema: StructType = DOCUMENT_SCHEMA_WITH_ID,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start landing every JSON Lines file present in ``source_dir`` into the
    Parquet ledger table at ``table_dir``; returns when started (availableNow:
    it processes what is there, then stops)."""
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).json(source_dir)
    rows = normalize_ledger(docs, keep_doc_id="doc_id" in schema.fieldNames())
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )


def land_malformed_lines(
    spark: SparkSession, source_dir: str, quarantine_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start landing the lines of ``source_dir`` that ``land_ledger_stream`` cannot read, those
    that are no JSON object, as ``file, line`` rows in the Parquet table ``quarantine_dir``.
    Run it beside the landing stream, with a checkpoint folder of its own."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source_dir)
    readable = is_object(F.try_parse_json(F.col("value")))
    return (
        lines.where((F.trim("value") != "") & ~readable)
        .select(F.input_file_name().alias("file"), F.col("value").alias("line"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(quarantine_dir)
    )


def _previous_version(spark: SparkSession, path: str, batch_id: int) -> int | None:
    versions = [v for v in T.versions(spark, path) if v < batch_id]
    return versions[-1] if versions else None


def merge_by_key(current: DataFrame | None, changed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``changed`` replace the rows of ``current`` with the same key."""
    if current is None:
        return changed
    # Merged, not broadcast: the keys of a large batch would all pass through the Spark driver.
    kept = current.join(changed.select(*key).hint("merge"), list(key), "left_anti")
    return kept.unionByName(changed.select(*current.columns))


def feature_batch_writer(
    table_dir: str,
    as_of: str,
    columns: Sequence[str] | None,
    after: Callable[[SparkSession, DataFrame, int], None] | None = None,
):
    """foreachBatch function: merge the batch's updated wallet states into the
    feature table as version ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = FT.finalize_features(batch, as_of)
        if columns:
            changed = changed.select(*columns)
        # The merge reads the batch twice; its state is updated once.
        changed = changed.persist()
        prev = _previous_version(spark, table_dir, batch_id)
        current = spark.read.parquet(f"{table_dir}/v={prev:08d}") if prev is not None else None
        T.write_next_version(merge_by_key(current, changed, [WALLET]), table_dir, batch_id)
        changed.unpersist()
        if after is not None:
            after(spark, T.read_current(spark, table_dir), batch_id)

    return write


def maintain_wallet_features(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    as_of: str = config.DEFAULT_AS_OF,
    columns: Sequence[str] | None = None,
    source_format: str = "parquet",
    files_per_batch: int | None = 1,
    after_batch: Callable[[SparkSession, DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start keeping the feature table at ``table_dir`` current with the raw
    documents arriving in ``source_dir`` (availableNow trigger). With ``files_per_batch=None``
    all files that wait there make one micro-batch."""
    arriving = spark.readStream.format(source_format).schema(schema)
    if files_per_batch is not None:
        arriving = arriving.option("maxFilesPerTrigger", files_per_batch)
    state = FT.wallet_state(normalize_ledger(arriving.load(source_dir)))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(feature_batch_writer(table_dir, as_of, columns, after_batch))
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an availableNow query has processed its input, and surface
    its failure if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_columns() -> list[str]:
    """Feature columns kept by the streaming feature table."""
    cols = [WALLET, "total_transactions", "first_tx_time", "last_tx_time", "num_unique_assets", "wallet_age_days"]
    for a in ("deposit", "borrow", "repay"):
        cols += [f"{a}_total_amount_usd", f"{a}_num_actions", f"{a}_frequency_days", f"{a}_last_action_age_days"]
    return cols + ["liquidationcall_num_actions", "repay_to_borrow_ratio_usd", "liquidation_ratio"]
