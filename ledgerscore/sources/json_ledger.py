"""Transaction documents stored as JSON files.

Files are read with a declared schema, never an inferred one; the payload is a
VARIANT, so nested objects, strings and other values keep their kind. A JSON
array per file needs ``multi_line=True`` (one task per file); JSON Lines files
split across tasks and suit large inputs.

By default a missing path or a malformed or cut-off file fails the read. In
tolerant mode each such path or file is reported with its reason and
contributes no rows, and the result keeps the ledger's columns and types.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from ledgerscore.operators.ledger import normalize_ledger
from ledgerscore.sources.tables import path_exists

log = logging.getLogger(__name__)

DOCUMENT_FIELDS = (
    StructField("userWallet", StringType()),
    StructField("txHash", StringType()),
    StructField("timestamp", LongType()),
    StructField("action", StringType()),
    StructField("actionData", VariantType()),
)

DOCUMENT_SCHEMA = StructType(list(DOCUMENT_FIELDS))
DOCUMENT_SCHEMA_WITH_ID = StructType([StructField("doc_id", LongType()), *DOCUMENT_FIELDS])

_CORRUPT = "_corrupt_record"


@dataclass
class ReadReport:
    """Paths or files that were skipped in tolerant mode, with the reason."""

    messages: list[str] = field(default_factory=list)


def _empty_ledger(spark: SparkSession, schema: StructType) -> DataFrame:
    return normalize_ledger(spark.createDataFrame([], schema), keep_doc_id="doc_id" in schema.fieldNames())


def read_documents_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = DOCUMENT_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Raw documents from JSON files; fails on a missing path or bad JSON."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "FAILFAST").json(paths)


def read_ledger_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = DOCUMENT_SCHEMA,
    multi_line: bool = True,
    tolerant: bool = False,
    report: ReadReport | None = None,
) -> DataFrame:
    """Typed ledger rows from JSON documents (see ``normalize_ledger``)."""
    keep_id = "doc_id" in schema.fieldNames()
    if not tolerant:
        return normalize_ledger(read_documents_json(spark, paths, schema, multi_line), keep_doc_id=keep_id)
    report = report if report is not None else ReadReport()
    paths = [paths] if isinstance(paths, str) else list(paths)
    present = []
    for p in paths:
        if path_exists(spark, p):
            present.append(p)
        else:
            report.messages.append(f"{p}: not found")
    if not present:
        for m in report.messages:
            log.warning(m)
        return _empty_ledger(spark, schema)
    with_corrupt = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    docs = (
        spark.read.schema(with_corrupt)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .json(present)
        .withColumn("_file", F.input_file_name())
        .cache()
    )
    bad = [r["_file"] for r in docs.where(F.col(_CORRUPT).isNotNull()).select("_file").distinct().collect()]
    for f in sorted(bad):
        report.messages.append(f"{f}: not valid JSON")
    for m in report.messages:
        log.warning(m)
    good = docs.where(~F.col("_file").isin(bad)) if bad else docs
    return normalize_ledger(good.drop(_CORRUPT, "_file"), keep_doc_id=keep_id)
