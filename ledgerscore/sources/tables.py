"""Parquet tables: the landed inputs and the versioned tables jobs maintain.

A versioned table is a folder of immutable snapshots ``v=<n>``; the current
table is the newest complete snapshot. Updating a table writes the next
snapshot beside the others, so a job never reads and overwrites the same files,
readers always see a complete table, and a failed write leaves the current
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LEDGER_TABLE = "lending_tx"
LEDGER_UPDATES_TABLE = "lending_tx_updates"
REGISTRY_TABLE = "reserve_assets"
LABELS_TABLE = "cluster_labels"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path, or at least one match of a glob pattern, exists."""
    fs, hpath = _fs(spark, path)
    matches = fs.globStatus(hpath)
    return matches is not None and len(matches) > 0


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete snapshots of a versioned table, ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                found.append(int(name[2:]))
    return sorted(found)


def current_version(spark: SparkSession, path: str) -> int | None:
    found = versions(spark, path)
    return found[-1] if found else None


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete snapshot, or None (or an empty frame with ``schema``)
    when the table has none yet."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(f"{path.rstrip('/')}/v={version:08d}")


def write_next_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as the next snapshot (or as ``version``, replacing an
    incomplete or repeated write of that same version) and return its number."""
    spark = df.sparkSession
    if version is None:
        current = current_version(spark, path)
        version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/v={version:08d}")
    return version


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a whole table, replacing what a previous run wrote there, and
    return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
