"""Session settings and shared storage locations.

Jobs write tables and lineage checkpoints only under the folder the cluster
names in ``spark.checkpoint.dir``: it must be storage that every executor and
the Spark driver can reach (HDFS, S3, a shared mount). Only a session that runs
on one machine may leave it unset; the warehouse folder then serves.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all ledger times are UTC instants and
    calendar logic (month starts) is defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes ``<shared>/lineage`` the SparkContext's checkpoint folder when it
    has none, so ``DataFrame.checkpoint`` writes to shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not _one_machine(spark):
            raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder that every executor shares")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerscore-shared"
    base = base.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/lineage")
    return base


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder for one job's output tables, distinct per input folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(whole.encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/ledgerscore/{path.getName() or 'tables'}-{tag}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (written to the shared checkpoint folder) that cuts
    lineage; recomputation after a lost executor restarts from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path in shared storage for one run's intermediate tables."""
    return f"{shared_dir(spark)}/ledgerscore/runs/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back: it is computed once, and
    survives the loss of the executors that made it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
