"""Keyed tables whose updates rewrite only the buckets they touch.

Rows are dealt to buckets by a hash of their key. An update writes new copies of the
touched buckets beside the old ones, as ``buckets=<n>/v=<update>/bucket=<b>``; the
newest complete copy of each bucket counts. Readers therefore always see whole
buckets, and a write that fails changes nothing. Old copies stay until the owner of
the table deletes them; ``superseded`` lists them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.session import run_folder, written

ROWS_PER_BUCKET = 1_000_000


@dataclass
class BucketedTable:
    spark: SparkSession
    path: str
    key: str
    buckets: int = 0
    """Number of buckets, fixed when the table is created; 0 while there is none."""
    copies: dict[int, list[str]] = field(default_factory=dict)
    """Folders of each bucket's complete copies, oldest first."""
    updates: int = 0
    """Number of the next update."""

    def __post_init__(self) -> None:
        for folder in self._folders(self.path, "buckets="):
            versions = self._folders(folder, "v=")
            complete = [v for v in versions if self._exists(f"{v}/_SUCCESS")]
            if complete:
                self.buckets = int(folder.rpartition("=")[2])
                self.updates = int(versions[-1].rpartition("=")[2]) + 1
                for version in complete:
                    for bucket in self._folders(version, "bucket="):
                        self.copies.setdefault(int(bucket.rpartition("=")[2]), []).append(bucket)

    def create(self, rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Write the first content: rows with one row per key."""
        if self.buckets:
            raise ValueError(f"there is a table at {self.path} already")
        rows = written(rows, run_folder(self.spark, "first-rows"))
        self.buckets = max(1, -(-rows.count() // rows_per_bucket))
        self._write(rows)

    def read(self) -> DataFrame:
        return self._read(list(self.copies))

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """All rows of the buckets that the keys of ``rows`` belong to."""
        return self._read(self._touched(rows))

    def replace(self, rows: DataFrame) -> list[int]:
        """Put ``rows`` (one per key) in place of those with the same keys, add the
        others, and return the buckets that were rewritten."""
        rows = written(rows, run_folder(self.spark, "changed-rows"))
        touched = self._touched(rows)
        if touched:
            before = self._read(touched)
            keys = rows.select(F.col(self.key).alias("_changed"))
            kept = before.join(keys, before[self.key].eqNullSafe(keys["_changed"]), "left_anti")
            self._write(kept.unionByName(rows))
        return touched

    def superseded(self) -> list[str]:
        """Folders of bucket copies that newer ones have replaced."""
        return [old for copies in self.copies.values() for old in copies[:-1]]

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _touched(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def _read(self, buckets: list[int]) -> DataFrame:
        anything = next(iter(self.copies.values()))[-1]
        schema = self.spark.read.parquet(anything).schema
        found = [self.copies[b][-1] for b in buckets if b in self.copies]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame) -> None:
        folder = f"{self.path.rstrip('/')}/buckets={self.buckets}/v={self.updates:08d}"
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        self.updates += 1
        for bucket in self._folders(folder, "bucket="):
            self.copies.setdefault(int(bucket.rpartition("=")[2]), []).append(bucket)

    def _hadoop(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _exists(self, path: str) -> bool:
        files, hadoop_path = self._hadoop(path)
        return files.exists(hadoop_path)

    def _folders(self, path: str, prefix: str) -> list[str]:
        files, hadoop_path = self._hadoop(path)
        if not files.exists(hadoop_path):
            return []
        found = [s.getPath() for s in files.listStatus(hadoop_path) if s.isDirectory()]
        return sorted(p.toString() for p in found if p.getName().startswith(prefix))
