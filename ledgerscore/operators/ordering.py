"""Dense 0-based ranks within a few groups, computed without a global sort in
one task.

``row_number()`` over a window partitioned only by a low-cardinality column
(an algorithm name) would put every row of that group in one task. Instead the
rows are range-partitioned on (group, order), which samples the data to make
balanced, ordered buckets; each bucket is ranked locally, and the ranks are
shifted by the row counts of the earlier buckets of the same group. The count
table has at most one row per (bucket, group) pair, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.session import checkpoint

# Up to this many rows are ranked in one window task.
SMALL_ROWS = 1_000_000


def dense_rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` = 0-based position of each row within its group, ordered by
    ``order_cols`` (rows must be distinct on group + order columns)."""
    spark = df.sparkSession
    order = [F.col(k).asc_nulls_first() for k in order_cols]
    if df.count() <= SMALL_ROWS:
        # Checked small: one window task is cheaper than bucketing.
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]).withColumn(
        "_bucket", F.spark_partition_id()
    )
    # The bucket of a row must not change if a task is recomputed.
    ranged = checkpoint(ranged)
    counts = ranged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = counts.select(*group_cols, "_bucket", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in order_cols])
    ranked = ranged.withColumn("_local", F.row_number().over(local) - 1)
    joined = ranked.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int")).drop("_bucket", "_local", "_offset")
