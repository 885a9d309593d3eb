"""Row numbers within groups, when one group may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str, ranges: int = 256) -> DataFrame:
    """``df`` with the long column ``name``: 0, 1, 2, ... within each group.

    Each group is dealt into ``ranges`` by a hash of the ``order`` columns; rows are
    numbered in a range and ranges follow each other, so no task gets a whole group.
    Rows equal in the ``order`` columns may swap numbers. ``groups`` must have few
    distinct values: the starts of all ranges are broadcast."""
    dealt = df.withColumn("_range", F.pmod(F.xxhash64(*order), F.lit(ranges)))
    counts = dealt.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    rows = dealt.withColumn("_at", F.row_number().over(inside) - 1).join(F.broadcast(starts), [*groups, "_range"])
    return rows.select(*df.columns, (F.col("_start") + F.col("_at")).cast("long").alias(name))
