"""Shards of near-equal size by minimax contiguous partition.

Documents with equal texts form an atomic group. The groups stand in the order of
a text hash, and the row of groups is cut into ``shards`` contiguous parts so that
the largest part is as small as possible: a binary search finds the least capacity
at which a greedy walk fits all groups.

The walk needs only prefix sums, so it runs on sums over hash ranges. Ranges in
which a cut may fall are read again at finer steps until they hold one group each;
the Spark driver sees a bounded number of sums at each step.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.numbering import numbered_within
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

#: Bits of the text hash that order the groups, and bits added at each reading.
PLACE_BITS = 60
FIRST_BITS = 12
STEP_BITS = 8


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where each part after the first starts when parts are filled up to
    ``capacity``, which is at least the largest size."""
    total = [0, *accumulate(sizes)]
    cuts, at = [], 0
    while at < len(sizes):
        at = bisect_right(total, total[at] + capacity) - 1
        cuts.append(at)
    return cuts[:-1]


def least_capacity(sizes: list[int], parts: int) -> int:
    """The smallest capacity at which ``parts`` contiguous parts hold all sizes."""
    low, high = max([1, *sizes]), max(1, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < parts:
            high = middle
        else:
            low = middle + 1
    return low


def _read(groups: DataFrame, within: dict[int, list[int]]) -> list[tuple[int, int, int, bool]]:
    """``(first place, bits, bytes, whether it holds one group)`` of the occupied
    hash ranges inside the ranges ``within``: prefixes by their number of bits."""
    found = []
    for bits, prefixes in within.items():
        finer = min(PLACE_BITS, bits + STEP_BITS) if bits else FIRST_BITS
        rows = groups.where(F.shiftright("place", PLACE_BITS - bits).isin(prefixes)) if bits else groups
        rows = rows.groupBy(F.shiftright("place", PLACE_BITS - finer).alias("prefix"))
        for r in rows.agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).collect():
            found.append((r["prefix"] << (PLACE_BITS - finer), finer, r["bytes"], r["n"] == 1))
    return found


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The first ``place`` of every shard but the first, for groups ``place, bytes``.

    The least capacity lies between the larger of the mean and the largest group,
    and the capacity that keeps whole ranges together. A greedy cut moves forward
    with the capacity, so each cut lies between its places at these two bounds;
    ranges of several groups between them are read again in finer steps. When none
    is left, the search on the sums is exact."""
    largest = groups.agg(F.max("bytes")).first()[0] or 1
    ranges = sorted(_read(groups, {0: []}))
    while True:
        sizes = [r[2] for r in ranges]
        total = [0, *accumulate(sizes)]
        high = least_capacity(sizes, shards)
        low = max(largest, -(-total[-1] // shards))
        first = last = 0
        within: dict[int, list[int]] = {}
        seen = set()
        for _ in range(shards - 1):
            first = total[bisect_right(total, first + low) - 1]
            at = bisect_right(total, last + high) - 1
            divisible = at < len(ranges) and not ranges[at][3]
            last = min(last + high, total[-1]) if divisible else total[at]
            for i in range(max(0, bisect_right(total, first) - 1), min(len(ranges), bisect_right(total, last))):
                place, bits, _, single = ranges[i]
                if not single and i not in seen:
                    seen.add(i)
                    within.setdefault(bits, []).append(place >> (PLACE_BITS - bits))
        if not seen:
            return [ranges[i][0] for i in greedy_cuts(sizes, high)]
        ranges = sorted([r for i, r in enumerate(ranges) if i not in seen] + _read(groups, within))


def in_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 1, a null text counts as empty.
    Rows with equal texts share a shard. ``slot`` numbers the rows of a shard from 0
    without gaps. With fewer groups than shards, the last shards stay empty."""
    spark = docs.sparkSession
    folder = run_folder(spark, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - PLACE_BITS).alias("place"),
    )
    rows = written(rows, f"{folder}/rows")
    groups = written(rows.groupBy("place").agg(F.sum("size").alias("bytes")), f"{folder}/groups")
    shard = F.lit(0)
    for cut in minimax_cuts(groups, shards):
        shard = shard + (F.col("place") >= cut).cast("int")
    numbered = numbered_within(rows.withColumn("shard", shard), ["shard"], ["doc_id", "size", "text_crc32"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return in_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
