"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent between 0
(all sources equal) and 1 (as they are). The exponent is found by bisection: the
largest that reaches the wanted entropy, or the smallest that keeps every source
within the repetition limit if that is larger. The budget is set so that the least
repeated source is used exactly once: no document is left out, small sources repeat.

The schedule deals every source evenly over blocks: a document's place in each pass
over its source is a hash, so each block holds all sources in their weights and has
an order of its own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table


@dataclass(frozen=True)
class Mixture:
    """``entropy`` is the least wanted, as a share of that of equal weights;
    ``max_passes`` the most often that a source may be used."""

    entropy: float = 0.95
    max_passes: float = 2.0
    blocks: int = 64
    seed: int = 11


def weights(tokens: dict, exponent: float) -> dict:
    """Normalised weights of sources with these token counts."""
    top = max(tokens.values())
    powers = {s: (n / top) ** exponent for s, n in tokens.items()}
    total = sum(powers.values())
    return {s: p / total for s, p in powers.items()}


def passes(tokens: dict, exponent: float) -> dict:
    """How often each source is used when the least used one is used once."""
    wanted = weights(tokens, exponent)
    least = min(wanted[s] / n for s, n in tokens.items())
    return {s: wanted[s] / n / least for s, n in tokens.items()}


def _bisect(holds) -> float:
    """The border in [0, 1] at which ``holds`` turns from true to false."""
    low, high = 0.0, 1.0
    if holds(high):
        return high
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def fitting_exponent(tokens: dict, how: Mixture) -> float:
    """The exponent for sources with these token counts, all above 0."""
    if len(tokens) < 2:
        return 1.0

    def entropy(exponent: float) -> float:
        return -sum(w * math.log(w) for w in weights(tokens, exponent).values() if w > 0) / math.log(len(tokens))

    even_enough = _bisect(lambda a: entropy(a) >= how.entropy)
    repeated_too_often = _bisect(lambda a: max(passes(tokens, a).values()) > how.max_passes)
    return max(even_enough, min(1.0, repeated_too_often + 1e-9))


def scheduled(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """``docs`` once per use, with a struct ``_use``: ``pass`` (from 0), ``tokens``,
    ``weight`` of its source, ``block`` and ``place``, its order in the block.

    Needs ``doc_id, text, source``; other columns pass through. Tokens are words, and
    one for the end of each document, so empty and null texts count too. Rows without
    a source are a source of their own. The token counts of all sources, of which
    there are few, reach the Spark driver. Repeated rows are scheduled each."""
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    counted = written(
        docs.select("source", (words + 1).cast("long").alias("tokens")).groupBy("source").agg(F.sum("tokens").alias("tokens")),
        run_folder(docs.sparkSession, "mixing") + "/sources",
    )
    tokens = {r["source"]: r["tokens"] for r in counted.collect()}
    exponent = fitting_exponent(tokens, how) if tokens else 1.0
    wanted, used = (weights(tokens, exponent), passes(tokens, exponent)) if tokens else ({}, {})
    plan = docs.sparkSession.createDataFrame(
        [(s, float(wanted[s]), float(used[s])) for s in tokens], "_source string, _weight double, _passes double"
    )
    # One row per source.
    rows = docs.select(F.struct(*docs.columns).alias("_own"), "doc_id", "text", "source")
    rows = rows.join(F.broadcast(plan), F.col("source").cast("string").eqNullSafe(F.col("_source")), "left")
    unit = lambda *parts: F.shiftrightunsigned(F.xxhash64("doc_id", *parts), 11) / float(1 << 53)
    # A broken last pass takes the documents whose hash is below its length.
    whole = F.floor("_passes").cast("int")
    extra = (unit(F.lit(how.seed)) < F.col("_passes") - whole).cast("int")
    rows = rows.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.greatest(whole + extra, F.lit(1)) - 1)))
    place = (F.col("_pass") + unit(F.lit(how.seed + 1), F.col("_pass")) * F.least(F.lit(1.0), F.col("_passes") - F.col("_pass"))) / F.col("_passes")
    block = F.least(F.floor(place * how.blocks), F.lit(how.blocks - 1)).cast("int")
    use = F.struct(
        F.col("_pass").alias("pass"), (words + 1).cast("long").alias("tokens"), F.col("_weight").alias("weight"),
        block.alias("block"), F.xxhash64("doc_id", F.lit(how.seed + 2), "_pass").alias("place"),
    )
    return rows.select("_own", use.alias("_use")).select("_own.*", "_use")


def mixed(docs: DataFrame, how: Mixture = Mixture()) -> DataFrame:
    """The documents once per use, in the order of the blocks, with their own columns."""
    rows = scheduled(docs, how)
    # Blocks are ordered over partitions; a block is cut by its places where it is large.
    return rows.repartitionByRange("_use.block", "_use.place").sortWithinPartitions("_use.block", "_use.place").select(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing schedule of all documents."""
    rows = scheduled(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return rows.select("doc_id", "source", "_use.pass", "_use.tokens", "_use.weight", "_use.block", "_use.place")
