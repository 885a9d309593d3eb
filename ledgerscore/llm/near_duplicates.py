"""Near-duplicate documents by MinHash, with every link confirmed on full sets.

A document is its set of distinct word shingles. Two documents are linked when
the Jaccard similarity of their sets is at least ``similarity`` percent; a group
is everything reachable over links.

1. Each text gets ``bands * rows`` minima of universal hash functions in one
   pass. Documents with equal sets count as one from here on, so a text copied
   a million times costs no comparisons.
2. Documents that agree on all minima of a band share a bucket. In each bucket
   all members are first compared with its least document; that settles groups
   of copies with one comparison per member and bucket.
   A pair is compared by its signatures first (far below the limit it is dropped)
   and then by the full shingle sets of both texts.
3. Buckets that still hold several groups are finished exactly, inside tasks: every
   document outside the bucket's largest group is compared with all others of the
   bucket on full sets, and only links that join two groups are returned. A large
   bucket is cut into tiles, and each pair of tiles is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.llm.words import mix, slices, words_of
from ledgerscore.operators.components import component_roots
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

#: A tile of a large bucket holds about this many shingles; each document counts as
#: some more, which bounds the documents of a tile too.
TILE_LOAD = 500_000
DOCUMENT_LOAD = 200


@dataclass(frozen=True)
class MinHash:
    """Shingle length in words, least similarity in percent, and the banding.
    With 32 bands of 6 rows a pair at 80 % is missed once in 17,000 times."""

    words: int = 5
    similarity: int = 80
    bands: int = 32
    rows: int = 6
    seed: int = 1


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words
    than a shingle has one shingle, its whole sequence; one without words none."""
    found = words_of(texts)
    h, n = found.hashes, len(found.hashes)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    whole = max(0, n - words + 1)
    joined = np.zeros(whole, np.uint64)
    for k in range(words):
        joined += h[k : k + whole] * factors[k]
    joined = mix(joined)
    for lo, hi in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        if hi - lo >= words:
            own = np.sort(joined[lo : hi - words + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif hi > lo:
            short = (h[lo:hi] * factors[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            yield mix(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _signatures(how: MinHash):
    size = how.bands * how.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(how.seed)
        a = rng.integers(0, 1 << 63, (size, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        b = rng.integers(0, 1 << 63, (size, 1), np.uint64)
        room = np.empty((size, 512), np.uint64)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                minima = np.full((hi - lo, size), np.iinfo(np.uint64).max, np.uint64)
                counts = np.zeros(hi - lo, np.int64)
                keys = np.zeros((hi - lo, 2), np.uint64)
                for i, own in enumerate(shingle_sets(batch["text"].slice(lo, hi - lo), how.words)):
                    counts[i] = len(own)
                    keys[i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
                    for at in range(0, len(own), 512):
                        part = own[at : at + 512]
                        here = np.multiply(a, part, out=room[:, : len(part)])
                        here += b
                        np.minimum(minima[i], here.min(axis=1), out=minima[i])
                minima = mix(minima)
                factors = mix(np.arange(1, how.rows + 1, dtype=np.uint64)) | np.uint64(1)
                bands = (minima.reshape(-1, how.bands, how.rows) * factors).sum(axis=2, dtype=np.uint64)
                bands = mix(bands + np.arange(how.bands, dtype=np.uint64))
                ends = np.arange(hi - lo + 1, dtype=np.int32)
                sketch = (minima & np.uint64(255)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(lo, hi - lo),
                        pa.array(counts),
                        pa.array(keys[:, 0].view(np.int64)),
                        pa.array(keys[:, 1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends * how.bands), pa.array(bands.view(np.int64).ravel())),
                        pa.Array.from_buffers(
                            pa.binary(), hi - lo, [None, pa.py_buffer((ends * size).tobytes()), pa.py_buffer(sketch.tobytes())]
                        ),
                    ],
                    names=["doc_id", "n_shingles", "key1", "key2", "buckets", "sketch"],
                )

    return run


def _confirmed(how: MinHash):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch["text_a"], batch["text_b"]]
            keep = np.zeros(batch.num_rows, bool)
            for lo, hi in slices(pc.binary_join_element_wise(*sizes, "")):
                pairs = zip(*(shingle_sets(x.slice(lo, hi - lo), how.words) for x in sizes), strict=True)
                for i, (x, y) in enumerate(pairs, lo):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[i] = both > 0 and 100 * both >= how.similarity * (len(x) + len(y) - both)
            yield batch.select(["u", "v"]).filter(pa.array(keep))

    return run


def _joining_links(how: MinHash):
    """Links ``u, v`` that join groups among the given documents (``doc_id, root,
    text``): enough to connect all that is similar, never all similar pairs."""

    def run(rows: pa.Table) -> pa.Table:
        ids, texts = rows["doc_id"].to_numpy(), rows["text"].combine_chunks()
        sets = [x for lo, hi in slices(texts) for x in shingle_sets(texts.slice(lo, hi - lo), how.words)]
        size = np.array([len(x) for x in sets])
        ends = np.cumsum(size)
        shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
        _, group, members = np.unique(rows["root"].to_numpy(), return_inverse=True, return_counts=True)
        own = np.zeros(len(shingle), np.int32)
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(group != members.argmax()):
            mine = shingle[ends[i] - size[i] : ends[i]]
            own[mine] = 1
            both = np.add.reduceat(own[shingle], ends - size)
            own[mine] = 0
            similar = 100 * both >= how.similarity * (size[i] + size - both)
            near = np.flatnonzero(similar & (group != group[i]))
            joined, at = np.unique(group[near], return_index=True)
            if len(joined):
                links.extend((ids[i], ids[k]) for k in near[at])
                group[np.isin(group, joined)] = group[i]
        u, v = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"u": pa.array(u), "v": pa.array(v)})

    return run


def _agreement(size: int):
    """Equal positions of two signatures."""

    @F.arrow_udf("int")
    def equal(x: pa.Array, y: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(v.buffers()[2], np.uint8)[v.offset * size :][: len(v) * size] for v in (x, y))
        return pa.array((a.reshape(-1, size) == b.reshape(-1, size)).sum(axis=1).astype(np.int32))

    return equal


def near_duplicate_groups(docs: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    ``component_id`` is the least doc_id of the row's group, ``kept`` marks that
    document. Empty and null texts have no shingles and are linked with nothing.
    A row without doc_id belongs to its group but never names it; it is kept only
    when no member has an id. Repeated rows are copies of each other."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    schema = "doc_id long, n_shingles long, key1 long, key2 long, buckets array<long>, sketch binary"
    signed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = written(signed.mapInArrow(_signatures(how), schema), f"{folder}/signatures")

    same_set = signed.where("n_shingles > 0").groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("node"))
    same_set = written(same_set.where("node is not null"), f"{folder}/sets")
    nodes = signed.join(same_set.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    rows = nodes.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(rows.join(shared.drop("n"), "bucket"), f"{folder}/members")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sketches = signed.select("doc_id", "sketch").join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sketches = sketches.dropDuplicates(["doc_id"])
    size, share = how.bands * how.rows, how.similarity / 100
    # Six standard deviations below the expected agreement at the limit.
    least_agreement = int(size * share - 6 * (size * share * (1 - share)) ** 0.5)

    def promising(pairs: DataFrame) -> DataFrame:
        """Pairs ``u, v`` whose signatures agree often enough, with that count."""
        for side in ("u", "v"):
            pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
        agree = pairs.withColumn("agree", _agreement(size)("sketch_u", "sketch_v")).where(F.col("agree") >= least_agreement)
        return agree.select("u", "v", "agree")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side, name in (("u", "text_a"), ("v", "text_b")):
            pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(name)), side)
        return pairs.select("u", "v", "text_a", "text_b").mapInArrow(_confirmed(how), "u long, v long")

    first = members.select(F.col("least").alias("u"), F.col("doc_id").alias("v")).where("u != v").distinct()
    links = written(confirmed(written(promising(first), f"{folder}/promising")), f"{folder}/links")
    roots = component_roots(links)

    # What the first comparison left open: pairs of a bucket that are in different groups.
    placed = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")
    )
    load = F.sum(F.col("n_shingles") + DOCUMENT_LOAD)
    open_buckets = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), load.alias("load"))
    open_buckets = open_buckets.where("low < high").select("bucket", F.ceil(F.col("load") / TILE_LOAD).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    tiled = placed.join(open_buckets, "bucket").select("bucket", "doc_id", "root", "tiles", tile.alias("tile"))
    # A tile meets every other tile of its bucket once; a single tile is a task by itself.
    others = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile"))
    )
    tiled = tiled.select("bucket", "doc_id", "root", "tile", F.explode(others).alias("other"))
    task = ["bucket", "tile_a", "tile_b"]
    tiled = tiled.select("bucket", "doc_id", "root", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
    # Comparing costs far more than the bytes tell, so the number of partitions is stated.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = tiled.join(texts, "doc_id").repartition(partitions, *task).groupBy(*task)
    more = written(grouped.applyInArrow(_joining_links(how), "u long, v long"), f"{folder}/joining-links")
    if not more.isEmpty():
        roots = component_roots(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(more))

    named = same_set.join(roots.withColumnRenamed("node", "node_"), F.col("node") == F.col("node_"), "left").select(
        "key1", "key2", "n_shingles", F.coalesce("root", "node").alias("component")
    )
    grouped = signed.select("doc_id", "n_shingles", "key1", "key2").join(named, ["key1", "key2", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the
    least doc_id; repeated rows of one doc_id leave one row. Rows without doc_id
    stay unless they copy a document that has one."""
    kept = near_duplicate_groups(docs, how).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    with_id = docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return with_id.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), MinHash(words=4))
