"""A trie of conversation prefixes, aggregated by ROLLUP.

Conversations that start with the same turns share work: their common prefix has to be
tokenised, cached or trained on once. The trie tells for every distinct prefix how many
conversations have it and what sharing it saves.

Turns become columns: a row holds a block of ``WIDTH`` consecutive turns, and ROLLUP over
these columns aggregates all prefixes inside the block at once; ``grouping_id`` tells
their depth. Longer conversations go on in further blocks, keyed by the node that the
blocks before lead to, so conversations of any length take a single pass.

A node is named by two 64-bit hashes that combine the digests and positions of its turns.
No step needs a whole conversation in one task: turns are range-partitioned, running
totals are taken inside the ranges, and what earlier ranges add is joined to later ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.session import run_folder, written

ship_with_tasks(__name__)

#: Turns of a block.
WIDTH = 8

TURNS = [f"t{j}" for j in range(WIDTH)]

#: Every prefix of the blocks with its least conversation; ``turns`` of them are in the block.
PREFIXES_SQL = f"""
select block, node_a, node_b, {", ".join(TURNS)},
       {WIDTH} - bit_count(grouping_id()) as turns,
       min(conv_id) as conv_id, count(*) as n_convs, max(words_before) as words_before,
       sum(last_leaf) as n_leaves, sum(later) as later,
       array({", ".join(f"sum(s{j})" for j in range(WIDTH))}) as shared
from {{blocks}}
group by block, node_a, node_b, rollup({", ".join(TURNS)})
"""


def _running(df: DataFrame, totals: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``df`` (``conv_id``, ``range``, ``turn``, ``digest``) with totals of each row and the
    rows before it in its conversation. A total is an aggregate of rows, and ``old`` and
    ``new`` combined."""
    inside = Window.partitionBy("conv_id", "range").orderBy("turn", "digest").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy("conv_id", "range").agg(*[one.alias(name) for name, (one, _) in totals.items()])
    again = {name: F.bit_xor(name) if name.startswith("node") else F.sum(name) for name in totals}
    parts = parts.select("conv_id", "range", *[again[name].over(before).alias(f"_{name}") for name in totals])
    # A range can go on with one conversation of earlier ranges, so this has a row per range at most.
    parts = parts.where(F.col(f"_{next(iter(totals))}").isNotNull())
    rows = df.select("*", *[one.over(inside).alias(name) for name, (one, _) in totals.items()])
    rows = rows.join(F.broadcast(parts), ["conv_id", "range"], "left")
    return rows.withColumns({name: both for name, (_, both) in totals.items()}).drop(*[f"_{name}" for name in totals])


def ordered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """``conv_id, at, digest, words, words_to, node_a, node_b`` of every turn: its position
    from 0, and the words and the node name up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The number of a row only keeps many equal rows from falling into one range.
    ranged = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(ranges, "conv_id", "turn", "digest", "row")
    ranged = written(ranged.drop("row").withColumn("range", F.spark_partition_id()), f"{folder}/ranges")
    plus = lambda name: F.col(name) + F.coalesce(f"_{name}", F.lit(0))
    ranged = _running(ranged, {"at": (F.count(F.lit(1)), plus("at")), "words_to": (F.sum("words"), plus("words_to"))})
    ranged = written(ranged.withColumn("at", F.col("at") - 1), f"{folder}/positions")
    names = {"node_a": F.xxhash64("at", "digest"), "node_b": F.xxhash64("digest", "at")}
    both = lambda name: F.col(name).bitwiseXOR(F.coalesce(f"_{name}", F.lit(0)))
    return _running(ranged, {name: (F.bit_xor(tag), both(name)) for name, tag in names.items()}).drop("range", "turn")


def _blocks(ordered: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns as columns, the node and the words
    before the block, and the words up to its end. Turns carry their words."""
    j, own = F.col("at") % WIDTH, F.struct("digest", "words")
    tags = (F.xxhash64("at", "digest"), F.xxhash64("digest", "at"))
    first = [F.max(F.when(j == 0, F.col(n).bitwiseXOR(tag))).alias(n) for n, tag in zip(("node_a", "node_b"), tags, strict=True)]
    return ordered.groupBy("conv_id", F.expr(f"at div {WIDTH}").alias("block")).agg(
        *first,
        F.min(F.col("words_to") - F.col("words")).alias("words_before"),
        F.max("words_to").alias("words_to"),
        *[F.max(F.when(j == k, own)).alias(t) for k, t in enumerate(TURNS)],
    )


def _prefixes(blocks: DataFrame) -> DataFrame:
    """Every node: ``depth, a, b, parent_a, parent_b, conv_id, n_convs, n_leaves,
    saved_tokens, words_above``. What a block does not reach is left out, and so is what
    its first node repeats of the block before."""
    found = blocks.sparkSession.sql(PREFIXES_SQL, blocks=blocks)
    turns = F.array(*TURNS)
    found = found.where("turns = 0 and block = 0 or turns > 0").where(
        (F.col("turns") == 0) | F.get(turns, F.col("turns") - 1).isNotNull()
    )
    at = lambda j: F.col("block") * WIDTH + j
    tag = {
        "a": lambda j: F.xxhash64(at(j), F.col(f"t{j}.digest")),
        "b": lambda j: F.xxhash64(F.col(f"t{j}.digest"), at(j)),
    }
    named = {}
    for side, one in tag.items():
        above, whole = F.col(f"node_{side}"), F.col(f"node_{side}")
        for j in range(WIDTH):
            above = above.bitwiseXOR(F.when(F.col("turns") > j + 1, one(j)).otherwise(F.lit(0)))
            whole = whole.bitwiseXOR(F.when(F.col("turns") > j, one(j)).otherwise(F.lit(0)))
        named |= {side: whole, f"parent_{side}": above}
    words = sum((F.when(F.col("turns") > j + 1, F.col(f"t{j}.words")).otherwise(F.lit(0)) for j in range(WIDTH)), F.col("words_before"))
    # The subtree of a node holds what its conversations share from its own turn on.
    saved = F.aggregate(F.slice("shared", F.greatest("turns", F.lit(1)), F.lit(WIDTH)), F.col("later"), lambda x, y: x + y)
    return found.select(
        at(F.col("turns")).cast("long").alias("depth"), *[c.alias(n) for n, c in named.items()],
        "conv_id", "n_convs", "n_leaves", saved.alias("saved_tokens"), words.alias("words_above"),
    )


def _digest_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``depth, a, b, ends_sha256`` from ``depth, a, b, conv_id`` in this order: the hash of
    each node's ids, carried from row to row and over batches."""
    names, types = ["depth", "a", "b", "ends_sha256"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    finished = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
    node, running = None, None
    for batch in batches:
        done = []
        for depth, a, b, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node == (depth, a, b):
                running.update(b",%d" % conv)
                continue
            if node:
                done.append((*node, running.hexdigest()))
            node, running = (depth, a, b), hashlib.sha256(b"%d" % conv)
        yield finished(done)
    if node:
        yield finished([(*node, running.hexdigest())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversation prefixes in ``turns`` (``conv_id, turn, role, text``;
    other columns are ignored). A node is a distinct sequence of first turns (role and
    text); a null role or text is empty.

    ``conv_id`` the least conversation with this prefix, ``depth`` its turns,
    ``parent_conv_id`` that of the prefix without its last turn, ``n_convs`` conversations
    with it, ``n_children`` and ``n_leaves`` its direct continuations and the ends of its
    subtree, ``saved_tokens`` the words of repeated turns in its subtree, ``ends_sha256``
    the hash of the ids, ascending and joined by commas, of conversations that end with it.

    Turns are ordered by ``turn``, nulls first, and equal ones by content; a repeated row is
    a turn of its own. Turns without conv_id are left out. ``conversations`` (``conv_id``)
    names conversations that may have no turns; they end at the root. Without any
    conversation there is no node.

    The ids of one node are hashed in order, in one task, which holds one at a time."""
    folder = run_folder(turns.sparkSession, "prefix-trie")
    ordered = written(ordered_turns(turns, folder), f"{folder}/turns")
    every = ordered.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("depth"), F.sum("words").alias("words"),
        F.bit_xor(F.xxhash64("at", "digest")).alias("a"), F.bit_xor(F.xxhash64("digest", "at")).alias("b"),
    )
    blocks = _blocks(ordered)
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(every, "conv_id", "left_anti")
        zeros = {n: F.lit(0).cast("long") for n in ("depth", "words", "a", "b")}
        every = every.unionByName(silent.withColumns(zeros))
        zeros = {n: F.lit(0).cast("long") for n in ("block", "node_a", "node_b", "words_before", "words_to")}
        blocks = blocks.unionByName(silent.withColumns(zeros), allowMissingColumns=True)
    every, blocks = written(every, f"{folder}/conversations"), written(blocks, f"{folder}/blocks")

    nothing = {n: F.lit(0).cast("long") for n in ("last_leaf", "later", *(f"s{j}" for j in range(WIDTH)))}
    nodes = written(_prefixes(blocks.withColumns(nothing)).drop("n_leaves", "saved_tokens"), f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["depth", "a", "b"], "left").fillna(0, ["n_children"])

    # A node belongs to its least conversation, which then owns all its later nodes too;
    # the words before the first node it owns are shared with a lesser conversation.
    owners = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "words_above")).alias("first"), F.count_if(F.col("n_children") == 0).alias("last_leaf")
    )
    shares = every.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("first.depth", F.col("depth") + 1).alias("own_depth"),
        F.coalesce("first.words_above", "words").alias("shared_words"), F.coalesce("last_leaf", F.lit(0)).alias("last_leaf"),
    )
    measured = blocks.join(shares, "conv_id").withColumn("later", F.greatest(F.col("shared_words") - F.col("words_to"), F.lit(0)))
    reached = lambda j: F.col("block") * WIDTH + j + 1 < F.col("own_depth")
    measured = measured.withColumns({f"s{j}": F.when(reached(j), F.coalesce(F.col(f"t{j}.words"), F.lit(0))).otherwise(F.lit(0)) for j in range(WIDTH)})
    totals = _prefixes(measured).select("depth", "a", "b", "n_leaves", "saved_tokens")

    key = ["depth", "a", "b"]
    ends = every.select(*key, "conv_id").repartition(*key).sortWithinPartitions(*key, "conv_id")
    ends = ends.mapInArrow(_digest_of_ids, "depth long, a long, b long, ends_sha256 string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(totals, key).join(ends, key, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
