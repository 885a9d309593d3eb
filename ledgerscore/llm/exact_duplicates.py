"""Exact duplicates by Grace hashing: texts meet in hash buckets and are compared whole.

1. Each task keeps the distinct texts it has seen in an open-addressing table and passes
   on one leader per text with the number of its copies, so a text that fills a third of
   the corpus crosses the network once per task.
2. Leaders are partitioned by hash into buckets. A bucket's table takes texts until it is
   full; copies of these are settled at once. Texts that find it full are written out,
   partitioned again by another hash and so on, until every bucket fits.
3. Leaders name their group's best document, and documents learn it from their leader.

White space is deleted before texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 8_000_000
#: Buckets of one partitioning at most; more texts than these hold are partitioned again.
MOST_BUCKETS = 20_000
FIELDS = {
    "row": pa.int64(), "doc_id": pa.int64(), "chars": pa.int64(), "leader": pa.int64(), "copies": pa.int64(),
    "digest": pa.binary(), "text": pa.binary(),
}
SCHEMA = "row long, doc_id long, chars long, leader long, copies long, digest binary, text binary"


@dataclass(frozen=True)
class GraceHash:
    """Bytes of distinct texts that a table holds at most (a longer text is alone)."""

    table_bytes: int = 64_000_000


class TextTable:
    """An open-addressing hash table of whole texts with linear probing. ``place`` gives
    a text's number, a new one if it is not known, or -1 when the table is full."""

    def __init__(self, most: int):
        self.most, self.held, self.texts, self.hashes = most, 0, [], []
        self.slots = [-1] * 1024

    def place(self, digest: bytes, text: bytes) -> int:
        h, last = int.from_bytes(digest[:8], "little"), len(self.slots) - 1
        at = h & last
        while (k := self.slots[at]) >= 0:
            if self.hashes[k] == h and self.texts[k] == text:
                return k
            at = (at + 1) & last
        if self.texts and self.held + len(text) > self.most:
            return -1
        self.slots[at] = len(self.texts)
        self.texts.append(text)
        self.hashes.append(h)
        self.held += len(text) + 100
        if 2 * len(self.texts) > last:
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        last = 4 * len(self.slots) - 1
        self.slots = [-1] * (last + 1)
        for k, h in enumerate(self.hashes):
            at = h & last
            while self.slots[at] >= 0:
                at = (at + 1) & last
            self.slots[at] = k


def _batches(rows: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded bytes."""
    at, size = 0, 0
    for i, row in enumerate(rows):
        size += 100 + len(row[-1] or b"")
        if size > BATCH_BYTES or i + 1 == len(rows):
            columns = zip(*rows[at : i + 1], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, FIELDS[n]) for c, n in zip(columns, names, strict=True)], names=names)
            at, size = i + 1, 0


def _led(how: GraceHash):
    """A row per document with its leader, and a row with text and copies per leader."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        table, best = TextTable(how.table_bytes), []

        def leaders() -> Iterator[pa.RecordBatch]:
            # best: least key, copies, digest and leader of each text in the table.
            rows = [(k[3], k[2], -k[0], first, n, digest, text) for (k, n, digest, first), text in zip(best, table.texts, strict=True)]
            return _batches(rows, list(FIELDS))

        for batch in batches:
            texts = batch["text"].fill_null("")
            members = []
            for doc, chars, text in zip(batch["doc_id"].to_pylist(), pc.utf8_length(texts).to_pylist(), texts.cast(pa.binary()), strict=True):
                text = text.as_py().translate(None, WHITE_SPACE)
                digest = hashlib.sha256(text).digest()
                at = table.place(digest, text)
                if at < 0:
                    yield from leaders()
                    table, best = TextTable(how.table_bytes), []
                    at = table.place(digest, text)
                # The document to keep has the most characters, then the least id.
                key = (-chars, doc is None, doc, row)
                if at == len(best):
                    best.append([key, 1, digest, row])
                else:
                    own = best[at]
                    own[1] += 1
                    if key[:2] < own[0][:2] or (key[:2] == own[0][:2] and doc is not None and doc < own[0][2]):
                        own[0] = key
                members.append((row, doc, chars, best[at][3], None, digest, None))
                row += 1
            yield from _batches(members, list(FIELDS))
        yield from leaders()

    return run


def _grouped(how: GraceHash):
    """Each leader with the first leader of its text (``group``), or with its text when
    the bucket's table had no room for it."""
    names = ["row", "doc_id", "chars", "leader", "copies", "digest", "group", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first = TextTable(how.table_bytes), []
        for batch in batches:
            group, left = [], []
            leaders = batch["leader"].to_pylist()
            for leader, digest, text in zip(leaders, batch["digest"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                at = table.place(digest, text)
                if at == len(first):
                    first.append(leader)
                group.append(first[at] if at >= 0 else None)
                left.append(text if at < 0 else None)
            columns = [*(batch[n] for n in names[:6]), pa.array(group, pa.int64()), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def exact_duplicates(docs: DataFrame, how: GraceHash = GraceHash()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    Texts are equal when they are after deleting white space; a null text is empty. Of
    equal texts the row with the most characters stays, then that with the least doc_id;
    a row without doc_id only if no equally long one has an id. Of rows that repeat this
    doc_id and text, one is ``kept``."""
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-duplicates")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_led(how), SCHEMA)
    rows = written(rows, f"{folder}/rows")

    found, open_, level = None, rows.where("copies is not null"), 0
    while True:
        # Half full on average, so that a bucket seldom has to be partitioned again.
        size = open_.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
        fitting = min(2 * size // how.table_bytes, MOST_BUCKETS)
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), fitting)
        dealt = open_.select(*FIELDS).repartition(buckets, F.xxhash64("digest", F.lit(level)))
        part = written(dealt.mapInArrow(_grouped(how), SCHEMA.replace("text", "group long, text")), f"{folder}/level-{level}")
        settled = part.where("group is not null").drop("text", "digest")
        found = settled if found is None else found.unionByName(settled)
        open_, level = part.where("group is null"), level + 1
        if open_.isEmpty():
            break

    best = F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("best")
    groups = found.groupBy("group").agg(best, F.sum("copies").alias("group_size"))
    led = found.select("leader", "group").join(groups, "group").select(
        "leader", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    )
    # A leader stands for rows of one task only, so no key of this join holds more.
    members = rows.where("copies is null").select("row", "doc_id", "leader", F.lower(F.hex("digest")).alias("text_sha256"))
    return members.join(led, "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
