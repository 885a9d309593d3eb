"""WARC archives of web pages, written and read as tables of record chunks.

A payload longer than a chunk becomes several segments of one record (a first
record and continuations, as the format defines), each a row with a number of the
record's own and the segment's number, so pages may share an id or have none. Reading streams these rows in order and carries a running
SHA-1, so no task needs a whole payload in memory. Payloads that occur more than
once are stored once; the other records revisit it.

Archives are gzipped text files written by Spark's text writer, so they can live in
any storage that Spark reaches. No segment contains the version line that starts a
record: a payload that has it is cut inside it, wherever it stands.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.session import run_folder
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Characters of a segment at most.
CHUNK_CHARS = 1 << 16


@F.arrow_udf(StringType())
def _base32(hexadecimal: pa.Array) -> pa.Array:
    return pa.array([None if h is None else base64.b32encode(bytes.fromhex(h)).decode() for h in hexadecimal.to_pylist()])


def _chunks(text: Column, chars: int) -> Column:
    """The text in pieces of at most ``chars`` characters; an empty text is one."""
    parts = F.when(text.contains("WARC/1.1"), F.split(text, r"(?<=WARC)(?=/1\.1)")).otherwise(F.array(text))
    pieces = F.flatten(F.transform(parts, lambda p: F.regexp_extract_all(p, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))))
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("")))


def write_archives(pages: DataFrame, path: str, date: str, chunk_chars: int = CHUNK_CHARS, revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to the new
    folder ``path``.

    The payload is the html in UTF-8, a null one is empty. Of the rows with equal
    payloads of at least ``revisit_bytes`` bytes, that with the largest page_id is the
    response and the others revisit it; rows that repeat this page_id, and rows without
    one where no copy has one, are responses too. ``date`` is the capture time of all
    records."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.col("url").cast("string"), r"[\r\n]+", "%0A").alias("url"), html.alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    copied = rows.where(F.col("bytes") >= revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("target"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(copied.where("n > 1").drop("n"), "sha1", "left")
    revisits = F.coalesce((F.col("bytes") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("target")) & F.col("target").isNotNull(), F.lit(False))
    rows = rows.withColumn("revisit", revisits).withColumn("digest", _base32("sha1"))
    chunks = F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(_chunks(F.col("html"), chunk_chars))
    # All segments of a record are written by the task that numbers it.
    number = F.monotonically_increasing_id().alias("record")
    rows = rows.select("page_id", "url", "bytes", "revisit", "digest", "target", number, chunks.alias("chunks"))
    rows = rows.select("*", F.size("chunks").alias("segments"), F.posexplode("chunks").alias("at", "chunk")).drop("chunks")

    first, split = F.col("at") == 0, F.col("segments") > 1
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.when(first, name(F.col("page_id"))).otherwise(
            F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("at") + 1, F.lit(">"))
        ),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), F.col("digest"))),
        "WARC-Refers-To": F.when(F.col("revisit"), name(F.col("target"))),
        "Payload-Length": F.when(F.col("revisit"), F.col("bytes").cast("string")),
        "Record-Number": F.when(split, F.col("record").cast("string")),
        "WARC-Segment-Number": F.when(split, (F.col("at") + 1).cast("string")),
        "WARC-Segment-Origin-ID": F.when(~first, name(F.col("page_id"))),
        "WARC-Segment-Total-Length": F.when(F.col("at") + 1 == F.col("segments"), F.when(split, F.col("bytes").cast("string"))),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length("chunk").cast("string"),
    }
    head = F.concat_ws("\r\n", *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    record = F.concat(F.lit(VERSION), head, F.lit(END), F.col("chunk"))
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives: ``page_id, record, segment, segmented, kind, digest,
    refers_to, stated_bytes, chunk``, one row per record or continuation. ``record`` is
    the same in all segments of one record and null in records of one segment."""
    rows = spark.read.option("lineSep", END + VERSION).text(path)
    head = F.concat(F.lit("\r\n"), F.substring_index("value", END, 1), F.lit("\r\n"))
    rows = rows.select(head.alias("head"), F.col("value"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: <urn:page:(-?\d*)", 1), F.lit("")).cast("long")
    # What follows the header; the last record of a file still has its end mark.
    rest = F.expr(f"substring(value, length(head) - 4 + {len(END)} + 1)")
    rows = rows.select(
        page("WARC-Record-ID").alias("page_id"), field("Record-Number").cast("long").alias("record"), F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"), field("WARC-Type").alias("kind"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"), page("WARC-Refers-To").alias("refers_to"),
        field("Payload-Length").cast("long").alias("stated_bytes"), field("Content-Length").cast("long").alias("length"), rest.alias("rest"),
    )
    whole = F.col("rest")
    chunk = F.when(F.octet_length(whole) > F.col("length"), F.expr(f"left(rest, length(rest) - {len(END)})")).otherwise(whole)
    return rows.select("page_id", "record", "segment", "segmented", "kind", "digest", "refers_to", "stated_bytes", chunk.alias("chunk"))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its segments in order. The digest and the length are
    carried from row to row and over batches."""
    names = ["page_id", "payload_bytes", "payload_digest", "stated_digest", "kind", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    running = None
    for batch in batches:
        done = []
        for page, segment, kind, digest, refers, stated, chunk in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if segment == 1:
                if running:
                    done.append(running)
                running = [page, stated or 0, hashlib.sha1(), digest, kind, refers]
            running[2].update(chunk.encode())
            running[1] += len(chunk.encode())
        yield _finished(done, names, types)
    if running:
        yield _finished([running], names, types)


def _finished(records: list, names: list, types: list) -> pa.RecordBatch:
    rows = []
    for page, size, sha1, stated, kind, refers in records:
        own = stated if kind == "revisit" else base64.b32encode(sha1.digest()).decode()
        if own != stated:
            raise ValueError(f"the payload of page {page} has digest {own}, its record states {stated}")
        rows.append((page, size, own, stated, kind, refers))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every
    record. A payload that differs from its stated digest raises an error. Length and
    digest of a revisit are those of the payload that it refers to."""
    chunks = read_chunks(spark, path)
    columns = ["page_id", "segment", "kind", "digest", "refers_to", "stated_bytes", "chunk"]
    schema = "page_id long, payload_bytes long, payload_digest string, stated_digest string, kind string, refers_to long"
    whole = chunks.where("not segmented").select(*columns).mapInArrow(_digested, schema)
    # Only the segments of long payloads are brought together, in order.
    parts = chunks.where("segmented").repartition("record").sortWithinPartitions("record", "segment").select(*columns)
    records = whole.unionByName(parts.mapInArrow(_digested, schema))
    return records.select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives and read every record back."""
    path = run_folder(spark, "archives") + "/warc"
    write_archives(read_table(spark, tables_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return read_records(spark, path)
