"""Exact duplicates against grouping by the whole text, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerscore.llm.exact_duplicates import GraceHash, TextTable, exact_duplicates

SCHEMA = "doc_id long, text string, leader string, `group` int"


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    return sorted(
        (doc, min(own)[1], len(own), doc == min(own)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for _, doc in own
    )


@pytest.mark.parametrize("table_bytes", [64_000_000, 5_000])
def test_groups_equal_those_of_whole_texts(spark, table_bytes):
    """Small tables are partitioned again and again."""
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab é\n\x1c ") for _ in range(rng.randint(0, 9))) for _ in range(300)] + [None, "", "long " * 30_000]
    rows = [(i, rng.choice(texts)) for i in range(700)] + [(i, "the  most\tcommon text" + " " * (i % 7)) for i in range(1000, 1400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(6)
    assert sorted(tuple(r) for r in exact_duplicates(docs, GraceHash(table_bytes)).collect()) == expected(rows)


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, " b"), (3, "c"), (None, "c"), (None, "c  ")]
    got = exact_duplicates(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect()
    kept = sorted(((r.doc_id, r.keep_id, r.group_size) for r in got if r.kept), key=str)
    # The longest text stays even without an id; of equally long ones, one that has an id.
    assert len(got) == 8 and kept == [(1, 1, 3), (None, None, 2), (None, None, 3)]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_table_tells_texts_with_equal_hashes_apart():
    table, digest = TextTable(1_000_000), bytes(32)
    numbers = [table.place(digest, b"%d" % (i % 1500)) for i in range(3000)]
    assert numbers == [*range(1500)] * 2
