"""Readers and writers on small files the tests write (made-up documents,
one of them deliberately cut off)."""

from __future__ import annotations

import os

import pytest

from ledgerscore.sources import tables as T
from ledgerscore.sources.json_ledger import ReadReport, read_ledger_json
from ledgerscore.sources.scores import read_scores_csv, write_scores_csv

DOCS = """[
 {"userWallet": "a", "txHash": "t1", "timestamp": 1704067200, "action": "deposit",
  "actionData": {"amount": "100", "assetPriceUSD": 2, "assetSymbol": "X"}},
 {"userWallet": "b", "txHash": null, "timestamp": null, "action": "borrow", "actionData": "{\\"amount\\":\\"1\\""},
 {"userWallet": null, "txHash": "t3", "timestamp": 5, "action": "repay", "actionData": {"amount": 1}},
 {"userWallet": "c", "txHash": "t4", "timestamp": 6, "action": "repay", "actionData": null}
]"""


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "docs.json").write_text(DOCS)
    (tmp_path / "cut.json").write_text(DOCS[: len(DOCS) // 2])
    return str(tmp_path)


def test_json_documents_with_declared_schema(spark, folder):
    rows = {r["userWallet"]: r for r in read_ledger_json(spark, os.path.join(folder, "docs.json")).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert (rows["a"]["amount"], rows["a"]["price_usd"], rows["a"]["asset"], rows["a"]["amount_usd"]) == (100.0, 2.0, "X", 200.0)
    assert (rows["b"]["amount"], rows["b"]["asset"], rows["b"]["ts"]) == (0.0, "", None)
    assert (rows["c"]["amount"], rows["c"]["price_usd"]) == (0.0, 0.0)


def test_bad_files_fail_by_default_and_are_reported_when_tolerant(spark, folder):
    cut = os.path.join(folder, "cut.json")
    missing = os.path.join(folder, "missing.json")
    for path in (cut, missing):
        with pytest.raises(Exception):
            read_ledger_json(spark, path).count()
    report = ReadReport()
    both = read_ledger_json(spark, [missing, cut, os.path.join(folder, "docs.json")], tolerant=True, report=report)
    assert both.count() == 3
    assert any("not found" in m for m in report.messages)
    assert any("not valid JSON" in m and "cut.json" in m for m in report.messages)
    globbed = ReadReport()
    assert read_ledger_json(spark, os.path.join(folder, "d*.json"), tolerant=True, report=globbed).count() == 3
    assert globbed.messages == []


def test_score_csv_header_overwrite_and_round_trip(spark, tmp_path):
    path = str(tmp_path / "scores")
    first = spark.createDataFrame([("w1", 10, 0), ("w2", 999, -1)], "userWallet string, credit_score int, cluster int")
    write_scores_csv(first, path)
    second = spark.createDataFrame([("w3", 500, 2)], "userWallet string, credit_score int, cluster int")
    back = write_scores_csv(second, path)
    assert [tuple(r) for r in back.collect()] == [("w3", 500, 2)]
    lines = [
        line
        for name in os.listdir(path)
        if name.endswith(".csv")
        for line in open(os.path.join(path, name)).read().splitlines()
    ]
    assert lines[0] == "userWallet,credit_score,cluster" and "w3,500,2" in lines
    assert read_scores_csv(spark, path).count() == 1


def test_versioned_table_keeps_snapshots(spark, tmp_path):
    path = str(tmp_path / "docs")
    assert T.read_current(spark, path) is None
    v0 = T.write_next_version(spark.createDataFrame([(1, "a")], "doc_id long, v string"), path)
    v1 = T.write_next_version(spark.createDataFrame([(1, "b")], "doc_id long, v string"), path)
    assert (v0, v1) == (0, 1) and T.versions(spark, path) == [0, 1]
    assert [tuple(r) for r in T.read_current(spark, path).collect()] == [(1, "b")]
