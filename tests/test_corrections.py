"""Documents that arrive late, repeated hashes and exact exports, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerscore.functions import payload as P
from ledgerscore.plans import clustering_jobs as CJ
from ledgerscore.sources.scores import write_scores_csv
from ledgerscore.streaming import ledger_stream as LS


def test_exported_wallets_come_back_exactly(spark, tmp_path):
    names = [" a", "a", "a ", 'q"uo"te', "com,ma", "line\nbreak", "back\\slash"]
    scores = spark.createDataFrame([(n, i, i) for i, n in enumerate(names)], "userWallet string, credit_score int, cluster int")
    back = write_scores_csv(scores, str(tmp_path / "scores"))
    assert {r.credit_score: r.userWallet for r in back.collect()} == dict(enumerate(names))


def test_text_after_a_payload_makes_it_invalid(spark):
    rows = [('{"amount":5}',), ('{"amount":5} xyz',), ("1, 2",), ("",), ("null",)]
    parsed = P.with_payload(spark.createDataFrame(rows, "p string"), "p", "v")
    assert [r.v for r in parsed.select(F.to_json("v").alias("v")).collect()] == ['{"amount":5}', None, None, None, "null"]
    # The parse is not repeated in later projections.
    plan = P.with_payload_parts(parsed.select("p"), "p")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_numbers_come_back_as_written(spark):
    long = '"permit": "' + "ab 12 " * 20_000 + '", '
    written = ["1.50", "100.0", "1.5e3", "-0", "12345678901234567890123456789012345678901234567890.10", "7", "1E+2"]
    rows = [f'{{"x 9": ["a\\" 5", -3.0], {long if i == 5 else ""}"amount" : {n} , "z": 1.0}}' for i, n in enumerate(written)]
    got = spark.createDataFrame([(r,) for r in rows], "p string").select(P.written_number(F.col("p"), "amount").alias("n"))
    assert [r.n for r in got.collect()] == written


def test_unknown_clustering_is_an_error(spark):
    with pytest.raises(ValueError, match="no clustering is called"):
        CJ.credit_scores(spark, "nowhere", "median")


def test_malformed_stream_lines_land_in_quarantine(spark, tmp_path):
    # Deliberately damaged lines, made up for this test.
    good, bad = '{"doc_id":1,"userWallet":"0xab","timestamp":1680000000,"action":"deposit"}', ['{"doc_id":2,"userW', "5"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "batch.json").write_text("\n".join([good, *bad, ""]))
    at = lambda name: str(tmp_path / name)
    for _ in range(2):  # a restart lands nothing twice
        LS.run_to_end(LS.land_ledger_stream(spark, at("in"), at("ledger"), at("c1")))
        LS.run_to_end(LS.land_malformed_lines(spark, at("in"), at("quarantine"), at("c2")))
    assert [r.doc_id for r in spark.read.parquet(at("ledger")).collect()] == [1]
    assert sorted(r.line for r in spark.read.parquet(at("quarantine")).collect()) == sorted(bad)
