"""Upkeep of the feature table by a stream. Documents are made up for the tests."""

from __future__ import annotations

from ledgerscore.sources import tables as T
from ledgerscore.streaming import ledger_stream as LS

DOCUMENT = "doc_id long, userWallet string, txHash string, timestamp long, action string, actionData string"


def arrive(spark, folder: str, wallets: list[str], files: int) -> None:
    rows = [(i, w, f"0x{i}", 1_680_000_000 + i, "deposit", '{"amount": "2", "assetPriceUSD": "3"}') for i, w in enumerate(wallets)]
    spark.createDataFrame(rows, DOCUMENT).repartition(files).write.mode("append").parquet(folder)


def test_all_waiting_files_make_one_update(spark, tmp_path):
    source, table, progress = (str(tmp_path / name) for name in ("in", "table", "progress"))
    for wallets in (["a", "b"] * 10, ["b", "c"] * 10):
        arrive(spark, source, wallets, 10)
        schema = spark.read.parquet(source).schema
        LS.run_to_end(LS.maintain_wallet_features(spark, source, schema, table, progress, files_per_batch=None))
    assert T.versions(spark, table) == [0, 1]
    got = {r["userWallet"]: (r["deposit_num_actions"], r["deposit_total_amount_usd"]) for r in T.read_current(spark, table).collect()}
    assert got == {"a": (10, 60.0), "b": (20, 120.0), "c": (10, 60.0)}


def test_changed_keys_do_not_pass_through_the_spark_driver(spark):
    current = spark.createDataFrame([("a", 1), ("b", 1)], "userWallet string, n int")
    changed = spark.createDataFrame([("b", 2), ("c", 2)], "userWallet string, n int")
    merged = LS.merge_by_key(current, changed, ["userWallet"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 2), ("c", 2)]
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
