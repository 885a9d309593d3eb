"""Dense ranks within groups: the bucketed path used for large inputs and the
single-window path for small ones, against a brute-force ranking."""

from __future__ import annotations

import random

import pytest

from ledgerscore.operators import ordering


@pytest.fixture(params=[0, 10_000_000], ids=["bucketed", "window"])
def small_rows(request, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_ROWS", request.param)
    return request.param


def test_rank_within_groups(spark, small_rows):
    rnd = random.Random(11)
    rows = [(rnd.choice(["kmeans", "dbscan", "gmm"]), f"0x{rnd.getrandbits(40):010x}", rnd.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, "algorithm string, first_wallet string, proxy double")
    got = {(r["algorithm"], r["first_wallet"]): r["rank"] for r in ordering.dense_rank_within(df, ["algorithm"], ["first_wallet"], buckets=7).collect()}
    want = {}
    for algo in {r[0] for r in rows}:
        for i, w in enumerate(sorted(r[1] for r in rows if r[0] == algo)):
            want[(algo, w)] = i
    assert got == want


def test_rank_without_groups_multi_key(spark, small_rows):
    rows = [(float(i % 5), f"w{i:03d}") for i in range(60)]
    df = spark.createDataFrame(rows, "mean_proxy double, first_wallet string")
    got = {r["first_wallet"]: r["band"] for r in ordering.dense_rank_within(df, [], ["mean_proxy", "first_wallet"], out="band", buckets=4).collect()}
    want = {w: i for i, (_, w) in enumerate(sorted(rows))}
    assert got == want
