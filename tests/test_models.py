"""K-means and Gaussian mixture: laws, planted blobs, repeatability.
Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerscore.operators import gmm as GM
from ledgerscore.operators import kmeans as KM


def frame(spark, x: np.ndarray, prefix: str = "w"):
    rows = [(f"{prefix}{i:04d}", *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, ["userWallet"] + [f"s{j}" for j in range(x.shape[1])])


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(42)
    centres = [0.1, 0.5, 0.9]
    x = np.vstack([rng.normal(c, 0.01, size=(100, 18)) for c in centres])
    truth = np.repeat(np.arange(3), 100)
    return x, truth


def same_partition(a, b) -> bool:
    pairs = set(zip(a, b))
    return len(pairs) == len(set(a)) == len(set(b))


def test_kmeans_recovers_blobs_and_obeys_laws(spark, blobs):
    x, truth = blobs
    df = frame(spark, x)
    result = KM.kmeans(df, k=3, starts=4, dims=18)
    rows = sorted(result.labels.collect(), key=lambda r: r["userWallet"])
    labels = [r["cluster"] for r in rows]
    assert same_partition(labels, truth.tolist())
    centres = np.array(result.centres)
    lab = np.array(labels)
    for c in set(labels):
        assert np.allclose(centres[c], x[lab == c].mean(axis=0), atol=1e-6)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(axis=1) + 1e-6)
    cost = d[np.arange(len(x)), lab].sum()
    assert result.runs[result.chosen].cost == pytest.approx(cost, rel=1e-9)
    assert result.chosen == min(range(len(result.runs)), key=lambda i: (result.runs[i].cost, i))


def test_kmeans_is_repeatable_and_caps_k(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, size=(60, 5))
    x[:10] = x[0]
    df = frame(spark, x)
    first = KM.kmeans(df, k=4, starts=3, dims=5)
    second = KM.kmeans(df, k=4, starts=3, dims=5)
    assert [r.cost for r in first.runs] == [r.cost for r in second.runs]
    a = {r["userWallet"]: r["cluster"] for r in first.labels.collect()}
    assert a == {r["userWallet"]: r["cluster"] for r in second.labels.collect()}
    assert len({a[f"w{i:04d}"] for i in range(10)}) == 1
    tiny = KM.kmeans(frame(spark, np.array([[0.0, 0.0], [0.0, 0.0], [1.0, 1.0]])), k=10, starts=2, dims=2)
    assert len(tiny.centres) == 2


def test_gmm_recovers_blobs_probabilities_sum_to_one(spark, blobs):
    x, truth = blobs
    result = GM.gaussian_mixture(frame(spark, x, "g"), k=3, dims=18)
    rows = sorted(result.labels.collect(), key=lambda r: r["userWallet"])
    assert same_partition([r["cluster"] for r in rows], truth.tolist())
    for r in rows:
        assert sum(r["probability"]) == pytest.approx(1.0, abs=1e-9)
        assert r["cluster"] == int(np.argmax(r["probability"]))


def test_gmm_is_repeatable_with_constant_columns(spark):
    rng = np.random.default_rng(5)
    x = np.zeros((80, 6))
    x[:, :3] = rng.uniform(0, 1, size=(80, 3))
    df = frame(spark, x, "c")
    a = GM.gaussian_mixture(df, k=4, dims=6)
    b = GM.gaussian_mixture(df, k=4, dims=6)
    la = {r["userWallet"]: r["cluster"] for r in a.labels.collect()}
    assert la == {r["userWallet"]: r["cluster"] for r in b.labels.collect()}
    assert a.lower_bound == b.lower_bound
    assert set(la.values()) <= set(range(4))


def test_empty_input_gives_empty_labels(spark):
    empty = spark.createDataFrame([], "userWallet string, " + ", ".join(f"s{j} double" for j in range(3)))
    assert KM.kmeans(empty, k=3, starts=2, dims=3).labels.count() == 0
    assert GM.gaussian_mixture(empty, k=3, dims=3).labels.count() == 0


def test_centres_are_means_after_many_iterations(spark):
    rng = np.random.default_rng(8)
    x = np.sort(rng.random(3000))[:, None]  # evenly spread values settle slowly
    df = frame(spark, x, "m")
    result = KM.kmeans(df, k=8, starts=1, dims=1)
    assert result.runs[0].iterations > 20
    members = {}
    for r in result.labels.collect():
        members.setdefault((r["cluster"], r["centre"][0]), []).append(r["scaled"][0])
    assert all(abs(np.mean(v) - c) <= 1e-6 for (_, c), v in members.items())
    cost = sum((v - c) ** 2 for (_, c), own in members.items() for v in own)
    assert result.runs[0].cost == pytest.approx(cost, rel=1e-6)


def test_statistics_that_are_not_finite_are_an_error(spark):
    from ledgerscore.operators.moments import summed_statistics

    with pytest.raises(ValueError, match="not finite"):
        summed_statistics(spark.range(3), lambda pdf: np.array([float("inf")]), 1)


def test_a_larger_table_is_fitted_by_several_tasks(spark):
    from ledgerscore.operators.moments import fit_frame

    wallets = spark.range(100_000).selectExpr("cast(id as string) userWallet", "id / 100000 s0")
    data = fit_frame(wallets, 1)
    assert data.rdd.getNumPartitions() >= 5
    data.unpersist()


def test_wallets_are_assigned_exactly_and_ties_go_to_the_lower_centre():
    from ledgerscore.operators.moments import squared_distances

    rng = np.random.default_rng(4)
    x = np.asfortranarray(rng.integers(0, 4, (3000, 5)) * 0.1)  # many wallets lie between centres
    centres = rng.integers(0, 4, (3, 6, 5)) * 0.1
    want = [np.argmin(squared_distances(x, c), axis=1).tolist() for c in centres]
    assert KM.assigned(x, centres).tolist() == want


def test_a_fit_reads_blocks_of_wallets(spark):
    from ledgerscore.operators.moments import blocks, fit_frame

    x = np.random.default_rng(3).random((500, 4))
    data = fit_frame(frame(spark, x, "b"), 4)
    packed = data.toPandas()
    assert len(packed) == 1
    assert sorted(map(tuple, np.vstack(list(blocks(packed, 4))))) == sorted(map(tuple, x))
    data.unpersist()
