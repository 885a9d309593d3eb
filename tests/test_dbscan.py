"""Density clustering against a brute-force version, on vectors the tests
build (made-up wallets)."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from ledgerscore.operators import dbscan as DB
from ledgerscore.operators.components import component_roots
from ledgerscore.operators.dbscan import DensityParams


def brute_force(x: np.ndarray, wallets: list[str], radius: float, min_points: int):
    order = np.argsort(np.array(wallets, dtype=object), kind="stable")
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= radius
    counts = near.sum(1)
    core = counts >= min_points
    root = {}
    seen = np.zeros(n, bool)
    for i in order:
        if not core[i] or seen[i]:
            continue
        stack, members = [i], []
        seen[i] = True
        while stack:
            j = stack.pop()
            members.append(j)
            for m in np.flatnonzero(near[j] & core & ~seen):
                seen[m] = True
                stack.append(m)
        r = min(wallets[m] for m in members)
        for m in members:
            root[m] = r
    numbers = {r: c for c, r in enumerate(sorted(set(root.values())))}
    labels = {}
    for i in range(n):
        if core[i]:
            labels[wallets[i]] = numbers[root[i]]
        else:
            hits = [numbers[root[j]] for j in np.flatnonzero(near[i] & core)]
            labels[wallets[i]] = min(hits) if hits else -1
    return labels, {wallets[i]: int(counts[i]) for i in range(n)}


def frame(spark, x: np.ndarray, wallets: list[str]):
    rows = [(w, *map(float, v)) for w, v in zip(wallets, x)]
    cols = ["userWallet"] + [f"s{j}" for j in range(x.shape[1])]
    return spark.createDataFrame(rows, cols)


def run(spark, x, wallets, params):
    scaled = frame(spark, x, wallets)
    out, counts = DB.dbscan(scaled, x.shape[1], params), DB.neighbour_counts(scaled, x.shape[1], params)
    return {r["userWallet"]: r["cluster"] for r in out.collect()}, {r["userWallet"]: r["neighbours"] for r in counts.collect()}


def test_line_case_radius_inclusive(spark):
    # Made-up wallets w01..w12 on a line; w06 borders both clusters.
    pos = [0, 0.125, 0.25, 0.375, 0.5, 1, 1.5, 1.625, 1.75, 1.875, 2, 5]
    wallets = [f"w{i + 1:02d}" for i in range(12)]
    labels, _ = run(spark, np.array(pos)[:, None], wallets, DensityParams(0.5, 5))
    assert [labels[w] for w in wallets] == [0] * 6 + [1] * 5 + [-1]


def test_identical_vectors_count_separately(spark):
    x = np.zeros((5, 3))
    labels, counts = run(spark, x, [f"a{i}" for i in range(5)], DensityParams(0.5, 5))
    assert set(labels.values()) == {0} and set(counts.values()) == {5}
    labels, _ = run(spark, np.zeros((4, 3)), [f"b{i}" for i in range(4)], DensityParams(0.5, 5))
    assert set(labels.values()) == {-1}


@pytest.mark.parametrize("tile_size", [4, 2048])
def test_matches_brute_force_across_blocks(spark, tile_size):
    rng = np.random.default_rng(7)
    blobs = [rng.normal(c, 0.12, size=(40, 4)) for c in (0.2, 0.8)]
    noise = rng.uniform(0, 1, size=(30, 4))
    x = np.clip(np.vstack([*blobs, noise, blobs[0][:5]]), 0, 1)
    wallets = [f"0x{rng.integers(0, 16**8):08x}{i:03d}" for i in range(len(x))]
    want_labels, want_counts = brute_force(x, wallets, 0.3, 5)
    got_labels, got_counts = run(spark, x, wallets, DensityParams(0.3, 5, tile_size=tile_size))
    assert got_counts == want_counts
    assert got_labels == want_labels


def test_component_roots(spark):
    # A chain, a star and a separate pair, as string node ids.
    edges = [("n05", "n04"), ("n04", "n03"), ("n03", "n02"), ("n02", "n01"), ("s9", "s1"), ("s8", "s1"), ("p2", "p3")]
    df = spark.createDataFrame(edges, "u string, v string")
    roots = {r["node"]: r["root"] for r in component_roots(df).collect()}
    assert roots == {
        "n01": "n01", "n02": "n01", "n03": "n01", "n04": "n01", "n05": "n01",
        "s1": "s1", "s8": "s1", "s9": "s1", "p2": "p2", "p3": "p2",
    }


def test_roles_follow_counts(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, size=(60, 2))
    wallets = [f"r{i:03d}" for i in range(60)]
    params = DensityParams(0.15, 4, tile_size=8)
    scaled = frame(spark, x, wallets)
    counts = {r["userWallet"]: r["neighbours"] for r in DB.neighbour_counts(scaled, 2, params).collect()}
    for r in DB.dbscan(scaled, 2, params).collect():
        assert (r["role"] == "core") == (counts[r["userWallet"]] >= 4)
        assert (r["role"] == "noise") == (r["cluster"] == -1)
    assert len(counts) == 60 and min(counts.values()) >= 1


def test_small_radius_and_touching_bars(spark):
    # Two bars whose nearest points, not their cells' first points, are in reach; and a far one.
    bar = lambda y, shift: [(k / 1000 + shift, y) for k in range(60)]
    x = np.array(bar(0.5, 0) + bar(0.5095, 0.066) + bar(0.9, 0) + [(0.3, 0.3)])
    wallets = [f"b{(7 * i) % 181:03d}" for i in range(len(x))]
    want, counts = brute_force(x, wallets, 0.01, 5)
    assert run(spark, x, wallets, DensityParams(0.01, 5, tile_size=16)) == (want, counts)


def test_distance_work_follows_cells_not_points(spark, monkeypatch):
    """Ten times the points in the same space: far less than a hundred times the work."""
    compared = spark.sparkContext.accumulator(0)
    within = DB._within

    def counted(xa, xb, radius):
        compared.add(len(xa) * len(xb))
        return within(xa, xb, radius)

    monkeypatch.setattr(DB, "_within", counted)
    work = []
    for n in (400, 4000):
        x = np.random.default_rng(5).normal(0.5, 0.1, size=(n, 2))
        before = compared.value
        DB.dbscan(frame(spark, x, [f"d{i:05d}" for i in range(n)]), 2, DensityParams(0.1, 5)).collect()
        work.append(compared.value - before)
    assert 0 < work[1] < 15 * work[0], work


def test_distance_work_follows_points_where_cells_hold_one(spark, monkeypatch):
    """Many dimensions leave most cells with one point; four times the points are still
    far less than sixteen times the work."""
    compared = spark.sparkContext.accumulator(0)
    within = DB._within

    def counted(xa, xb, radius):
        compared.add(len(xa) * len(xb))
        return within(xa, xb, radius)

    monkeypatch.setattr(DB, "_within", counted)
    work = []
    for n in (1500, 6000):
        x = np.random.default_rng(6).normal(0.5, 0.1, size=(n, 8))
        before = compared.value
        DB.dbscan(frame(spark, x, [f"e{i:05d}" for i in range(n)]), 8, DensityParams(0.5, 5, tile_size=256)).collect()
        work.append(compared.value - before)
    assert 0 < work[1] < 8 * work[0], work


def test_groups_apart_are_compared_and_joined(spark):
    # Two dense made-up bars whose cells' first points are out of reach of each other, and a small far group.
    rng = np.random.default_rng(9)
    x = np.vstack([rng.uniform((0, 0), (0.3, 0.02), (150, 2)), rng.uniform((0.34, 0), (0.6, 0.02), (90, 2)), rng.uniform(0.9, 0.92, (9, 2))])
    wallets = [f"g{(11 * i) % 249:03d}" for i in range(len(x))]
    want = brute_force(x, wallets, 0.05, 5)
    assert run(spark, x, wallets, DensityParams(0.05, 5, tile_size=32)) == want


def test_distance_test_is_exact_at_the_radius():
    x = np.random.default_rng(1).integers(0, 5, (400, 6)) * 0.1
    exact = np.sqrt(sum((x[:, j][:, None] - x[:, j][None, :]) ** 2 for j in range(6))) <= 0.5
    assert np.array_equal(DB._within(x, x, 0.5), exact)


def test_counting_holds_no_matrix_of_all_pairs():
    rows = 8192
    x = np.random.default_rng(2).random((rows, 3))
    points = pd.DataFrame({f"s{j}": x[:, j] for j in range(3)} | {"pid": "w", "weight": 1 + np.arange(rows) % 2})
    tracemalloc.start()
    got = DB._counting(3, 0.2)(points, points)["partial"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = np.sqrt(((x[:50, None] - x[None]) ** 2).sum(axis=2)) <= 0.2
    assert got[:50].tolist() == (near @ points["weight"].to_numpy()).tolist()
    assert peak < rows * rows
