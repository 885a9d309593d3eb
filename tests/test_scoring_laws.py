"""Laws of the clustering and scoring jobs on the sf0.01 tables, and
invariants of band scoring on generated labels (made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.operators import scoring as SG
from ledgerscore.plans import clustering_jobs as CJ


def test_kmeans_laws_on_wallet_features(spark, sf001):
    labels = CJ.cluster_kmeans(spark, sf001).collect()
    restarts = CJ.kmeans_restarts(spark, sf001).collect()
    x = np.array([r["scaled"] for r in labels])
    lab = np.array([r["cluster"] for r in labels])
    centres = {r["cluster"]: np.array(r["centre"]) for r in labels}
    assert len(centres) <= 10
    for c, centre in centres.items():
        assert np.allclose(centre, x[lab == c].mean(axis=0), atol=1e-6)
    table = np.array([centres[c] for c in sorted(centres)])
    d = ((x[:, None, :] - table[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [sorted(centres).index(c) for c in lab]]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    chosen = [r for r in restarts if r["chosen"]]
    assert len(chosen) == 1 and len(restarts) == 10
    assert chosen[0]["cost"] == min(r["cost"] for r in restarts)
    assert chosen[0]["cost"] == pytest.approx(own.sum(), rel=1e-9)
    by_vector = {}
    for v, c in zip(map(tuple, x), lab):
        by_vector.setdefault(v, set()).add(c)
    assert all(len(s) == 1 for s in by_vector.values())


def test_mixture_scores_follow_band_rule(spark, sf001):
    scores = {r["userWallet"]: r for r in CJ.credit_scores_gmm(spark, sf001).collect()}
    assert {r["cluster"] for r in scores.values()} <= set(range(10))
    again = {r["userWallet"]: r["cluster"] for r in CJ.credit_scores_gmm(spark, sf001).collect()}
    assert again == {w: r["cluster"] for w, r in scores.items()}
    scaled = CJ.scaled_of(spark, sf001).select("userWallet", "behavior_proxy")
    labels = spark.createDataFrame(
        [(w, r["cluster"]) for w, r in scores.items()], "userWallet string, cluster int"
    ).join(scaled, "userWallet")
    expected = {r["userWallet"]: r["credit_score"] for r in SG.score_in_band(labels).collect()}
    assert expected == {w: r["credit_score"] for w, r in scores.items()}
    assert all(0 <= r["credit_score"] <= 1000 for r in scores.values())


labels_strategy = st.lists(
    st.tuples(st.integers(min_value=-1, max_value=4), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None)
@given(labels_strategy, st.integers(min_value=1, max_value=50))
def test_band_scores_invariants(spark, rows, shift):
    data = [(f"w{i:03d}", c, p) for i, (c, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "userWallet string, cluster int, behavior_proxy double")
    got = {r["userWallet"]: r for r in SG.score_in_band(df).collect()}
    for w, c, p in data:
        s = got[w]["credit_score"]
        assert 0 <= s <= 1000
        if c == -1:
            assert s == 0
    for w1, c1, p1 in data:
        for w2, c2, p2 in data:
            if c1 == c2 != -1 and p1 <= p2:
                assert got[w1]["credit_score"] <= got[w2]["credit_score"]
    moved = spark.createDataFrame(
        [(w, c + shift if c >= 0 else c, p) for w, c, p in data], "userWallet string, cluster int, behavior_proxy double"
    )
    again = {r["userWallet"]: r["credit_score"] for r in SG.score_in_band(moved).collect()}
    assert again == {w: r["credit_score"] for w, r in got.items()}
