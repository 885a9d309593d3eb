"""Embedding duplicates and web archives, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from ledgerscore.llm import embedding_duplicates as ED
from ledgerscore.llm import web_archives as WA


@pytest.mark.parametrize("tile", [1024, 16])
def test_links_match_all_cosines(spark, tile):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    x = [centres[k % 30] * rng.uniform(0.5, 2) + rng.standard_normal(16) * rng.choice([0, 0.15, 0.35]) for k in range(500)]
    x += [centres[0]] * 60
    ids = rng.permutation(len(x))
    rows = [(int(i), [float(c) for c in v]) for i, v in zip(ids, x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in ED.near_duplicate_vectors(df, ED.SignHashing(tile=tile)).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = np.array([got[int(i)].n_links for i in ids])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.998 * near.sum()
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before = least
        least = np.array([min(least[k], least[near[k]].min(initial=least[k])) for k in range(len(ids))])
    assert np.mean([got[int(i)].component_id == c for i, c in zip(ids, least)]) > 0.99
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_links_at_the_least_cosine_are_found(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((3000, 48))
    x /= np.linalg.norm(x, axis=1)[:, None]
    side = rng.standard_normal(x.shape)
    side -= (side * x).sum(axis=1)[:, None] * x
    side /= np.linalg.norm(side, axis=1)[:, None]
    cosine = np.where(np.arange(len(x)) % 2 == 0, 0.9001, 0.8999)[:, None]
    y = cosine * x + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))]
    rows += [(10_000 + i, [*v, 0.0]) for i, v in enumerate(x[:50].tolist())]  # other lengths never link
    got = {r.vec_id: r for r in ED.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = np.array([got[i + len(x)].component_id == i for i in range(len(x))])
    assert linked[::2].mean() > 0.99 and not linked[1::2].any()
    assert all(got[10_000 + i].n_links == 0 for i in range(50))


def test_vectors_under_one_id_share_their_links(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (4, [-1.0, -1.0])]
    got = ED.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 0, 4)]


def test_no_vectors(spark):
    assert ED.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("chars", [7, WA.CHUNK_CHARS])
def test_archives_round_trip(spark, tmp_path, chars):
    # Payloads that hold the archive's own separators were made up to break it.
    version, end = WA.VERSION, WA.END
    html = [a + b + c for a in ("", end, "a" + end, "\r\n") for b in (version, version[:-2], version * 2) for c in ("", end, "b", end + version + "c")]
    html += ["a\r\n\r\nWARC/1.1\r\nb", "\r\n\r\n\r\n", "", None, "é" * 10, "\r\n", "é" * 10, "\r\n\r\nWARC/1.1\r\n" * 3, "x" * 1000]
    rows = [(i, None if i % 4 == 0 else f"http://e.example/{i}\r\nX: 1", h) for i, h in enumerate(html)]
    WA.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"), "2024-01-01T00:00:00Z", chars)
    got = {r.page_id: r for r in WA.read_records(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        payload = (h or "").encode()
        want = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if last == i else "revisit", None if last == i else last)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want


def test_long_pages_may_share_an_id_or_have_none(spark, tmp_path):
    html = [(1, "a" * 50), (1, "b" * 40), (1, "b" * 40), (None, "c" * 30), (None, "d" * 60), (2, "a" * 50), (None, "a" * 50)]
    rows = spark.createDataFrame([(i, "http://e.example/", h) for i, h in html], "page_id long, url string, html string")
    WA.write_archives(rows.coalesce(1), str(tmp_path / "w"), "2024-01-01T00:00:00Z", 7)
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in WA.read_records(spark, str(tmp_path / "w")).collect()]
    digest = lambda h: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
    want = [(i, len(h), digest(h), *(("revisit", 2) if h[0] == "a" and i != 2 else ("response", None))) for i, h in html]
    assert sorted(got, key=str) == sorted(want, key=str)
