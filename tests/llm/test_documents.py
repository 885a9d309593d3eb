"""Text operators against brute-force versions, on documents made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerscore.llm import class_language_model as LM
from ledgerscore.llm import near_duplicates as ND
from ledgerscore.llm import packing as PK
from ledgerscore.llm import quality_classifier as QC
from ledgerscore.llm import quality_rules as QR
from ledgerscore.llm import sharding as SH
from ledgerscore.llm import source_mixing as SM
from ledgerscore.llm import toxic_spans as TX

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, _m int"


def words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["the", "of", "and"] * 30
    out: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one two", 5: "one two", 6: "One Two", 7: "x " * 30_000}
    for i in range(10, 90):
        out[i] = " ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 300))) + ".\nEnd | line\nEnd | line"
    for i in range(100, 160):  # copies with a few changed words
        own = (out[10 + i % 20] or "").split(" ")
        for _ in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = "changed"
        out[i] = " ".join(own)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{min(i % 7, 3)}" if i % 5 else None, "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def near_duplicates_by_all_pairs(texts: dict[int, str | None]) -> tuple[dict[int, set], dict[int, int]]:
    """Shingle set and least reachable doc_id of each document."""
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return sets, least


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, least = near_duplicates_by_all_pairs(texts)
    got = {r.doc_id: r for r in ND.near_duplicate_groups(docs, ND.MinHash(words=4)).collect()}
    assert {i: r.component_id for i, r in got.items()} == least
    assert all(r.n_shingles == len(sets[i]) and r.kept == (least[i] == i) for i, r in got.items())


def test_near_duplicates_just_below_and_above_the_limit(spark, monkeypatch):
    """Many documents share most of one text, so buckets are large and hold many
    groups; small tiles make them meet in several tasks."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(120):
        own = list(base)
        for at in rng.sample(range(120), rng.randint(1, 6)):
            own[at] = f"own{i}"
        texts[i] = " ".join(own)
    _, least = near_duplicates_by_all_pairs(texts)
    assert 10 < len(set(least.values())) < 110
    monkeypatch.setattr(ND, "TILE_LOAD", 4_000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = ND.near_duplicate_groups(docs, ND.MinHash(words=4))
    assert {r.doc_id: r.component_id for r in got.collect()} == least


def test_deduplicated_rows_keep_their_columns(docs, nothing):
    twice = docs.unionByName(docs)
    kept = ND.without_near_duplicates(twice)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 2, 3, 4} <= set(ids) and not {5, 6} & set(ids)
    assert ND.near_duplicate_groups(nothing).count() == 0


def test_quality_counts_match_plain_counts(docs, texts, nothing):
    got = {r.doc_id: r["_verdict"] for r in QR.judged(docs).collect()}
    for i, t in texts.items():
        w, where = WORDS.findall(t or ""), defaultdict(list)
        for k in range(len(w) - 7):
            where[tuple(w[k : k + 8])].append(k)
        covered = {p + d for at in where.values() if len(at) > 1 for p in at for d in range(8)}
        lines = [x for x in (t or "").split("\n") if WORDS.search(x)]
        v = got[i]
        assert (v.n_words, v.word_chars, v.n_repeat_words) == (len(w), sum(map(len, w)), len(covered)), i
        assert (v.n_symbols, v.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)))
        assert v.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (v.base_failed and v.kept)
    assert QR.accepted(docs).columns == docs.columns
    assert QR.accepted(nothing).count() == 0


def test_texts_without_common_words_are_rejected(spark):
    rng = random.Random(8)
    common, other = QR.COMMON_WORDS["en"], ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    # Made-up texts: every tenth has no common word, in the others a quarter of the words are common.
    rows = [
        (i, " ".join(rng.choice(common if i % 10 and rng.random() < 0.25 else other) for _ in range(60 + i)), "en", None, None, None)
        for i in range(400)
    ]
    got = {r.doc_id: r["_verdict"] for r in QR.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(v.base_failed for v in got.values())
    assert [i for i, v in got.items() if i % 10 == 0 and v.kept] == []
    assert sum(v.kept for i, v in got.items() if i % 10) >= 0.98 * 360


def test_quality_classifier_separates_held_out_junk(spark, nothing):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        own = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(40, 200))]
        rows.append((i, " ".join(own if i % 4 else [w + "$$#" for w in own]), None, None, None, None))
        labels.append((i, int(i % 4 > 0)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, label int")
    model = QC.fit(QC.measured(docs), known.where("doc_id < 250"))
    scored = {r.doc_id: r.score for r in QC.scores(QC.measured(docs), model).collect()}
    assert np.mean([(scored[i] >= 0.5) == (i % 4 > 0) for i in range(250, 400)]) > 0.98
    assert QC.without_poor_quality(docs, known).count() == pytest.approx(300, abs=4)
    assert QC.without_poor_quality(nothing, known).count() == 0


def test_shards_reach_the_least_capacity(docs, texts, nothing):
    rows = SH.in_shards(docs, 5).collect()
    size, by_text = Counter(), defaultdict(set)
    slots = defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        by_text[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
    assert all(len(s) == 1 for s in by_text.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(t.encode()) + 1 for t in texts.values() if t)
    assert max(size.values()) <= max(largest, sum(size.values()) / 5 + largest)
    assert SH.in_shards(nothing, 5).count() == 0


def test_least_capacity_is_minimal():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))]
        parts = rng.randint(1, 5)
        fits = lambda c: max(sizes) <= c and len(SH.greedy_cuts(sizes, c)) < parts
        c = SH.least_capacity(sizes, parts)
        assert fits(c) and not fits(c - 1)


def test_mixing_keeps_all_documents_and_the_limit(docs, texts, nothing):
    how = SM.Mixture(entropy=1.0, max_passes=2.0)
    rows = SM.scheduled(docs, how).collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == set(texts) and max(uses.values()) <= 2
    assert SM.mixed(docs).columns == docs.columns and SM.mixed(nothing).count() == 0
    tokens = {"a": 1000, "b": 10, "c": 100}
    exponent = SM.fitting_exponent(tokens, how)
    assert max(SM.passes(tokens, exponent).values()) == pytest.approx(2.0, abs=1e-3)


def test_packing_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rows = Tokenizer.from_file(path), PK.packed(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        ids = np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and zlib.crc32(ids[at : at + r.length].tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert PK.packed(nothing, path).count() == 0


def test_word_tokenizer_equals_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        own = PK.WordTokenizer(f.read(), most=12)
    texts = ["İstanbul. ΑΣ, ß! it's.", "a\x1cb \x85c 中文。 éa, ́ . ,, Ⅷ, ª.", "", "<|endoftext|>x don't, a.b", "ΑΣ, plain words. plain, İ"]
    for part in (texts, texts[:2], texts[::-1], texts, [], [None]):  # words are forgotten in between
        ids, bounds = own.encode(pa.array(part, pa.string()))
        for text, lo, hi in zip(part, bounds, bounds[1:]):
            assert ids[lo:hi].tolist() == own.encoder.encode(text or "", add_special_tokens=False).ids


def test_language_model_counts_and_gain(docs, texts, nothing):
    training = docs.where("doc_id % 4 != 0")
    vocabulary = LM.word_counts(training).persist()
    model = LM.fit(training, vocabulary, LM.ClassModelSize(classes=5, own_words=20, endings=20, carried_words=50))
    got = {r.doc_id: r for r in LM.scores(docs, vocabulary, model).collect()}
    counts, n_texts = Counter(), 0
    for i, t in texts.items():
        if i % 4:
            counts.update(words(t))
            n_texts += 1
    total = sum(counts.values()) + n_texts + len(counts) + 2
    for i, t in texts.items():
        base = math.log10((n_texts + 1) / total) + sum(math.log10((counts[w] + 1) / total) for w in words(t))
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].n_known == 1 + sum(counts[w] > 0 for w in words(t)) and got[i].score < 0
    assert LM.scores(nothing, vocabulary, model).count() == 0


def test_every_word_is_classed_by_its_neighbours(spark):
    """Made-up words of two kinds that take turns, all with the same ending."""
    rng = random.Random(6)
    kinds = [["".join(rng.choice("abcdefgh") for _ in range(6)) + "ing" for _ in range(150)] for _ in range(2)]
    turns = lambda: [rng.choice(kinds[k % 2][: 10 if rng.random() < 0.4 else 150]) for k in range(40)]
    training = spark.createDataFrame([(i, " ".join(turns())) for i in range(300)], "doc_id long, text string")
    vocabulary = LM.word_counts(training).persist()
    model = LM.fit(training, vocabulary, LM.ClassModelSize(classes=4, own_words=10, endings=5, carried_words=100))
    assert 50 < len(model.words) <= 100
    for least in (10, 100):  # words beyond the clustered ones, and only words that are not carried
        own = [w[least:] for w in kinds]
        if least == 100:
            carried = set(model.words.tolist())
            own = [[w for w in k if LM.words_of(pa.array([w])).hashes.view(np.int64)[0] not in carried] for k in kinds]
        texts = [[rng.choice(own[k % 2]) for k in range(40)] for _ in range(20)]
        rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(t[::2] + t[1::2])) for i, t in enumerate(texts)]
        got = {r.doc_id: r.score for r in LM.scores(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, model).collect()}
        assert all(got[i] > got[100 + i] + 5 for i in range(20))


def test_toxic_words_are_found_in_held_out_documents(spark, nothing):
    rng = random.Random(3)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        own = [rng.choice(plain) for _ in range(60)]
        if i % 6 == 0:
            own[rng.randrange(60)] = "Vileword,"  # made up to stand for an insult
        rows.append((i, "é " + " ".join(own), None, None, None, None))
        labels.append((i, int(i % 6 == 0)))
    docs, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, label int")
    field = TX.fit(docs, known.where("doc_id < 450"))
    judged = docs.select("doc_id", "text", TX.toxicity(docs["text"], field).alias("t")).collect()
    for r in judged:
        assert (r.t.score >= 0.5) == (r.doc_id % 6 == 0)
        assert [r.text[s.start : s.end] for s in r.t.spans] == (["Vileword"] if r.doc_id % 6 == 0 else [])
    assert len(TX.fit(nothing, known.where("doc_id < 0")).words) == 0


def test_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    field = TX.Field(np.zeros(0, np.int64), np.zeros(0, np.int64), rng.normal(size=(4, 2)), rng.normal(size=(2, 2)))
    ties, bounds = np.array([0, 1, 0, 0, 3, 2, 0, 0, 0, 1]), np.array([0, 7, 7, 10])
    at, p = field.marginals(ties, bounds)
    want = {}
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        total = np.zeros((hi - lo, 2))
        for code in range(1 << (hi - lo)):
            y = [(code >> k) & 1 for k in range(hi - lo)]
            w = math.exp(sum(field.emissions[ties[lo + k], y[k]] for k in range(hi - lo)) + sum(field.transitions[a, b] for a, b in zip(y, y[1:])))
            for k, tag in enumerate(y):
                total[k, tag] += w
        want |= {lo + k: total[k, 1] / total[k].sum() for k in range(hi - lo)}
    assert p == pytest.approx([want[i] for i in at])
