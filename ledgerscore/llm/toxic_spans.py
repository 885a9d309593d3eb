"""Toxic spans and document scores by a linear-chain conditional random field.

Only documents are labelled, so words are labelled first: a word that occurs in toxic
documents far more often than chance allows is an offence there, and so is a word whose
beginning does, which finds the many forms of one stem. The field has two tags
and sees how strongly a word is tied to toxic documents; forward-backward marginals
give each word's probability of being toxic. A document's score is the probability that
it has a toxic word.

Most words have no tie at all. Runs of them are crossed in one step with a power of the
transition matrix, so only the words that matter are visited, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.llm.words import Words, mix, slices, words_of
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

#: Least shares of toxic documents among those with a word, for ties 1, 2, 3.
TIES = (0.75, 0.9, 0.97)
#: Bytes of the beginnings that are counted besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
#: A word or beginning without a tie is known to be clean from so many clean documents on.
CLEAN_DOCUMENTS = 3


def _tokens(texts: pa.Array) -> Words:
    return words_of(texts, letters_only=True, prefixes=BEGINNINGS)


@dataclass(frozen=True)
class Fitting:
    """Labelled documents that ties are counted on and that the field is fitted on
    (a sample by hash where there are more), and the weight decay."""

    tie_documents: int = 12_000
    field_documents: int = 4_000
    decay: float = 0.01


@dataclass
class Field:
    """Hashes of known words and beginnings (sorted) with their ties, 0 for clean ones; log potentials of tags by tie and of tag
    pairs. Tag 1 is toxic."""

    words: np.ndarray
    ties: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray

    def ties_of(self, found: Words) -> np.ndarray:
        """The tie of each word: that of the word itself where it is known, else of its
        longest known beginning, so a common clean word never suffers for its stem."""
        tie, tied = np.zeros(len(found.hashes), np.int64), self.words[self.ties > 0]
        if not len(tied):
            return tie
        units = [h.view(np.int64) for h in (found.hashes, *found.prefixes[::-1])]
        near = np.zeros(len(tie), bool)
        for h in units:
            near |= tied[np.minimum(np.searchsorted(tied, h), len(tied) - 1)] == h
        near = np.flatnonzero(near)
        level = np.full(len(near), -1)
        for h in units:
            at = np.minimum(np.searchsorted(self.words, h[near]), len(self.words) - 1)
            level = np.where((level < 0) & (self.words[at] == h[near]), self.ties[at], level)
        tie[near] = level
        return tie

    def marginals(self, ties: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tied words and their probabilities of tag 1, for texts
        whose words are ``ties[bounds[i]:bounds[i + 1]]``."""
        at = np.flatnonzero(ties)
        if not len(at):
            return at, np.zeros(0)
        text = np.searchsorted(bounds, at, side="right") - 1
        first = np.searchsorted(text, np.arange(len(bounds)))
        before = at - np.where(np.concatenate(([True], text[1:] != text[:-1])), bounds[text], np.concatenate(([0], at[:-1] + 1)))
        last = np.concatenate((text[1:] != text[:-1], [True]))
        after = np.where(last, bounds[text + 1] - at - 1, 0)
        step, plain, emit = np.exp(self.transitions), np.exp(self.emissions[0]), np.exp(self.emissions)
        longest = int(max(before.max(), after.max()))
        powers = np.empty((longest + 1, 2, 2))
        powers[0] = np.eye(2)
        for k in range(longest):  # scaled, as only ratios count
            powers[k + 1] = powers[k] @ (step * plain)
            powers[k + 1] /= powers[k + 1].max()
        n = np.diff(first)
        order = np.argsort(-n, kind="stable")
        forward, backward = np.ones((len(at), 2)), np.ones((len(at), 2))
        for j in range(int(n.max())):
            live = first[:-1][order[: np.searchsorted(-n[order], -j, side="left")]] + j
            if j:
                came = np.einsum("ni,nij->nj", forward[live - 1], powers[before[live]]) @ step
            else:  # nothing leads to a text's first word
                came = plain @ powers[np.maximum(before[live] - 1, 0)] @ step
                came[before[live] == 0] = 1
            came = came * emit[ties[at[live]]]
            forward[live] = came / came.max(axis=1, keepdims=True)
            live = first[1:][order[: len(live)]] - 1 - j
            if j:
                gone = backward[live + 1] * emit[ties[at[live + 1]]] @ step.T
                gone = np.einsum("nij,nj->ni", powers[before[live + 1]], gone)
            else:
                gone = np.einsum("nij,j->ni", powers[after[live]], np.ones(2))
            backward[live] = gone / gone.max(axis=1, keepdims=True)
        both = forward * backward
        return at, both[:, 1] / both.sum(axis=1)


def fit_potentials(ties: np.ndarray, tags: np.ndarray, decay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log potentials that maximise the likelihood of the tags, by gradient ascent.
    ``ties`` and ``tags`` have one row per run of words; runs are independent, and
    equal ones are counted instead of repeated."""
    levels, length = len(TIES) + 1, ties.shape[1]
    rows, times = np.unique(np.hstack([ties, tags]), axis=0, return_counts=True)
    ties, tags, n = rows[:, :length], rows[:, length:], len(rows)
    level = np.eye(levels)[ties] * times[:, None, None]
    seen = np.einsum("ntl,nty->ly", level, np.eye(2)[tags])
    pairs = np.einsum("n,nty,ntz->yz", times.astype(float), np.eye(2)[tags[:, :-1]], np.eye(2)[tags[:, 1:]])
    emissions, transitions = np.zeros((levels, 2)), np.zeros((2, 2))
    tie_counts, pair_counts = np.maximum(seen.sum(axis=1, keepdims=True), 1), np.maximum(pairs.sum(axis=1, keepdims=True), 1)
    change = np.inf
    while change > 1e-3:
        emit, step = np.exp(emissions)[ties], np.exp(transitions)
        forward, backward = np.ones((n, length, 2)), np.ones((n, length, 2))
        forward[:, 0] = emit[:, 0]
        for t in range(1, length):
            forward[:, t] = forward[:, t - 1] @ step * emit[:, t]
            forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
            backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
        one = forward * backward
        one /= one.sum(axis=2, keepdims=True)
        two = forward[:, :-1, :, None] * step * (emit * backward)[:, 1:, None, :]
        two /= two.sum(axis=(2, 3), keepdims=True)
        up = (seen - np.einsum("ntl,nty->ly", level, one)) / tie_counts - decay * emissions
        across = (pairs - np.einsum("n,ntyz->yz", times.astype(float), two)) / pair_counts - decay * transitions
        emissions, transitions = emissions + up, transitions + 0.3 * across
        change = max(np.abs(up).max(), np.abs(across).max())
    return emissions, transitions


def _sampled(docs: DataFrame, most: int, salt: int) -> DataFrame:
    share = min(1.0, most / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit(docs: DataFrame, labels: DataFrame, how: Fitting = Fitting()) -> Field:
    """Fit on documents whose ``doc_id`` has a ``label`` of 0 or 1 (toxic). Without
    toxic documents no word is tied, and every score is 0."""
    known = labels.where("label in (0, 1)").dropDuplicates(["doc_id"])
    labelled = _sampled(known, how.tie_documents, 1)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string")).join(labelled, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 4_000_000):
                found = _tokens(batch["text"].slice(lo, hi - lo))
                toxic = np.asarray(batch["label"].slice(lo, hi - lo)).astype(np.int64)
                owner = np.repeat(np.arange(hi - lo), np.diff(found.bounds))
                keys = np.concatenate([found.hashes, *found.prefixes])
                owner = np.tile(owner, 1 + len(BEGINNINGS))[keys != 0]
                keys = keys[keys != 0]
                # Each word and beginning once per document.
                once = np.unique(mix(keys + mix(owner.astype(np.uint64))), return_index=True)[1]
                word, inverse, n = np.unique(keys[once].view(np.int64), return_inverse=True, return_counts=True)
                bad = np.bincount(inverse, toxic[owner[once]], len(word)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bad), pa.array(n)], names=["word", "bad", "n"])

    counts = texts.select("text", "label").mapInArrow(run, "word long, bad long, n long")
    counts = counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    total = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad")).first()
    usual = max(total["bad"] or 0, 0) / max(total["n"], 1)
    levels, none = len(TIES) + 1, np.zeros(0, np.int64)
    if not 0 < usual < 1:
        return Field(none, none, np.zeros((levels, 2)) - [0, 50], np.zeros((2, 2)))
    # The likelihood ratio against the usual share. The limit leaves less than one
    # word to chance among ten billion.
    share = F.col("bad") / F.col("n")
    part = lambda k, p, q: F.when(k > 0, k * F.ln(p / q)).otherwise(0.0)
    ratio = 2 * (part(F.col("bad"), share, F.lit(usual)) + part(F.col("n") - F.col("bad"), 1 - share, F.lit(1 - usual)))
    tied = (share >= TIES[0]) & (share > usual) & (ratio > 45)
    clean = (share < TIES[0]) & (F.col("n") - F.col("bad") >= CLEAN_DOCUMENTS)
    tied = counts.where(tied | clean).select("word", share.alias("share")).toArrow().sort_by("word")
    words, ties = tied["word"].to_numpy(), np.searchsorted(TIES, tied["share"].to_numpy(), side="right")

    field = Field(words, ties, np.zeros((levels, 2)), np.zeros((2, 2)))
    sample = _sampled(texts, how.field_documents, 2)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found = _tokens(batch["text"].slice(lo, hi - lo))
                tie = field.ties_of(found).astype(np.uint8)
                parts = [tie[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), batch["label"].slice(lo, hi - lo)], names=["ties", "label"])

    # One byte per word of the sampled documents, in runs of 32 words.
    rows = sample.select("text", "label").mapInArrow(runs, "ties binary, label int").toArrow()
    ties_in, tags = [], []
    for tie, label in zip(rows["ties"].to_pylist(), rows["label"].to_pylist(), strict=True):
        own = np.frombuffer(tie, np.uint8).astype(np.int64)
        own = np.pad(own, (0, -len(own) % 32)).reshape(-1, 32)
        ties_in.append(own)
        tags.append((own > 0).astype(np.int64) * label)
    if ties_in and sum(map(len, ties_in)):
        field.emissions, field.transitions = fit_potentials(np.concatenate(ties_in), np.concatenate(tags), how.decay)
    return field


def toxicity(text: Column, field: Field, least: float = 0.5) -> Column:
    """``score`` and ``spans`` of a text column: the probability that the text has a
    toxic word, and the character offsets of words that are toxic with a probability of
    at least ``least``. Null and empty texts score 0."""

    @F.arrow_udf("score double, spans array<struct<start: int, end: int, probability: double>>")
    def judge(texts: pa.Array) -> pa.Array:
        score, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for lo, hi in slices(texts):
            found = _tokens(texts.slice(lo, hi - lo))
            at, p = field.marginals(field.ties_of(found), found.bounds)
            owner = np.searchsorted(found.bounds, at, side="right") - 1
            score[lo:hi] = 1 - np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), hi - lo))
            bad = p >= least
            if bad.any():
                characters = np.concatenate(([0], np.cumsum((found.data & 0xC0) != 0x80)))
                base = characters[found.text_start[owner]]
                starts, ends = characters[found.start[at]] - base, characters[found.end[at]] - base
                for i in np.flatnonzero(bad):
                    spans[lo + owner[i]].append({"start": int(starts[i]), "end": int(ends[i]), "probability": float(p[i])})
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(spans, span)], names=["score", "spans"])

    return judge(text.cast("string"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and spans of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    judged = docs.select("doc_id", toxicity(F.col("text"), fit(docs, labels)).alias("t"))
    return judged.select(
        "doc_id", _held_out().alias("held_out"), F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        F.col("t.spans").alias("spans"),
    )
