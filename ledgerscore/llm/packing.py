"""Packing tokenised documents into sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest. The lengths
of all pieces form a histogram; a linear program chooses how many sequences to fill
by which pattern of lengths, and a knapsack search prices new patterns until none
helps. Patterns are rounded down, what remains is packed first-fit, and the ranked
pieces of each length take the places that the patterns have for it.

The program sees only the histogram, so its size does not depend on the corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import ship_with_tasks
from ledgerscore.llm.numbering import numbered_within
from ledgerscore.llm.words import slices, words_of
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

#: Marks that end many words and are tokens of their own after a letter.
MARKS = tuple(".,;:!?")
#: Words that are encoded at once.
ENCODED_WORDS = 10_000


@dataclass(frozen=True)
class Packing:
    """Tokens of a sequence, the id that ends a document, and the step to which
    lengths are rounded up in the histogram."""

    length: int = 4096
    end_id: int = 2
    step: int = 16


class WordTokenizer:
    """Token ids of texts for BPE tokenizers that ignore case, split at white space and
    between letters and marks, and end each part's last token with the suffix of word ends.

    Each distinct word is encoded once. Known words are numbers in sorted arrays (their
    hashes, and where their ids stand), so a text is looked up at once and a million words
    take some 40 MB. When there are more than ``most``, the less used half goes."""

    def __init__(self, definition: str, most: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder, self.most = Tokenizer.from_str(definition), most
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        vocabulary = self.encoder.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._store(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4"))

    def _store(self, hashes: np.ndarray, uses: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Keep words, in any order, with their ids one after another."""
        order = np.argsort(hashes)
        self.ids = ids[_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
        self.hashes, self.uses, self.sizes = hashes[order], uses[order], sizes[order]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the words, and their numbers of ids and ids in that order. Words of
        letters, with or without a mark, are encoded as one text and told apart by the word
        ends; all others one by one."""
        marked = [w[-1] in MARKS and w[:-1].isalpha() for w in words]
        plain = [m or w.isalpha() for w, m in zip(words, marked, strict=True)]
        if not "".join([w.rstrip(".,;:!?") for w, p in zip(words, plain, strict=True) if p] or ["a"]).lower().isalpha():
            # A few letters gain a mark in lower case.
            plain = [p and w.rstrip(".,;:!?").lower().isalpha() for w, p in zip(words, plain, strict=True)]
        together, alone = np.flatnonzero(plain), np.flatnonzero(~np.array(plain, bool))
        parts = [words[i][:-1] + " " + words[i][-1] if marked[i] else words[i] for i in together]
        encode = lambda batch: self.encoder.encode_batch_fast(batch, add_special_tokens=False)
        # The encoder keeps much more than ids of what it has in hand.
        texts = (" ".join(parts[i : i + ENCODED_WORDS]) for i in range(0, len(parts), ENCODED_WORDS))
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(encode([t])[0].ids, "<u4") for t in texts)])
        ends = np.flatnonzero(self.ends[ids]) + 1
        last = np.cumsum(1 + np.array(marked, np.int64)[together])
        if len(ends) != (last[-1] if len(last) else 0):
            raise ValueError("this tokenizer does not split texts into words of letters and marks")
        sizes = np.diff(ends[last - 1], prepend=0)
        single = [e.ids for i in range(0, len(alone), ENCODED_WORDS) for e in encode([words[k] for k in alone[i : i + ENCODED_WORDS]])]
        return (
            np.concatenate([together, alone]), np.concatenate([sizes, np.array([len(x) for x in single], np.int64)]),
            np.concatenate([ids, np.array([i for x in single for i in x], "<u4")]),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin (and the
        last one's end)."""
        found = words_of(texts)
        distinct, first, at, n = np.unique(found.hashes, return_index=True, return_inverse=True, return_counts=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            if len(self.hashes) + len(new) > self.most:
                kept = np.argsort(-self.uses, kind="stable")[: self.most // 2]
                kept = np.union1d(kept, np.flatnonzero(np.isin(self.hashes, distinct, assume_unique=True)))
                self._store(self.hashes[kept], self.uses[kept], self.sizes[kept], self.ids[_ranges(self.starts[kept], self.sizes[kept])])
            raw = found.data.tobytes()
            places = zip(found.start[first[new]].tolist(), found.end[first[new]].tolist(), strict=True)
            order, sizes, ids = self._encoded([raw[lo:hi].decode() for lo, hi in places])
            join = np.concatenate
            self._store(
                join([self.hashes, distinct[new][order]]), join([self.uses, np.zeros(len(new), np.int64)]),
                join([self.sizes, sizes]), join([self.ids, ids]),
            )
        place = np.searchsorted(self.hashes, distinct)
        self.uses[place] += n
        sizes = self.sizes[place][at]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[found.bounds]
        return self.ids[_ranges(self.starts[place][at], sizes)], bounds


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def pieces(docs: DataFrame, tokenizer: str, how: Packing = Packing()) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of every piece. ``tokenizer``
    is the path of a tokenizer definition, which is sent to the tasks. Null texts
    are empty; every document has at least its end token."""
    with open(tokenizer, encoding="utf-8") as f:
        kept = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of the broadcast, and in it the words of earlier tasks.
        words = kept.value.get("words") or kept.value.setdefault("words", WordTokenizer(kept.value["definition"]))
        for whole, lo, hi in ((b, *at) for b in batches for at in slices(b["text"])):
            batch, rows = whole.slice(lo, hi - lo), []
            ids, bounds = words.encode(batch["text"])
            held = memoryview(np.insert(ids, bounds[1:], how.end_id).tobytes())
            bounds = (bounds + np.arange(len(bounds))).tolist()
            for doc, start, end in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
                for at in range(start, end, how.length):
                    to = min(end, at + how.length)
                    rows.append((doc, at - start, to - at, zlib.crc32(held[4 * at : 4 * to]), end - start))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of sizes 1, 2, ... (by price) within the capacity."""
    value, took = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        worth = prices[:n] + value[room - 1 : (room - n - 1 if room > n else None) : -1]
        k = int(np.argmax(worth))
        if worth[k] > value[room - 1]:
            value[room], took[room] = worth[k], k + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(prices), np.int64), capacity
    while room > 0:
        if took[room]:
            pattern[took[room] - 1] += 1
            room -= took[room]
        else:
            room -= 1
    return pattern


def fractional_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and their counts that cover ``demand`` pieces of sizes 1,
    2, ... with the fewest sequences, to within ``gap`` of the optimum."""
    n = len(demand)
    sizes = np.arange(1, n + 1)
    basis = np.diag(capacity // sizes).astype(np.float64)
    inverse = np.diag(1.0 / np.diag(basis))
    # A small, uneven surplus keeps steps from being empty.
    wanted = demand + 1e-6 * (1 + np.arange(n) % 97 / 97)
    while True:
        counts = inverse @ wanted
        prices = np.maximum(inverse.sum(axis=0), 0)
        new = _best_pattern(prices, capacity)
        worth = float(prices @ new)
        if worth <= 1 + gap:
            return basis, np.maximum(counts, 0)
        change = inverse @ new
        ratio = np.where(change > 1e-9, counts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        basis[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def whole_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole counts that cover the demand exactly."""
    basis, counts = fractional_patterns(demand, capacity)
    left, out = demand.astype(np.int64).copy(), []
    for k in np.argsort(-counts):
        pattern = basis[:, k].astype(np.int64)
        used = pattern > 0
        times = min(int(counts[k] + 1e-9), int((left[used] // pattern[used]).min())) if used.any() else 0
        if times > 0:
            out.append((pattern, times))
            left -= pattern * times
    # What rounding left is at most some pieces per pattern: longest first.
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for size in range(min(capacity, len(left)), 0, -1):
            take = min(int(left[size - 1]), room // size)
            pattern[size - 1] = take
            room -= take * size
        times = max(1, int((left[pattern > 0] // pattern[pattern > 0]).min()))
        out.append((pattern, times))
        left -= pattern * times
    return out


def packed(docs: DataFrame, tokenizer: str, how: Packing = Packing()) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.

    Sequences are filled from offset 0 without gaps and padded at their end. Null and
    empty texts have one piece, their end token. Repeated rows are packed each."""
    spark = docs.sparkSession
    rows = written(pieces(docs, tokenizer, how), run_folder(spark, "packing") + "/pieces")
    size = F.ceil(F.col("length") / how.step).cast("int")
    capacity = how.length // how.step
    demand = np.zeros(capacity, np.int64)
    for r in rows.groupBy(size.alias("size")).count().collect():
        demand[r["size"] - 1] = r["count"]
    places, sequence = [], 0
    taken = np.zeros(capacity, np.int64)
    for pattern, times in whole_patterns(demand, capacity):
        for k in np.flatnonzero(pattern):
            places.append((int(k) + 1, int(taken[k]), int(taken[k] + pattern[k] * times), int(pattern[k]), sequence))
        taken += pattern * times
        sequence += times
    plan = spark.createDataFrame(places, "size int, first long, beyond long, each long, sequence long")
    ranked = numbered_within(rows.withColumn("size", size), ["size"], ["doc_id", "start", "ids_crc32"], "rank")
    # The plan has a few rows per pattern, and patterns are about as many as sizes.
    placed = ranked.join(F.broadcast(plan), "size").where("rank >= first and rank < beyond")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens. The tokenizer defaults to
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(read_table(spark, tables_dir, "documents"), tokenizer)
