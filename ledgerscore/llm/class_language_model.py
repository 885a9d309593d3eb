"""Language-model scores from Brown word classes.

A text's probability is the product over its words of the probability of the word's
class after the class before, and of the word within its class. Every word of the
training text takes its class from its own neighbours:

1. Exchange clustering of the most frequent words and endings gives all words a first
   class: each moves to the class in which it raises the likelihood of the class
   bigrams most, until no move helps.
2. In rounds over the whole text, the classes beside each carried word are counted, and
   all of these words choose anew, until the likelihood rises no more.
3. All other words choose once, from the classes beside them. A neighbour that is
   itself such a word counts there with its first class.

Only words never seen in training are classed by their endings.

Words are counted over the whole training text and discounted absolutely; what the
discount frees in a class is the probability of an unknown word there. Counts of the
most frequent words travel to the tasks, those of all others are joined, so the
vocabulary may grow without bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.shipping import sent_to_tasks, ship_with_tasks
from ledgerscore.llm.words import Words, slices, words_of
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)


@dataclass(frozen=True)
class ClassModelSize:
    """Word classes, words and endings that give the first classes, and words whose
    counts and classes are sent to every task."""

    classes: int = 24
    own_words: int = 400
    endings: int = 300
    carried_words: int = 200_000


def _endings(found: Words) -> np.ndarray:
    """The last three bytes of each word as a number."""
    out = np.zeros(len(found.end), np.int64)
    for k in range(1, 4):
        at = found.end - k
        out = out * 256 + np.where(at >= found.start, found.data[np.maximum(at, 0)] if len(found.data) else 0, 0)
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, n`` of all words of ``docs``: hash, ending and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"], 6_000_000):
                found = words_of(batch["text"].slice(lo, hi - lo))
                word, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(_endings(found)[first]), pa.array(n)], names=["word", "ending", "n"]
                )

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, ending long, n long")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Units:
    """What is clustered: unit 0 is the end of a text, then frequent words (sorted by
    hash), then endings (sorted), and last all other words."""

    words: np.ndarray
    endings: np.ndarray

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, found: Words) -> np.ndarray:
        return self.at(found.hashes.view(np.int64), _endings(found))

    def at(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, end = _position(self.words, words), _position(self.endings, endings)
        rest = np.where(end >= 0, end + 1 + len(self.words), self.size - 1)
        return np.where(at >= 0, at + 1, rest)


def _position(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted table, -1 if it does not."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _with_ends(found: Words, values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts in a row, each text followed by ``end``, and where the
    ends stand. A text starts after the end of the one before."""
    at = found.bounds[1:] + np.arange(len(found.bounds) - 1)
    return np.insert(values, found.bounds[1:], end), at


def unit_bigrams(docs: DataFrame, units: Units) -> DataFrame:
    """``code, n``: how often unit ``code // units.size`` stands before unit
    ``code % units.size``."""
    size = units.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found = words_of(batch["text"].slice(lo, hi - lo))
                row, _ = _with_ends(found, units.of(found), 0)
                total += np.bincount(np.concatenate(([0], row[:-1])) * size + row, minlength=size * size)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """The class of each unit by exchange clustering of a bigram count matrix. Unit 0
    keeps class 0 for itself."""
    n = len(bigrams)
    bigrams = bigrams.astype(np.float64)
    order = np.argsort(-bigrams.sum(axis=1)[1:], kind="stable") + 1
    own = np.zeros(n, np.int64)
    own[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[own]
    between = member.T @ bigrams @ member
    moved = True
    while moved:
        moved = False
        for u in order:
            after, before, self_ = bigrams[u].copy(), bigrams[:, u].copy(), bigrams[u, u]
            after[u] = before[u] = 0
            after, before = after @ member, before @ member
            k = own[u]
            between[k] -= after
            between[:, k] -= before
            between[k, k] -= self_
            left, right = between.sum(axis=1) + before, between.sum(axis=0) + after
            rows, columns = _xlogx(between + after) - _xlogx(between), _xlogx(between + before[:, None]) - _xlogx(between)
            same = np.diag(between)
            gain = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
            gain += _xlogx(same + after + before + self_) - _xlogx(same)
            gain -= _xlogx(left + after.sum() + self_) - _xlogx(left) + _xlogx(right + before.sum() + self_) - _xlogx(right)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            if gain[best] <= gain[k] + 1e-6 * max(1.0, abs(gain[k])):
                best = k
            between[best] += after
            between[:, best] += before
            between[best, best] += self_
            if best != k:
                own[u], moved = best, True
                member[u] = np.eye(classes)[best]
    return own


def _encoded(docs: DataFrame, words: np.ndarray, units: Units, classes: np.ndarray) -> DataFrame:
    """``codes, others`` of each text. Codes are 32-bit numbers: the place of a word in
    ``words`` from 1, for other words their first class below zero, and 0 for the end.
    ``others`` has the hashes of the other words."""
    sent = sent_to_tasks(docs.sparkSession, (words, units, classes))

    def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ends = (bounds * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(values.tobytes())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, units, classes = sent()
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found = words_of(batch["text"].slice(lo, hi - lo))
                at = _position(words, found.hashes.view(np.int64))
                codes, _ = _with_ends(found, np.where(at >= 0, at + 1, -classes[units.of(found)]), 0)
                other = np.flatnonzero(at < 0)
                yield pa.RecordBatch.from_arrays(
                    [packed(codes.astype(np.int32), found.bounds + np.arange(hi - lo + 1)), packed(found.hashes[other], np.searchsorted(other, found.bounds))],
                    names=["codes", "others"],
                )

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "codes binary, others binary")


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column."""
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, kind)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded texts in smaller batches, which bounds memory."""
    for batch in batches:
        for lo, hi in slices(batch["codes"]):
            yield batch.slice(lo, hi - lo)


def _neighbour_classes(codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each code and of the one before it."""
    own = np.where(codes >= 0, kinds[np.maximum(codes, 0)], -codes)
    return own, np.concatenate(([0], own[:-1]))


def _neighbour_counts(encoded: DataFrame, kinds: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each carried word how often each class follows it and stands before it; the
    class bigrams of the whole text; and those without other words."""
    sent, block, width = encoded.sparkSession.sparkContext.broadcast(kinds), 1000, 2 * classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = sent.value
        total, pairs = np.zeros(len(kinds) * width, np.int64), np.zeros((2, classes**2), np.int64)
        for batch in _cut(batches):
            codes = _unpacked(batch["codes"], np.int32)
            own, before = _neighbour_classes(codes, kinds)
            at = np.flatnonzero(codes > 0)
            np.add.at(total, codes[at].astype(np.int64) * width + own[at + 1], 1)
            np.add.at(total, codes[at].astype(np.int64) * width + classes + before[at], 1)
            carried = (codes >= 0) & (np.concatenate(([0], codes[:-1])) >= 0)
            pairs += [np.bincount(x, minlength=classes**2) for x in (before * classes + own, (before * classes + own)[carried])]
        parts = {i: total[i * block * width : (i + 1) * block * width] for i in range(-(-len(kinds) // block))}
        yield from rows({-1: pairs.ravel()} | {i: x for i, x in parts.items() if x.any()})

    def rows(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, x in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([x.astype(np.int64).tobytes()])], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, x in zip(batch["block"].to_pylist(), batch["counts"]):
                parts[i] = parts.get(i, 0) + np.frombuffer(x.as_buffer(), np.int64)
        yield from rows(parts)

    schema = "block int, counts binary"
    found = encoded.select("codes").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    total, pairs = np.zeros(len(kinds) * width), np.zeros(2 * classes**2)
    for i, x in zip(found["block"].to_pylist(), found["counts"]):
        part = np.frombuffer(x.as_buffer(), np.int64)
        if i < 0:
            pairs[:] = part
        else:
            total[i * block * width : i * block * width + len(part)] = part
    return total.reshape(-1, width), *pairs.reshape(2, classes, classes)


def _affinity(between: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the log likelihood of a word's class (columns), by the
    neighbour's class: rows for classes that follow, then for those that stand before.
    In whole millionths, so that sums do not depend on their order."""
    b = between + 0.5
    gain = np.log(b / b.sum(axis=1, keepdims=True) / b.sum(axis=0)) + np.log(b.sum())
    out = np.rint(1e6 * np.concatenate((gain.T, gain))).astype(np.int64)
    out[:, 0] = -(10**9)
    return out


def _settled(encoded: DataFrame, kinds: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of the carried words after the rounds, with their class bigrams."""
    best, value = None, 0.0
    while True:
        counts, between, carried = _neighbour_counts(encoded, kinds, classes)
        shared = _xlogx(between).sum() - _xlogx(between.sum(axis=0)).sum() - _xlogx(between.sum(axis=1)).sum() + _xlogx(between.sum())
        if best is None or shared > value:
            best, risen = (kinds, between, carried), best is None or shared > 1.002 * value
            value = shared
        else:
            risen = False
        if not risen:
            return best
        kinds = np.where(counts.any(axis=1), np.argmax(counts @ _affinity(between).astype(np.float64), axis=1), kinds)
        kinds[0] = 0


def _other_classes(encoded: DataFrame, kinds: np.ndarray, between: np.ndarray) -> DataFrame:
    """``word, kind, beside, times`` of all words that are not carried. ``beside`` has a
    number for each kind of place a word stands in, and ``times`` how often it does: twice
    the class bigram of its neighbours, and one more when the word after it is not
    carried either."""
    classes, sent = len(between), encoded.sparkSession.sparkContext.broadcast(kinds)
    affinity = _affinity(between)
    by_pair = affinity[None, :classes] + affinity[classes:, None]  # class before, class after, own class
    by_pair = np.repeat(by_pair.reshape(classes**2, classes), 2, axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cut(batches):
            codes, others = _unpacked(batch["codes"], np.int32), _unpacked(batch["others"], np.int64)
            own, before = _neighbour_classes(codes, sent.value)
            at = np.flatnonzero(codes < 0)
            beside = 2 * (before[at] * classes + own[at + 1]) + (codes[at + 1] < 0)
            yield pa.RecordBatch.from_arrays([pa.array(others), pa.array(beside.astype(np.int32))], names=["word", "beside"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beside = batch["beside"]
            starts = beside.offsets.to_numpy()[:-1] - beside.offsets[0].as_py()
            kind = np.zeros(0, np.int64)
            if len(beside):
                worth = by_pair[beside.flatten().to_numpy()] * batch["times"].flatten().to_numpy()[:, None]
                kind = np.argmax(np.add.reduceat(worth, starts), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(kind.astype(np.int32)), beside, batch["times"]], names=["word", "kind", "beside", "times"]
            )

    places = encoded.mapInArrow(run, "word long, beside int").repartition("word").groupBy("word", "beside").agg(F.count(F.lit(1)).alias("n"))
    listed = F.collect_list(F.struct("beside", "n")).alias("places")
    found = places.groupBy("word").agg(listed).select("word", F.col("places.beside").alias("beside"), F.col("places.n").alias("times"))
    return found.mapInArrow(choose, "word long, kind int, beside array<int>, times array<long>")


@dataclass
class ClassModel:
    """Log10 class transitions, log10 class sizes and log10 mass of unknown words per
    class; the discount; hashes, counts and classes of carried words; the folder of the
    other words' classes; endings with their classes, and last that of words with any
    other ending; and the totals of the training text."""

    transitions: np.ndarray
    tokens: np.ndarray
    unknown: np.ndarray
    discount: float
    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    others: str
    endings: np.ndarray
    ending_kinds: np.ndarray
    texts: int
    n_tokens: int
    n_types: int


def fit(training: DataFrame, vocabulary: DataFrame, size: ClassModelSize = ClassModelSize()) -> ClassModel:
    """Cluster and count. ``vocabulary`` is ``word_counts(training)``, written to a
    table. Only counts of bounded number reach the Spark driver."""
    texts = training.count()
    total = vocabulary.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"), F.sum((F.col("n") == 1).cast("long")).alias("n1"),
                           F.sum((F.col("n") == 2).cast("long")).alias("n2")).first()
    once, twice = total["n1"] or 0, total["n2"] or 0
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def most_frequent(counts: DataFrame, key: str, most: int) -> tuple[np.ndarray, np.ndarray]:
        """All keys above the count that leaves at most ``most`` of them, by key."""
        held, least = 0, None
        for r in counts.where(F.col("n") > 1).groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
            held += r["count"]
            if held > most:
                break
            least = r["n"]
        if least is None:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = counts.where(F.col("n") >= least).select(key, "n").toArrow().sort_by(key)
        return found[key].to_numpy(), found["n"].to_numpy()

    words, counts = most_frequent(vocabulary, "word", size.carried_words)
    top = np.sort(words[np.argsort(-counts, kind="stable")[: size.own_words]])
    by_ending = vocabulary.groupBy("ending").agg(F.sum("n").alias("n"))
    units = Units(top, most_frequent(by_ending, "ending", size.endings)[0])
    found = unit_bigrams(training, units).toArrow()
    bigrams = np.zeros(units.size**2)
    bigrams[found["code"].to_numpy()] = found["n"].to_numpy()
    bigrams = bigrams.reshape(units.size, units.size)
    classes = exchange_classes(bigrams, size.classes)

    # Every word chooses its class by its own neighbours.
    folder = run_folder(training.sparkSession, "language-model")
    encoded = written(_encoded(training, words, units, classes), f"{folder}/encoded")
    first = np.zeros(0, np.int64)
    if len(words):
        first = vocabulary.where(F.col("n") >= int(counts.min())).select("word", "ending").toArrow().sort_by("word")["ending"].to_numpy()
    kinds, between, carried = _settled(encoded, np.concatenate(([0], classes[units.at(words, first)])), size.classes)
    others = written(_other_classes(encoded, kinds, between), f"{folder}/others")
    places = others.select("kind", F.explode(F.arrays_zip("beside", "times")).alias("p")).select("kind", "p.*")
    for r in places.groupBy("kind", "beside").agg(F.sum("times").alias("count")).collect():
        (before, after), uncarried = divmod(r["beside"] // 2, size.classes), r["beside"] % 2
        carried[before, r["kind"]] += r["count"]
        if not uncarried:
            carried[r["kind"], after] += r["count"]

    # Distinct words and tokens of each class, and the class that most words of an ending have.
    sent = training.sparkSession.createDataFrame(pa.table({"word": pa.array(words), "kind": pa.array(kinds[1:].astype(np.int32))}))
    classed = vocabulary.join(others.select("word", "kind").unionByName(sent), "word")
    shared = classed.groupBy("ending", "kind").agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("n"))
    shared = written(shared, f"{folder}/endings")
    types, tokens = np.zeros(size.classes), np.zeros(size.classes)
    tokens[0] = texts
    for r in shared.groupBy("kind").agg(F.sum("types").alias("types"), F.sum("n").alias("n")).collect():
        types[r["kind"]], tokens[r["kind"]] = r["types"], r["n"]
    most = shared.groupBy("ending").agg(F.max(F.struct("types", "kind"))["kind"].alias("kind")).toArrow().sort_by("ending")
    between = carried + 0.5
    return ClassModel(
        np.log10(between / between.sum(axis=1, keepdims=True)), np.log10(np.maximum(tokens, 1) + discount), np.log10(discount * (types + 1)), discount,
        words, counts, kinds[1:], f"{folder}/others", most["ending"].to_numpy(), np.append(most["kind"].to_numpy(), 1 + types[1:].argmax()),
        texts, (total["n"] or 0) + texts, total["types"] + (texts > 0),
    )


def scores(docs: DataFrame, vocabulary: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row of ``docs``.

    Tokens are the words and one end of text. ``score`` is the log10 probability of the
    text, ``base_score`` that of a unigram model with one added to each count. Null
    texts are empty: their end is their only token. Repeated rows are scored each."""
    sent = sent_to_tasks(docs.sparkSession, model)
    added = float(np.log10(model.n_tokens + model.n_types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = sent(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                found = words_of(batch["text"].slice(lo, hi - lo))
                owner = np.repeat(np.arange(hi - lo), np.diff(found.bounds))
                at = _position(m.words, found.hashes.view(np.int64))
                sure = at >= 0
                # Classes of words that are not carried are still open here.
                kind = np.full(len(at), -1)
                kind[sure] = m.kinds[at[sure]]
                chain, ends = _with_ends(found, kind, 0)
                before = np.concatenate(([0], chain[:-1]))
                step = np.where((chain >= 0) & (before >= 0), m.transitions[before, chain], 0.0)
                inner = np.ones(len(chain), bool)
                inner[ends] = False
                n = np.zeros(len(at), np.int64)
                n[sure] = m.counts[at[sure]]
                in_class = np.where(sure, np.log10(np.maximum(n - m.discount, 1e-9)) - m.tokens[kind], 0.0)
                add = lambda values: np.bincount(owner, values, hi - lo)
                score = add(step[inner] + in_class) + step[ends]
                base = add(np.where(sure, np.log10(n + 1.0), 0.0)) + np.log10(m.texts + 1.0) - (np.diff(found.bounds) + 1) * added
                rare = np.flatnonzero(~sure)
                starts = np.searchsorted(owner[rare], np.arange(hi - lo + 1)).astype(np.int32)
                place = np.flatnonzero(chain < 0)
                unseen = m.ending_kinds[_position(m.endings, _endings(found)[rare])]
                values = [found.hashes.view(np.int64)[rare], *(x.astype(np.int32) for x in (unseen, before[place], chain[place + 1]))]
                lists = [pa.ListArray.from_arrays(starts, x) for x in values]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(hi - lo)), batch["doc_id"].slice(lo, hi - lo), pa.array(np.diff(found.bounds) + 1),
                     pa.array(add(sure).astype(np.int64) + (m.texts > 0)), pa.array(base), pa.array(score), *lists],
                    names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "unseen", "before", "after"],
                )
                row += hi - lo

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, unseen array<int>, before array<int>, after array<int>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
    rows = written(rows, run_folder(docs.sparkSession, "language-model") + "/partial")
    # The other words' counts and classes come from tables.
    words = rows.select("row", F.posexplode(F.arrays_zip("rare", "unseen", "before", "after")).alias("at", "w")).select("row", "at", F.col("w.rare").alias("word"), "w.*")
    kinds = docs.sparkSession.read.schema("word long, kind int").parquet(model.others)
    listed = lambda values: F.lit([float(x) for x in np.ravel(values)])
    transition = lambda before, after: F.get(listed(model.transitions), before * F.lit(len(model.tokens)) + after)
    counted = words.drop("rare").join(vocabulary.select("word", "n").join(kinds, "word"), "word", "left").withColumn("kind", F.coalesce("kind", "unseen"))
    known, kind = F.col("n").isNotNull(), F.col("kind")
    in_class = F.when(known, F.log10(F.col("n") - F.lit(model.discount))).otherwise(F.get(listed(model.unknown), kind)) - F.get(listed(model.tokens), kind)
    steps = F.when(F.col("before") >= 0, transition(F.col("before"), kind)).otherwise(0.0) + F.when(F.col("after") >= 0, transition(kind, F.col("after"))).otherwise(0.0)
    # Where such words follow each other, the step between them needs both classes.
    runs = F.when((F.col("before") < 0) | (F.col("after") < 0), F.struct("at", "kind", "before"))
    late = counted.groupBy("row").agg(
        F.sum(known.cast("long")).alias("late_known"),
        F.sum(F.when(known, F.log10(F.col("n") + 1.0)).otherwise(0.0)).alias("late_base"),
        F.sum(in_class + steps).alias("late_score"),
        F.sort_array(F.collect_list(runs)).alias("runs"),
    )
    inside = F.transform("runs", lambda x, i: F.when(x["before"] < 0, transition(F.get("runs", i - 1)["kind"], x["kind"])).otherwise(0.0))
    late = late.withColumn("late_score", F.col("late_score") + F.aggregate(inside, F.lit(0.0), lambda a, x: a + x)).drop("runs")
    whole = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.drop("rare", "kind").join(late, "row", "left").select(
        "doc_id", "n_tokens", whole("n_known", "late_known"), whole("base_score", "late_base"), whole("score", "late_score")
    )


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    training = docs.where(~_held_out())
    vocabulary = written(word_counts(training), run_folder(spark, "language-model") + "/vocabulary")
    model = fit(training, vocabulary)
    return scores(docs, vocabulary, model).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
