"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (length, repetition,
character classes, ...). Per class, the mean and a shrunken covariance are fitted
on the labelled documents; a document's score is the probability of the good class
from the two Gaussian log-densities, whose Mahalanobis terms use Cholesky factors
computed once.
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
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

ship_with_tasks(__name__)

#: What a text is measured by, in the order of the vector.
STATISTICS = (
    "words", "word_length", "repeated_neighbours", "repeated_words", "repeated_fives", "capitals", "digits", "symbols", "lines"
)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys of each owner."""
    return np.bincount(owner[np.unique(mix(keys + owner.astype(np.uint64)), return_index=True)[1]], minlength=n)


def statistics(found: Words) -> np.ndarray:
    """One row of transformed statistics per text. Shares are logarithms that are
    drawn to a common value in short texts, so an empty text is an average one."""
    n = len(found.bounds) - 1
    words = np.diff(found.bounds).astype(np.float64)
    chars = np.diff(found.text_start).astype(np.float64)
    owner = np.repeat(np.arange(n), np.diff(found.bounds))
    h, data = found.hashes, found.data
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    distinct = _distinct(h, owner, n)
    whole = max(0, len(h) - 4)
    fives, inside = np.zeros(whole, np.uint64), np.zeros(0, bool)
    for k in range(5):
        fives += mix(h[k : k + whole] + np.uint64(k))
    inside = owner[:whole] == owner[4:] if whole else inside
    n_fives = np.maximum(0.0, words - 4)
    distinct_fives = _distinct(fives[inside], owner[:whole][inside], n)
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>@^_`{}~=+/[]!\\", np.uint8))
    share = lambda k, of, usual, weight=40.0: np.log((k + usual * weight) / (of + weight) + 1e-4)
    return np.column_stack([
        np.log(words + 20),
        np.log((chars + 6.5 * 20) / (words + 20)),
        share(_sums(same, found.bounds), words, 0.01),
        share(words - distinct, words, 0.2) - 0.25 * np.log(words + 20),
        share(n_fives - distinct_fives, n_fives, 0.01),
        share(_sums(capital, found.text_start), chars, 0.03, 200.0),
        share(_sums((data >= 48) & (data <= 57), found.text_start), chars, 0.003, 200.0),
        share(_sums(symbol, found.text_start), chars, 0.002, 200.0),
        share(_sums(data == 10, found.text_start), words, 0.02),
    ])


@dataclass(frozen=True)
class Discriminant:
    """Fitted classes, bad first: means, inverse Cholesky factors of the
    covariances, and log priors less half the log determinants."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        bad, good = (
            offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, x`` (the statistics) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                x = statistics(words_of(batch["text"].slice(lo, hi - lo)))
                rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, hi - lo), rows], names=["doc_id", "x"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, x array<double>")


def fit(vectors: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> Discriminant:
    """Fit on every row of ``vectors`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Each class covariance is drawn by ``shrinkage`` towards that of all rows. A
    class without rows takes the mean of all rows; without any label every
    score is one half. Only class sums reach the Spark driver."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in pairs]
    known = vectors.join(labels.where("label in (0, 1)").dropDuplicates(["doc_id"]), "doc_id")
    count, total, square = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect():
        k = int(r["label"])
        count[k], total[k] = r["n"], [r[f"s{i}"] for i in range(d)]
        for i, j in pairs:
            square[k, i, j] = square[k, j, i] = r[f"p{i}_{j}"]
    n = count.sum()
    centre = total.sum(axis=0) / max(n, 1)
    pooled = square.sum(axis=0) / max(n, 1) - np.outer(centre, centre) + 1e-3 * np.eye(d)
    means, factors, offsets = [], [], []
    for k in range(2):
        mean = total[k] / count[k] if count[k] else centre
        own = square[k] / max(count[k], 1) - np.outer(mean, mean) if count[k] > d else pooled
        root = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)
        means.append(mean)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log((count[k] + 1) / (n + 2)) - np.log(np.diag(root)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def scores(vectors: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` of measured documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch["x"].flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(x))], names=["doc_id", "score"])

    return vectors.mapInArrow(run, "doc_id long, score double")


def text_score(text: Column, model: Discriminant) -> Column:
    """Score of a text column, for use in filters."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(statistics(words_of(texts.slice(lo, hi - lo)))) for lo, hi in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text.cast("string"))


def training_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, label`` for fitting; a third of the documents is held out."""
    return labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def without_poor_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` that score at least ``least``, with a model fitted on those of
    them that ``labels`` (``doc_id, label``) knows. Null and empty texts are scored
    too; rows without doc_id are scored but never fitted on."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = fit(measured(labelled), labels)
    return docs.where(text_score(F.col("text"), model) >= least)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    vectors = written(measured(docs), run_folder(spark, "quality") + "/vectors")
    model = fit(vectors, training_labels(read_table(spark, tables_dir, "labels")))
    scored = scores(vectors, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
