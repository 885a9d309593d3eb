"""From raw documents to packed training sequences.

Each stage gets what its predecessor kept, as a table, and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.llm.near_duplicates import without_near_duplicates
from ledgerscore.llm.packing import packed
from ledgerscore.llm.quality_classifier import training_labels, without_poor_quality
from ledgerscore.llm.quality_rules import accepted
from ledgerscore.llm.source_mixing import mixed
from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return accepted(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` finds poor."""
    return without_poor_quality(docs, training_labels(read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources repeat."""
    return mixed(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences, with the tokenizer in ``TOKENIZER_DIR``."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
