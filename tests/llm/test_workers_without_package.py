"""Corpus operators on workers that cannot import this package, as on a cluster where only
the submitting machine has it."""

from __future__ import annotations

import os
import subprocess
import sys

import ledgerscore

# Runs in a process of its own, whose workers start in an empty folder. Texts are made up.
SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", {folder!r} + "/shared").getOrCreate())

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("ledgerscore") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first().id == 0
from ledgerscore.llm import class_language_model as LM, exact_duplicates as XD, near_duplicates as ND
from ledgerscore.llm import whitening as WH, web_archives as WA
docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.concat(F.lit("w"), (F.col("id") * k) % 17) for k in range(30)]).alias("text"))
words = LM.word_counts(docs).persist()
model = LM.fit(docs, words, LM.ClassModelSize(4, 5, 5, 9))
assert LM.scores(docs, words, model).count() == 60
assert XD.exact_duplicates(docs).count() == ND.near_duplicate_groups(docs).count() == 60
vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(*[F.sin(F.col("doc_id") * k) for k in range(1, 9)]).alias("embedding"))
assert WH.whitened_vectors(vectors).count() == 240
WA.write_archives(docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html")), {folder!r} + "/warc", "2024-01-01T00:00:00Z")
assert WA.read_records(spark, {folder!r} + "/warc").count() == 60
print("all ran")
"""


def test_operators_need_no_package_on_the_workers(tmp_path):
    root = os.path.dirname(os.path.dirname(ledgerscore.__file__))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != root]
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=root, folder=str(tmp_path))], cwd=tmp_path, capture_output=True, text=True,
        timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)},
    )
    assert "all ran" in run.stdout, run.stderr[-3000:]
