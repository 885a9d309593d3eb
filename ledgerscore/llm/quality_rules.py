"""Rules that reject junk documents, in DataFrame expressions only.

Two base rules come first: at least ``min_words`` words, and not more than
``max_repeat_percent`` of them inside eight-word windows that the text repeats.
Then a document's histograms of character classes and of common words are
compared with those of each language by the Jensen-Shannon distance; a document
far from every language is rejected. The language histograms are measured over
all documents that state the language. They also give the limits for common words:
how far a text without any of them is, and how far chance alone takes a short text.

Every text is read once: its counts and histograms are written beside the
document's columns to shared storage, and the language histograms and all
verdicts come from that table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.session import run_folder, written
from ledgerscore.sources.tables import read_table

#: Frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so".split(),
    "en": "the of and to in is that it was for on are as with his they at be this from have or by one had not".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se il ce".split(),
}

#: Characters by class: capitals, digits, white space, punctuation, symbols. Small
#: letters and all other characters are the last class.
BLANKS = r"\x20\x09-\x0D"
CHARACTER_CLASSES = ("A-ZÀ-ÖØ-Þ", "0-9", BLANKS, r".,;:!?'\"()\-", r"#*$%&|<>@\\^_`{}~=+/\[\]")

#: Letters outside every class; they are removed first, as they are most of a text.
SMALL_LETTERS = "a-zß-öø-ÿ"


@dataclass(frozen=True)
class Rules:
    """``max_character_distance`` is a Jensen-Shannon distance (0 to 1, base 2).
    ``max_word_share`` is a place between two distances from a language: 0 is where
    chance alone takes a text of the same length, 1 where a text without any common
    word is. Histograms of texts with fewer than ``min_characters`` characters or
    ``min_compared_words`` words say too little and are not compared."""

    min_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8
    min_characters: int = 200
    min_compared_words: int = 50
    max_character_distance: float = 0.25
    max_word_share: float = 0.75
    common_words: Mapping[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)


def _words(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def _with_windows(df: DataFrame, size: int) -> DataFrame:
    """``df`` with ``_windows``, the hashes of all windows of ``size`` words: the
    words' ``_hashes``, each rotated by its place in the window, joined by exclusive
    or. They are joined from windows of 1, 2, 4, ... words, by the binary digits of
    ``size``; each is a column of its own, as it is used more than once."""

    def followed_by(left: str, right: str, by: int) -> Column:
        turn = lambda x: F.shiftleft(x, by).bitwiseOR(F.shiftrightunsigned(x, 64 - by))
        return F.zip_with(left, F.slice(right, by + 1, F.size("_hashes")), lambda x, y: x.bitwiseXOR(turn(y)))

    df = df.withColumn("_part1", F.col("_hashes"))
    width, step = 0, 1
    while step <= size:
        if size & step:
            joined = followed_by("_joined", f"_part{step}", width) if width else F.col(f"_part{step}")
            df, width = df.withColumn("_joined", joined), width + step
        if 2 * step <= size:
            df = df.withColumn(f"_part{2 * step}", followed_by(f"_part{step}", f"_part{step}", step))
        df, step = df.drop(f"_part{step}"), 2 * step
    whole = F.slice("_joined", 1, F.size("_hashes") - size + 1)
    return df.withColumn("_windows", F.when(F.size("_hashes") >= size, whole)).drop("_joined", "_hashes")


def _measured(docs: DataFrame, rules: Rules) -> DataFrame:
    """``docs`` with a struct ``_m``: the reported counts, the number of characters,
    the counts ``classes`` of the character classes and ``runs``, how often the text
    has each common word. Each step is a projection of its own, so that its result
    is computed once."""
    own = docs.columns
    every = sorted({w for listed in rules.common_words.values() for w in listed})
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    df = df.select(
        *own, F.length("_text").alias("_chars"), _words(F.col("_text")).alias("_words"), lines.alias("_lines"),
        F.regexp_replace("_text", f"[{SMALL_LETTERS}]+", "").alias("_rest"),
    )
    only = lambda c: F.length(F.regexp_replace("_rest", f"[^{c}]+", "")).cast("long")
    df = df.select(
        *own, "_chars", F.size("_words").cast("long").alias("_n_words"), F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        F.sort_array(F.filter("_words", lambda w: w.isin(every))).alias("_common"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_dup_lines"),
        F.array(*[only(c) for c in CHARACTER_CLASSES]).alias("_classes"), only("#*$%&|<>").alias("_symbols"),
    )
    df = _with_windows(df, rules.window)
    common = F.col("_common")
    firsts = F.filter(F.sequence(F.lit(0), F.size(common) - 1), lambda j: (j == 0) | (F.get(common, j - 1) != F.get(common, j)))
    # Sorting is needed only for texts in which some window occurs twice.
    ordered = F.sort_array(F.transform("_windows", lambda h, j: F.struct(h.alias("h"), j.alias("at"))))
    df = df.withColumn("_firsts", F.when(F.size(common) > 0, firsts)).withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered)
    )
    ordered = F.col("_ordered")
    same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
    twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    df = df.withColumn("_repeats", F.sort_array(F.transform(twice, lambda x: x["at"])))
    width = F.lit(rules.window)
    covered = F.transform("_repeats", lambda p, j: F.least(F.coalesce(F.get("_repeats", j + 1) - p, width), width))
    runs = F.transform(
        "_firsts",
        lambda at, j: F.struct(F.get(common, at).alias("word"), (F.coalesce(F.get("_firsts", j + 1), F.size(common)) - at).alias("n")),
    )
    counts = {
        "n_words": F.col("_n_words"),
        "word_chars": F.col("_chars") - F.col("_classes")[CHARACTER_CLASSES.index(BLANKS)],
        "n_symbols": F.col("_symbols"),
        "n_dup_lines": F.col("_dup_lines"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")),
        "chars": F.col("_chars").cast("long"),
        "classes": F.concat("_classes", F.array(F.col("_chars") - F.aggregate("_classes", F.lit(0).cast("long"), lambda a, n: a + n))),
        "runs": runs,
    }
    return df.select(*own, F.struct(*[c.alias(n) for n, c in counts.items()]).alias("_m"))


def _profiles(measured: DataFrame, rules: Rules) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Per language with documents: the shares of the character classes, and of
    the common words among all words. The result has a fixed size."""
    known = measured.where(F.col("lang").isin(*rules.common_words))
    # One row per common word, and one that carries the document's totals.
    total = F.array(F.struct(F.lit("").alias("word"), F.col("_m.n_words").cast("int").alias("n")))
    rows = known.select("lang", F.col("_m.classes").alias("_classes"), F.explode(F.concat(total, F.coalesce("_m.runs", F.array()))).alias("r"))
    classes = range(len(CHARACTER_CLASSES) + 1)
    sums = [F.sum(F.when(F.col("r.word") == "", F.col("_classes")[i])).alias(f"c{i}") for i in classes]
    counts: dict[str, dict] = {}
    for r in rows.groupBy("lang", F.col("r.word").alias("word")).agg(F.sum("r.n").alias("n"), *sums).collect():
        counts.setdefault(r["lang"], {})[r["word"]] = r
    out = {}
    for lang, by_word in sorted(counts.items()):
        whole = by_word.pop("")
        if whole["n"]:
            characters = [whole[f"c{i}"] for i in classes]
            shares = {w: by_word[w]["n"] / whole["n"] for w in rules.common_words[lang] if w in by_word}
            out[lang] = [c / sum(characters) for c in characters], shares
    return out


def _divergence(p: Column, q: Column) -> Column:
    """What one bin adds to twice the Jensen-Shannon divergence, in bits."""
    term = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return term(p) + term(q)


def _distance(doubled: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), doubled / 2))


def _character_distance(shares: list[float]) -> Column:
    total = F.greatest("_m.chars", F.lit(1))
    return _distance(sum(_divergence(F.col("_m.classes")[i] / total, F.lit(q)) for i, q in enumerate(shares)))


def _word_distance(shares: dict[str, float], at: int) -> Column:
    """Over the bins of one language's common words and one for all other words;
    ``_found`` holds each word's share in the text and in every language.
    Common words that the text lacks each add their whole share."""
    zero = F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))

    def add(a: Column, r: Column) -> Column:
        q = r["q"][at]
        sums = F.struct((a["d"] + _divergence(r["p"], q)).alias("d"), (a["p"] + r["p"]).alias("p"), (a["q"] + q).alias("q"))
        return F.when(q > 0, sums).otherwise(a)

    listed = sum(shares.values())
    finish = lambda a: a["d"] + listed - a["q"] + _divergence(F.greatest(1 - a["p"], F.lit(0.0)), F.lit(1 - listed))
    return _distance(F.aggregate("_found", zero, add, finish))


def _word_limit(shares: dict[str, float], rules: Rules) -> Column:
    """The largest word distance from a language that a text of its length may have."""
    rest = 1 - sum(shares.values())
    without = math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest > 0 else 0)) / 2)
    # The divergence of n words drawn from a histogram is about bins / (8 n ln 2).
    chance = F.least(F.sqrt(len(shares) / (8 * math.log(2) * F.greatest("_m.n_words", F.lit(1)))), F.lit(without))
    return chance + rules.max_word_share * (F.lit(without) - chance)


def judged(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``docs`` with a struct column ``_verdict``: ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, character_distance, word_distance, base_failed, kept``.

    ``docs`` needs ``text`` and ``lang``; other columns pass through. A null text
    counts as empty and fails the first rule. Distances are null where they are
    not compared: short texts, and all texts when no document states a known
    language or, for the word histogram, none of these has a common word."""
    # The document's own columns travel as one, so their names cannot clash.
    rows = docs.select(F.struct(*docs.columns).alias("_own"), "lang", "text")
    return _judged(_measured(rows, rules).drop("text"), ["_own"], rules).select("_own.*", "_verdict")


def _judged(measured: DataFrame, own: list[str], rules: Rules) -> DataFrame:
    df = written(measured, run_folder(measured.sparkSession, "quality-rules"))
    profiles = _profiles(df, rules)
    listed = [s for _, s in profiles.values() if s]
    by_word = [x for w in sorted({w for s in listed for w in s}) for x in (F.lit(w), F.array(*[F.lit(s.get(w, 0.0)) for s in listed]))]
    none = F.lit(None).cast("double")
    characters = words = none
    strange = F.lit(False)
    if profiles:
        nearest = F.least(*[_character_distance(c) for c, _ in profiles.values()], none)
        characters = F.when(F.col("_m.chars") >= rules.min_characters, nearest)
    if by_word:
        shares = F.create_map(*by_word)
        found = F.transform(F.coalesce("_m.runs", F.array()), lambda r: F.struct((r["n"] / F.col("_m.n_words")).alias("p"), F.element_at(shares, r["word"]).alias("q")))
        df = df.withColumn("_found", F.filter(found, lambda r: r["q"].isNotNull()))
        distances = F.array(*[_word_distance(s, i) for i, s in enumerate(listed)])
        df = df.withColumn("_distances", F.when(F.col("_m.n_words") >= rules.min_compared_words, distances))
        words = F.array_min("_distances")
        beyond = [F.col("_distances")[i] > _word_limit(s, rules) for i, s in enumerate(listed)]
        strange = F.coalesce(reduce(and_, beyond), F.lit(False))
    n, repeated = F.col("_m.n_words"), F.col("_m.n_repeat_words")
    failed = (n < rules.min_words) | (100 * repeated > rules.max_repeat_percent * n)
    df = df.select(*own, "_m", characters.alias("_characters"), words.alias("_words"), failed.alias("_failed"), strange.alias("_strange"))
    far = F.coalesce(F.col("_characters") > rules.max_character_distance, F.lit(False)) | F.col("_strange")
    counts = [F.col(f"_m.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return df.select(*own, F.struct(
        *counts, F.col("_characters").alias("character_distance"), F.col("_words").alias("word_distance"),
        F.col("_failed").alias("base_failed"), (~F.col("_failed") & ~far).alias("kept"),
    ).alias("_verdict"))


def accepted(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return judged(docs, rules).where("_verdict.kept").select(*docs.columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    verdicts = _judged(_measured(docs, Rules()).drop("text"), ["doc_id"], Rules())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    return verdicts.select("doc_id", *[F.col(f"_verdict.{n}") for n in names])
