"""Quality rules that vote, weighed by weak supervision.

Each rule votes good (1) or bad (-1) on a document, or abstains (0). How often a
rule is right isn't known, but it shows in how the rules agree: expectation-
maximisation estimates every rule's accuracies and the share of good documents
from the counts of all vote patterns (as Dawid and Skene did for human raters). A
document is kept if it is then more likely good than not, instead of having to
pass every rule. Texts that are far too short or repetitive fail beforehand.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import load
from tidemark.session import run_path, stage

MIN_WORDS = 20
#: A text fails if more than this percentage of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MIN_PROBABILITY = 0.5
_ROUNDS = 100


def _word_counts(words: Column) -> Column:
    """Three counts of a text's words: all, those in windows of eight that it has twice or more, and echoes.

    An echo is a word that equals the one before it.
    """

    def count(hashes: Column) -> Column:
        windows = hashes
        for step in (1, 2, 4):  # hashes of 2, 4, then 8 words
            windows = F.transform(F.array(windows), lambda w: F.zip_with(w, F.slice(w, step + 1, F.size(w)), lambda a, b: F.xxhash64(a, b)))[0]
        windows = F.slice(windows, 1, F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
        same = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: a == b)
        return F.struct(
            F.size(hashes).alias("n_words"),
            F.transform(F.array(windows), covered)[0].alias("n_repeat_words"),
            F.size(F.filter(same, lambda x: x)).alias("n_echoes"),
        )

    def covered(windows: Column) -> Column:
        # Sorted with their places, equal windows are neighbours.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.transform(F.array(pairs), lambda p: union(F.sort_array(F.transform(twins(p), lambda x: x["i"]))))[0]
        )

    def twins(pairs: Column) -> Column:
        def twin(pair: Column, k: Column) -> Column:
            same = (F.get(pairs, k + step)["h"] == pair["h"] for step in (-1, 1))
            return F.coalesce(*(F.when(x, True) for x in same), F.lit(False))

        return F.filter(pairs, twin)

    def union(places: Column) -> Column:
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            places,
            start,
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW_WORDS))).alias("n")),
            lambda s: s["n"],
        )

    # One-element arrays bind a value to a name, so that it is computed once and not for each element.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), count)[0]


def measured(docs: DataFrame) -> DataFrame:
    """Each document's numbers that the rules look at; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]++"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^ \t-\r]")))

    def count(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    rows = docs.select(
        "doc_id",
        _word_counts(words).alias("counts"),
        (F.length(text) - count(" \t\n\x0b\x0c\r")).cast("long").alias("word_chars"),
        count("#*$%&|<>").cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own")))[0].alias("lines"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        count(string.punctuation + string.digits).alias("n_marks"),
    )
    return rows.select(
        *("doc_id", "word_chars", "n_symbols", "n_capitals", "n_marks", F.col("lines.all").alias("n_lines")),
        (F.col("lines.all") - F.col("lines.own")).cast("long").alias("n_dup_lines"),
        *(F.col(f"counts.{c}").cast("long").alias(c) for c in ("n_words", "n_repeat_words", "n_echoes")),
    )


def _votes() -> list[Column]:
    """One vote per rule: bad above the second bound, good up to the first, else none."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def rule(value: Column, good: float, bad: float) -> Column:
        return F.when(value > bad, -1).when(value <= good, 1).otherwise(0)

    length = F.col("word_chars") / words
    return [
        rule(F.col("n_symbols") / words, 0.02, 0.1),
        rule(F.col("n_marks") / chars, 0.08, 0.2),
        rule(F.col("n_capitals") / chars, 0.12, 0.4),
        rule(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3),
        rule(F.col("n_repeat_words") / words, 0.05, 0.2),
        rule(F.col("n_echoes") / words, 0.05, 0.2),
        F.when((length < 2.5) | (length > 12), -1).when(length.between(3, 10), 1).otherwise(0),
    ]


def estimate(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of a good document for each vote pattern (rows of -1, 0 and 1).

    Starts from rules that are right nine times in ten. Each estimate is smoothed by
    a few made-up documents, so that no rule becomes infallible.
    """
    seen = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, rule, vote
    chance = {True: np.array([0.05, 0.3, 0.65]), False: np.array([0.3, 0.4, 0.3])}
    chance = {k: np.tile(v, (votes.shape[1], 1)) for k, v in chance.items()}
    share = 0.8
    for _ in range(_ROUNDS):
        good, bad = (np.einsum("prv,rv->p", seen, np.log(chance[k])) for k in (True, False))
        odds = np.clip(np.log(share / (1 - share)) + good - bad, -500, 500)
        posterior = 1 / (1 + np.exp(-odds))
        for k, weight in ((True, posterior), (False, 1 - posterior)):
            totals = np.einsum("prv,p->rv", seen, weight * counts) + (np.array([0.1, 0.3, 1.6]) if k else np.array([1.0, 0.5, 0.5]))
            chance[k] = totals / totals.sum(axis=1, keepdims=True)
        share = np.clip((posterior @ counts + 8) / (counts.sum() + 10), 0.05, 0.99)
    return posterior


def judged(docs: DataFrame) -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept.

    Null and empty texts have no words and fail. Null and repeated ids are returned as
    they are; other columns are ignored. ``good_probability`` is null for texts that fail;
    if all of them do, or the table is empty, there is nothing to estimate.
    """
    spark = docs.sparkSession
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    rows = measured(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
    votes = F.array(*_votes())
    rows = stage(rows.withColumn("votes", F.array_join(votes.cast("array<string>"), ",")), run_path(spark, "votes"))
    # There are at most 3 ** 7 patterns, however many documents.
    patterns = rows.filter("NOT base_failed").groupBy("votes").count().orderBy("votes").collect()
    table = np.array([[int(v) for v in r["votes"].split(",")] for r in patterns])
    good = estimate(table, np.array([r["count"] for r in patterns])) if patterns else []
    known = spark.createDataFrame([(r["votes"], float(p)) for r, p in zip(patterns, good)], "votes string, p double")
    rows = rows.join(F.broadcast(known), "votes", "left")
    probability = F.when(~F.col("base_failed"), F.col("p"))
    return rows.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        F.coalesce(probability >= MIN_PROBABILITY, F.lit(False)).alias("kept"),
        probability.alias("good_probability"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on all documents."""
    return judged(load(spark, folder, "documents"))
