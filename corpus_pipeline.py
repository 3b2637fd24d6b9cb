"""From raw web documents to token ids, in five stages.

Bad texts go first, then all but one of each group of near copies, then texts
that hold benchmark passages. Personal data is blacked out in the rest, which is
then encoded. Each stage takes the documents that the one before it kept; all but
the last return the same columns as ``documents``. Extra columns pass through, and
rows with a null id or text are kept unless a stage's own rule drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, near_dedup, personal_data, pieces, quality_model
from tidemark.llm.tables import load
from tidemark.session import run_path, stage


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality model doesn't reject."""
    model = quality_model.train(docs, load(spark, sf_dir, "labels"))
    return docs.filter(quality_model.score(F.col("text"), model) >= quality_model.MIN_SCORE)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    copies = near_dedup.near_duplicate_groups(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    leaks = decontaminate.benchmark_passages(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    clean = personal_data.redacted(F.col("text"), personal_data.train(docs))
    return docs.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number."""
    return pieces.encode_texts(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_texts),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written to the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), run_path(spark, "corpus", name.replace(" ", "-")))
    return docs
