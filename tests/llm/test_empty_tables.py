"""Operators and pipeline stages on empty tables, and on tables that leave nothing to learn from."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tidemark.llm import decontaminate, licences, passages, personal_data, quality_model, quality_rules, repeated_bytes
from tidemark.llm.licence_texts import KNOWN_LICENCES

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id string, text string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "short", "en", "a", 5), (2, None, None, None, None), (3, "", "en", "a", 0)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _folder(spark, path, docs, benchmark=(), labels=()):
    tables = {"documents": docs, "benchmark": spark.createDataFrame(list(benchmark), BENCHMARK), "labels": spark.createDataFrame(list(labels), LABELS)}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_rules_without_a_text_that_passes(docs):
    assert [r.kept for r in quality_rules.judged(docs).collect()] == [False] * 3
    assert quality_rules.judged(docs.limit(0)).collect() == []


def test_classifier_without_labels(spark, docs, tmp_path):
    rows = quality_model.quality_scores(spark, _folder(spark, tmp_path, docs)).collect()
    assert {(r.doc_id, r.score, r.predicted) for r in rows} == {(1, 0.5, 1), (2, 0.5, 1), (3, 0.5, 1)}


def test_empty_benchmark(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_passages(docs, items).collect() == []


def test_empty_documents(spark, docs):
    none = docs.limit(0)
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    assert licences.licence_notices(none, known).collect() == []
    assert passages.repeated_passages(none).collect() == []
    assert repeated_bytes.without_repeated_bytes(none).collect() == []
    assert personal_data.personal_data(none).collect() == []


@pytest.mark.parametrize("keep", [0, 3])
def test_pipeline(spark, docs, tmp_path, keep):
    found = corpus_pipeline.run(spark, _folder(spark, tmp_path, docs.limit(keep))).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3][:keep]
    assert all((r.n_tokens == 0) == (r.doc_id != 1) for r in found)
