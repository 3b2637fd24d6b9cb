"""The web text operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    decontaminate,
    licences,
    near_dedup,
    passages,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    repeated_bytes,
    shards,
)
from tidemark.llm.licence_texts import KNOWN_LICENCES

SCHEMA = "doc_id long, text string, other string"
_RANDOM = random.Random(3)
_WORDS = ["".join(_RANDOM.choices("abcdefghiklmnoprstuéß", k=_RANDOM.randint(2, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(_RANDOM.choices(_WORDS, k=n))


BASE, PASSAGE = prose(120), prose(60)
TEXTS = [
    BASE,
    BASE,
    BASE + " one more",
    BASE.upper(),
    prose(90) + "\n" + PASSAGE + "\n" + prose(40),
    prose(30) + " " + PASSAGE + " " + prose(80),
    "a b c",
    "A  b\tc",
    "x" * 3000,
    "ab" * 400 + " é😀 ▁ \x00 " + prose(5),
    "",
    None,
    " \n ",
    prose(70) + " mail me.x@y.example.org_z@q.example.org or +1 (202) 555-0143, 4111 1111 1111 1111, 10.0.0.7.8.1.1.1",
    "Released under the MIT Licence!",
    prose(25) + "\n(C) 2020 Someone\nLicensed under the Apache License, version 2.0",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, BASE, None), (None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def test_near_duplicate_groups(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = by_id(near_dedup.near_duplicate_groups(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == list(zip(map(len, sets), group))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(7, PASSAGE), (8, prose(50)), (9, None), (None, BASE), (10, "")], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(4, 7, 1.0), (5, 7, 1.0)]


def test_documents_shorter_than_the_benchmark_item(spark):
    words = PASSAGE.split()
    texts = [" ".join(words[:n]) for n in (45, 46, 47, 56, 59)] + [" ".join(words[4:]), prose(50)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, PASSAGE), (8, prose(70))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_words): r.similarity for r in decontaminate.benchmark_passages(rows, items).collect()}
    assert found == {(i, 7, n): (n - 4) / 56 for i, n in ((1, 46), (2, 47), (3, 56), (4, 59), (5, 56))}


def test_repeated_passages(docs):
    found = by_id(passages.repeated_passages(docs))
    assert {1, 2, 5} <= set(found) and not {0, 4, 6, 13, 15} & set(found)
    start, end, first = found[5].passages[0]
    assert first == 4 and TEXTS[5].encode()[start:end].decode(errors="ignore").strip() in PASSAGE + " \n"


def test_repeated_passages_are_whole(spark):
    shared = [prose(400)[:n] for n in (119, 120, 121, 150, 200, 250, 300, 330)]
    texts = [prose(9) + s + prose(9) for s in shared + shared] + [shared[5][60:200] + prose(5), shared[5][:90] + prose(30)]
    texts += [prose(3) + shared[5][20:170] + prose(3), "x" * 700, prose(4) + shared[7] + prose(20) + shared[7] + "é"] + TEXTS
    # The first copy of some anchors has only a part of what two later texts share.
    for whole in (prose(60) for _ in range(6)):
        texts += [prose(9) + whole[90:200] + prose(9), prose(9) + whole + prose(9), prose(5) + whole[30:] + prose(9)]
    data = [(t or "").encode() for t in texts]
    size, first, expected = passages.MIN_PASSAGE, {}, {}
    for i, text in enumerate(data):
        gone = set()
        for k in range(len(text) - size + 1):
            doc, place = first.setdefault(text[k : k + size], (i, k))
            if doc < i or k - place >= size:
                gone.update(range(k, k + size))
        if gone:
            expected[i] = gone
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = by_id(passages.repeated_passages(rows))
    assert {i: {k for p in r.passages for k in range(p.start, p.end)} for i, r in found.items()} == expected
    assert all(r.n_repeated == len(expected[i]) for i, r in found.items())


def test_shards_are_even_and_whole(docs):
    rows = shards.balanced_shards(docs, 3).collect()
    assert len(rows) == len(TEXTS) + 2
    places = [by_shard for by_shard in ([r.slot for r in rows if r.shard == k] for k in range(3))]
    assert all(sorted(p) == list(range(len(p))) for p in places)
    assert len({r.shard for r in rows if r.doc_id in (0, 1)}) == 1
    sizes = [_RANDOM.randint(1, 1000) for _ in range(500)]
    sums = Counter()
    for size, shard in zip(sizes, shards.difference(sizes, 4)):
        sums[shard] += size
    assert max(sums.values()) - min(sums.values()) <= 4
    assert shards.balanced_shards(docs.limit(0)).count() == 0


def test_licences(spark, docs):
    known = spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")
    found = {(r.doc_id, r.line, r.licence) for r in licences.licence_notices(docs, known).collect()}
    assert found == {(14, 0, "MIT"), (15, 3, "Apache-2.0")}


def test_encoding_matches_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = by_id(pieces.decode_ids(pieces.encode_texts(docs, model), model))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i].ids == ids and found[i].decoded == library.decode(ids)


def test_personal_data_formats(docs):
    found = by_id(personal_data.personal_data(docs, personal_data.SpanModel()))[13]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (2, 2, 1, 1)
    text = TEXTS[13]
    kinds = [(s.split(":")[0], text[slice(*map(int, s.split(":")[1:]))]) for s in found.spans.split(",")]
    assert kinds[:3] == [("email", "me.x@y.example.org"), ("email", "_z@q.example.org"), ("phone", "+1 (202) 555-0143")]
    assert kinds[-2:] == [("ip", "10.0.0.7"), ("ip", "8.1.1.1")] or kinds[-1][0] == "ip"


@pytest.fixture(scope="module")
def rare_numbers(spark):
    # Made up for the test: 63 phone numbers among 100,000 numbers that are too short for one.
    texts = F.when(F.col("id") % 400 == 7, F.concat(F.lit("call 202 555 "), 1000 + F.col("id") % 9000)).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: 1_000_000 + 4 * F.col("id") + i), " , ")
    )
    return spark.range(25_000).select(F.col("id").alias("doc_id"), texts.alias("text"), F.lit(0).cast("long").alias("n_chars"))


def test_personal_data_is_learnt_from_all_spans(rare_numbers):
    found = personal_data.personal_data(rare_numbers).where("spans <> ''")
    assert {r.doc_id for r in found.collect()} == set(range(7, 25_000, 400))


def test_pipeline_blacks_out_rare_personal_data(spark, rare_numbers):
    clean = corpus_pipeline.without_personal_data(spark, rare_numbers, "")
    assert {r.doc_id for r in clean.where("text = 'call [NUMBER]'").collect()} == set(range(7, 25_000, 400))
    assert clean.where("text LIKE '%[%'").count() == len(range(7, 25_000, 400))


def test_quality_model_on_held_out_texts(spark):
    good = [prose(_RANDOM.randint(30, 200)).capitalize() + "." for _ in range(600)]
    bad = [" ".join(w + "&&&" for w in prose(80).split()) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 600)) for i, *_ in rows], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scored = docs.filter(quality_model.held_out()).select("doc_id", quality_model.score(F.col("text"), model).alias("s"))
    right = [(r.s >= quality_model.MIN_SCORE) == (r.doc_id < 600) for r in scored.collect()]
    assert sum(right) / len(right) > 0.95


def test_repeated_bytes(docs):
    texts = [(t or "").encode() for t in TEXTS] + [BASE.encode(), b""]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    found = by_id(repeated_bytes.without_repeated_bytes(docs))
    for i, text in enumerate(texts[: len(TEXTS)]):
        gone = set()
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert hashlib.sha256(kept).digest() == hashlib.sha256(bytes(found[i].kept)).digest(), i
        assert found[i].n_removed == len(gone)


def test_only_texts_with_a_list_are_shuffled(spark):
    texts = spark.range(100).selectExpr("id", "id % 7 AS text_hash", "repeat('x', 1000) AS text")
    lists = spark.createDataFrame([(3, 3, [1]), (8, 1, [2, 5]), (9, 0, [4])], "id long, text_hash long, low array<int>")
    found = repeated_bytes.with_texts(texts, lists, "left")
    assert {r.id: r.low for r in found.collect() if r.low} == {3: [1], 8: [2, 5]} and found.count() == 100
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].split("\n")
    dealt = ["LeftSemi" in "".join(plan[i : i + 3]) for i, x in enumerate(plan) if re.search("Exchange hashpartitioning.*text_hash", x)]
    assert sorted(dealt) == [False, True]  # the lists, and the texts that have one


def test_quality_rules(docs):
    found = by_id(quality_rules.judged(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[0].kept and not found[6].kept
