"""Periodic runs against a plain search; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tidemark.llm import periodic_runs


def runs_of(words, least):
    """All runs, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - first + period
                if length >= max(least, 2 * period):
                    found.setdefault((first, length), period)
                first = i + 1
    return sorted((a, n, p) for (a, n), p in found.items())


def by_start(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_short_sequences():
    rng = random.Random(1)
    for _ in range(1500):
        symbols = rng.choices(range(1, rng.choice([2, 3, 4, 6])), k=rng.randint(0, 40))
        found = periodic_runs.find_runs(np.array(symbols, dtype=np.int64), 2)
        assert [tuple(r) for r in found.tolist()] == by_start(runs_of(symbols, 2)), symbols


def test_documents(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}é" for i in range(60)]
    texts = [None, "", " \n\t", "one", "a " * 11, "a\x0b" * 12, "a b " * 12, "x y z " * 4, "x y z " * 3000]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 150))
        for _ in range(rng.randint(0, 3)):
            period = rng.choices(vocabulary, k=rng.randint(1, 15))
            at = rng.randint(0, len(text))
            text[at:at] = (period * 5)[: rng.randint(6, 5 * len(period) + 6)]
        texts.append(" ".join(text))
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, texts[-1], None, None), (3, "one", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int").repartition(3)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            continue
        words = (texts[row.doc_id] or "").encode().split()
        runs = by_start(runs_of(words, 12)) if len(words) < 5000 else [(0, 9000, 3)]
        assert [tuple(r) for r in row.runs] == runs, row.doc_id
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert row.collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    assert digests[8][1:6] == (1, 0, 9000, 3, 3_000_000) and digests[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
