"""How many true links the sketches of near copies drop, and links in a large group of similar texts."""

from __future__ import annotations

import random
from math import comb

from tidemark.llm import near_dedup
from tidemark.llm.near_dedup import MIN_SIMILARITY, MINWISE, SAME_TOKENS


def test_sketches_drop_almost_no_link():
    fewer = sum(
        comb(MINWISE, k) * MIN_SIMILARITY**k * (1 - MIN_SIMILARITY) ** (MINWISE - k) for k in range(SAME_TOKENS)
    )
    assert fewer < 1e-8


def test_links_within_a_large_group_of_similar_texts(spark):
    """Texts on one template, 0.70 alike; every second one has a partner at 0.76, and only that link."""
    rng = random.Random(5)
    template = [f"t{i}" for i in range(168)]

    def own(n: int) -> list[str]:
        return [f"w{rng.getrandbits(60)}" for _ in range(n)]

    rows = []
    for i in range(0, 1000, 2):
        mine = own(35)
        rows.append((i, " ".join(template + mine)))
        # The partner keeps 9 of the other one's own words.
        rows.append((i + 1, " ".join(template + mine[:9] + own(26))))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in rows[:6])]
    alike = [100 * len(a & b) >= 75 * len(a | b) for a, b in ((sets[0], sets[1]), (sets[0], sets[2]), (sets[1], sets[3]))]
    assert alike == [True, False, False]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r.doc_id: r.component_id for r in found.collect()}
    assert sum(groups[i] == i - i % 2 for i in groups) >= 0.999 * len(rows)
