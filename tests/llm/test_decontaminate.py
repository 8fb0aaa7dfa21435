"""Planted benchmark passages are found, with and without replaced words, and nothing else is."""

from __future__ import annotations

import random
from itertools import combinations

from conftest import documents

from creditpath.llm.decontaminate import benchmark_overlaps


def test_planted_passages(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    text = lambda n: [word() for _ in range(n)]
    items = [text(rng.randint(15, 60)) for _ in range(12)]
    docs, expected = [], set()
    for i in range(60):
        own = text(rng.randint(0, 300))
        if i % 3 == 0:
            item = list(items[i % 12])
            if i % 2:
                item[rng.randrange(len(item))] = word()
            at = rng.randint(0, len(own))
            own[at:at] = item
            expected.add((i, i % 12))
        elif i % 3 == 1:
            own += items[i % 12][:6]  # too short to count
        docs.append(" ".join(own).title() + ".")
    benchmark = spark.createDataFrame([(k, ", ".join(x)) for k, x in enumerate(items)] + [(90, None), (91, ""), (None, "x")], "item_id long, text string")
    rows = benchmark_overlaps(documents(spark, [*docs, None, ""]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert len(rows) == len(expected)
    assert benchmark_overlaps(documents(spark, []), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, docs), benchmark.limit(0)).count() == 0


def test_every_allowed_replacement(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    allowed = {1: 0, 2: 0, 4: 0, 5: 1, 7: 1, 8: 1, 9: 1, 10: 2, 11: 2, 12: 2, 13: 2}
    items = {n: [word() for _ in range(n)] for n in allowed}
    docs, expected = [], set()
    for n, most in allowed.items():
        for count in range(most + 2):
            for places in combinations(range(n), count) if count <= most else [range(count)]:
                if count <= most:
                    expected.add((len(docs), n))
                own = [word() if k in places else x for k, x in enumerate(items[n])]
                docs.append(" ".join([word(), word(), *own, word()]))
    benchmark = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string")
    rows = benchmark_overlaps(documents(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected
