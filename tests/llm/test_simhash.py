"""Fingerprints and components against a direct search in plain Python."""

from __future__ import annotations

import random
import re

import pytest
from conftest import documents
from xxhash import xxh64_intdigest

from creditpath.llm.simhash import CHAINS, FINE, near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    for i in sorted(prints):
        stack = [i] if root[i] == i else []
        while stack:
            at = stack.pop()
            near = [j for j in prints if root[j] == j and j > i and (prints[at] ^ prints[j]).bit_count() <= 3]
            root.update(dict.fromkeys(near, i))
            stack += near
    return root


@pytest.mark.parametrize("group", [4096, 5])
def test_against_direct_search(spark, odd_texts, group):
    rng = random.Random(2)
    base = " ".join(rng.choices([f"w{k}" for k in range(900)], k=2500))
    near = [re.sub(rf"\bw{k}\b", "other", base, count=1) for k in range(0, 160, 2)]
    texts = [*odd_texts, *near, base, base]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), group=group).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    expected = roots(prints)
    assert max(map(list(expected.values()).count, set(expected.values()))) > 30
    assert {i: r.component_id for i, r in got.items()} == expected


def test_every_near_pair_shares_a_key():
    rng = random.Random(3)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        for ways in (CHAINS, FINE):
            assert any((a ^ b) & mask & (2**64 - 1) == 0 for _, mask in ways)


def test_odd_tables(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, ["a b c d", "a b c d", "a b c d", None], [7, 7, None, 9])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (7, 7), (7, 7), (9, 9)]


def test_texts_that_share_an_id_stay_apart(spark):
    rng = random.Random(3)
    one, two = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(300)) for _ in range(2))
    rows = near_duplicates(documents(spark, [one, two, f"{one} end", f"{two} end"], [1, 1, 4, 0])).collect()
    assert len({r.fingerprint for r in rows}) == 4
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (1, 0), (1, 1), (4, 1)]
