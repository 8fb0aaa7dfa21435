"""Repeated bytes and passages against a direct search in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest
from conftest import documents

from creditpath.llm import blocks
from creditpath.llm.byte_dedup import remove_repeated_bytes
from creditpath.llm.passage_dedup import remove_repeated_passages


def brute(units_of: dict, width: int) -> dict:
    """For each document whether each unit goes."""
    first: dict = {}
    for i in sorted(units_of):
        for k in range(len(units_of[i]) - width + 1):
            first.setdefault(tuple(units_of[i][k : k + width]), i)
    out = {}
    for i, units in units_of.items():
        gone = [False] * len(units)
        for k in range(len(units) - width + 1):
            if first[tuple(units[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        out[i] = gone
    return out


@pytest.fixture(params=[2 << 20, 2000])
def block_bytes(request, monkeypatch):
    """All documents in one block, and in many."""
    make = blocks.Blocks.__init__
    monkeypatch.setattr(blocks.Blocks, "__init__", lambda self, docs, block_bytes=0, **more: make(self, docs, request.param, **more))


def test_bytes(spark, odd_texts, block_bytes):
    ids = [3 * i + 1 for i in range(len(odd_texts))]
    got = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, odd_texts, ids), with_kept=True).collect()}
    texts = {i: (t or "").encode() for i, t in zip(ids, odd_texts, strict=True)}
    expected = brute(texts, 50)
    assert len(got) == len(texts)
    assert sum(map(sum, expected.values())) > 1000
    for i, text in texts.items():
        kept = bytes(b for b, gone in zip(text, expected[i], strict=True) if not gone)
        spans = len(re.findall("1+", "".join("01"[g] for g in expected[i])))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), sum(expected[i]), spans)
        assert bytes(got[i].kept) == kept and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_passages(spark, odd_texts, block_bytes):
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, odd_texts), with_kept=True).collect()}
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(odd_texts)}
    expected = brute(texts, 50)
    assert sum(map(sum, expected.values())) > 1000
    for i, words in texts.items():
        kept = " ".join(w for w, gone in zip(words, expected[i], strict=True) if not gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), sum(expected[i]), kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_odd_tables(spark, remove):
    assert remove(documents(spark, [])).count() == 0
    text = "one two three " * 40
    same_id = remove(documents(spark, [text, text], [4, 4])).collect()
    assert [r.n_removed for r in same_id] == [0, 0]
    without_id = {r.doc_id: r.n_removed for r in remove(documents(spark, [text, text], [None, 4])).collect()}
    assert without_id[4] == 0 and without_id[2**63 - 1] > 0
