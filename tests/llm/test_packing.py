"""Packed pieces against the tokenizer itself, and the number of sequences against the least possible."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from conftest import documents
from tokenizers import Tokenizer

from creditpath.llm import packing


@pytest.mark.parametrize(("tribe", "over"), [(2000, 1), (20, 3)])
def test_pieces_and_places(spark, odd_texts, tribe, over, monkeypatch):
    monkeypatch.setattr(packing, "TRIBE", tribe)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts, "it's NOT\x1cone <|endoftext|> é ΣΣ 12,5", "x " * 1200]
    rows = packing.pack(documents(spark, texts), path, length=512).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc: dict = {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(512, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 512))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + over


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(documents(spark, []), path).count() == 0


def test_crossover_beats_best_fit():
    # A classic bad case: by size, 51 goes with 27 %, though 51 + 26 + 23 and 27 + 27 + 23 + 23 fill bins.
    rng = np.random.default_rng(0)
    sizes = rng.permutation(([510] * 6 + [270] * 6 + [260] * 6 + [230] * 12) * 5).tolist()
    items = list(range(len(sizes)))
    bins: list = []
    packing.best_fit(bins, [], sizes, items, 1000)
    plans: list = []
    for epoch in range(3):
        plans = packing.evolve(sizes, plans, 1000, np.random.default_rng(epoch))
    assert len(bins) == 55 and len(plans[0]) <= 48
    assert all(sorted(i for own in plan for i in own) == items and max(packing._fill(own, sizes) for own in plan) <= 1000 for plan in plans)
    child = packing.cross([[0, 1], [2], [3, 4]], [[0, 2], [1, 3], [4]], [500, 500, 400, 300, 300], 1000, np.random.default_rng(1))
    assert sorted(map(sorted, child)) == [[0, 1], [2, 3, 4]]


def test_odd_words_have_the_tokenizers_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["Hello WORLD <|ENDOFTEXT|> <|endoftext|>", "ΌΣΟΣ İstanbul", "it's NOT-so 12,5 é"]
    assert list(packing._token_bytes(path, texts)) == [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
