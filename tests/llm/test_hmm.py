"""The forward recursion against a sum over all state paths, counts against plain Python, and held-out gains."""

from __future__ import annotations

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from conftest import documents

from creditpath.llm import hmm


def test_likelihood_is_exact():
    rng = np.random.default_rng(1)
    normal = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = hmm.Model(normal(rng.random(3)), normal(rng.random((3, 3))), normal(rng.random((3, hmm.CLASSES))))
    texts = [rng.integers(0, hmm.CLASSES, n).astype(np.uint16) for n in (1, 2, 5, 7)]
    for size in (2, 128):
        got = hmm.log10_likelihood(model, [t.tobytes() for t in texts], size)
        for text, value in zip(texts, got, strict=True):
            paths = 0.0
            for path in itertools.product(range(3), repeat=len(text) + 1):
                paths += model.first[path[0]] * math.prod(model.steps[a, b] * model.emits[b, c] for a, b, c in zip(path, path[1:], text, strict=False))
            assert value == pytest.approx(math.log10(paths), rel=1e-9)


def test_counts_and_held_out_gain(spark):
    texts = [r.text for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text").collect()] + [None, ""]
    rows = {r.doc_id: r for r in hmm.score_texts(documents(spark, texts)).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(x for i, own in tokens.items() if not held[i] for x in own)
    total, places = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    for i, own in tokens.items():
        row = rows[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(x in counts for x in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / places) for x in own), rel=1e-9)
    assert sum(r.score for r in rows.values() if r.held_out) > sum(r.base_score for r in rows.values() if r.held_out)


def test_empty_table(spark):
    assert hmm.score_texts(documents(spark, [])).count() == 0


def test_expected_counts_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(7)
    share = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = hmm.Model(share(2), share(2, 2), np.zeros((2, hmm.CLASSES)))
    model.emits[:, :4] = share(2, 4)
    texts = [rng.integers(0, 4, n).astype(np.uint16) for n in (8, 1, 3, 7, 6)]
    first, steps, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((2, hmm.CLASSES))
    for text in texts:
        paths = list(itertools.product((0, 1), repeat=len(text) + 1))
        chance = np.array([model.first[p[0]] * np.prod([model.steps[a, b] * model.emits[b, c] for a, b, c in zip(p, p[1:], text, strict=False)]) for p in paths])
        for path, weight in zip(paths, chance / chance.sum(), strict=True):
            first[path[0]] += weight
            for a, b, c in zip(path, path[1:], text, strict=False):
                steps[a, b] += weight
                emitted[b, c] += weight
    for size in (3, 64):  # pieces shorter and longer than the texts
        got = hmm._expected(model, [t.tobytes() for t in texts], size)
        assert got == pytest.approx(np.concatenate([first, steps.ravel(), emitted.ravel()]), abs=1e-9)
