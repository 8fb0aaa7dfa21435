"""Small made-up corpora for the tests of corpus preparation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """A table of documents with the given texts, dealt over a few partitions."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", f"host{k % 2}", None if t is None else len(t)) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made-up texts that repeat each other in many ways, with empty, null, tiny and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = [text(60), text(75), text(55)]
    texts = [None, "", " \n ", "a", "a" * 500, "a" * 300, text(3000)]
    for _ in range(60):
        parts = [text(rng.randint(1, 80)), rng.choice([*shared, ""]), text(rng.randint(0, 80)), rng.choice([*shared, ""])]
        texts.append(rng.choice(["\n", " ", "  "]).join(parts))
    texts += [texts[10], texts[10], texts[12] + " end", texts[6][:4000]]
    return texts
