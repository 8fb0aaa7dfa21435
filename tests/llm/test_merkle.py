"""The manifest against one built by plain loops."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from creditpath.llm import merkle


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings (left, right) level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            first = k - k % 8
            path.append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 8])))
        nodes, at = [_hash("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def _manifest(rows: list[tuple]) -> list[tuple]:
    by_lang: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        by_lang.setdefault(row[2], []).append(row)
    names = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: _tree([_leaf(r) for r in by_lang[name]]) for name in names}
    root, upper = _tree([trees[name][0] for name in names])
    found = []
    for name, over in zip(names, upper, strict=True):
        subroot, paths = trees[name]
        for row, path in zip(by_lang[name], paths, strict=True):
            found.append((row[0], _leaf(row), subroot, root, _hash("".join(a + b for a, b in path + over))))
    return found


def _order(row) -> tuple:
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 1300, "de": 513, "é": 65, "": 9, None: 512}, {f"l{k}": 2 for k in range(70)}])
def test_equals_plain_loops(spark, sizes):
    rows = [(k * 7 % 5003, f"host{k % 3}" if k % 5 else None, lang, k if k % 4 else None, [f"Text É {k}", "", None][k % 3]) for lang, n in sizes.items() for k in range(n)]
    if len(rows) > 20:
        rows += [rows[3], rows[3], (None, None, None, None, None), (None, None, "en", None, "A")]  # repeated rows and missing ids
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    docs = docs.withColumn("received", F.lower("text")).withColumn("tree", F.lit(1)).withColumn("hash", F.lit("x"))
    got = merkle.verify(docs, "received").collect()
    assert sorted((tuple(r)[:5] for r in got), key=_order) == sorted(_manifest(rows), key=_order)
    texts = {_leaf(r): r[4] for r in rows}
    for r in got:
        unchanged = texts[r["leaf"]] in (None, "")
        assert r["verified"] == unchanged == (r["folded_root"] == r["root"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle.verify(docs).count() == 0
