"""Blocks of documents that compare what they hold by exchanging keys.

Corpus-wide questions ("is this passage in an earlier document?", "how often does
this word occur?") are asked once for each block and key, however often the key
occurs in the block. So a passage that a third of all documents share sends no more
rows to one task than there are blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditpath.llm.storage import in_small_batches

MESSAGES = "part int, block int, keys binary, counts binary"
ANSWERS = "block int, part int, answers binary"
LAST_ID = 2**63 - 1


class Blocks:
    """Documents in blocks of about ``block_bytes`` of text, in order of doc_id.

    ``rows`` has the columns block, doc_id and text (null: empty) and those named in
    ``also``. A null doc_id counts as the largest one. ``parts`` is the number of
    groups that the keys of all blocks are dealt over.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = 2 << 20, part_bytes: int = 8 << 20, also: tuple[str, ...] = ()):
        docs = in_small_batches(docs).select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *also)
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        count, self.parts = int(size // block_bytes) + 1, int(size // part_bytes) + 8
        as_double = docs.withColumn("at", F.col("doc_id").cast("double"))
        cuts = as_double.stat.approxQuantile("at", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
        splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
        placed = Bucketizer(splits=splits, inputCol="at", outputCol="place").transform(as_double)
        self.rows = placed.select(F.col("place").cast("int").alias("block"), "doc_id", "text", *also)

    def ask(self, make: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]], reply: Callable[..., np.ndarray], before: DataFrame | None = None) -> DataFrame:
        """Every block's keys from ``make``, answered over all blocks by ``reply``.

        ``make`` gets a block's documents in order and returns sorted distinct keys, with
        a count for each or None. Given the answers ``before``, it also gets those to this
        block, as bytes in the order of the keys it asked about; they are passed on behind
        the new answers, so that a later step has both. ``reply`` gets, for all keys of a part in order, the group that each
        belongs to, its block and its count, and returns one value for each.
        """
        parts = self.parts

        def messages(table: pa.Table, *heard: bytes) -> pa.Table:
            keys, counts = make(table, *heard)
            where = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            rows = [(p, a, b) for p, (a, b) in enumerate(zip(where[:-1], where[1:], strict=True)) if b > a]
            block = table["block"][0].as_py()
            sent = [(p, keys[a:b].tobytes(), None if counts is None else counts[a:b].tobytes()) for p, a, b in rows]
            sent += [(parts + block, None, x) for x in heard]
            return pa.table({
                "part": pa.array([p for p, _, _ in sent], pa.int32()),
                "block": pa.array([block] * len(sent), pa.int32()),
                "keys": pa.array([k for _, k, _ in sent], pa.binary()),
                "counts": pa.array([c for _, _, c in sent], pa.binary()),
            })

        def answer(table: pa.Table) -> pa.Table:
            if table["part"][0].as_py() >= parts:  # answers to an earlier question
                return table.select(["block", "part", "counts"]).rename_columns(["block", "part", "answers"])
            sent = table["keys"].to_pylist()
            keys = np.frombuffer(b"".join(sent), np.uint64)
            lengths = np.array([len(x) // 8 for x in sent])
            blocks = np.repeat(table["block"].to_numpy(), lengths)
            counts = None if table["counts"].null_count else np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
            order = np.argsort(keys, kind="stable")
            new = np.ones(len(keys), bool)
            new[1:] = keys[order[1:]] != keys[order[:-1]]
            group = np.empty(len(keys), np.int64)
            group[order] = np.cumsum(new) - 1
            values = reply(group, blocks, counts)
            cuts = np.cumsum(lengths)
            return pa.table({
                "block": table["block"].cast(pa.int32()),
                "part": table["part"].cast(pa.int32()),
                "answers": pa.array([values[b - n : b].tobytes() for b, n in zip(cuts, lengths, strict=True)], pa.binary()),
            })

        return self.map(messages, MESSAGES, before).groupBy("part").applyInArrow(answer, ANSWERS)

    def map(self, make: Callable[..., pa.Table], schema: str | StructType, answers: DataFrame | None = None) -> DataFrame:
        """``make`` over the documents of each block in order of doc_id, with the answers to that block."""
        if answers is None:
            return self.rows.groupBy("block").applyInArrow(lambda table: make(table.sort_by("doc_id")), schema)

        def with_answers(table: pa.Table, got: pa.Table) -> pa.Table:
            return make(table.sort_by("doc_id"), b"".join(got.sort_by("part")["answers"].to_pylist()))

        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(with_answers, schema)


def in_other_blocks(group: np.ndarray, blocks: np.ndarray, counts: None) -> np.ndarray:
    """1 for keys that several blocks hold."""
    return (np.bincount(group)[group] > 1).astype(np.uint8)


def in_earlier_block(group: np.ndarray, blocks: np.ndarray, counts: None) -> np.ndarray:
    """1 for keys that a block before this one holds."""
    first = np.full(group.max(initial=-1) + 1, np.iinfo(np.int32).max, np.int64)
    np.minimum.at(first, group, blocks)
    return (first[group] < blocks).astype(np.uint8)


def total(group: np.ndarray, blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of a key's counts over all blocks."""
    return np.bincount(group, counts)[group].astype(np.int64)
